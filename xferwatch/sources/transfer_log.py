"""The transfer log: loading, the typed projection and the usable-row filters.

The server writes one wide row per transfer.  Jobs read six columns by name:
``direction``, ``protocol``, ``file_size``, ``transfer_time``, ``api`` and
``inserted_at``, plus ``transfer_id`` as the row key.  Any column a job does not
name is pruned at the scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.timefmt import utc_date
from ..settings import OUTBOUND

# The full 37-column layout of the log as the server writes it.
TRANSFER_LOG_SCHEMA = T.StructType(
    [
        T.StructField("transfer_id", T.LongType()),
        T.StructField("direction", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("account", T.StringType()),
        T.StructField("partner_host", T.StringType()),
        T.StructField("node_name", T.StringType()),
        T.StructField("mailbox", T.StringType()),
        T.StructField("remote_user", T.StringType()),
        T.StructField("protocol", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("source_path", T.StringType()),
        T.StructField("dest_path", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("error_text", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("transfer_mode", T.StringType()),
        T.StructField("file_size", T.LongType()),
        T.StructField("transfer_time", T.DoubleType()),
        T.StructField("checksum", T.StringType()),
        T.StructField("compression", T.StringType()),
        T.StructField("encrypted", T.StringType()),
        T.StructField("retry_count", T.LongType()),
        T.StructField("site", T.StringType()),
        T.StructField("client_ip", T.StringType()),
        T.StructField("app_name", T.StringType()),
        T.StructField("api", T.StringType()),
        T.StructField("flow_id", T.StringType()),
        T.StructField("priority", T.LongType()),
        T.StructField("cycle_id", T.StringType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("transfer_ref", T.StringType()),
        T.StructField("parent_ref", T.StringType()),
        T.StructField("comment", T.StringType()),
        T.StructField("server_version", T.StringType()),
        T.StructField("bytes_sent", T.LongType()),
        T.StructField("inserted_at", T.TimestampType()),
    ]
)

# Columns of the typed projection and their types.
TYPED_COLUMNS: dict[str, T.DataType] = {
    "transfer_id": T.LongType(),
    "direction": T.StringType(),
    "protocol": T.StringType(),
    "file_size": T.LongType(),
    "transfer_time": T.DoubleType(),
    "api": T.StringType(),
    "inserted_at": T.TimestampType(),
}

# Columns a scoring row needs, besides being outbound.
SCORING_REQUIRED = ("protocol", "file_size", "transfer_time", "inserted_at")


def read_log(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | None = None,
             options: Mapping[str, str] | None = None) -> DataFrame:
    """Read a transfer log from files.  Parquet is the default format."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if options:
        reader = reader.options(**options)
    return reader.load(path)


def read_log_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    partition_column: str | None = None,
    lower_bound: int | str | None = None,
    upper_bound: int | str | None = None,
    num_partitions: int | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a transfer log from a database table over JDBC.

    Give a numeric or timestamp ``partition_column`` with bounds and a partition
    count to read in parallel; without them the read is a single task.  Filters
    and column selections applied afterwards are pushed into the query.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or num_partitions is None:
            raise ValueError("a partitioned JDBC read needs bounds and a partition count")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def typed(df: DataFrame, names: Mapping[str, str] | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """Project the wide log onto the typed columns the jobs use.

    ``names`` maps a typed column to the source column holding it, for logs that
    name them differently.  Values that do not convert become null rather than
    failing the job; the usable-row filters then drop them.
    """
    names = dict(names or {})
    cols: list[Column] = []
    for name, dtype in TYPED_COLUMNS.items():
        src = names.get(name, name)
        c = F.col(src)
        if df.schema[src].dataType != dtype:
            c = F.expr(f"try_cast(`{src}` as {dtype.simpleString()})")
        cols.append(c.alias(name))
    return df.select(*cols, *extra)


def outbound(df: DataFrame) -> DataFrame:
    """Keep outbound transfers: direction exactly ``send`` (case and blanks count)."""
    return df.where(F.col("direction") == F.lit(OUTBOUND))


def in_range(df: DataFrame, start, end, column: str = "inserted_at") -> DataFrame:
    """Keep rows with ``start <= column < end``; either bound may be None."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(column) < F.lit(end))
    return df.where(cond)


def on_dates_of(df: DataFrame, start, end) -> DataFrame:
    """Of a log stored by ``insert_date``, keep the dates that ``[start, end)`` touches.

    The range is a constant, so only the folders of these dates are read.  A log
    without that column is returned as it is.
    """
    if "insert_date" not in df.columns:
        return df
    if start is not None:
        df = df.where(F.col("insert_date") >= utc_date(F.lit(start)))
    if end is not None:
        df = df.where(F.col("insert_date") <= utc_date(F.lit(end)))
    return df


def usable_between(log: DataFrame, start, end) -> DataFrame:
    """Typed rows that can be scored, inserted in ``[start, end)``."""
    return in_range(scorable(typed(on_dates_of(log, start, end))), start, end)


def non_null(df: DataFrame, *cols: str) -> DataFrame:
    """Keep rows where every named column is set."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def scorable(df: DataFrame) -> DataFrame:
    """Outbound rows with protocol, size, duration and insert time all set."""
    return non_null(outbound(df), *SCORING_REQUIRED)


def earliest_insert(df: DataFrame) -> DataFrame:
    """One row: the smallest insert time over all rows, and how many have one."""
    return df.agg(
        F.min("inserted_at").alias("first_inserted_at"),
        F.count("inserted_at").alias("rows_seen"),
    )
