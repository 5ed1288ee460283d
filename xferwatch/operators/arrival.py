"""Arrival order of log rows, and rows that arrived after newer ones.

Rows are written to the log in arrival order, so a file's row positions are
arrival order; files arrive in modification-time order.  A row that arrives
after a row with a later insert time is *late*: a cursor-driven scorer whose
cursor had already passed its insert time never scores it.

The newest insert time seen before each row is a running maximum over arrival
order.  It is computed in two levels so that no task holds more than one chunk:
per chunk of consecutive rows the maximum (a small table, prefix-maximised in
order), then within each chunk a running maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows per chunk of the two-level running maximum.
CHUNK_ROWS = 1 << 20


def with_arrival(df: DataFrame) -> DataFrame:
    """Add ``_file_time``, ``_file`` and ``_row`` (position in file) from file metadata."""
    return df.select(
        "*",
        F.col("_metadata.file_modification_time").alias("_file_time"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )


def newest_before(df: DataFrame, ts: str = "inserted_at", chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Add ``newest_before``: the latest ``ts`` among rows that arrived earlier."""
    rows = with_arrival(df).withColumn("_chunk", F.floor(F.col("_row") / F.lit(chunk_rows)))
    chunk_key = ["_file_time", "_file", "_chunk"]
    chunks = rows.groupBy(*chunk_key).agg(F.max(ts).alias("_chunk_max"))
    # The chunk table has one row per million log rows; ordering it is cheap.
    order = Window.orderBy(*chunk_key).rowsBetween(Window.unboundedPreceding, -1)
    prior_chunks = chunks.select(*chunk_key, F.max("_chunk_max").over(order).alias("_before_chunk"))
    within = Window.partitionBy(*chunk_key).orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(prior_chunks, chunk_key)
        .withColumn("_before_row", F.max(ts).over(within))
        .withColumn("newest_before", F.greatest("_before_chunk", "_before_row"))
        .drop("_before_chunk", "_before_row", "_chunk")
    )
