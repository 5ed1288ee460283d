"""Named tables in a folder, filesystem helpers and keyed upserts.

Tables are Parquet.  A folder of tables holds ``NAME.parquet`` for each table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .transfer_log import TRANSFER_LOG_SCHEMA

# Declared schemas of the tables the jobs read.
KNOWN_SCHEMAS: dict[str, StructType | str] = {
    "transfer_log": TRANSFER_LOG_SCHEMA,
    "spike_log": TRANSFER_LOG_SCHEMA,
    "model_vocabulary": "protocol string, protocol_index int",
    "model_scaler": "feature_index int, feature string, mean double, stdev double",
    "model_centroids": "cluster int, centroid array<double>",
    "model_distances": "cluster int, distance double",
    "scan_cursor": "insertedtime timestamp",
    "scan_runs": "run_id bigint, slice_start timestamp, slice_end timestamp, ended_at timestamp",
    "transfer_arrivals": "transfer_id bigint, arrived_at timestamp",
    "spike_arrivals": "transfer_id bigint, arrived_at timestamp",
}


def table(spark: SparkSession, folder: str, name: str, schema: StructType | str | None = None) -> DataFrame:
    """Read the table ``name`` from a folder of Parquet tables.

    With a declared ``schema`` nothing is inferred from file footers.  Known
    tables (the logs, the model tables and the cursor) use their declared
    schema by default.
    """
    reader = spark.read
    schema = schema if schema is not None else KNOWN_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop filesystem."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder; empty if it is missing."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, such as a commit flag."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def upsert_partitions(
    spark: SparkSession,
    updates: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_by: str,
) -> None:
    """Merge rows into a partitioned Parquet table by key.

    Only partitions that receive an update are rewritten: their existing rows
    whose key is not updated are kept, updated keys take the new row, and
    nothing is deleted.  Rows without a partition value form a partition too.  Applying the same updates twice leaves the same table.
    The merged partitions are checkpointed before the overwrite, so the table is
    never read and written by the same plan.
    """
    keys = list(keys)
    updates = updates.persist()
    try:
        if not path_exists(spark, path):
            updates.write.mode("overwrite").partitionBy(partition_by).parquet(path)
            return
        # A first write without rows leaves a folder without data files: declare the schema.
        existing = spark.read.schema(updates.schema).parquet(path)
        touched = updates.select(F.col(partition_by).alias("_touched")).distinct()
        kept = (
            existing.join(touched, F.col(partition_by).eqNullSafe(F.col("_touched")), "left_semi")
            .join(updates.select(*keys).distinct(), keys, "left_anti")
        )
        merged = kept.select(*updates.columns).unionByName(updates).checkpoint(eager=True)
        (
            merged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition_by)
            .parquet(path)
        )
    finally:
        updates.unpersist()
