"""The transfer log as a stream of arriving files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.transfer_log import TRANSFER_LOG_SCHEMA


def read_log_stream(
    spark: SparkSession,
    folder: str,
    file_pattern: str | None = None,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the log files that land in ``folder``, in arrival order.

    ``file_pattern`` (a glob on file names) selects the log's files when the
    folder holds other tables too.  The schema is the log's declared schema, so
    nothing is inferred from the files.
    """
    reader = spark.readStream.format(fmt).schema(TRANSFER_LOG_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider.

    Rollups over an unbounded history keep one entry per key forever (no
    watermark may drop late rows), so state must be able to outgrow memory.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    default = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    if current in (None, "", default):
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
