"""Per-second rollups kept current as log rows arrive.

Each view is a streaming aggregation with no watermark, so a late row is added
to its own bucket whenever it arrives.  Spark's checkpointed state holds the
running aggregate of every key; in update mode each micro-batch emits the keys
it changed with their complete current values, and ``foreachBatch`` appends them
to a version store.  Replaying a micro-batch after a restart appends the same
versions again, so nothing is lost or counted twice.

The percentile view keeps, per (second, protocol, size), the count of each
distinct duration; after appending new counts it recomputes only the groups the
micro-batch touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.percentiles import floor_rank_from_counts
from ..functions.timefmt import time_bucket, time_label, utc_date
from ..settings import POLL_INTERVAL, ROLLUP_PERCENTS
from ..sources.documents import doc_id
from ..sources.transfer_log import non_null, outbound
from ..sources.versions import VersionStore
from .sources import use_disk_state


def volume_store(spark: SparkSession, sink: str, by: str) -> VersionStore:
    """The documents of a volume stream."""
    return VersionStore(spark, sink, f"doc_type string, doc_id string, insertedat string, {by} string, totaltransfer bigint, "
                                     "mintransfer bigint, maxtransfer bigint, day date", ["doc_id"])


def percentile_store(spark: SparkSession, sink: str, percents=ROLLUP_PERCENTS) -> VersionStore:
    """The documents of a percentile stream."""
    values = ", ".join(f"percentile{p} double" for p in percents)
    return VersionStore(spark, f"{sink.rstrip('/')}/documents",
                        f"doc_type string, doc_id string, insertedat string, protocol string, filesize bigint, {values}, day date", ["doc_id"])


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def volume_stream(
    spark: SparkSession,
    log_stream: DataFrame,
    by: str,
    sink: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str = POLL_INTERVAL,
    view: str | None = None,
) -> StreamingQuery:
    """Keep per-second file-size volume by ``by`` (protocol or api) in ``sink``."""
    use_disk_state(spark)
    view = view or ("protocolview" if by == "protocol" else "apiview")
    rows = non_null(outbound(log_stream), by, "file_size", "inserted_at")
    agg = rows.groupBy(time_bucket("inserted_at", "second").alias("bucket"), by).agg(
        F.sum("file_size").alias("totaltransfer"),
        F.min("file_size").alias("mintransfer"),
        F.max("file_size").alias("maxtransfer"),
    )

    store = volume_store(spark, sink, by)

    def append(batch: DataFrame, batch_id: int) -> None:
        docs = batch.select(
            F.lit(view).alias("doc_type"),
            time_label("bucket").alias("insertedat"),
            by,
            "totaltransfer",
            "mintransfer",
            "maxtransfer",
            utc_date("bucket").alias("day"),
        ).withColumn("doc_id", doc_id(view, ["insertedat", by]))
        store.append(docs, batch_id)

    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(append)
    return _trigger(writer, available_now, interval).start()


def percentile_stream(
    spark: SparkSession,
    log_stream: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str = POLL_INTERVAL,
    percents=ROLLUP_PERCENTS,
) -> StreamingQuery:
    """Keep per-second floor-rank duration percentiles by protocol and size in ``sink``.

    ``sink/counts`` holds the count of every distinct duration per group;
    ``sink/documents`` the percentile documents.
    """
    use_disk_state(spark)
    rows = non_null(outbound(log_stream), "protocol", "file_size", "transfer_time", "inserted_at")
    counted = rows.groupBy(
        time_bucket("inserted_at", "second").alias("bucket"),
        "protocol",
        F.col("file_size").alias("filesize"),
        "transfer_time",
    ).agg(F.count(F.lit(1)).alias("copies"))
    group = ["bucket", "protocol", "filesize"]
    counts = VersionStore(spark, f"{sink.rstrip('/')}/counts",
                          "bucket timestamp, protocol string, filesize bigint, transfer_time double, copies bigint, day date",
                          [*group, "transfer_time"])
    documents = percentile_store(spark, sink, percents)

    def append(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.withColumn("day", utc_date("bucket")).persist()
        try:
            counts.append(fresh, batch_id)
            stats = floor_rank_from_counts(counts.newest(fresh.select(*group, "day")), group, "transfer_time", "copies", percents)
            docs = stats.select(
                F.lit("transferstats").alias("doc_type"),
                time_label("bucket").alias("insertedat"),
                "protocol",
                "filesize",
                *[f"percentile{p}" for p in percents],
                utc_date("bucket").alias("day"),
            ).withColumn("doc_id", doc_id("transferstats", ["insertedat", "protocol", "filesize"]))
            documents.append(docs, batch_id)
        finally:
            fresh.unpersist()

    writer = counted.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(append)
    return _trigger(writer, available_now, interval).start()


def read_volume(spark: SparkSession, sink: str, by: str) -> DataFrame:
    """Current per-second volume documents of a volume stream's sink."""
    return volume_store(spark, sink, by).newest().select("insertedat", by, "totaltransfer", "mintransfer", "maxtransfer")


def read_percentiles(spark: SparkSession, sink: str, percents=ROLLUP_PERCENTS) -> DataFrame:
    """Current percentile documents of a percentile stream's sink."""
    return percentile_store(spark, sink, percents).newest().select(
        "insertedat", "protocol", "filesize", *[f"percentile{p}" for p in percents])
