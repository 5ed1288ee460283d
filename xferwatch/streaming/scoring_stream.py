"""Scoring arriving transfers against a fixed stored model.

The model is inlined once when the query starts and never changes.  Scoring is
row-wise and stateless, so no watermark is needed and late rows are scored when
they arrive.  Each micro-batch's anomaly documents are appended to a version
store keyed by transfer_id: a replayed micro-batch, or a repeated copy of a
transfer in a later one, is a new version of its document, not another one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.timefmt import label_date, time_bucket, time_label, utc_date
from ..operators import scoring
from ..settings import POLL_INTERVAL
from ..sources.documents import doc_id
from ..sources.model_store import ScoringModel
from ..sources.transfer_log import scorable
from ..sources.versions import VersionStore
from .sources import use_disk_state

ANOMALY_COLUMNS = ["transfer_id", "transportprotocol", "sizeoffile", "timetotransfer", "insertedat"]

# Length of a poll in the poll report.
POLL_SECONDS = 5


def anomaly_store(spark: SparkSession, sink: str) -> VersionStore:
    """The anomaly documents of a scoring stream."""
    return VersionStore(spark, sink, "doc_type string, doc_id string, transfer_id bigint, transportprotocol string, sizeoffile bigint, "
                                     "timetotransfer double, insertedat string, day date", ["doc_id"])


def counts_store(spark: SparkSession, sink: str, start: str) -> VersionStore:
    """Counts of checked and anomalous transfers by the column ``start``."""
    return VersionStore(spark, sink, f"{start} timestamp, checked bigint, anomalies bigint, day date", [start])


def scoring_stream(
    spark: SparkSession,
    log_stream: DataFrame,
    model: ScoringModel,
    sink: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str = POLL_INTERVAL,
) -> StreamingQuery:
    """Score every arriving usable outbound row; keep anomaly documents in ``sink``.

    The streaming plan itself is stateless; each micro-batch's documents are
    de-duplicated before they are appended.
    """
    store = anomaly_store(spark, sink)

    def append(batch: DataFrame, batch_id: int) -> None:
        out = batch.distinct().select(
            F.lit("anomalies").alias("doc_type"),
            doc_id("anomalies", ["transfer_id"]).alias("doc_id"),
            *ANOMALY_COLUMNS,
            label_date("insertedat").alias("day"),
        )
        store.append(out, batch_id)

    anomalies = _anomaly_rows(scorable(log_stream), model)
    writer = anomalies.writeStream.option("checkpointLocation", checkpoint).foreachBatch(append)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def _anomaly_rows(rows: DataFrame, model: ScoringModel) -> DataFrame:
    scored = scoring.score(rows, model)
    return scored.where(F.col("is_anomaly")).select(
        "transfer_id",
        F.col("protocol").alias("transportprotocol"),
        F.col("file_size").alias("sizeoffile"),
        F.col("transfer_time").alias("timetotransfer"),
        time_label(time_bucket("inserted_at", "second")).alias("insertedat"),
    )


def _counts_stream(spark: SparkSession, rows: DataFrame, start: Column, name: str, model: ScoringModel, sink: str,
                   checkpoint: str, available_now: bool, interval: str) -> StreamingQuery:
    """Keep counts of checked and anomalous distinct transfers by the time ``start``.

    All copies of a transfer have the same start, so de-duplicating on both counts each
    transfer once; that state, like the counts, is kept without a watermark.
    """
    use_disk_state(spark)
    scored = scoring.score(scorable(rows), model)
    per_transfer = scored.select(start.alias(name), "transfer_id", "is_anomaly").dropDuplicates([name, "transfer_id"])
    counts = per_transfer.groupBy(name).agg(F.count(F.lit(1)).alias("checked"), F.count_if("is_anomaly").alias("anomalies"))
    store = counts_store(spark, sink, name)

    def append(batch: DataFrame, batch_id: int) -> None:
        store.append(batch.withColumn("day", utc_date(name)), batch_id)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(append)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def anomaly_counts_stream(spark: SparkSession, log_stream: DataFrame, model: ScoringModel, sink: str, checkpoint: str,
                          available_now: bool = False, interval: str = POLL_INTERVAL) -> StreamingQuery:
    """Keep the counts of each minute of insert time in ``sink``."""
    return _counts_stream(spark, log_stream, time_bucket("inserted_at", "minute"), "minute_start", model, sink, checkpoint,
                          available_now, interval)


def poll_report_stream(spark: SparkSession, log_stream: DataFrame, arrivals: DataFrame, model: ScoringModel, sink: str,
                       checkpoint: str, available_now: bool = False, interval: str = POLL_INTERVAL) -> StreamingQuery:
    """Keep the counts of each poll in ``sink``: the transfers that arrived within its seconds.

    ``arrivals`` says when a transfer's rows arrived (transfer_id, arrived_at); the first
    time counts, so a copy that arrives later is not counted again.  Transfers without an
    arrival are left out.
    """
    first = arrivals.groupBy("transfer_id").agg(F.min("arrived_at").alias("arrived_at"))
    poll = F.timestamp_micros(F.unix_micros("arrived_at") - F.pmod(F.unix_micros("arrived_at"), F.lit(POLL_SECONDS * 1_000_000)))
    return _counts_stream(spark, log_stream.join(first, "transfer_id"), poll, "poll_start", model, sink, checkpoint,
                          available_now, interval)


def read_stream_anomalies(spark: SparkSession, sink: str) -> DataFrame:
    return anomaly_store(spark, sink).newest().select(*ANOMALY_COLUMNS)


def read_minute_counts(spark: SparkSession, sink: str) -> DataFrame:
    return counts_store(spark, sink, "minute_start").newest().select("minute_start", F.col("checked").alias("scored"), "anomalies")


def read_poll_report(spark: SparkSession, sink: str) -> DataFrame:
    return counts_store(spark, sink, "poll_start").newest().select("poll_start", F.col("checked").alias("rows_checked"), "anomalies")
