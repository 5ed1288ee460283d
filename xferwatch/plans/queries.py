"""Named reports over a folder of tables.

Each function takes a session and the folder holding the log and model tables
(``transfer_log``, ``spike_log``, ``model_vocabulary``, ``model_scaler``,
``model_centroids``, ``model_distances``, ``scan_cursor``) and returns a
DataFrame.  Jobs that write keep their output under a fresh folder beneath the
session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.percentiles import approx_percentiles
from ..functions.timefmt import day_label, time_bucket, time_label
from ..operators import arrival, features, model_reports, rollups, scoring, split
from ..settings import (
    ANOMALY_PERCENT,
    ASSIGN_ROUND_DIGITS,
    KMEANS_RUNS,
    LLOYD_ROUNDS,
    THRESHOLD_PERCENTS,
    K,
    scratch_dir,
    use_utc,
)
from ..sources import cursor, documents
from ..sources.model_store import ModelTables, ScoringModel, inline_model, load_model, read_model_tables, save_model
from ..sources.model_store import cluster_thresholds as cluster_thresholds_of
from ..streaming import rollup_stream, scoring_stream
from ..streaming.sources import read_log_stream
from . import jobs
from ..sources.tables import table
from ..sources.transfer_log import earliest_insert, in_range, non_null, outbound, scorable


def _log(spark: SparkSession, tables: str, name: str = "transfer_log") -> DataFrame:
    use_utc(spark)
    return table(spark, tables, name)


# Rollups -------------------------------------------------------------------


def duration_percentiles_per_second(spark: SparkSession, tables: str) -> DataFrame:
    """Floor-rank p50/p90/p99 durations of peak traffic per second, protocol and size."""
    return rollups.duration_percentiles(_log(spark, tables, "spike_log"), "second")


def duration_percentiles_per_minute(spark: SparkSession, tables: str) -> DataFrame:
    """Floor-rank p50/p90/p99 durations of peak traffic per minute, protocol and size."""
    return rollups.duration_percentiles(_log(spark, tables, "spike_log"), "minute")


def duration_percentiles_per_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Floor-rank p50/p90/p99 durations of the log per hour, protocol and size."""
    return rollups.duration_percentiles(_log(spark, tables), "hour")


def duration_percentiles_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """Floor-rank p50/p90/p99 durations of the log per day, protocol and size."""
    return rollups.duration_percentiles(_log(spark, tables), "day")


def protocol_volume_per_second(spark: SparkSession, tables: str) -> DataFrame:
    """File-size volume of peak traffic per second and protocol."""
    return rollups.protocol_volume(_log(spark, tables, "spike_log"), "second")


def protocol_volume_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """File-size volume of the log per day and protocol."""
    return rollups.protocol_volume(_log(spark, tables), "day")


def api_volume_per_second(spark: SparkSession, tables: str) -> DataFrame:
    """File-size volume of peak traffic per second and API."""
    return rollups.api_volume(_log(spark, tables, "spike_log"), "second")


def api_volume_per_hour(spark: SparkSession, tables: str) -> DataFrame:
    """File-size volume of the log per hour and API."""
    return rollups.api_volume(_log(spark, tables), "hour")


def api_volume_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """File-size volume of the log per day and API."""
    return rollups.api_volume(_log(spark, tables), "day")


def approx_duration_percentiles_per_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Sketch-based p50/p90/p99 durations per hour and protocol, rank error <= n/10000."""
    return rollups.approx_duration_percentiles(_log(spark, tables), "hour")


def earliest_insert_time(spark: SparkSession, tables: str) -> DataFrame:
    """Earliest insert time over all rows: where a first incremental run starts."""
    return earliest_insert(_log(spark, tables))


# Features and the stored model ---------------------------------------------

# End of the training window of the stored model (exclusive), UTC.
TRAINING_END = dt.datetime(2026, 3, 22, tzinfo=dt.timezone.utc)


def _model(spark: SparkSession, tables: str, percents=(ANOMALY_PERCENT,)) -> ScoringModel:
    return inline_model(read_model_tables(spark, tables), percents)


def _training_rows(spark: SparkSession, tables: str, end=TRAINING_END) -> DataFrame:
    return in_range(scorable(_log(spark, tables)), None, end)


def protocol_vocabulary(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct protocols of the training window, numbered in code-point order."""
    return features.vocabulary_frame(spark, features.fit_vocabulary(_training_rows(spark, tables)))


def feature_moments(spark: SparkSession, tables: str) -> DataFrame:
    """Count, mean and population deviation of each training feature: the scaler."""
    train = _training_rows(spark, tables)
    protocols = [p for p, _ in features.fit_vocabulary(train)]
    return features.moments(train, protocols)


def _distinct_scorable(spark: SparkSession, tables: str, *cols: str) -> DataFrame:
    base = ["transfer_id", "protocol", "file_size", "transfer_time", "inserted_at"]
    wanted = base + [c for c in cols if c not in base]
    # Rows sharing a transfer_id are exact copies, so a plain distinct keeps one
    # per transfer and runs as a hash aggregation (no sort).
    return scorable(_log(spark, tables)).select(*wanted).distinct()


def feature_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Raw feature vector of every usable outbound transfer under the stored vocabulary."""
    model = _model(spark, tables, ())
    rows = _distinct_scorable(spark, tables)
    return rows.select(
        "transfer_id",
        F.array(*features.raw_feature_columns(model.protocols)).alias("features"),
        features.unknown_protocol(model.protocols).alias("unknown_protocol"),
    )


def standardized_features(spark: SparkSession, tables: str) -> DataFrame:
    """Standardised feature vector of every usable outbound transfer."""
    model = _model(spark, tables, ())
    rows = _distinct_scorable(spark, tables)
    return rows.select("transfer_id", F.array(*scoring.standardized(model)).alias("z"))


def nearest_centroid_assignment(spark: SparkSession, tables: str) -> DataFrame:
    """Nearest stored centroid and the distance to it, per usable outbound transfer."""
    model = _model(spark, tables, ())
    rows = _distinct_scorable(spark, tables)
    return scoring.assign(rows, model, keep=["transfer_id"]).select("transfer_id", "cluster", "distance")


def unseen_protocol_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Outbound protocol values the stored vocabulary lacks: how often and when."""
    model = _model(spark, tables, ())
    rows = non_null(outbound(_log(spark, tables)), "protocol")
    return (
        rows.where(features.unknown_protocol(model.protocols))
        .groupBy("protocol")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("inserted_at").alias("first_seen"),
            F.max("inserted_at").alias("last_seen"),
        )
    )


def cluster_distance_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Rows and smallest, mean and largest stored training distance per cluster."""
    m = read_model_tables(spark, tables)
    stats = m.distances.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("distance").alias("min_distance"),
        F.avg("distance").alias("mean_distance"),
        F.max("distance").alias("max_distance"),
    )
    return (
        m.centroids.select("cluster")
        .join(stats, "cluster", "left")
        .select("cluster", F.coalesce("rows", F.lit(0)).alias("rows"), "min_distance", "mean_distance",
                "max_distance")
    )


def cluster_thresholds(spark: SparkSession, tables: str) -> DataFrame:
    """Type-6 p75..p100 of each cluster's stored training distances."""
    t = cluster_thresholds_of(read_model_tables(spark, tables), THRESHOLD_PERCENTS)
    return t.select("cluster", *[f"p{p}" for p in THRESHOLD_PERCENTS])


def approx_cluster_thresholds(spark: SparkSession, tables: str) -> DataFrame:
    """Sketch-based p99 of each cluster's stored distances, rank error <= n/10000."""
    m = read_model_tables(spark, tables)
    return approx_percentiles(m.distances, ["cluster"], "distance", [ANOMALY_PERCENT], prefix="p")


def cluster_extremes(spark: SparkSession, tables: str) -> DataFrame:
    """The ten largest and ten smallest stored distances of each cluster, with its size."""
    return model_reports.cluster_extremes(read_model_tables(spark, tables).distances, 10)


def centroid_raw_units(spark: SparkSession, tables: str) -> DataFrame:
    """Each stored centroid in raw units, with its dominant protocol."""
    return model_reports.centroid_raw_units(spark, _model(spark, tables, ()))


def model_artifact_check(spark: SparkSession, tables: str) -> DataFrame:
    """Five consistency checks over the four stored model tables."""
    return model_reports.artifact_checks(read_model_tables(spark, tables))


# Scoring -------------------------------------------------------------------


def _scored(spark: SparkSession, tables: str, *cols: str, percent: int = ANOMALY_PERCENT) -> DataFrame:
    model = _model(spark, tables, (percent,))
    rows = _distinct_scorable(spark, tables, *cols)
    return scoring.score(rows, model, percent=percent)


def scored_transfers(spark: SparkSession, tables: str) -> DataFrame:
    """Every usable outbound transfer with cluster, distance, threshold and verdict."""
    return _scored(spark, tables).select(
        "transfer_id", "inserted_at", "protocol", "cluster", "distance", "threshold", "is_anomaly",
        "unknown_protocol",
    )


def time_slice_scoring(spark: SparkSession, tables: str,
                       start=dt.datetime(2026, 3, 25, tzinfo=dt.timezone.utc),
                       end=dt.datetime(2026, 3, 26, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Anomaly documents of the transfers inserted in ``[start, end)``."""
    model = _model(spark, tables)
    rows = in_range(scorable(_log(spark, tables)), start, end)
    return scoring.anomaly_documents(scoring.score(rows, model))


def scoring_batch_counts(spark: SparkSession, tables: str,
                         end=dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Rows checked and anomalies found from the stored cursor to ``end``."""
    model = _model(spark, tables)
    start = cursor.read_cursor_table(table(spark, tables, "scan_cursor"))
    rows = in_range(scorable(_log(spark, tables)), start, end)
    counts = scoring.batch_counts(scoring.score(rows, model))
    return counts.select(
        F.lit(start).cast("timestamp").alias("slice_start"),
        F.lit(end).cast("timestamp").alias("slice_end"),
        "rows_checked", "anomalies", "unknown_protocols",
    )


def clustering_cost_and_score(spark: SparkSession, tables: str) -> DataFrame:
    """Sum of squared and mean distance of the training window to the stored centroids."""
    model = _model(spark, tables, ())
    assigned = scoring.assign(_training_rows(spark, tables), model, keep=[])
    return assigned.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("distance") * F.col("distance")).alias("cost"),
        F.avg("distance").alias("score"),
    )


def anomaly_counts_by_percentile(spark: SparkSession, tables: str) -> DataFrame:
    """Anomalies at each threshold percentile p75..p100, over distinct usable transfers."""
    model = _model(spark, tables, THRESHOLD_PERCENTS)
    assigned = scoring.assign(_distinct_scorable(spark, tables), model, keep=["transfer_id"])
    flags = [
        F.count_if(scoring.is_anomalous(F.col("distance"), scoring.threshold_of(F.col("_pos"), model, p))).alias(f"a{p}")
        for p in THRESHOLD_PERCENTS
    ]
    one = assigned.agg(F.count(F.lit(1)).alias("scored"), *flags)
    entries = F.array(*[
        F.struct(F.lit(p).alias("p"), F.col(f"a{p}").alias("anomalies"), F.col("scored").alias("scored"))
        for p in THRESHOLD_PERCENTS
    ])
    return one.select(F.inline(entries))


def _rates(scored: DataFrame, bucket, by: str) -> DataFrame:
    return (
        scored.select(bucket.alias("bucket"), by, "is_anomaly")
        .groupBy("bucket", by)
        .agg(F.count(F.lit(1)).alias("scored"), F.count_if("is_anomaly").alias("anomalies"))
        .withColumn("anomaly_rate", F.col("anomalies") / F.col("scored"))
    )


def anomalies_per_protocol_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Scored and anomalous transfers and the rate, per hour and protocol."""
    return _rates(_scored(spark, tables), time_label(time_bucket("inserted_at", "hour")), "protocol")


def anomalies_per_account_day(spark: SparkSession, tables: str) -> DataFrame:
    """Scored and anomalous transfers and the rate, per day and customer account."""
    return _rates(_scored(spark, tables, "account"), day_label("inserted_at"), "account")


def anomalies_per_api_day(spark: SparkSession, tables: str) -> DataFrame:
    """Scored and anomalous transfers and the rate, per day and API."""
    return _rates(_scored(spark, tables, "api"), day_label("inserted_at"), "api")


def top_distance_transfers_per_cluster(spark: SparkSession, tables: str) -> DataFrame:
    """The ten scored transfers farthest from their centre, per cluster."""
    return model_reports.top_per_cluster(_scored(spark, tables), 10)


# Writing jobs, read back ---------------------------------------------------


def rollup_documents_job(spark: SparkSession, tables: str) -> DataFrame:
    """The three per-second rollup views of peak traffic, written as documents and read back."""
    out = scratch_dir(spark, "rollup-documents")
    jobs.rollup_documents_job(spark, _log(spark, tables, "spike_log"), out)
    return jobs.read_rollup_documents(spark, out)


def document_sink_write(spark: SparkSession, tables: str) -> DataFrame:
    """Per-second protocol volume of peak traffic as typed documents with stable ids."""
    out = scratch_dir(spark, "document-sink")
    view = rollups.protocol_volume(_log(spark, tables, "spike_log"), "second")
    documents.write_documents(view, out, "protocolview", ["insertedat", "protocol"])
    return documents.read_documents(spark, out, "protocolview", jobs.ROLLUP_FIELDS["protocolview"])


def anomaly_scoring_job(spark: SparkSession, tables: str) -> DataFrame:
    """Anomaly documents of the whole log under the stored model, written and read back."""
    out = scratch_dir(spark, "anomaly-scoring")
    jobs.anomaly_scoring_job(spark, _log(spark, tables), read_model_tables(spark, tables), out)
    return jobs.read_anomaly_documents(spark, out)


def model_save_and_reload(spark: SparkSession, tables: str) -> DataFrame:
    """The stored model saved as one new version and loaded back, per cluster."""
    root = scratch_dir(spark, "model-store")
    version = save_model(spark, root, read_model_tables(spark, tables))
    m = load_model(spark, root, version)
    p = m.vocabulary.count()
    hist = m.distances.groupBy("cluster").agg(F.count(F.lit(1)).alias("history_rows"))
    return m.centroids.join(hist, "cluster", "left").select(
        "cluster",
        "centroid",
        F.size("centroid").alias("dims"),
        F.lit(p).cast("int").alias("vocabulary_size"),
        F.coalesce("history_rows", F.lit(0)).alias("history_rows"),
    )


def threshold_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Per-cluster p99/p100 of the training window against the stored centroids.

    The refreshed distance history is saved with the stored vocabulary, scaler
    and centroids as a new model version.
    """
    stored = read_model_tables(spark, tables)
    model = inline_model(stored, ())
    assigned = scoring.assign(_training_rows(spark, tables), model, keep=[]).select("cluster", "distance")
    history = assigned.checkpoint(eager=True)
    refreshed = ModelTables(stored.vocabulary, stored.scaler, stored.centroids, history)
    save_model(spark, scratch_dir(spark, "model-store"), refreshed)
    t = cluster_thresholds_of(refreshed, (99, 100))
    return t.select("cluster", F.col("n").alias("rows"), "p99", "p100")


# Training ------------------------------------------------------------------


def model_training_job(spark: SparkSession, tables: str) -> DataFrame:
    """Train k-means on the whole log, save a model version, report per-cluster rows and p99."""
    report = jobs.model_training_job(spark, _log(spark, tables), scratch_dir(spark, "model-store"))
    return report.summary


def train_test_split(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct usable outbound transfer's side of a reproducible 70/30 split."""
    rows = scorable(_log(spark, tables)).select("transfer_id").distinct()
    return rows.select("transfer_id", split.side("transfer_id").alias("side"))


# Ingest and validation -----------------------------------------------------


def log_ingest_typed(spark: SparkSession, tables: str) -> DataFrame:
    """The wide log loaded into a typed table by transfer_id, partitioned by insert date."""
    use_utc(spark)
    target = scratch_dir(spark, "typed-log")
    jobs.log_ingest(spark, f"{tables.rstrip('/')}/transfer_log.parquet", target)
    return jobs.read_ingested(spark, target)


def log_validation_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Outbound transfers the scorer cannot use, with the first failing check."""
    model = _model(spark, tables, ())
    out = scratch_dir(spark, "quarantine")
    jobs.log_validation(spark, _log(spark, tables), model, out)
    return spark.read.parquet(out)


def late_row_report(spark: SparkSession, tables: str, lag=dt.timedelta(minutes=10)) -> DataFrame:
    """Usable outbound transfers that reached the log after the cursor had passed their insert time.

    The log had already grown to the stored cursor when they arrived, so they lie
    before it and were never scored.  For each transfer's first arrival: the newest
    insert time already in the log, how late it was, and whether a scoring lag of
    ``lag`` would still have missed it.
    """
    log = _log(spark, tables)
    marked = arrival.newest_before(log)
    stored_cursor = cursor.read_cursor_table(table(spark, tables, "scan_cursor"))
    usable = scorable(marked)
    first = usable.groupBy("transfer_id").agg(
        F.min_by(F.struct("inserted_at", "protocol", "newest_before", "_row", "_file"),
                 F.struct("_file_time", "_file", "_row")).alias("a")
    )
    late_by = F.unix_micros("a.newest_before") - F.unix_micros("a.inserted_at")
    passed = F.lit(stored_cursor).cast("timestamp")
    return first.where((F.col("a.inserted_at") < passed) & (F.col("a.newest_before") >= passed)).select(
        "transfer_id",
        F.col("a.inserted_at").alias("inserted_at"),
        F.col("a.protocol").alias("protocol"),
        F.col("a._row").alias("arrival_row"),
        F.col("a.newest_before").alias("newest_before"),
        (late_by / F.lit(1e6)).alias("late_by_seconds"),
        (late_by > F.lit(int(lag.total_seconds() * 1e6))).alias("missed_with_lag"),
    )


# Streams, run to completion over the table ---------------------------------


def _stream_source(spark: SparkSession, tables: str, name: str):
    use_utc(spark)
    # The glob keeps the stream on this table, whether it is one file or a folder of files.
    return read_log_stream(spark, f"{tables.rstrip('/')}/{name}.parque[t]")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_protocol_volume(spark: SparkSession, tables: str) -> DataFrame:
    """Per-second protocol volume of peak traffic kept by a stream, after all rows arrived."""
    run = scratch_dir(spark, "stream-protocol-volume")
    src = _stream_source(spark, tables, "spike_log")
    _run(rollup_stream.volume_stream(spark, src, "protocol", f"{run}/sink", f"{run}/checkpoint",
                                     available_now=True))
    return rollup_stream.read_volume(spark, f"{run}/sink", "protocol")


def stream_api_volume(spark: SparkSession, tables: str) -> DataFrame:
    """Per-second API volume of peak traffic kept by a stream, after all rows arrived."""
    run = scratch_dir(spark, "stream-api-volume")
    src = _stream_source(spark, tables, "spike_log")
    _run(rollup_stream.volume_stream(spark, src, "api", f"{run}/sink", f"{run}/checkpoint", available_now=True))
    return rollup_stream.read_volume(spark, f"{run}/sink", "api")


def stream_duration_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Per-second duration percentiles of peak traffic kept by a stream."""
    run = scratch_dir(spark, "stream-percentiles")
    src = _stream_source(spark, tables, "spike_log")
    _run(rollup_stream.percentile_stream(spark, src, f"{run}/sink", f"{run}/checkpoint", available_now=True))
    return rollup_stream.read_percentiles(spark, f"{run}/sink")


def stream_rollup_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All three per-second rollup views kept by streams, as one document layout."""
    run = scratch_dir(spark, "stream-rollups")
    queries_ = [
        rollup_stream.percentile_stream(spark, _stream_source(spark, tables, "spike_log"), f"{run}/transferstats",
                                        f"{run}/checkpoints/transferstats", available_now=True),
        rollup_stream.volume_stream(spark, _stream_source(spark, tables, "spike_log"), "protocol",
                                    f"{run}/protocolview", f"{run}/checkpoints/protocolview", available_now=True),
        rollup_stream.volume_stream(spark, _stream_source(spark, tables, "spike_log"), "api", f"{run}/apiview",
                                    f"{run}/checkpoints/apiview", available_now=True),
    ]
    for q in queries_:
        _run(q)
    return (
        rollups.as_documents("transferstats", rollup_stream.read_percentiles(spark, f"{run}/transferstats"))
        .unionByName(rollups.as_documents("protocolview",
                                          rollup_stream.read_volume(spark, f"{run}/protocolview", "protocol")))
        .unionByName(rollups.as_documents("apiview", rollup_stream.read_volume(spark, f"{run}/apiview", "api")))
    )


def continuous_scoring_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Anomaly documents kept by scoring the log as a stream against the stored model."""
    run = scratch_dir(spark, "stream-scoring")
    model = jobs.load_checked_model(read_model_tables(spark, tables))
    src = _stream_source(spark, tables, "transfer_log")
    _run(scoring_stream.scoring_stream(spark, src, model, f"{run}/sink", f"{run}/checkpoint", available_now=True))
    return scoring_stream.read_stream_anomalies(spark, f"{run}/sink")


def stream_anomaly_counts_per_minute(spark: SparkSession, tables: str) -> DataFrame:
    """Per-minute scored and anomalous distinct transfers, kept by a stream."""
    run = scratch_dir(spark, "stream-minute-counts")
    model = jobs.load_checked_model(read_model_tables(spark, tables))
    src = _stream_source(spark, tables, "transfer_log")
    _run(scoring_stream.anomaly_counts_stream(spark, src, model, f"{run}/sink", f"{run}/checkpoint",
                                              available_now=True))
    return scoring_stream.read_minute_counts(spark, f"{run}/sink")


def scoring_poll_report(spark: SparkSession, tables: str) -> DataFrame:
    """Transfers checked and found anomalous in each five-second poll, kept by a stream."""
    run = scratch_dir(spark, "stream-poll-report")
    model = jobs.load_checked_model(read_model_tables(spark, tables))
    _run(scoring_stream.poll_report_stream(spark, _stream_source(spark, tables, "transfer_log"), table(spark, tables, "transfer_arrivals"),
                                           model, f"{run}/sink", f"{run}/checkpoint", available_now=True))
    return scoring_stream.read_poll_report(spark, f"{run}/sink")


# Further rollups -----------------------------------------------------------


def protocol_volume_per_hour(spark: SparkSession, tables: str) -> DataFrame:
    """File-size volume of the log per hour and protocol."""
    return rollups.protocol_volume(_log(spark, tables), "hour")


def unknown_protocol_share_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """Per day, distinct usable outbound transfers whose protocol the stored vocabulary lacks.

    A rising share means traffic the model never saw in training: time to retrain.
    """
    model = _model(spark, tables, ())
    rows = _distinct_scorable(spark, tables)
    flagged = rows.select(day_label("inserted_at").alias("day"),
                          features.unknown_protocol(model.protocols).alias("unknown"))
    return (
        flagged.groupBy("day")
        .agg(F.count(F.lit(1)).alias("scored"), F.count_if("unknown").alias("unknown_protocol"))
        .withColumn("unknown_share", F.col("unknown_protocol") / F.col("scored"))
    )


def spike_log_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Anomaly documents of the peak-traffic copy under the stored model.

    Bursts put many transfers of one size and protocol into the same second;
    scoring them shows whether the model calls burst traffic anomalous.
    """
    model = jobs.load_checked_model(read_model_tables(spark, tables))
    return jobs.anomaly_documents_of(_log(spark, tables, "spike_log"), model)


def cluster_drift_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """Per day and cluster: scored transfers, their mean distance, and the training mean.

    ``drift`` is the day's mean distance over the cluster's mean training
    distance; values well above 1 mean traffic has moved away from what the
    model learned.  Clusters without training history have null drift.
    """
    scored = _scored(spark, tables)
    daily = scored.groupBy(day_label("inserted_at").alias("day"), "cluster").agg(
        F.count(F.lit(1)).alias("scored"), F.avg("distance").alias("mean_distance")
    )
    trained = read_model_tables(spark, tables).distances.groupBy("cluster").agg(
        F.avg("distance").alias("training_mean")
    )
    return daily.join(trained, "cluster", "left").select(
        "day", "cluster", "scored", "mean_distance", "training_mean",
        (F.col("mean_distance") / F.col("training_mean")).alias("drift"),
    )
