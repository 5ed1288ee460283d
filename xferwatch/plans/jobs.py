"""End-to-end jobs: rollups, training, scoring, cursor-driven runs, ingest.

Every job takes DataFrames or paths and writes only under the folders it is
given.  Writes are idempotent: documents carry stable ids and a rerun replaces
what an earlier attempt wrote, so a job that fails part-way can simply be run
again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.timefmt import label_date, utc_date
from ..operators import clustering, investigation, model_reports, rollups, scoring
from ..settings import ANOMALY_PERCENT, K, KMEANS_RUNS, LLOYD_ROUNDS
from ..sources import documents
from ..sources.cursor import CursorStore, earliest_micros
from ..sources.model_store import (
    ModelTables,
    ScoringModel,
    history_percentiles,
    inline_model,
    load_model,
    save_model,
    small_parts,
)
from ..sources.tables import path_exists, upsert_partitions
from ..sources.text_export import DAMAGED_RECORDS, ExportLayout, read_export
from ..sources.transfer_log import (
    TRANSFER_LOG_SCHEMA,
    TYPED_COLUMNS,
    in_range,
    outbound,
    scorable,
    typed,
    usable_between,
)

# Slices that a catch-up scores together before it writes them one by one.
SLICES_PER_PASS = 24

ANOMALY_TYPE = "anomalies"
ANOMALY_FIELDS = "transfer_id bigint, transportprotocol string, sizeoffile bigint, timetotransfer double, insertedat string"
ROLLUP_FIELDS = {
    "transferstats": "insertedat string, protocol string, filesize bigint, percentile50 double, "
                     "percentile90 double, percentile99 double",
    "protocolview": "insertedat string, protocol string, totaltransfer bigint, mintransfer bigint, maxtransfer bigint",
    "apiview": "insertedat string, api string, totaltransfer bigint, mintransfer bigint, maxtransfer bigint",
}
ROLLUP_KEYS = {
    "transferstats": ["insertedat", "protocol", "filesize"],
    "protocolview": ["insertedat", "protocol"],
    "apiview": ["insertedat", "api"],
}


# Rollups -------------------------------------------------------------------


def rollup_documents_job(spark: SparkSession, log: DataFrame, out_root: str, grain: str = "second",
                         fmt: str = "json", persist_input: bool = False) -> dict[str, str]:
    """Write the three rollup views of a log as document sets, one per view.

    Each view is its own aggregation over the outbound rows.  A columnar file
    source is cheaper to scan again (six columns, filters pushed down) than to
    cache at scale; set ``persist_input`` when the log comes from a slow source
    such as a database, so that it is read only once.
    """
    base = outbound(log).select("direction", "protocol", "api", "file_size", "transfer_time", "inserted_at")
    base = base.where(F.col("inserted_at").isNotNull())
    if persist_input:
        base = base.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        views = {
            "transferstats": rollups.duration_percentiles(base, grain),
            "protocolview": rollups.protocol_volume(base, grain),
            "apiview": rollups.api_volume(base, grain),
        }
        return {
            name: documents.write_documents(df, out_root, name, ROLLUP_KEYS[name], fmt)
            for name, df in views.items()
        }
    finally:
        if persist_input:
            base.unpersist()


def read_rollup_documents(spark: SparkSession, out_root: str, fmt: str = "json") -> DataFrame:
    """The three views read back in the shared document layout."""
    parts = [
        rollups.as_documents(name, documents.read_documents(spark, out_root, name, ROLLUP_FIELDS[name], fmt))
        for name in rollups.VIEWS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Training ------------------------------------------------------------------


@dataclass
class TrainingReport:
    version: int
    summary: DataFrame
    cost: float
    score: float
    runs: list[tuple[int, float]]


def model_training_job(spark: SparkSession, log: DataFrame, model_root: str, start=None, end=None,
                       k: int = K, method: str = "mllib", runs: int = KMEANS_RUNS,
                       rounds: int = LLOYD_ROUNDS, seed: int = 1) -> TrainingReport:
    """Train on usable outbound rows inserted in ``[start, end)`` and save a new version.

    Writes vocabulary, scaler, centroids and distance history as one versioned
    model folder and reports the clustering cost and mean distance.
    """
    train = in_range(scorable(typed(log)), start, end)
    fitted = clustering.fit(train, k=k, method=method, runs=runs, rounds=rounds, seed=seed)
    try:
        metrics = spark.createDataFrame(
            [(k, method, fitted.cost, fitted.score, [s for s, _ in fitted.runs], [c for _, c in fitted.runs])],
            "k int, method string, cost double, score double, run_seeds array<int>, run_costs array<double>",
        )
        version = save_model(spark, model_root, fitted.tables, extra={"fit_metrics": metrics})
    finally:
        fitted.release()
    saved = load_model(spark, model_root, version)
    return TrainingReport(version, clustering.cluster_summary(saved), fitted.cost, fitted.score, fitted.runs)


# Scoring -------------------------------------------------------------------


@dataclass
class ScoringReport:
    documents: str
    rows_checked: int
    anomalies: int


def load_checked_model(tables: ModelTables, percents=(ANOMALY_PERCENT,)) -> ScoringModel:
    """Check that the model tables fit together, then inline the model."""
    parts = small_parts(tables)
    history = history_percentiles(tables, percents) if percents else None
    counts = {int(r.cluster): int(r.n) for r in history} if history is not None else None
    model_reports.require_usable(tables, parts, counts)
    return inline_model(tables, percents, parts, history)


def anomaly_documents_of(log: DataFrame, model: ScoringModel, start=None, end=None) -> DataFrame:
    """Anomaly documents of the usable outbound rows inserted in ``[start, end)``."""
    return scoring.anomaly_documents(scoring.score(usable_between(log, start, end), model))


def anomaly_scoring_job(spark: SparkSession, log: DataFrame, tables: ModelTables, out_root: str,
                        start=None, end=None, fmt: str = "json") -> ScoringReport:
    """Score the log against a stored model and write the anomalies as documents.

    Rows checked (repeats included) are counted while the scan streams through
    the scorer, so the log is read once; anomalies are the distinct documents.
    """
    model = load_checked_model(tables)
    rows = usable_between(log, start, end)
    seen = Observation("rows_checked")
    scored = scoring.score(rows.observe(seen, F.count(F.lit(1)).alias("rows")), model)
    docs = scoring.anomaly_documents(scored)
    path = documents.write_documents(docs, out_root, ANOMALY_TYPE, ["transfer_id"], fmt)
    checked = seen.get.get("rows", 0)
    found = documents.read_documents(spark, out_root, ANOMALY_TYPE, ANOMALY_FIELDS, fmt).count()
    return ScoringReport(path, int(checked), int(found))


def read_anomaly_documents(spark: SparkSession, out_root: str, fmt: str = "json") -> DataFrame:
    return documents.read_documents(spark, out_root, ANOMALY_TYPE, ANOMALY_FIELDS, fmt).select(
        *[f.split()[0] for f in ANOMALY_FIELDS.split(", ")]
    )


# Cursor-driven scoring -----------------------------------------------------


def _slice_folder(root: str, start: dt.datetime) -> str:
    stamp = start.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{root.rstrip('/')}/slice_start={stamp}"


@dataclass
class RunReport:
    start: dt.datetime | None
    end: dt.datetime | None
    folder: str | None


def incremental_scoring_run(spark: SparkSession, log: DataFrame, model: ScoringModel, cursor: CursorStore,
                            docs_root: str, end: dt.datetime, lag: dt.timedelta | None = None,
                            fmt: str = "parquet") -> RunReport:
    """Score ``[cursor, end - lag)``, write its documents, then move the cursor.

    The start is the stored cursor, or else the earliest insert time over all
    rows.  With neither, nothing is scored and no cursor is written.  When the
    cut (``end - lag``) is not after the start, nothing is scored and the cursor
    stays.  Documents go to a folder keyed by the slice's start and replace any
    earlier attempt at it, and the cursor moves only after they are written, so
    a failure in between is repaired by running again.  Rows stamped before the
    start are never scored; a lag holds back the newest rows so that rows
    inserted late but stamped just before the cut are still caught.
    """
    start = cursor.read()
    if start is None:
        start = earliest_micros(log)
        if start is None:
            return RunReport(None, None, None)
    cut = end - lag if lag is not None else end
    if cut <= start:
        return RunReport(start, start, None)
    docs = anomaly_documents_of(log, model, start, cut)
    folder = _slice_folder(docs_root, start)
    docs.write.mode("overwrite").format(fmt).save(folder)
    cursor.write(cut)
    return RunReport(start, cut, folder)


def read_slices(spark: SparkSession, docs_root: str, fmt: str = "parquet") -> DataFrame:
    """All slices' anomaly documents under a root."""
    return spark.read.format(fmt).schema(f"{ANOMALY_FIELDS}, slice_start string").load(docs_root).select(
        *[f.split()[0] for f in ANOMALY_FIELDS.split(", ")]
    )


def backfill_scoring(spark: SparkSession, log: DataFrame, model: ScoringModel, cursor: CursorStore,
                     docs_root: str, end: dt.datetime, step: dt.timedelta = dt.timedelta(hours=1),
                     fmt: str = "parquet",
                     on_slice: Callable[[dt.datetime, dt.datetime], None] | None = None) -> list[RunReport]:
    """Catch up from the cursor to ``end`` in cursor-advancing slices of ``step``.

    ``SLICES_PER_PASS`` slices are scored together and then written in order,
    so a stop leaves the cursor at the last written slice, a rerun resumes
    there, and at most one pass of scoring is repeated.
    """
    start = _scan_start(cursor, log)
    reports = []
    while start is not None and start < end:
        stop = min(start + SLICES_PER_PASS * step, end)
        scored = scoring.score(usable_between(log, start, stop), model)
        tagged = scoring.anomaly_documents(scored, _slice_number(start, step)).checkpoint()
        reports += _write_slices(tagged, cursor, docs_root, start, stop, step, fmt, on_slice)
        start = stop
    return reports


def _scan_start(cursor: CursorStore, log: DataFrame) -> dt.datetime | None:
    """The stored cursor, or else the earliest insert time of the log."""
    return cursor.read() or earliest_micros(log)


def _slice_number(start: dt.datetime, step: dt.timedelta) -> Column:
    """Number of the slice of ``step`` from ``start`` on that a row's insert time is in."""
    since = F.unix_micros("inserted_at") - F.unix_micros(F.lit(start))
    return F.floor(since / F.lit(step // dt.timedelta(microseconds=1))).alias("_slice")


def _write_slices(tagged: DataFrame, cursor: CursorStore, docs_root: str, start: dt.datetime, end: dt.datetime,
                  step: dt.timedelta, fmt: str, on_slice=None) -> list[RunReport]:
    """Write documents slice by slice, moving the cursor to each slice's end after it.

    Slices without documents are passed over, except the first.  The cursor stands
    at a slice's start while that slice is written.  So whatever a stopped run left
    behind lies at the cursor, where the next run of any kind replaces it.
    """
    busy = {int(r._slice) for r in tagged.select("_slice").distinct().collect()}
    reports, reached = [], start
    for n in sorted(busy | {0}):
        s, e = start + n * step, min(start + (n + 1) * step, end)
        if s != reached:
            cursor.write(s)
        folder = _slice_folder(docs_root, s)
        tagged.where(F.col("_slice") == n).drop("_slice").write.mode("overwrite").format(fmt).save(folder)
        cursor.write(e)
        reached = e
        reports.append(RunReport(s, e, folder))
        if on_slice is not None:
            on_slice(s, e)
    if reached != end:
        cursor.write(end)
    return reports


class UnseenProtocolError(ValueError):
    """The log has protocols that the model was not trained on."""


@dataclass
class SliceReport:
    slice_start: dt.datetime
    slice_end: dt.datetime
    status: str
    rows_checked: int
    anomalies: int | None
    unseen_protocols: list[str]


SLICE_REPORT_FIELDS = ("slice_start timestamp, slice_end timestamp, status string, rows_checked bigint, "
                       "anomalies bigint, unseen_protocols array<string>")


def strict_catch_up(spark: SparkSession, log: DataFrame, model: ScoringModel, cursor: CursorStore, docs_root: str,
                    end: dt.datetime, step: dt.timedelta = dt.timedelta(hours=1), fmt: str = "parquet",
                    raise_on_unseen: bool = False) -> list[SliceReport]:
    """Catch up as ``backfill_scoring`` does, but stop at the first slice with an unseen protocol.

    Nothing of that slice is written and the cursor stays at its start, so that the
    model can be retrained first.  Reports every slice taken, empty ones included;
    with ``raise_on_unseen`` the stop is an error that names the protocols.
    """
    start = _scan_start(cursor, log)
    reports = []
    while start is not None and start < end:
        stop = min(start + SLICES_PER_PASS * step, end)
        columns = ["transfer_id", "protocol", "file_size", "transfer_time", "inserted_at"]
        rows = usable_between(log, start, stop).select(*columns).distinct().withColumn("_slice", _slice_number(start, step))
        scored = scoring.score(rows, model)
        counts = {int(r._slice): r for r in scored.groupBy("_slice").agg(
            F.count("*").alias("rows"), F.count_if("is_anomaly").alias("anomalies"),
            F.bool_or("unknown_protocol").alias("unseen")).collect()}
        unseen = min((n for n, r in counts.items() if r.unseen), default=None)
        until = stop if unseen is None else start + unseen * step
        if until > start:
            tagged = scoring.anomaly_documents(scored.where(F.col("inserted_at") < F.lit(until)), F.col("_slice")).checkpoint()
            _write_slices(tagged, cursor, docs_root, start, until, step, fmt)
        for n in range(-((start - until) // step)):
            found = counts.get(n)
            reports.append(SliceReport(start + n * step, min(start + (n + 1) * step, end), "scored",
                                       found.rows if found else 0, found.anomalies if found else 0, []))
        if unseen is not None:
            named = scored.where((F.col("_slice") == unseen) & F.col("unknown_protocol")).select("protocol").distinct()
            protocols = sorted(r.protocol for r in named.collect())
            if raise_on_unseen:
                raise UnseenProtocolError(f"protocols unknown to the model from {until}: {', '.join(protocols)}")
            reports.append(SliceReport(until, min(until + step, end), "stopped", counts[unseen].rows, None, protocols))
            break
        start = stop
    return reports


def rescore_missed(spark: SparkSession, log: DataFrame, arrivals: DataFrame, runs: DataFrame, model: ScoringModel,
                   docs_path: str) -> DataFrame:
    """Score the transfers that past runs missed, and merge their anomalies into a document set.

    One row per missed transfer with its verdict.  No cursor is read or moved, and a
    rerun leaves the same documents.
    """
    scored = scoring.score(investigation.missed_transfers(log, arrivals, runs), model).checkpoint()
    merge_anomaly_documents(spark, scoring.anomaly_documents(scored), docs_path)
    return scored.select("transfer_id", "missed_by", "inserted_at", "arrived_at", "is_anomaly")


def merge_anomaly_documents(spark: SparkSession, docs: DataFrame, path: str) -> None:
    """Merge anomaly documents into a day-partitioned set, keyed by transfer_id.

    A transfer's day comes from its own second label, so a key always lands in
    the same partition and only the days in ``docs`` are rewritten.
    """
    day = label_date("insertedat")
    documents.upsert_documents(spark, docs.withColumn("day", day), path, ANOMALY_TYPE, ["transfer_id"], "day")


def read_merged_anomalies(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*[f.split()[0] for f in ANOMALY_FIELDS.split(", ")])


# Ingest and validation -----------------------------------------------------


def log_ingest(spark: SparkSession, source_path: str, target: str, fmt: str = "parquet") -> None:
    """Load the wide log into a typed table keyed by transfer_id, by insert date.

    The source is read with the full explicit schema and projected by column
    name.  Rows merge into the target by transfer_id, rewriting only the insert
    dates that receive rows, so reloading the same or overlapping input leaves
    the same table.
    """
    wide = spark.read.format(fmt).schema(TRANSFER_LOG_SCHEMA).load(source_path)
    # Rows sharing a transfer_id are exact copies: distinct keeps one of each.
    rows = typed(wide).distinct().withColumn("insert_date", utc_date("inserted_at"))
    upsert_partitions(spark, rows, target, ["transfer_id"], "insert_date")


def log_export_ingest(spark: SparkSession, source_path: str, target: str, damaged_path: str,
                      layout: ExportLayout = ExportLayout()) -> None:
    """Load headerless text exports of the log into the typed table that ``log_ingest`` keeps.

    Records that do not have the layout's number of fields give no row; their text is
    appended to the table ``damaged_path``, with the file it came from.  A record that was
    set aside before is not added again.
    """
    intact, damaged = read_export(spark, source_path, layout)
    upsert_partitions(spark, intact.distinct().withColumn("insert_date", utc_date("inserted_at")), target, ["transfer_id"], "insert_date")
    if path_exists(spark, damaged_path):
        damaged = damaged.join(spark.read.schema(DAMAGED_RECORDS).parquet(damaged_path), ["file", "record"], "left_anti")
    damaged.write.mode("append").parquet(damaged_path)


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    cols = list(TYPED_COLUMNS) + ["insert_date"]
    return spark.read.parquet(target).select(*cols)


QUARANTINE_REASONS = (
    ("missing_inserted_at", "inserted_at"),
    ("missing_protocol", "protocol"),
    ("missing_file_size", "file_size"),
    ("missing_transfer_time", "transfer_time"),
)


def quarantine_reason(protocols) -> F.Column:
    """First failing check of an outbound row, or null when it is usable."""
    from ..operators.features import unknown_protocol

    reason = F.when(unknown_protocol(protocols), F.lit("unknown_protocol"))
    for name, col in reversed(QUARANTINE_REASONS):
        reason = F.when(F.col(col).isNull(), F.lit(name)).otherwise(reason)
    return reason


def split_for_scoring(log: DataFrame, model: ScoringModel) -> tuple[DataFrame, DataFrame]:
    """Outbound rows the scorer can use, unchanged, and the rest with a reason."""
    rows = outbound(typed(log, extra=tuple(c for c in log.columns if c not in TYPED_COLUMNS)))
    tagged = rows.withColumn("_reason", quarantine_reason(model.protocols))
    valid = tagged.where(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.where(F.col("_reason").isNotNull()).select("transfer_id", F.col("_reason").alias("reason"))
    return valid, bad.distinct()


def log_validation(spark: SparkSession, log: DataFrame, model: ScoringModel, quarantine_path: str) -> DataFrame:
    """Write quarantined outbound rows with their reason; return the valid rows."""
    valid, bad = split_for_scoring(log, model)
    bad.write.mode("overwrite").parquet(quarantine_path)
    return valid


# Rollup refresh by day -----------------------------------------------------


def log_of_days(log: DataFrame, days: list[dt.date]) -> DataFrame:
    """Rows inserted on the given UTC days; a log stored by insert date is read only there."""
    first = dt.datetime.combine(min(days), dt.time(), dt.timezone.utc)
    end = dt.datetime.combine(max(days), dt.time(), dt.timezone.utc) + dt.timedelta(days=1)
    if "insert_date" in log.columns:
        log = log.where(F.col("insert_date").isin(days))
    return in_range(log, first, end).where(utc_date("inserted_at").isin(days))


def refresh_volume_days(spark: SparkSession, log: DataFrame, arrived: DataFrame, docs_path: str,
                        by: str = "protocol", grain: str = "second") -> list:
    """Recompute per-``grain`` volume documents for the days newly arrived rows touch.

    ``log`` is the whole log including the arrivals; ``arrived`` are the rows
    that came in since the last refresh, late ones included.  Only the insert
    days they touch are read back from the log (a filter on the insert date,
    which prunes date-partitioned logs) and only those days' documents are
    replaced, merged by (insertedat, ``by``).  Rerunning with the same arrivals
    writes the same documents.  Returns the refreshed days.
    """
    view = "protocolview" if by == "protocol" else "apiview"
    days = [r.day for r in arrived.where(F.col("inserted_at").isNotNull())
            .select(utc_date("inserted_at").alias("day")).distinct().collect()]
    if not days:
        return []
    vol = rollups.size_volume(log_of_days(log, days), by, grain)
    docs = vol.withColumn("day", label_date("insertedat"))
    documents.upsert_documents(spark, docs, docs_path, view, ["insertedat", by], "day")
    return sorted(days)


def write_volume_days(spark: SparkSession, log: DataFrame, docs_path: str, by: str = "protocol",
                      grain: str = "second") -> None:
    """Write per-``grain`` volume documents of a log as a day-partitioned document set."""
    view = "protocolview" if by == "protocol" else "apiview"
    vol = rollups.size_volume(log, by, grain)
    docs = vol.withColumn("day", label_date("insertedat"))
    documents.upsert_documents(spark, docs, docs_path, view, ["insertedat", by], "day")


def read_volume_days(spark: SparkSession, docs_path: str, by: str = "protocol") -> DataFrame:
    return spark.read.parquet(docs_path).select("insertedat", by, "totaltransfer", "mintransfer", "maxtransfer")
