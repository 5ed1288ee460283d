"""Writing jobs: cursor runs, retries, backfill, sinks, upserts, model store, ingest."""

from __future__ import annotations

import dataclasses
import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from test_scoring import model_tables
from xferwatch.operators import model_reports
from xferwatch.plans import jobs, queries
from xferwatch.settings import checkpoint_root
from xferwatch.sources import documents
from xferwatch.sources.cursor import CursorStore
from xferwatch.sources.model_store import inline_model, load_model, read_model_tables, save_model
from xferwatch.sources.tables import upsert_partitions

UTC = dt.timezone.utc


def at(clock):
    return dt.datetime.fromisoformat(f"2016-01-07 {clock}").replace(tzinfo=UTC)


LOG_SCHEMA = ("transfer_id long, inserted_at timestamp, direction string, protocol string, "
              "file_size long, transfer_time double, api string")

HAND_ROWS = [
    (1, at("09:05:03.100"), "send", "FTP", 100, 1.0, "a"),
    (2, at("09:05:03.400"), "send", "FTP", 100, 4.0, "a"),
    (3, at("09:05:03.900"), "send", "FTP", 100, 2.0, "b"),
    (4, at("09:05:03.999"), "send", "FTP", 100, 3.0, "b"),
    (5, at("09:05:03.500"), "send", "FTP", 500, 9.0, "a"),
    (6, at("09:05:04.000"), "send", "HTTP", 200, 0.5, "a"),
    (7, at("09:05:04.200"), "receive", "HTTP", 900, 7.0, "a"),
    (8, at("09:05:04.300"), "send", "HTTP", 300, None, "b"),
]


def fresh(name):
    from pyspark.sql import SparkSession

    return f"{checkpoint_root(SparkSession.getActiveSession())}/{name}-{uuid.uuid4().hex[:8]}"


def every_row_anomalous(spark):
    """A model whose only cluster has no history: every positive distance is anomalous."""
    return inline_model(model_tables(spark, ["FTP", "HTTP"], [0, 0, 0, 0], [0, 0, 0, 0],
                                     [[-1, -1, -1, -1]], [(5, 1.0)]))


def scored_ids(spark, folder):
    return sorted(r.transfer_id for r in spark.read.parquet(folder).collect()) if folder else []


def test_incremental_runs_follow_the_cursor(spark):
    model = every_row_anomalous(spark)
    cursor = CursorStore(spark, fresh("cursor"))
    docs = fresh("slices")
    empty = spark.createDataFrame([], LOG_SCHEMA)
    r = jobs.incremental_scoring_run(spark, empty, model, cursor, docs, at("09:05:04"))
    assert r.folder is None and cursor.read() is None

    log = spark.createDataFrame(HAND_ROWS, LOG_SCHEMA)
    r = jobs.incremental_scoring_run(spark, log, model, cursor, docs, at("09:05:04"))
    assert scored_ids(spark, r.folder) == [1, 2, 3, 4, 5]
    assert cursor.read() == at("09:05:04")

    r = jobs.incremental_scoring_run(spark, log, model, cursor, docs, at("09:05:05"))
    assert scored_ids(spark, r.folder) == [6]

    r = jobs.incremental_scoring_run(spark, log, model, cursor, docs, at("09:05:06"))
    assert scored_ids(spark, r.folder) == [] and cursor.read() == at("09:05:06")

    # A row stamped before the cursor arrives late: the cursor-driven run skips it.
    late = log.unionByName(spark.createDataFrame([(9, at("09:05:03.700"), "send", "FTP", 100, 1.5, "a")],
                                                 LOG_SCHEMA))
    r = jobs.incremental_scoring_run(spark, late, model, cursor, docs, at("09:05:07"))
    assert scored_ids(spark, r.folder) == []
    everything = jobs.read_slices(spark, docs).collect()
    assert sorted(d.transfer_id for d in everything) == [1, 2, 3, 4, 5, 6]


def test_retry_after_failure_before_cursor_move_leaves_no_duplicates(spark):
    model = every_row_anomalous(spark)
    log = spark.createDataFrame(HAND_ROWS, LOG_SCHEMA)
    cursor = CursorStore(spark, fresh("cursor"))
    cursor.write(at("09:05:03"))
    docs = fresh("slices")
    # The first attempt writes its documents and then dies before moving the cursor.
    original = cursor.write
    cursor.write = lambda value: (_ for _ in ()).throw(RuntimeError("lost before the cursor moved"))
    with pytest.raises(RuntimeError):
        jobs.incremental_scoring_run(spark, log, model, cursor, docs, at("09:05:04"))
    cursor.write = original
    assert cursor.read() == at("09:05:03")
    jobs.incremental_scoring_run(spark, log, model, cursor, docs, at("09:05:05"))
    ids = [d.transfer_id for d in jobs.read_slices(spark, docs).collect()]
    assert sorted(ids) == [1, 2, 3, 4, 5, 6]


def test_lag_holds_back_the_newest_rows(spark):
    model = every_row_anomalous(spark)
    log = spark.createDataFrame(HAND_ROWS, LOG_SCHEMA)
    cursor = CursorStore(spark, fresh("cursor"))
    cursor.write(at("09:05:03"))
    r = jobs.incremental_scoring_run(spark, log, model, cursor, fresh("slices"), at("09:05:04"),
                                     lag=dt.timedelta(milliseconds=500))
    assert scored_ids(spark, r.folder) == [1, 2]
    assert cursor.read() == at("09:05:03.500")
    r = jobs.incremental_scoring_run(spark, log, model, cursor, fresh("slices"), at("09:05:03.900"),
                                     lag=dt.timedelta(milliseconds=500))
    assert r.folder is None and cursor.read() == at("09:05:03.500")


def test_backfill_equals_one_run_and_resumes(spark, sf001):
    model = inline_model(read_model_tables(spark, sf001))
    log = spark.read.parquet(f"{sf001}/transfer_log.parquet")
    start, end = dt.datetime(2026, 3, 26, tzinfo=UTC), dt.datetime(2026, 3, 27, 6, tzinfo=UTC)
    one = jobs.anomaly_documents_of(log, model, start, end).collect()

    cursor = CursorStore(spark, fresh("cursor"))
    cursor.write(start)
    docs = fresh("backfill")
    calls = []

    def stop_after_two(s, e):
        calls.append(s)
        if len(calls) == 2:
            raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        jobs.backfill_scoring(spark, log, model, cursor, docs, end, on_slice=stop_after_two)
    assert start < cursor.read() < end
    jobs.backfill_scoring(spark, log, model, cursor, docs, end)
    assert cursor.read() == end
    got = jobs.read_slices(spark, docs).collect()
    assert len(got) == len({r.transfer_id for r in got})
    assert sorted(got) == sorted(one)


def test_cursor_store_inserts_then_replaces(spark):
    store = CursorStore(spark, fresh("cursor"))
    assert store.table().count() == 0
    store.write(at("09:00:00"))
    store.write(at("09:10:00"))
    store.write(at("09:10:00"))
    rows = store.table().collect()
    assert len(rows) == 1 and store.read() == at("09:10:00")


def test_document_sink_ids_are_stable_and_rerun_replaces(spark):
    root = fresh("docs")
    df = spark.createDataFrame([("2016-1-7 9:5:3", "FTP", 900), ("2016-1-7 9:5:3", "HTTP", 5), (None, None, None)],
                               "insertedat string, protocol string, totaltransfer long")
    documents.write_documents(df, root, "protocolview", ["insertedat", "protocol"])
    first = {(r.insertedat, r.protocol): r.doc_id
             for r in documents.read_documents(spark, root, "protocolview",
                                               "insertedat string, protocol string, totaltransfer long").collect()}
    documents.write_documents(df, root, "protocolview", ["insertedat", "protocol"])
    again = documents.read_documents(spark, root, "protocolview",
                                     "insertedat string, protocol string, totaltransfer long").collect()
    assert len(again) == 2  # the all-null document is skipped, the rerun replaced the first write
    assert {(r.insertedat, r.protocol): r.doc_id for r in again} == first
    assert len(set(first.values())) == 2


def test_upsert_replaces_keys_and_keeps_other_days(spark):
    path = fresh("upsert")
    schema = "k int, v string, day date"
    d1, d2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    upsert_partitions(spark, spark.createDataFrame([(1, "a", d1), (2, "b", d1), (3, "c", d2)], schema), path,
                      ["k"], "day")
    updates = spark.createDataFrame([(2, "B", d1), (4, "d", d1)], schema)
    upsert_partitions(spark, updates, path, ["k"], "day")
    upsert_partitions(spark, updates, path, ["k"], "day")
    got = sorted((r.k, r.v) for r in spark.read.parquet(path).collect())
    assert got == [(1, "a"), (2, "B"), (3, "c"), (4, "d")]


def test_model_versions_are_never_overwritten(spark, sf001):
    root = fresh("models")
    stored = read_model_tables(spark, sf001)
    v1 = save_model(spark, root, stored)
    v2 = save_model(spark, root, stored)
    assert (v1, v2) == (1, 2)
    with pytest.raises(FileExistsError):
        save_model(spark, root, stored, version=1)
    loaded = load_model(spark, root)
    assert sorted(loaded.centroids.collect()) == sorted(stored.centroids.collect())
    a = queries.scoring.score(queries._distinct_scorable(spark, sf001), inline_model(loaded)).collect()
    b = queries.scoring.score(queries._distinct_scorable(spark, sf001), inline_model(stored)).collect()
    assert sorted(a) == sorted(b)


def test_ingest_is_idempotent(spark, sf001):
    target = fresh("typed")
    source = f"{sf001}/transfer_log.parquet"
    jobs.log_ingest(spark, source, target)
    first = sorted(jobs.read_ingested(spark, target).collect())
    jobs.log_ingest(spark, source, target)
    again = sorted(jobs.read_ingested(spark, target).collect())
    assert first == again
    assert len(first) == len({r.transfer_id for r in first})


def test_quarantine_reasons_in_order(spark):
    model = every_row_anomalous(spark)
    t = at("09:00:00")
    rows = [
        (1, None, "send", None, None, None, "a"),
        (2, t, "send", None, None, None, "a"),
        (3, t, "send", "FTP", None, None, "a"),
        (4, t, "send", "FTP", 5, None, "a"),
        (5, t, "send", "ftp", 5, 1.0, "a"),
        (6, t, "send", "FTP", 5, 1.0, "a"),
        (7, None, "receive", None, None, None, "a"),
        (8, t, "SEND", "ftp", 5, 1.0, "a"),
    ]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    valid, bad = jobs.split_for_scoring(log, model)
    assert sorted((r.transfer_id, r.reason) for r in bad.collect()) == [
        (1, "missing_inserted_at"), (2, "missing_protocol"), (3, "missing_file_size"),
        (4, "missing_transfer_time"), (5, "unknown_protocol"),
    ]
    assert [r.transfer_id for r in valid.collect()] == [6]


def test_artifact_checks_find_each_fault(spark):
    good = model_tables(spark, ["FTP", "HTTP"], [0, 0, 0, 0], [1, 1, 1, 1],
                        [[0, 0, 0, 0], [1, 1, 1, 1]], [(0, 1.0), (1, 2.0)])
    assert all(ok for _, ok, _ in model_reports.check_model(good))
    broken = type(good)(
        spark.createDataFrame([("FTP", 0), ("HTTP", 0)], "protocol string, protocol_index int"),
        good.scaler,
        spark.createDataFrame([(0, [0.0, 0.0, 0.0]), (1, [1.0, None, 1.0, 1.0]), (2, [0.0] * 4)],
                              "cluster int, centroid array<double>"),
        spark.createDataFrame([(0, 1.0), (7, 2.0), (7, 3.0)], "cluster int, distance double"),
    )
    got = {name: (ok, failing) for name, ok, failing in model_reports.check_model(broken)}
    assert got["vocabulary_indices_dense"] == (False, 1)
    assert got["scaler_matches_vocabulary"] == (False, 2)
    assert got["centroid_dims_match"] == (False, 2)
    assert got["history_clusters_known"] == (False, 2)
    assert got["every_cluster_has_history"] == (False, 2)
    with pytest.raises(ValueError):
        model_reports.require_usable(broken)


def test_split_is_stable_and_near_seventy_percent(spark, sf001):
    a = {r.transfer_id: r.side for r in queries.train_test_split(spark, sf001).collect()}
    log = spark.read.parquet(f"{sf001}/transfer_log.parquet").repartition(5)
    from xferwatch.operators import split

    b = {r.transfer_id: r.side for r in log.select("transfer_id", split.side("transfer_id").alias("side")).collect()}
    assert all(b[k] == v for k, v in a.items())
    share = sum(1 for v in a.values() if v == "train") / len(a)
    assert abs(share - 0.7) <= 0.05


def test_scoring_with_a_saved_model_does_not_read_the_distance_history(spark, sf0001):
    log = spark.read.parquet(f"{sf0001}/transfer_log.parquet")
    given = read_model_tables(spark, sf0001)
    root = fresh("models")
    saved = load_model(spark, root, save_model(spark, root, given))
    unreadable = given.distances.select("cluster", F.raise_error(F.lit("the history was read")).cast("double").alias("distance"))
    with pytest.raises(Exception, match="the history was read"):
        jobs.load_checked_model(dataclasses.replace(given, distances=unreadable))
    model = jobs.load_checked_model(dataclasses.replace(saved, distances=unreadable))
    assert model == jobs.load_checked_model(given)
    found = jobs.anomaly_scoring_job(spark, log, dataclasses.replace(saved, distances=unreadable), fresh("documents"))
    assert found.anomalies == jobs.anomaly_documents_of(log, model).count() > 0


def test_a_version_without_stored_thresholds_still_loads(spark, sf0001):
    given = read_model_tables(spark, sf0001)
    assert given.thresholds is None
    assert jobs.load_checked_model(given, (75, 99)).thresholds.keys() == {75, 99}
