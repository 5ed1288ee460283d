"""Follow-up reports against plain Python walks over the same rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from test_jobs import UTC, every_row_anomalous, fresh
from xferwatch.operators import investigation
from xferwatch.plans import investigations, jobs, queries
from xferwatch.sources.cursor import CursorStore
from xferwatch.sources.tables import table
from xferwatch.sources.transfer_log import scorable

WHERE = ["sf001", "odd"]


@pytest.mark.parametrize("where", WHERE)
def test_missed_transfers_match_a_walk_over_runs(spark, request, where):
    folder = request.getfixturevalue(where)
    runs = table(spark, folder, "scan_runs").collect()
    first = {}
    for r in table(spark, folder, "transfer_arrivals").collect():
        first[r.transfer_id] = min(first.get(r.transfer_id, r.arrived_at), r.arrived_at)
    want = {}
    for r in scorable(table(spark, folder, "transfer_log")).select("transfer_id", "inserted_at").distinct().collect():
        covering = [x for x in runs if x.slice_start <= r.inserted_at < x.slice_end]
        arrived = first.get(r.transfer_id)
        if covering and arrived is not None and all(arrived >= x.slice_end for x in covering):
            want[r.transfer_id] = (min(x.run_id for x in covering), r.inserted_at, arrived)
    verdicts = {r.transfer_id: r.is_anomaly for r in queries.scored_transfers(spark, folder).collect()}
    got = investigations.late_transfer_rescoring(spark, folder).collect()
    assert len(got) == len(want)
    for r in got:
        assert want[r.transfer_id] == (r.missed_by, r.inserted_at, r.arrived_at)
        assert r.is_anomaly == verdicts[r.transfer_id]


@pytest.mark.parametrize("where", WHERE)
def test_explanations_cover_every_anomaly(spark, request, where):
    folder = request.getfixturevalue(where)
    scaler = sorted(table(spark, folder, "model_scaler").collect(), key=lambda r: r.feature_index)
    protocols = {r.protocol: r.protocol_index for r in table(spark, folder, "model_vocabulary").collect()}
    centroids = {r.cluster: r.centroid for r in table(spark, folder, "model_centroids").collect()}
    documents = {r.transfer_id: r for r in queries.anomaly_scoring_job(spark, folder).collect()}
    got = investigations.anomaly_explanations(spark, folder).collect()
    assert sorted(r.transfer_id for r in got) == sorted(documents)
    for r in got:
        d, centre = documents[r.transfer_id], centroids[r.cluster]
        raw = [0.0] * len(protocols) + [float(d.sizeoffile), d.timetotransfer]
        if d.transportprotocol in protocols:
            raw[protocols[d.transportprotocol]] = 1.0
        parts = [((x - s.mean) / (s.stdev or 1.0) - c) ** 2 for x, s, c in zip(raw, scaler, centre)]
        i = parts.index(max(parts))
        assert r.feature == scaler[i].feature and r.actual == raw[i]
        assert r.share == pytest.approx(parts[i] / sum(parts)) and r.distance == pytest.approx(math.sqrt(sum(parts)))
        assert r.usual == pytest.approx(centre[i] * (scaler[i].stdev or 1.0) + scaler[i].mean, abs=2e-6)


def _spells(times, gap):
    spells = []
    for t, size in sorted(times):
        if not spells or t - spells[-1][1] > gap:
            spells.append([t, t, 0, 0])
        spells[-1][1] = t
        spells[-1][2] += 1
        spells[-1][3] += size
    return spells


def test_incidents_join_across_hours_and_midnight(spark):
    t = lambda day, clock: dt.datetime.fromisoformat(f"2026-03-{day} {clock}")
    rows = [("a", t("01", "23:10:00"), 1), ("a", t("01", "23:40:00"), 2), ("a", t("02", "00:10:00"), 4), ("a", t("02", "00:40:01"), 8),
            ("a", t("02", "00:40:01"), 8), ("A", t("01", "23:11:00"), 16), ("b", t("01", "05:00:00"), 0)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "transfer_id long, account string, inserted_at timestamp, file_size long")
    got = sorted(tuple(r) for r in investigation.incidents(df).collect())
    by_account = defaultdict(list)
    for account, time, size in rows:
        by_account[account].append((time, size))
    want = sorted((a, *s) for a, times in by_account.items() for s in _spells(times, dt.timedelta(minutes=30)))
    assert got == want and len(got) == 4


@pytest.mark.parametrize("where", WHERE)
def test_incidents_hold_every_anomaly_once(spark, request, where):
    folder = request.getfixturevalue(where)
    ids = {r.transfer_id for r in queries.anomaly_scoring_job(spark, folder).collect()}
    by_account = defaultdict(list)
    rows = table(spark, folder, "transfer_log").select("transfer_id", "account", "inserted_at", "file_size").distinct().collect()
    for r in rows:
        if r.transfer_id in ids:
            by_account[r.account].append((r.inserted_at, r.file_size))
    want = sorted((a, *s) for a, times in by_account.items() for s in _spells(times, dt.timedelta(minutes=30)))
    assert sorted(tuple(r) for r in investigations.anomaly_incidents(spark, folder).collect()) == want


@pytest.mark.parametrize("where", WHERE)
def test_duration_regressions_match_sorted_lists(spark, request, where):
    folder = request.getfixturevalue(where)
    groups = defaultdict(lambda: defaultdict(list))
    for r in scorable(table(spark, folder, "transfer_log")).select("protocol", "file_size", "inserted_at", "transfer_time").collect():
        groups[r.protocol, r.file_size][r.inserted_at.date()].append(r.transfer_time)
    p90 = lambda values: sorted(values)[len(values) * 90 // 100]
    want = {}
    for (protocol, size), days in groups.items():
        for day, now in days.items():
            before = [x for back in range(1, 8) for x in days.get(day - dt.timedelta(days=back), [])]
            if before:
                change = p90(now) / p90(before) if p90(before) else None
                want[day, protocol, size] = (len(now), len(before), p90(now), p90(before), change)
    got = {(r.day, r.protocol, r.filesize): (r.n, r.baseline_n, r.p90, r.baseline_p90, r.change)
           for r in investigations.duration_regressions(spark, folder).collect()}
    assert got == want


def _transfers(spark, rows):
    """Rows of (id, hour, protocol) on one day."""
    day = dt.datetime(2026, 3, 1, tzinfo=UTC)
    return spark.createDataFrame([(i, day + dt.timedelta(hours=h), "send", p, 10, 1.0, "a") for i, h, p in rows],
                                 "transfer_id long, inserted_at timestamp, direction string, protocol string, "
                                 "file_size long, transfer_time double, api string")


def test_strict_catch_up_stops_before_an_unseen_protocol(spark):
    log = _transfers(spark, [(1, 0.5, "FTP"), (1, 0.5, "FTP"), (2, 2.5, "HTTP"), (3, 27.0, "ftp"), (4, 27.5, "FTP"), (5, 28.5, "FTP")])
    day = dt.datetime(2026, 3, 1, tzinfo=UTC)
    cursor, docs = CursorStore(spark, fresh("cursor")), fresh("strict")
    cursor.write(day)
    run = lambda **k: jobs.strict_catch_up(spark, log, every_row_anomalous(spark), cursor, docs, day + dt.timedelta(days=2), **k)
    reports = run()
    assert len(reports) == 28 and [r.status for r in reports] == ["scored"] * 27 + ["stopped"]
    assert [r.rows_checked for r in reports if r.rows_checked] == [1, 1, 2]
    assert reports[-1].unseen_protocols == ["ftp"] and reports[-1].anomalies is None
    assert cursor.read() == day + dt.timedelta(hours=27)
    assert sorted(r.transfer_id for r in jobs.read_slices(spark, docs).collect()) == [1, 2]
    with pytest.raises(jobs.UnseenProtocolError, match="ftp"):
        run(raise_on_unseen=True)


def test_backfill_replaces_what_an_interrupted_run_left(spark):
    log = _transfers(spark, [(1, 1.5, "FTP"), (2, 2.5, "HTTP"), (3, 5.5, "FTP")])
    day = dt.datetime(2026, 3, 1, tzinfo=UTC)
    cursor, docs, model = CursorStore(spark, fresh("cursor")), fresh("backfill"), every_row_anomalous(spark)
    cursor.write(day)
    jobs.incremental_scoring_run(spark, log, model, cursor, docs, day + dt.timedelta(hours=6))
    cursor.write(day)  # as if the run had stopped before moving the cursor
    jobs.backfill_scoring(spark, log, model, cursor, docs, day + dt.timedelta(hours=6))
    assert sorted(r.transfer_id for r in jobs.read_slices(spark, docs).collect()) == [1, 2, 3]


def test_slices_and_day_refreshes_read_only_their_dates(spark, capsys):
    log = _transfers(spark, [(1, 0.5, "FTP"), (2, 26.0, "FTP"), (3, 50.0, "FTP")])
    path = fresh("ingested")
    log.selectExpr("*", "to_date(inserted_at) AS insert_date").write.partitionBy("insert_date").parquet(path)
    stored = spark.read.parquet(path)
    start = dt.datetime(2026, 3, 2, tzinfo=UTC)
    docs = jobs.anomaly_documents_of(stored, every_row_anomalous(spark), start, start + dt.timedelta(hours=5))
    docs.explain()
    jobs.log_of_days(stored, [start.date()]).explain()
    filters = [line for line in capsys.readouterr().out.splitlines() if "PartitionFilters" in line]
    assert len(filters) == 2 and all("insert_date" in line.split("PartitionFilters")[1].split("PushedFilters")[0] for line in filters)
    assert [r.transfer_id for r in docs.collect()] == [2]
