"""Reports without a SQL statement, against brute force and their stated laws."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest
from xferwatch.plans import queries


def frame(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    return con.execute(sql.replace("LOG", f"read_parquet('{folder}/transfer_log.parquet', file_row_number = true)")
                       ).fetchdf()


def test_late_rows_match_a_walk_in_arrival_order(spark, sf001):
    pdf = frame(sf001, "SELECT transfer_id, direction, protocol, file_size, transfer_time, inserted_at, "
                       "file_row_number FROM LOG ORDER BY file_row_number")
    cursor = duckdb.sql(f"SELECT insertedtime::TIMESTAMP FROM read_parquet('{sf001}/scan_cursor.parquet')").fetchall()[0][0]
    newest, seen, late = None, set(), {}
    for r in pdf.itertuples():
        usable = (r.direction == "send" and r.protocol is not None and not _isnull(r.file_size)
                  and not _isnull(r.transfer_time) and not _isnull(r.inserted_at))
        if usable and r.transfer_id not in seen:
            seen.add(r.transfer_id)
            if newest is not None and _naive(r.inserted_at) < cursor <= _naive(newest):
                late[r.transfer_id] = (newest - r.inserted_at).total_seconds()
        if not _isnull(r.inserted_at) and (newest is None or r.inserted_at > newest):
            newest = r.inserted_at
    got = {r.transfer_id: r.late_by_seconds for r in queries.late_row_report(spark, sf001).collect()}
    assert got.keys() == late.keys()
    for k, v in late.items():
        assert got[k] == pytest.approx(v, abs=1e-6)


def _naive(t):
    return t.tz_convert("UTC").tz_localize(None) if t.tzinfo else t


def _isnull(v):
    return v is None or (isinstance(v, float) and math.isnan(v)) or str(v) == "NaT"


def test_approx_duration_percentiles_within_rank_error(spark, sf001):
    got = queries.approx_duration_percentiles_per_hour(spark, sf001).collect()
    pdf = frame(sf001, """
        SELECT date_trunc('hour', inserted_at) AS hour, protocol, list_sort(list(transfer_time)) AS xs
        FROM LOG WHERE direction = 'send' AND protocol IS NOT NULL AND transfer_time IS NOT NULL
          AND inserted_at IS NOT NULL GROUP BY 1, 2""")
    groups = {(h.to_pydatetime().replace(tzinfo=None), p): list(xs) for h, p, xs in pdf.itertuples(index=False)}
    assert len(got) == len(groups)
    for r in got:
        xs = groups[(r.hour, r.protocol)]
        n = len(xs)
        assert r.n == n
        for p in (50, 90, 99):
            target = n * p // 100 + 1
            ranks = [i + 1 for i, v in enumerate(xs) if v == r[f"percentile{p}"]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_approx_cluster_thresholds_within_allowed_ranks(spark, odd):
    got = {r.cluster: r for r in queries.approx_cluster_thresholds(spark, odd).collect()}
    con = duckdb.connect()
    hist = con.execute(f"SELECT cluster, list_sort(list(distance)) FROM read_parquet('{odd}/model_distances.parquet') "
                       "GROUP BY cluster").fetchall()
    assert len(got) == len(hist)
    for cluster, xs in hist:
        n = len(xs)
        r = math.ceil(0.001 * n)
        lo = max(1, math.ceil(0.99 * (n + 1)) - r)
        hi = min(n, math.floor(0.99 * (n + 1)) + r)
        assert got[cluster].n == n
        assert xs[lo - 1] <= got[cluster].p99 <= xs[hi - 1]


def test_rollup_and_threshold_laws(spark, sf001):
    for r in queries.duration_percentiles_per_hour(spark, sf001).collect():
        assert r.percentile50 <= r.percentile90 <= r.percentile99
    for r in queries.protocol_volume_per_day(spark, sf001).collect():
        assert r.mintransfer <= r.maxtransfer <= r.totaltransfer
    for r in queries.cluster_thresholds(spark, sf001).collect():
        values = [r[f"p{p}"] for p in (75, 80, 85, 90, 95, 99, 100)]
        if values[0] is not None:
            assert values == sorted(values)
    counts = sorted(queries.anomaly_counts_by_percentile(spark, sf001).collect(), key=lambda r: r.p)
    assert [c.anomalies for c in counts] == sorted((c.anomalies for c in counts), reverse=True)


def test_scored_counts_agree_across_reports(spark, sf001):
    scored = queries.scored_transfers(spark, sf001)
    n = scored.count()
    per_day = queries.anomalies_per_api_day(spark, sf001).groupBy().sum("scored").collect()[0][0]
    per_hour = queries.anomalies_per_protocol_hour(spark, sf001).groupBy().sum("anomalies").collect()[0][0]
    assert per_day == n
    assert per_hour == scored.where("is_anomaly").count() == queries.anomaly_scoring_job(spark, sf001).count()
