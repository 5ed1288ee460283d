"""Training: reproducible Lloyd rounds against a NumPy brute force, and MLlib."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from xferwatch.operators import kmeans_runs
from xferwatch.plans import queries
from xferwatch.sources import model_store


def training_frame(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    return con.execute(f"""
        SELECT transfer_id, protocol, file_size, transfer_time
        FROM read_parquet('{folder}/transfer_log.parquet')
        WHERE direction = 'send' AND protocol IS NOT NULL AND file_size IS NOT NULL
          AND transfer_time IS NOT NULL AND inserted_at IS NOT NULL
          AND inserted_at < TIMESTAMPTZ '2026-03-22 00:00:00+00'
    """).fetchdf()


def type6(xs, p):
    xs = sorted(xs)
    n = len(xs)
    if not n:
        return None
    f, frac = (p * (n + 1)) // 100, ((p * (n + 1)) % 100) / 100
    if f < 1:
        return xs[0]
    if f >= n:
        return xs[-1]
    return xs[f - 1] + frac * (xs[f] - xs[f - 1])


def numpy_lloyd(pdf, k=13, rounds=3):
    protocols = sorted(pdf.protocol.unique())
    onehot = np.array([[1.0 if p == q else 0.0 for q in protocols] for p in pdf.protocol])
    x = np.column_stack([onehot, pdf.file_size.astype(float), pdf.transfer_time.astype(float)])
    means, sds = x.mean(axis=0), x.std(axis=0)
    z = np.where(sds > 0, (x - means) / np.where(sds > 0, sds, 1), x - means)
    seeds, seen = [], set()
    for i in np.argsort(pdf.transfer_id.to_numpy(), kind="stable"):
        t = tuple(z[i])
        if t not in seen:
            seen.add(t)
            seeds.append(z[i])
            if len(seeds) == k:
                break
    c = np.array(seeds)
    for _ in range(rounds):
        d2 = ((z[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        pos = np.argmin(np.round(d2, 7), axis=1)
        for j in range(len(c)):
            if (pos == j).any():
                c[j] = np.round(z[pos == j].mean(axis=0), 9)
    d2 = ((z[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    pos = np.argmin(np.round(d2, 7), axis=1)
    dist = np.sqrt(d2[np.arange(len(z)), pos])
    return c, pos, dist


def _three_rows(spark):
    t = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    data = [(1, "FTP", 10, 1.0), (2, "FTP", 10, 1.0), (3, "HTTP", 20, 2.0), (4, "SFTP", 30, 3.0)]
    return spark.createDataFrame(
        [(i, t, p, s, d) for i, p, s, d in data],
        "transfer_id long, inserted_at timestamp, protocol string, file_size long, transfer_time double",
    )


def test_most_rows_are_compared_with_the_centres_by_the_cell():
    pick = np.random.default_rng(5)
    off, on, n, k = np.array([-0.5, -1.0, -0.2]), np.array([2.0, 1.0, 5.0]), 60_000, 7
    pidx, points = pick.integers(0, 3, n).astype(np.int32), pick.lognormal(size=(2, n))
    vectors = np.column_stack([np.where(np.arange(3) == pidx[:, None], on, off), *points])
    centres = vectors[pick.choice(n, k, replace=False)]
    centres[-1] = centres[0]  # of two equal centres, the first takes the rows
    batch = pa.RecordBatch.from_arrays([pa.array(pidx), *map(pa.array, points)], names=["_pidx", "_zs", "_zt"])
    seen, single, found = 0, 0, np.zeros(k, int)
    places = kmeans_runs._Centres(centres[:-1], off, on)
    for cells in kmeans_runs._Cells.read(kmeans_runs._cells_of(iter([batch.slice(0, 20_000), batch.slice(20_000)]))):
        near, rows, near_row = places.nearest(cells)
        near = near[cells.cell]
        near[rows] = near_row
        found += np.bincount(near, minlength=k)
        seen, single = seen + len(near), single + len(rows)
        with_equal = kmeans_runs._Centres(centres, off, on).nearest(cells)
        assert k - 1 not in with_equal[0] and k - 1 not in with_equal[2]
    want = ((vectors[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
    assert seen == n and found.tolist() == np.bincount(want, minlength=k).tolist()
    assert single < n / 3


def test_a_training_job_computes_its_thresholds_once(spark, sf0001, monkeypatch):
    calls, percentiles = [], model_store.type6_percentiles
    monkeypatch.setattr(model_store, "type6_percentiles", lambda *args: calls.append(args) or percentiles(*args))
    assert queries.model_training_job(spark, sf0001).count() == 13
    assert len(calls) == 1
