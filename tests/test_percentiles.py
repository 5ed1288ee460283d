"""Exact percentile helpers against brute force and the hand-sized tables."""

from __future__ import annotations

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from xferwatch.functions.percentiles import (approx_percentiles, floor_rank_of_large_groups, floor_rank_percentiles,
                                             type6_percentiles)


def type6(xs, p):
    xs = sorted(xs)
    n = len(xs)
    pos = p / 100 * (n + 1)
    if pos < 1:
        return xs[0]
    if pos >= n:
        return xs[-1]
    f = math.floor(pos)
    return xs[f - 1] + (pos - f) * (xs[f] - xs[f - 1])


@pytest.mark.parametrize(
    "n, expected",
    [
        (1, [1, 1, 1, 1, 1, 1, 1]),
        (10, [8.25, 8.8, 9.35, 9.9, 10, 10, 10]),
        (99, [75, 80, 85, 90, 95, 99, 99]),
        (100, [75.75, 80.8, 85.85, 90.9, 95.95, 99.99, 100]),
        (200, [150.75, 160.8, 170.85, 180.9, 190.95, 198.99, 200]),
    ],
)
def test_type6_on_one_to_n(spark, n, expected):
    df = spark.createDataFrame([(0, float(v)) for v in range(1, n + 1)], "g int, v double")
    r = type6_percentiles(df, ["g"], "v", [75, 80, 85, 90, 95, 99, 100]).collect()[0]
    got = [r[f"p{p}"] for p in (75, 80, 85, 90, 95, 99, 100)]
    assert got == pytest.approx(expected, rel=1e-12)
    assert r.n == n


def test_type6_matches_brute_force_with_ties_and_skew(spark):
    rng = random.Random(7)
    rows = []
    # One hot group with many repeated values, a few small ones, and a single-row group.
    rows += [(0, float(rng.choice([0.5, 1.0, 1.0, 2.5, 3.0]) + rng.random() * (i % 3))) for i in range(20000)]
    rows += [(1, rng.gauss(5, 2)) for _ in range(57)]
    rows += [(2, 4.2)]
    rows += [(3, float(v)) for v in (3, 1, 2, 2, 2)]
    # A third of a group is one repeated value, right where the upper targets fall.
    rows += [(4, float(v)) for v in range(6000)] + [(4, 5990.5)] * 3000
    df = spark.createDataFrame(rows, "g int, v double").repartition(5)
    percents = [50, 75, 90, 99, 100]
    # A coarse sketch makes brackets miss, which must widen and stay exact.
    for accuracy in (10000, 20):
        got = {r.g: r for r in type6_percentiles(df, ["g"], "v", percents, accuracy=accuracy).collect()}
        for g in (0, 1, 2, 3, 4):
            xs = [v for k, v in rows if k == g]
            for p in percents:
                assert got[g][f"p{p}"] == pytest.approx(type6(xs, p), rel=1e-12, abs=1e-12), (g, p, accuracy)


def test_floor_rank_matches_brute_force(spark):
    rng = random.Random(11)
    rows = [(rng.randrange(40), float(rng.randrange(25))) for _ in range(3000)]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: r for r in floor_rank_percentiles(df, ["g"], "v").collect()}
    for g in {k for k, _ in rows}:
        xs = sorted(v for k, v in rows if k == g)
        for p in (50, 90, 99):
            assert got[g][f"percentile{p}"] == xs[len(xs) * p // 100]


def test_floor_rank_uses_integer_ranks(spark):
    # At n = 100 a float 1 - 0.99 would pick the wrong element.
    df = spark.createDataFrame([(0, float(v)) for v in range(100)], "g int, v double")
    r = floor_rank_percentiles(df, ["g"], "v").collect()[0]
    assert (r.percentile50, r.percentile90, r.percentile99) == (50.0, 90.0, 99.0)


def test_approx_percentiles_within_rank_error(spark):
    rng = random.Random(3)
    xs = [rng.expovariate(1.0) for _ in range(50000)]
    df = spark.createDataFrame([(0, x) for x in xs], "g int, v double")
    r = approx_percentiles(df, ["g"], "v", [50, 90, 99], accuracy=10000).collect()[0]
    s = sorted(xs)
    n = len(s)
    for p in (50, 90, 99):
        target = n * p // 100 + 1
        ranks = [i + 1 for i, x in enumerate(s) if x == r[f"percentile{p}"]]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


small_groups = st.dictionaries(
    st.integers(min_value=0, max_value=3),
    st.lists(st.integers(min_value=-5, max_value=5).map(float), min_size=1, max_size=40),
    min_size=1,
    max_size=4,
)


@settings(max_examples=12, deadline=None)
@given(groups=small_groups)
def test_percentiles_property(spark, groups):
    rows = [(g, v) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "g int, v double")
    floor_rank = {r.g: r for r in floor_rank_percentiles(df, ["g"], "v").collect()}
    t6 = {r.g: r for r in type6_percentiles(df, ["g"], "v", [50, 99, 100]).collect()}
    for g, vs in groups.items():
        xs = sorted(vs)
        for p in (50, 90, 99):
            assert floor_rank[g][f"percentile{p}"] == xs[len(xs) * p // 100]
        for p in (50, 99, 100):
            assert t6[g][f"p{p}"] == pytest.approx(type6(xs, p), rel=1e-12, abs=1e-12)


@pytest.mark.parametrize("values_per_task", [0, 50, 10**6])
def test_large_groups_are_shared_by_tasks_and_stay_exact(spark, values_per_task):
    rng = random.Random(11)
    values = {"large": [round(rng.gauss(5, 2), 3) for _ in range(9000)] + [5.0] * 4000, None: [float(v % 90) for v in range(300)],
              "small": [3.0, 1.0, 2.0], "one": [7.5], "equal": [2.0] * 500}
    df = spark.createDataFrame([(g, 1, v) for g, vs in values.items() for v in vs], "g string, h int, v double").repartition(6)
    got = {r.g: tuple(r)[2:] for r in floor_rank_of_large_groups(df, ["g", "h"], "v", values_per_task=values_per_task).collect()}
    assert got == {g: tuple(sorted(vs)[len(vs) * p // 100] for p in (50, 90, 99)) for g, vs in values.items()}


def test_large_groups_of_an_empty_table(spark):
    assert floor_rank_of_large_groups(spark.createDataFrame([], "g int, v double"), ["g"], "v").count() == 0


@pytest.mark.parametrize("values_per_task", [20, 10_000])
def test_type6_of_more_groups_than_are_broadcast(spark, values_per_task):
    picks = random.Random(11)
    groups = {g: [round(picks.expovariate(1), 2) for _ in range(1 + g % 7)] for g in range(60)}
    groups[None] = [picks.random() for _ in range(400)] + [0.5] * 300
    df = spark.createDataFrame([(g, x) for g, xs in groups.items() for x in xs], "g int, v double")
    percents = [1, 50, 75, 99, 100]
    found = type6_percentiles(df, ["g"], "v", percents, max_groups=5, values_per_task=values_per_task)
    few = type6_percentiles(df, ["g"], "v", percents)
    assert found.dtypes == few.dtypes
    got = {r.g: r for r in found.collect()}
    assert got.keys() == groups.keys()
    for g, xs in groups.items():
        assert got[g].n == len(xs)
        for p in percents:
            assert got[g][f"p{p}"] == pytest.approx(type6(xs, p), rel=1e-12, abs=1e-12), (g, p)
