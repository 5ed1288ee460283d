"""Exact and approximate percentiles per group.

Two exact definitions are in use and they differ from Spark's built-in calls:

* **Floor rank** (rollups): sort the group's n values ascending and take the
  0-based element ``floor(n * P / 100)``.  On the values 1..10 this gives 6, 10
  and 10 for P = 50, 90 and 99.
* **Type 6** (anomaly thresholds, Hyndman and Fan 1996): with 1-based sorted
  values and ``pos = P / 100 * (n + 1)``, ``pos < 1`` gives the minimum,
  ``pos >= n`` the maximum, and otherwise ``x[f] + (pos - f) * (x[f+1] - x[f])``
  with ``f = floor(pos)``.  On 1..10 this gives 5.5, 9.9 and 10.

Both are computed without buffering a group in memory.  Ranks are integer
arithmetic on ``P * n``, never a float like ``1 - 0.99``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Relative rank error of the sketches that bracket a type-6 target.
SKETCH_ACCURACY = 10000
# Half-width of a bracket in units of the sketch's rank error.
BRACKET_MARGIN = 4


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def floor_rank_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    percents: Sequence[int] = (50, 90, 99),
    prefix: str = "percentile",
) -> DataFrame:
    """Floor-rank percentiles of ``value`` per group of ``keys``.

    Equal values are first counted per group, so repeated durations (bursts of
    one file size often share them) shrink before the shuffle, and partial
    counts combine map-side.  A running sum of the counts over the group's
    distinct values, in order, locates each target rank; the window sorts and
    spills, and holds distinct values only, never the group's rows.
    """
    keys = list(keys)
    counted = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_copies"))
    return floor_rank_from_counts(counted, keys, value, "_copies", percents, prefix)


def floor_rank_from_counts(
    counted: DataFrame,
    keys: Sequence[str],
    value: str,
    copies: str,
    percents: Sequence[int] = (50, 90, 99),
    prefix: str = "percentile",
) -> DataFrame:
    """Floor-rank percentiles from ``(keys, value, copies)`` rows, one per distinct value."""
    keys = list(keys)
    group = Window.partitionBy(*_cols(keys))
    running = group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.select(
        *keys,
        value,
        F.col(copies).alias("_copies"),
        F.sum(copies).over(running).alias("_upto"),
        F.sum(copies).over(group).alias("_n"),
    )
    picks = []
    for p in percents:
        target = F.expr(f"(_n * {int(p)}) div 100")
        hit = (F.col("_upto") - F.col("_copies") <= target) & (target < F.col("_upto"))
        picks.append(F.max(F.when(hit, F.col(value))).alias(f"{prefix}{p}"))
    return ranked.groupBy(*keys).agg(*picks)


# Distinct values of one group that a single task ranks, about.
VALUES_PER_TASK = 1_000_000


def floor_rank_of_large_groups(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    percents: Sequence[int] = (50, 90, 99),
    prefix: str = "percentile",
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """``floor_rank_percentiles`` for groups that may be too large for one task.

    A sketch cuts each group of more than ``values_per_task`` distinct values into ranges.
    The ranges are counted, and each range that holds a target rank finds it on its own, so
    one group is shared by many tasks.  The cuts only deal out the work: the result is exact
    wherever they lie.  Smaller groups are one range.  A table without that many rows has no
    such group and takes the shorter way.
    """
    if df.count() <= values_per_task:
        return floor_rank_percentiles(df, keys, value, percents, prefix)
    ranks = {f"{prefix}{p}": f"(_n * {int(p)}) div 100" for p in percents}
    return _values_at_ranks(df, keys, value, ranks, values_per_task).drop("_n")


def _values_at_ranks(df: DataFrame, keys: Sequence[str], value: str, ranks: dict[str, str], values_per_task: int) -> DataFrame:
    """Per group its size ``_n`` and, for each name in ``ranks``, the value of that rank.

    Ranks count from 0 and are SQL expressions of ``_n``.  Groups of any size and in any
    number are ranked by ranges of values, and nothing reaches the driver.
    """
    keys = list(keys)
    counted = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_copies"))
    sizes = counted.groupBy(*keys).agg(F.count(F.lit(1)).alias("_distinct")).where(F.col("_distinct") > values_per_task)
    same = lambda left, right: [left[k].eqNullSafe(right[f"_{k}"]) for k in keys]
    named = lambda frame, *extra: frame.select(*[F.col(k).alias(f"_{k}") for k in keys], *extra)
    # Cuts at every 1/256 of the values: a group of 256 times the limit still has ranges of about the limit.
    large = named(sizes)
    cuts = counted.join(large, same(counted, large), "left_semi").groupBy(*keys).agg(
        F.percentile_approx(value, [i / 256 for i in range(1, 256)], 2560).alias("_cuts"))
    cuts = named(cuts, "_cuts")
    place = F.coalesce(F.size(F.filter("_cuts", lambda c: c < F.col(value))), F.lit(0))
    ranged = counted.join(cuts, same(counted, cuts), "left").select(
        *keys, value, "_copies", F.when(F.col("_cuts").isNull(), 0).otherwise(place).alias("_range"))

    group = Window.partitionBy(*_cols(keys))
    before = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy(*keys, "_range").agg(F.sum("_copies").alias("_held")).select(
        "*", F.coalesce(F.sum("_held").over(before), F.lit(0)).alias("_before"), F.sum("_held").over(group).alias("_n"))
    targets = [F.expr(rank) for rank in ranks.values()]
    holds = F.lit(False)
    for target in targets:
        holds = holds | ((F.col("_before") <= target) & (target < F.col("_before") + F.col("_held")))
    wanted = named(ranges.where(holds), F.col("_range").alias("_place"), "_before", "_n")

    running = Window.partitionBy(*_cols(keys), "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (ranged.join(wanted, [*same(ranged, wanted), ranged["_range"] == wanted["_place"]])
              .select(*keys, value, "_copies", "_n", (F.col("_before") + F.sum("_copies").over(running)).alias("_upto")))
    hit = lambda target: (F.col("_upto") - F.col("_copies") <= target) & (target < F.col("_upto"))
    return ranked.groupBy(*keys).agg(
        F.max("_n").alias("_n"), *[F.max(F.when(hit(target), F.col(value))).alias(name) for name, target in zip(ranks, targets)])


def type6_position(p: int, n: int) -> tuple[int, float]:
    """``f = floor(p * (n + 1) / 100)`` and ``pos - f``, in exact integer arithmetic."""
    scaled = int(p) * (n + 1)
    return scaled // 100, (scaled % 100) / 100.0


def _type6_of_many_groups(
    df: DataFrame, keys: Sequence[str], value: str, percents: Sequence[int], prefix: str, values_per_task: int
) -> DataFrame:
    """``type6_percentiles`` for any number of groups, without their bounds on the driver."""
    ranks = {}
    for p in percents:
        place = f"({p} * (_n + 1)) div 100"
        ranks |= {f"_low{p}": f"greatest(0, least({place}, _n) - 1)", f"_high{p}": f"least({place}, _n - 1)"}
    found = _values_at_ranks(df, keys, value, ranks, values_per_task)
    between = lambda p: F.expr(f"cast(_low{p} + ({p} * (_n + 1)) % 100 / 100D * (_high{p} - _low{p}) as double)")
    return found.select(*keys, F.col("_n").alias("n"), *[between(p).alias(f"{prefix}{p}") for p in percents])


# Most groups whose bounds travel as a small broadcast table; more are joined and ranked
# in the cluster.
MAX_GROUPS = 100_000


def type6_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    percents: Sequence[int],
    prefix: str = "p",
    accuracy: int = SKETCH_ACCURACY,
    max_groups: int = MAX_GROUPS,
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Exact type-6 percentiles of ``value`` per group, one column per percent.

    Groups may be very large (one cluster can hold a third of all rows), so none is
    ever sorted whole.  Up to ``max_groups`` groups are done in three steps; with more,
    ranges of values are counted and ranked instead, with equal results:

    1. one aggregation gives each group's size, extremes and, from a mergeable
       quantile sketch, a narrow value bracket around every target rank;
    2. one aggregation counts the rows below and up to each bracket;
    3. only the rows inside a bracket are ranked: equal values are counted
       first, then a running count per (group, percent) gives each distinct
       value its exact rank range, offset by the rows below the bracket.

    The sketch's rank error (``n / accuracy``) is far inside the bracket, and
    each bracket is checked against the counts; one that misses widens to its
    whole group, so the result is exact in every case.  Every step returns at
    most a few rows per group; the per-group bounds go back to the executors as
    a broadcast table whose size is the checked group count.  Output: ``keys``,
    ``n`` and ``{prefix}{P}`` for each P.
    """
    keys = list(keys)
    percents = [int(p) for p in percents]
    spark = df.sparkSession
    schema = df.select(*keys).schema
    eps = BRACKET_MARGIN / float(accuracy)
    qs: list[float] = []
    for p in percents:
        qs += [max(0.0, p / 100.0 - eps), min(1.0, p / 100.0 + eps)]
    v = F.col(value)

    stats = (
        df.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min(value).alias("_min"),
            F.max(value).alias("_max"),
            F.percentile_approx(value, qs, accuracy).alias("_q"),
        )
        .limit(max_groups + 1)
        .collect()
    )
    if len(stats) > max_groups:
        return _type6_of_many_groups(df, keys, value, percents, prefix, values_per_task)

    groups = []
    for r in stats:
        key = tuple(r[k] for k in keys)
        n = int(r["_n"])
        targets = {}
        for i, p in enumerate(percents):
            f, frac = type6_position(p, n)
            if 1 <= f < n:
                targets[p] = (f, frac, r["_q"][2 * i], r["_q"][2 * i + 1])
        groups.append((key, n, r["_min"], r["_max"], targets))

    def broadcast_table(rows, fields: str) -> DataFrame:
        return F.broadcast(spark.createDataFrame(rows, f"{_ddl(schema)}, {fields}"))

    # 2. Counts below and up to every bracket: one wide row of bounds per group,
    #    so each value is compared once per bracket without multiplying rows.
    counts: dict[tuple, tuple[int, int]] = {}
    if any(t for *_, t in groups):
        wide_rows = []
        for key, _, _, _, t in groups:
            row = list(key)
            for p in percents:
                lo, hi = (t[p][2], t[p][3]) if p in t else (None, None)
                row += [lo, hi]
            wide_rows.append(tuple(row))
        fields = ", ".join(f"_lo{p} double, _hi{p} double" for p in percents)
        wide = broadcast_table(wide_rows, fields)
        found = (
            df.select(*keys, v.alias("_v"))
            .join(wide, keys)
            .groupBy(*keys)
            .agg(*[F.count_if(F.col("_v") < F.col(f"_lo{p}")).alias(f"_below{p}") for p in percents],
                 *[F.count_if(F.col("_v") <= F.col(f"_hi{p}")).alias(f"_upto{p}") for p in percents])
            .collect()
        )
        for r in found:
            key = tuple(r[k] for k in keys)
            for p in percents:
                counts[(key, p)] = (int(r[f"_below{p}"]), int(r[f"_upto{p}"]))

    # 3. Rank the rows inside each (checked, else widened) bracket.
    rank_rows = []
    for key, _, _, _, t in groups:
        for p, (f, _, lo, hi) in t.items():
            below, upto = counts.get((key, p), (0, 0))
            if below < f and upto >= f + 1:
                rank_rows.append((*key, p, lo, hi, below, f))
            else:
                rank_rows.append((*key, p, None, None, 0, f))
    picked: dict[tuple, dict[int, float]] = {}
    if rank_rows:
        bounds = broadcast_table(rank_rows, "_p int, _lo double, _hi double, _below bigint, _f bigint")
        inside = (F.col("_lo").isNull() | (F.col("_v") >= F.col("_lo"))) & (
            F.col("_hi").isNull() | (F.col("_v") <= F.col("_hi")))
        candidates = df.select(*keys, v.alias("_v")).join(bounds, keys).where(inside)
        # Equal values are counted first (map-side), so a value repeated by a
        # third of a group is one row here; ranks come from running counts.
        counted = candidates.groupBy(*keys, "_p", "_v", "_below", "_f").agg(F.count(F.lit(1)).alias("_c"))
        order = Window.partitionBy(*_cols(keys), F.col("_p")).orderBy("_v").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        ranked = counted.select(
            *keys, "_p", "_v", "_f", (F.col("_below") + F.sum("_c").over(order)).alias("_last"), "_c"
        ).withColumn("_first", F.col("_last") - F.col("_c") + 1)
        first, last, f = F.col("_first"), F.col("_last"), F.col("_f")
        wanted = ((first <= f) & (f <= last)) | ((first <= f + 1) & (f + 1 <= last))
        for r in ranked.where(wanted).collect():
            slot = picked.setdefault((tuple(r[k] for k in keys), int(r["_p"])), {})
            for offset in (0, 1):
                if r["_first"] <= r["_f"] + offset <= r["_last"]:
                    slot[offset] = float(r["_v"])

    out = []
    for key, n, lo_v, hi_v, t in groups:
        row = [*key, n]
        for p in percents:
            f, frac = type6_position(p, n)
            if f < 1:
                row.append(lo_v)
            elif f >= n:
                row.append(hi_v)
            else:
                xs = picked.get((key, p), {})
                xf, xg = xs.get(0), xs.get(1)
                row.append(None if xf is None or xg is None else xf + frac * (xg - xf))
        out.append(tuple(row))
    fields = ", ".join(f"{prefix}{p} double" for p in percents)
    return spark.createDataFrame(out, f"{_ddl(schema)}, n bigint, {fields}")


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def approx_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    percents: Sequence[int],
    prefix: str = "percentile",
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Approximate percentiles per group from one mergeable sketch per group.

    The target is the floor-rank element, 1-based rank ``floor(n * P / 100) + 1``.
    A sketch answers fraction ``q`` with the element of rank ``ceil(q * n)``,
    so each fraction is nudged up by ``RANK_NUDGE``: small groups (kept whole by
    the sketch) then get exactly the floor-rank element, and large ones are
    within the sketch's rank error of ``n / accuracy``.  Every answer is one of
    the group's values.  Output: ``keys``, exact ``n`` and ``{prefix}{P}``.
    """
    qs = [min(1.0, p / 100.0 + RANK_NUDGE) for p in percents]
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, qs, accuracy).alias("_q"),
    )
    return agg.select(
        *keys, "n", *[F.col("_q")[i].alias(f"{prefix}{p}") for i, p in enumerate(percents)]
    )


# Added to a sketch's fraction so that ceil(q * n) lands on floor(n * P / 100) + 1
# for every group smaller than a billion rows.
RANK_NUDGE = 1e-9
