"""Scoring transfers against a stored model.

A row is standardised with the stored scaler, assigned to its nearest centroid
(lower cluster on an exact tie) and compared with that cluster's threshold, the
type-6 99th percentile of its training distances.  It is anomalous when its
distance is positive and either the cluster has no history or the distance
exceeds the threshold (strictly, unrounded).

Scoring is a short chain of projections: the model is small and checked, so
centroids, scaler and thresholds are constants in the expressions, and the
protocol part of every centroid distance is a lookup precomputed per protocol.
There is no join and no shuffle, every step stays in generated code, and batch
slices and stream micro-batches score identically.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import sqltext
from ..functions.timefmt import time_bucket, time_label
from ..settings import ANOMALY_PERCENT
from ..sources.model_store import ScoringModel
from .features import raw_feature_columns, standardized_columns

def standardized(model: ScoringModel) -> list[Column]:
    """Standardised feature columns under a model's vocabulary and scaler."""
    return standardized_columns(raw_feature_columns(model.protocols), model.means, model.stdevs)


def standardize_value(x: float, mean: float, sd: float) -> float:
    """One standardised value, as the column expressions compute it."""
    return (x - mean) / sd if sd > 0 else x - mean


def indicator_parts(protocols: Sequence[str], means: Sequence[float], stdevs: Sequence[float],
                    centre: Sequence[float]) -> list[float]:
    """The indicator part of the squared distance to ``centre``, per protocol index.

    Entry ``i`` is ``sum_j (z_j - centre_j)^2`` over the indicator dimensions
    for a row whose protocol has index ``i``; entry ``P`` is for a protocol
    outside the vocabulary (all indicators 0).  The terms are added left to
    right, exactly as the full sum over the vector would add them.
    """
    p = len(protocols)
    out = []
    for hot in range(p + 1):
        total = None
        for j in range(p):
            d = standardize_value(1.0 if j == hot else 0.0, means[j], stdevs[j]) - centre[j]
            total = d * d if total is None else total + d * d
        out.append(total)
    return out


def protocol_index(protocols: Sequence[str], protocol: str = "protocol") -> Column:
    """Index of the row's protocol in the vocabulary, or P when it is not there."""
    out = F.lit(len(protocols))
    for i, name in reversed(list(enumerate(protocols))):
        out = F.when(F.col(protocol) == F.lit(name), F.lit(i)).otherwise(out)
    return out


def _standardized_sql(column: str, mean: float, sd: float) -> str:
    centred = f"(CAST({column} AS DOUBLE) - {sqltext.double(mean)})"
    return f"({centred} / {sqltext.double(sd)})" if sd > 0 else centred


def numeric_parts(means: Sequence[float], stdevs: Sequence[float], p: int) -> tuple[Column, Column]:
    """Standardised file size and duration."""
    return (
        F.expr(_standardized_sql("file_size", means[p], stdevs[p])),
        F.expr(_standardized_sql("transfer_time", means[p + 1], stdevs[p + 1])),
    )


def squared_distance_sql(protocols: Sequence[str], means: Sequence[float], stdevs: Sequence[float],
                         centre: Sequence[float], pidx: str = "_pidx", zs: str = "_zs", zt: str = "_zt") -> str:
    """SQL of the squared distance to ``centre`` from (protocol index, size, duration).

    A vector is one-hot in its indicators, so the indicator part of a distance
    depends only on the protocol and is a constant looked up by index.  What is
    left per centroid is a lookup and two squared differences: a small,
    generated-code expression whatever the vocabulary size.
    """
    p = len(protocols)
    part = f"element_at({sqltext.doubles(indicator_parts(protocols, means, stdevs, centre))}, {pidx} + 1)" if p \
        else "0.0D"
    cs, ct = sqltext.double(centre[p]), sqltext.double(centre[p + 1])
    return f"({part} + ({zs} - {cs}) * ({zs} - {cs}) + ({zt} - {ct}) * ({zt} - {ct}))"


def nearest_sql(protocols: Sequence[str], means: Sequence[float], stdevs: Sequence[float],
                centroids: Sequence[Sequence[float]], round_digits: int | None = None) -> str:
    """SQL of the struct ``(k, pos[, d2])`` of the nearest centroid.

    ``k`` is the squared distance, rounded to ``round_digits`` when given, and
    then ``d2`` holds the unrounded one; ties on ``k`` go to the lower position.
    Reads ``_pidx``, ``_zs`` and ``_zt``.  See ``d2_field``.
    """
    if not centroids:
        raise ValueError("a model needs at least one centroid")
    cands = []
    for i, centre in enumerate(centroids):
        d2 = squared_distance_sql(protocols, means, stdevs, centre)
        if round_digits is None:
            cands.append(f"named_struct('k', {d2}, 'pos', {i})")
        else:
            cands.append(f"named_struct('k', round({d2}, {int(round_digits)}), 'pos', {i}, 'd2', {d2})")
    return cands[0] if len(cands) == 1 else "least(" + ", ".join(cands) + ")"


def d2_field(round_digits: int | None) -> str:
    """Field of ``nearest_sql``'s struct that holds the unrounded squared distance."""
    return "k" if round_digits is None else "d2"


def with_nearest(df: DataFrame, keep: Sequence[str], protocols: Sequence[str], means: Sequence[float],
                 stdevs: Sequence[float], centroids: Sequence[Sequence[float]],
                 round_digits: int | None = None) -> DataFrame:
    """Add ``_pos`` and ``_d2``: the nearest centroid's position and squared distance.

    ``df`` holds ``_pidx``, ``_zs`` and ``_zt``; ``keep`` and ``_pidx`` are
    carried along.  The nearest centroid is the least (key, position) pair,
    where the key is the squared distance, rounded to ``round_digits`` when
    given; ``_d2`` is always the unrounded distance.  One compact expression
    per row keeps planning and code generation cheap, which matters for fits
    that re-plan with new centres every round.
    """
    keep = list(keep)
    best = F.expr(nearest_sql(protocols, means, stdevs, centroids, round_digits))
    return df.select(*keep, "_pidx", best.alias("_best")).select(
        *keep, "_pidx", F.col("_best.pos").alias("_pos"), F.col(f"_best.{d2_field(round_digits)}").alias("_d2")
    )


def by_position(pos: Column, values: Sequence[float | int | None], dtype: str = "double") -> Column:
    """Look a value up by 0-based position in a constant array."""
    literal = sqltext.ints(values) if dtype == "int" else sqltext.doubles(values)
    return F.element_at(F.expr(literal), pos + 1)


def thresholds_by_position(model: ScoringModel, percent: int = ANOMALY_PERCENT) -> list[float | None]:
    """A model's thresholds in centroid order, None for a cluster without history."""
    t = model.threshold(percent)
    return [t.get(c) for c in model.clusters]


def threshold_of(pos: Column, model: ScoringModel, percent: int = ANOMALY_PERCENT) -> Column:
    """The threshold of the centroid at ``pos``; null for a cluster without history."""
    return by_position(pos, thresholds_by_position(model, percent))


def is_anomalous(distance: Column, threshold: Column) -> Column:
    """Distance positive, and beyond the threshold or with no threshold at all."""
    return (distance > 0) & F.coalesce(distance > threshold, F.lit(True))


def parts(model: ScoringModel) -> list[Column]:
    """``_pidx``, ``_zs`` and ``_zt`` of a row under a model."""
    p = len(model.protocols)
    zs, zt = numeric_parts(model.means, model.stdevs, p)
    return [protocol_index(model.protocols).alias("_pidx"), zs.alias("_zs"), zt.alias("_zt")]


def assign(df: DataFrame, model: ScoringModel, keep: Sequence[str] | None = None,
           round_digits: int | None = None) -> DataFrame:
    """Nearest centroid and Euclidean distance of every row, plus the unknown flag.

    Adds ``cluster``, ``distance``, ``unknown_protocol`` and ``_pos``, the
    centroid's position in the model (used to look up its threshold).  Each
    step is its own projection; the optimizer keeps them apart because their
    outputs are used more than once.
    """
    keep = list(df.columns if keep is None else keep)
    p = len(model.protocols)
    nearest = with_nearest(df.select(*keep, *parts(model)), keep, model.protocols, model.means, model.stdevs,
                           model.centroids, round_digits)
    return nearest.select(
        *keep,
        by_position(F.col("_pos"), model.clusters, "int").alias("cluster"),
        F.sqrt(F.col("_d2")).alias("distance"),
        (F.col("_pidx") == F.lit(p)).alias("unknown_protocol"),
        "_pos",
    )


def fence(df: DataFrame) -> DataFrame:
    """Pass a frame's rows on unchanged, as a boundary filters are not pushed across.

    The optimizer moves a filter below the projections that define its columns
    and inlines their expressions.  For a filter on the verdict that would copy
    the whole nearest-centroid computation into the scan's predicate, several
    times over, and a method that large is never compiled by the JVM's JIT.
    Re-emitting each row through a one-element ``inline`` keeps the verdict a
    computed column: distances are evaluated once per row, in generated code,
    and the filter reads the result.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def score(df: DataFrame, model: ScoringModel, keep: Sequence[str] | None = None,
          percent: int = ANOMALY_PERCENT, round_digits: int | None = None) -> DataFrame:
    """Add cluster, distance, threshold, is_anomaly and unknown_protocol.

    Filters that should reach the scan (time ranges, direction) belong before
    this step; the result is fenced (see ``fence``) so that filters on the
    verdict read computed columns.
    """
    assigned = assign(df, model, keep, round_digits)
    out = [c for c in assigned.columns if c != "_pos"]
    scored = assigned.select(
        *out, threshold_of(F.col("_pos"), model, percent).alias("threshold")
    ).withColumn("is_anomaly", is_anomalous(F.col("distance"), F.col("threshold")))
    return fence(scored)


def anomaly_documents(scored: DataFrame, *extra: Column) -> DataFrame:
    """One document per distinct anomalous transfer, plus any ``extra`` columns.

    Repeated rows of a transfer are exact copies and score the same, so the
    de-duplication (a hash ``distinct`` over the document's columns) runs after
    the anomaly filter, over the few anomalous rows.
    """
    return (
        scored.where(F.col("is_anomaly"))
        .select(
            "transfer_id",
            F.col("protocol").alias("transportprotocol"),
            F.col("file_size").alias("sizeoffile"),
            F.col("transfer_time").alias("timetotransfer"),
            time_label(time_bucket("inserted_at", "second")).alias("insertedat"),
            *extra,
        )
        .distinct()
    )


def batch_counts(scored: DataFrame) -> DataFrame:
    """Rows checked, anomalies found and unknown protocols, per distinct transfer."""
    per_transfer = scored.groupBy("transfer_id").agg(
        F.max("is_anomaly").alias("a"), F.max("unknown_protocol").alias("u")
    )
    return per_transfer.agg(
        F.count(F.lit(1)).alias("rows_checked"),
        F.count_if("a").alias("anomalies"),
        F.count_if("u").alias("unknown_protocols"),
    )
