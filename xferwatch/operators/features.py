"""Feature vectors of transfers: protocol indicators, then size, then duration.

A vector has one indicator per vocabulary protocol (1.0 at the protocol's
index, compared exactly, so case and blanks count), then ``file_size`` and
``transfer_time``.  No category is dropped.  A protocol the vocabulary lacks
gets all-zero indicators and an ``unknown_protocol`` flag, and is still scored.

Standardisation divides by the *population* standard deviation, and a feature
with zero deviation is centred but not scaled, so a new value in a column that
was constant in training still adds distance.  (MLlib's ``StandardScaler``
differs on both counts.)
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..settings import MAX_VOCABULARY


def indicator_columns(protocols: Sequence[str], protocol: str = "protocol") -> list[Column]:
    """One 0/1 column per vocabulary protocol, in index order."""
    return [
        F.when(F.col(protocol) == F.lit(name), F.lit(1.0)).otherwise(F.lit(0.0)) for name in protocols
    ]


def raw_feature_columns(protocols: Sequence[str]) -> list[Column]:
    """The raw feature vector as columns: indicators, size, duration."""
    return [
        *indicator_columns(protocols),
        F.col("file_size").cast("double"),
        F.col("transfer_time").cast("double"),
    ]


def unknown_protocol(protocols: Sequence[str], protocol: str = "protocol") -> Column:
    """True when the protocol equals no vocabulary entry exactly."""
    if not protocols:
        return F.lit(True)
    return ~F.col(protocol).isin(*protocols)


def feature_names(protocols: Sequence[str]) -> list[str]:
    return [f"protocol={p}" for p in protocols] + ["file_size", "transfer_time"]


def standardized_columns(raw: Sequence[Column], means: Sequence[float], stdevs: Sequence[float]) -> list[Column]:
    """``(x - mean) / stdev``, or ``x - mean`` where the deviation is zero."""
    out = []
    for x, m, s in zip(raw, means, stdevs):
        centred = x - F.lit(float(m))
        out.append(centred / F.lit(float(s)) if s > 0 else centred)
    return out


def fit_vocabulary(train: DataFrame) -> list[tuple[str, int]]:
    """Distinct protocols of a training set, numbered in code-point order.

    Returns ``[(protocol, rows)]`` in index order.  The vocabulary becomes the
    vector's dimensions, so it must be small; its size is checked.
    """
    counts = train.groupBy("protocol").agg(F.count(F.lit(1)).alias("rows")).limit(MAX_VOCABULARY + 1).collect()
    if len(counts) > MAX_VOCABULARY:
        raise ValueError(f"more than {MAX_VOCABULARY} distinct protocols; not a vocabulary")
    return sorted(((r.protocol, int(r.rows)) for r in counts), key=lambda t: t[0])


def vocabulary_frame(spark, vocab: Sequence[tuple[str, int]]) -> DataFrame:
    """The vocabulary as a table: protocol, protocol_index, rows."""
    rows = [(p, i, n) for i, (p, n) in enumerate(vocab)]
    return spark.createDataFrame(rows, "protocol string, protocol_index int, rows bigint")


def moments(train: DataFrame, protocols: Sequence[str]) -> DataFrame:
    """Count, mean and population standard deviation of every feature, in one pass.

    One row per feature: feature_index, feature, n, mean, stdev.
    """
    raw = raw_feature_columns(protocols)
    names = feature_names(protocols)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, x in enumerate(raw):
        aggs += [F.avg(x).alias(f"_m{i}"), F.stddev_pop(x).alias(f"_s{i}")]
    one = train.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(i).alias("feature_index"),
                F.lit(name).alias("feature"),
                F.col("_n").alias("n"),
                F.col(f"_m{i}").alias("mean"),
                F.col(f"_s{i}").alias("stdev"),
            )
            for i, name in enumerate(names)
        ]
    )
    return one.select(F.inline(entries))
