"""Reports about a model: extremes, centroids in raw units, consistency checks."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.model_store import ModelTables, ScoringModel, SmallParts, small_parts


def cluster_extremes(distances: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest and ``k`` smallest distances of each cluster, with its size.

    ``row_number() <= k`` lets Spark keep a partial top-k per task before the
    shuffle, so a huge cluster ships at most ``k`` rows per task per end.
    """
    sizes = distances.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_rows"))
    ends = []
    for end, order in (("largest", F.col("distance").desc()), ("smallest", F.col("distance").asc())):
        w = Window.partitionBy("cluster").orderBy(order)
        ends.append(
            distances.select("cluster", "distance", F.row_number().over(w).alias("rank"))
            .where(F.col("rank") <= k)
            .select("cluster", F.lit(end).alias("end"), "rank", "distance")
        )
    return ends[0].unionByName(ends[1]).join(sizes, "cluster").select(
        "cluster", "end", "rank", "distance", "cluster_rows"
    )


def top_per_cluster(scored: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows farthest from their centre per cluster; ties by lower transfer_id."""
    w = Window.partitionBy("cluster").orderBy(F.col("distance").desc(), F.col("transfer_id").asc())
    return (
        scored.select("cluster", "transfer_id", "distance", "is_anomaly", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= k)
        .select("cluster", "rank", "transfer_id", "distance", "is_anomaly")
    )


def centroid_raw_units(spark: SparkSession, model: ScoringModel) -> DataFrame:
    """Each centroid mapped back to raw units, with its dominant protocol.

    ``raw = z * stdev + mean``, or ``z + mean`` for a feature with zero
    deviation.  The dominant protocol has the largest indicator value; ties go to
    the lower index.
    """
    p = len(model.protocols)
    rows = []
    for cluster, centre in zip(model.clusters, model.centroids):
        raw = [z * s + m if s > 0 else z + m for z, m, s in zip(centre, model.means, model.stdevs)]
        dominant = None
        if p:
            best = max(range(p), key=lambda i: (raw[i], -i))
            dominant = model.protocols[best]
        rows.append((cluster, raw, raw[p], raw[p + 1], dominant))
    schema = "cluster int, raw array<double>, file_size double, transfer_time double, dominant_protocol string"
    return spark.createDataFrame(rows, schema)


CHECKS = (
    "vocabulary_indices_dense",
    "scaler_matches_vocabulary",
    "centroid_dims_match",
    "history_clusters_known",
    "every_cluster_has_history",
)

BLOCKING_CHECKS = CHECKS[:4]


def check_model(m: ModelTables, parts: SmallParts | None = None,
                history_rows: dict[int, int] | None = None) -> list[tuple[str, bool, int]]:
    """Five named checks that the four model tables fit together.

    * ``vocabulary_indices_dense``: protocol_index is exactly 0..P-1 once each;
    * ``scaler_matches_vocabulary``: feature_index 0..P+1 once each, with
      ``protocol=NAME`` at each protocol's index, then file_size, transfer_time;
    * ``centroid_dims_match``: every centroid has P+2 non-null values and the
      clusters are 0..k-1 once each;
    * ``history_clusters_known``: every history cluster is a centroid cluster;
    * ``every_cluster_has_history``: every centroid cluster has history.

    ``failing`` counts the offending rows or clusters.  Vocabulary, scaler and
    centroids are model-sized (their sizes are checked as they are read); the
    history is only ever grouped by cluster, in one distributed aggregation.
    """
    vocab, scaler, cents = parts or small_parts(m)
    p, k = len(vocab), len(cents)

    per_index = Counter(r.protocol_index for r in vocab)
    vocab_bad = sum(c if (i is None or i < 0 or i >= p) else (c - 1 if c > 1 else 0) for i, c in per_index.items())

    expected = [(r.protocol_index, f"protocol={r.protocol}") for r in vocab] + [(p, "file_size"),
                                                                                  (p + 1, "transfer_time")]
    groups: dict = {}
    for r in scaler:
        c, f = groups.get(r.feature_index, (0, None))
        groups[r.feature_index] = (c + 1, r.feature if f is None or (r.feature is not None and r.feature < f) else f)
    scaler_bad = 0
    matched = set()
    for idx, want in expected:
        if idx in groups:
            matched.add(idx)
            c, feature = groups[idx]
            scaler_bad += 1 if (c > 1 or feature != want) else 0
        else:
            scaler_bad += 1
    scaler_bad += sum(1 for idx in groups if idx not in matched)

    by_cluster: dict = {}
    for r in cents:
        by_cluster.setdefault(r.cluster, []).append(r.centroid)
    cent_bad = 0
    for cluster, arrays in by_cluster.items():
        has_null = any(a is None or any(x is None for x in a) for a in arrays)
        widths = [len(a) for a in arrays if a is not None]
        bad = (
            len(arrays) > 1 or has_null or not widths or max(widths) != p + 2 or min(widths) != p + 2
            or cluster is None or cluster < 0 or cluster >= k
        )
        cent_bad += 1 if bad else 0

    known = sorted({r.cluster for r in cents if r.cluster is not None})
    if history_rows is not None:
        # Per-cluster history sizes already counted by the caller.
        unknown_rows = sum(n for c, n in history_rows.items() if c not in set(known))
        with_history = {c for c, n in history_rows.items() if n > 0}
    else:
        spark = m.distances.sparkSession
        centroid_clusters = spark.createDataFrame([(c, True) for c in known], "cluster int, known boolean")
        history = (
            m.distances.groupBy("cluster").agg(F.count(F.lit(1)).alias("rows"))
            .join(F.broadcast(centroid_clusters), "cluster", "left")
            .agg(
                F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("rows"))), F.lit(0)).alias("unknown_rows"),
                F.collect_set(F.when(F.col("known"), F.col("cluster"))).alias("with_history"),
            )
            .collect()[0]
        )
        unknown_rows, with_history = int(history.unknown_rows), set(history.with_history)
    no_history = len(set(known) - with_history)
    failing = [vocab_bad, scaler_bad, cent_bad, int(unknown_rows), no_history]
    return [(name, f == 0, int(f)) for name, f in zip(CHECKS, failing)]


def artifact_checks(m: ModelTables) -> DataFrame:
    """The five model checks as a table: check, ok, failing."""
    rows = check_model(m)
    return m.distances.sparkSession.createDataFrame(rows, "check string, ok boolean, failing bigint")


def require_usable(m: ModelTables, parts: SmallParts | None = None,
                   history_rows: dict[int, int] | None = None) -> None:
    """Stop before scoring when one of the first four checks fails."""
    bad = [name for name, ok, _ in check_model(m, parts, history_rows) if name in BLOCKING_CHECKS and not ok]
    if bad:
        raise ValueError(f"model tables do not fit together: {', '.join(bad)}")
