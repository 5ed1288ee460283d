"""Features, standardisation, nearest centroid and the anomaly rule."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from xferwatch.operators import features, scoring
from xferwatch.plans import queries
from xferwatch.sources.model_store import ModelTables, ScoringModel, inline_model, read_model_tables

T0 = dt.datetime(2016, 1, 7, 9, 5, 3, tzinfo=dt.timezone.utc)


def rows(spark, data):
    return spark.createDataFrame(
        [(i, T0, p, s, t) for i, (p, s, t) in enumerate(data)],
        "transfer_id long, inserted_at timestamp, protocol string, file_size long, transfer_time double",
    )


def model_tables(spark, protocols, means, stdevs, centroids, distances):
    names = features.feature_names(protocols)
    return ModelTables(
        spark.createDataFrame([(p, i) for i, p in enumerate(protocols)], "protocol string, protocol_index int"),
        spark.createDataFrame([(i, n, float(m), float(s)) for i, (n, m, s) in enumerate(zip(names, means, stdevs))],
                              "feature_index int, feature string, mean double, stdev double"),
        spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(centroids)],
                              "cluster int, centroid array<double>"),
        spark.createDataFrame(distances, "cluster int, distance double"),
    )


def test_feature_vector_and_unknown_protocol(spark):
    df = rows(spark, [("HTTP", 200, 0.5), ("SFTP", 200, 0.5)])
    out = df.select(F.array(*features.raw_feature_columns(["FTP", "HTTP"])).alias("x"),
                    features.unknown_protocol(["FTP", "HTTP"]).alias("u")).collect()
    assert out[0].x == [0.0, 1.0, 200.0, 0.5] and out[0].u is False
    assert out[1].x == [0.0, 0.0, 200.0, 0.5] and out[1].u is True


def test_population_moments_and_centring(spark):
    train = rows(spark, [("FTP", v, 1.0) for v in (2, 4, 4, 4, 5, 5, 7, 9)])
    m = {r.feature: r for r in features.moments(train, ["FTP"]).collect()}
    assert (m["file_size"].mean, m["file_size"].stdev) == pytest.approx((5.0, 2.0), rel=1e-12)
    assert m["protocol=FTP"].stdev == 0.0
    z = rows(spark, [("FTP", 9, 8.0)]).select(
        *features.standardized_columns(features.raw_feature_columns(["FTP"]), [1.0, 5.0, 5.0], [0.0, 2.0, 0.0])
    ).collect()[0]
    # Scaled by the population deviation; a constant column is centred, not scaled.
    assert list(z) == [0.0, 2.0, 3.0]


def test_vocabulary_is_code_point_ordered_and_exact(spark):
    train = rows(spark, [("sftp", 1, 1.0), ("SFTP", 1, 1.0), (" FTP", 1, 1.0), ("SFTP", 2, 1.0)])
    assert features.fit_vocabulary(train) == [(" FTP", 1), ("SFTP", 2), ("sftp", 1)]


def test_nearest_centroid_tie_goes_to_lower_cluster(spark):
    m = inline_model(model_tables(spark, [], [0, 0], [0, 0], [[0, 0], [6, 8]], [(0, 1.0), (1, 1.0)]))
    out = scoring.assign(rows(spark, [("X", 3, 4.0)]), m).collect()[0]
    assert (out.cluster, out.distance) == (0, 5.0)


@pytest.mark.parametrize("history, value, expected", [
    ([float(v) for v in range(1, 11)], 10.0, False),
    ([float(v) for v in range(1, 11)], 10.01, True),
    ([0.0, 0.0, 0.0], 0.0, False),
    ([0.0, 0.0, 0.0], 0.01, True),
])
def test_anomaly_rule(spark, history, value, expected):
    m = inline_model(model_tables(spark, [], [0, 0], [0, 0], [[0, 0]], [(0, d) for d in history]))
    out = scoring.score(rows(spark, [("X", 0, value)]), m).collect()[0]
    assert out.is_anomaly is expected


def test_cluster_without_history_flags_any_positive_distance(spark):
    m = inline_model(model_tables(spark, [], [0, 0], [0, 0], [[0, 0], [100, 100]], [(0, 5.0)]))
    out = {r.transfer_id: r for r in scoring.score(rows(spark, [("X", 99, 99.0), ("X", 100, 100.0)]), m).collect()}
    assert out[0].threshold is None and out[0].is_anomaly is True
    assert out[1].distance == 0.0 and out[1].is_anomaly is False


def test_unknown_protocol_is_scored_with_zero_indicators(spark):
    m = inline_model(model_tables(spark, ["FTP", "HTTP"], [0.5, 0.5, 0, 0], [0.5, 0.5, 1, 1],
                                  [[0, 0, 0, 0]], [(0, 1.0)]))
    out = scoring.score(rows(spark, [("AS4", 0, 0.0)]), m).collect()[0]
    assert out.unknown_protocol is True
    assert out.distance == pytest.approx(np.sqrt(2.0))


def brute_force(model: ScoringModel, protocol, size, duration):
    x = [1.0 if protocol == p else 0.0 for p in model.protocols] + [float(size), float(duration)]
    z = np.array([(v - m) / s if s > 0 else v - m for v, m, s in zip(x, model.means, model.stdevs)])
    d = [float(np.sqrt(((z - np.array(c)) ** 2).sum())) for c in model.centroids]
    best = int(np.argmin(d))
    return model.clusters[best], d[best]


def test_scoring_agrees_with_full_vector_distances(spark, sf001):
    model = inline_model(read_model_tables(spark, sf001))
    sample = queries._distinct_scorable(spark, sf001).orderBy("transfer_id").limit(400)
    for r in scoring.assign(sample, model).collect():
        cluster, distance = brute_force(model, r.protocol, r.file_size, r.transfer_time)
        assert r.distance == pytest.approx(distance, rel=1e-9)
        assert r.cluster == cluster


def test_scoring_is_one_stage_without_python(spark, sf001):
    model = inline_model(read_model_tables(spark, sf001))
    log = spark.read.parquet(f"{sf001}/transfer_log.parquet")
    plan = scoring.score(log.where(F.col("direction") == "send"), model)._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert "Exchange" not in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    assert "WholeStageCodegen" in text or "*(" in text


def test_slice_filter_reaches_the_scan(spark, sf001):
    df = queries.time_slice_scoring(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in text and "inserted_at" in text
    assert "file_name" not in text.split("ReadSchema")[1].split("\n")[0]


def test_adjacent_slices_equal_their_union(spark, sf001):
    a, b, c = (dt.datetime(2026, 3, d, tzinfo=dt.timezone.utc) for d in (24, 25, 27))
    left = queries.time_slice_scoring(spark, sf001, a, b).collect()
    right = queries.time_slice_scoring(spark, sf001, b, c).collect()
    whole = queries.time_slice_scoring(spark, sf001, a, c).collect()
    assert sorted(left + right) == sorted(whole)
