"""Whitening against a full eigendecomposition of the same vectors."""

from __future__ import annotations

import numpy as np
import pytest

from xferwatch.llm import queries, whitening
from xferwatch.llm.spectrum import Spectrum


@pytest.mark.parametrize("dims", [1, 2, 6, 40])
def test_combined_spectra_equal_one_decomposition(dims):
    pick = np.random.default_rng(dims)
    rows = pick.normal(size=(500, dims)) * np.linspace(1, 30, dims) + 7
    if dims == 6:
        rows[:, 1], rows[:, 3] = rows[:, 0], 0  # equal and constant entries leave eigenvalues of zero
    left, right = Spectrum.empty(dims), Spectrum.empty(dims)
    left.add(rows[:1])
    left.add(rows[1:200])
    right.add(rows[200:])
    left.add_spectrum(right)
    apart = rows - rows.mean(axis=0)
    scatter, size = apart.T @ apart, np.trace(apart.T @ apart)
    assert left.count == 500 and np.allclose(left.mean, rows.mean(axis=0))
    assert np.allclose(left.vectors.T @ left.vectors, np.eye(dims), atol=1e-12)
    assert np.allclose(left.vectors * left.values @ left.vectors.T, scatter, atol=1e-11 * size)


def test_whitened_rows_match_a_full_decomposition(spark, tmp_path):
    pick = np.random.default_rng(0)
    vectors = (pick.normal(size=(400, 20)) @ pick.normal(size=(20, 20))).tolist()
    rows = [(i, v, "clash") for i, v in enumerate(vectors)] + [(1000 + i, vectors[0], "clash") for i in range(300)]
    odd = [None, [], [None] * 20, [float("nan")] * 20, [float("inf")] * 20, [1.0] * 7]
    table = spark.createDataFrame(rows + [(5000 + i, v, "clash") for i, v in enumerate(odd)], "vec_id long, embedding array<double>, x string")
    table.repartition(40).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.whitened_embeddings(spark, str(tmp_path)).orderBy("vec_id", "component").toPandas()

    x = np.floor(64 * np.array(vectors)).astype(np.int64) + 1_000_000
    n, sums = len(np.unique(x, axis=0)), np.unique(x, axis=0).sum(axis=0)
    apart = x * n - sums
    variances, components = np.linalg.eigh((apart / n).T @ (apart / n) / n)
    want = (apart / n @ components / np.sqrt(variances))[:, ::-1][:, :16]
    got = found.whitened.to_numpy().reshape(-1, 16)
    assert len(got) == len(rows) and set(found.n) == {n}
    signs = np.sign((got[:400] * want).sum(axis=0))
    assert np.allclose(got[:400] * signs, want, atol=1e-9) and np.allclose(got[400:], got[0])
    assert found.deviation[::16].tolist()[:400] == (apart**2).sum(axis=1).tolist()
    assert np.allclose(found.explained[:16], variances[::-1][:16] / variances.sum()) and found.identity_error.max() < 1e-9


def test_vectors_that_do_not_vary_have_no_whitened_value(spark, tmp_path):
    spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)], "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.whitened_embeddings(spark, str(tmp_path)).collect()
    assert len(found) == 6 and all(r.whitened is None and r.deviation == 0 for r in found)


def test_an_empty_table_gives_no_rows(spark):
    distinct = whitening.integer_vectors(spark.createDataFrame([], "embedding array<float>"), "embedding").select("x")
    assert whitening.fit(distinct) is None
