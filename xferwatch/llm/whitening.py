"""Whitening of embeddings: uncorrelated components of equal variance.

Every partition decomposes the scatter of its vectors by rank-one updates, and the
partitions' spectra are combined two by two in the same way.  The basis that results is
refined by a Rayleigh-Ritz step over all vectors: their exact covariance in that basis
is nearly diagonal, and its eigenvectors turn the basis into the final one.

Vectors are rounded to integers first, so that sums are exact and equal vectors are
recognised; each distinct vector counts once in the fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..settings import checkpoint_root
from .spectrum import Spectrum

# An entry c becomes the integer floor(c * STEPS) + SHIFT.
STEPS, SHIFT = 64, 1_000_000

# Larger entries count as this large, so that integers stay exact.
_LARGEST = 2.0**45

# Spectra that one task combines.
_COMBINED = 16

_SPECTRUM = "part long, seen long, sums array<long>, mean array<double>, eigenvalues array<double>, eigenvectors array<double>"


@dataclass(frozen=True)
class Whitening:
    """Number and exact sums of the distinct vectors, and their principal components by
    falling variance (``components`` has one in each column)."""

    count: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray

    def varying(self, components: int) -> np.ndarray:
        """Which of the first components vary at all, beyond rounding."""
        return self.variances[:components] > len(self.sums) * np.finfo(np.float64).eps * self.variances[0]

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x * self.count - self.sums) / self.count

    def transform(self, x: np.ndarray, components: int) -> np.ndarray:
        """The first components of integer vectors, each with variance 1, or not a number
        where the fitted vectors do not vary."""
        deviations = np.where(self.varying(components), np.sqrt(self.variances[:components]), np.nan)
        return self.centred(x) @ self.components[:, :components] / deviations


def integer_vectors(rows: DataFrame, vector_column: str) -> DataFrame:
    """Add ``x``, the integer form of each vector, and leave out the vectors without one.

    These are null, are empty, or hold a null or an entry that is not a finite number.
    """
    vector = F.col(vector_column)
    usable = F.coalesce(F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False))), F.lit(False))
    entry = lambda c: F.floor(F.greatest(F.least(c.cast("double") * STEPS, F.lit(_LARGEST)), F.lit(-_LARGEST))) + SHIFT
    return rows.where(usable & (F.size(vector) > 0)).withColumn("x", F.transform(vector, entry))


def of_usual_length(vectors: DataFrame) -> DataFrame:
    """The vectors of the most frequent length, the longer one of equals."""
    lengths = vectors.groupBy(F.size("x").alias("length")).count().agg(F.max_by("length", F.struct("count", "length"))).first()[0]
    return vectors.where(F.size("x") == F.lit(lengths))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _spectra(distinct: DataFrame) -> DataFrame:
    """One row with the spectrum of all vectors."""

    def row(part: int, sums: np.ndarray, s: Spectrum) -> dict:
        return {"part": part, "seen": s.count, "sums": sums, "mean": s.mean, "eigenvalues": s.values, "eigenvectors": s.vectors.ravel()}

    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum, sums = None, 0
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(0))
                spectrum = spectrum or Spectrum.empty(x.shape[1])
                spectrum.add(x.astype(np.float64))
                sums = sums + x.sum(axis=0)
        if spectrum:
            yield pa.RecordBatch.from_pylist([row(0, sums, spectrum)])

    def combine(spectra: pd.DataFrame) -> pd.DataFrame:
        merged = None
        for r in spectra.itertuples():
            one = Spectrum(r.seen, r.mean, r.eigenvalues, r.eigenvectors.reshape(len(r.mean), -1))
            if merged is None:
                merged = one
            else:
                merged.add_spectrum(one)
        return pd.DataFrame([row(int(spectra["part"].iloc[0]) // _COMBINED, spectra["sums"].sum(), merged)])

    spectra = distinct.select("x").mapInArrow(decompose, _SPECTRUM).withColumn("part", F.spark_partition_id().cast("long")).checkpoint()
    last = spectra.agg(F.max("part")).first()[0] or 0
    while last:
        group = F.floor(F.col("part") / _COMBINED).alias("group")
        spectra = spectra.groupBy(group).applyInPandas(combine, _SPECTRUM).checkpoint()
        last //= _COMBINED
    return spectra


def _summed_products(distinct: DataFrame, project, dims: int) -> np.ndarray:
    """Sum over all vectors of the outer product of their projection with itself."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for batch in batches:
            if batch.num_rows:
                y = project(_matrix(batch.column(0)))
                total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(dims * dims)), pa.array(total.ravel())], names=["entry", "value"])

    sums = distinct.select("x").mapInArrow(run, "entry long, value double").groupBy("entry").agg(F.sum("value").alias("value"))
    out = np.zeros(dims * dims)
    for entry, value in sums.collect():
        out[entry] = value
    return out.reshape(dims, dims)


def fit(distinct: DataFrame) -> Whitening | None:
    """Fit on the column ``x`` of a table of distinct integer vectors of one length; None if it is empty.

    What reaches the driver has the size of the covariance matrix, whatever the number of
    vectors.
    """
    checkpoint_root(distinct.sparkSession)
    found = _spectra(distinct).first()
    if found is None:
        return None
    sums, dims = np.array(found["sums"]), len(found["mean"])
    basis = np.array(found["eigenvectors"]).reshape(dims, dims)
    start = Whitening(found["seen"], sums, np.ones(dims), basis)
    exact = _summed_products(distinct, lambda x: start.centred(x) @ basis, dims) / start.count
    variances, turned = np.linalg.eigh(exact)
    return Whitening(start.count, sums, np.maximum(variances[::-1], 0), (basis @ turned)[:, ::-1])


def identity_error(distinct: DataFrame, whitening: Whitening, components: int) -> float:
    """How far the covariance of the whitened vectors is from the identity matrix, at most."""
    varying = np.flatnonzero(whitening.varying(components))
    products = _summed_products(distinct, lambda x: whitening.transform(x, components)[:, varying], len(varying))
    return float(np.abs(products / whitening.count - np.eye(len(varying))).max(initial=0.0))


def whiten(rows: DataFrame, whitening: Whitening, components: int, id_column: str) -> DataFrame:
    """``id``, ``whitened`` and ``deviation`` of rows that have the integer vector ``x``.

    ``deviation`` is the exact squared distance from the mean, times the square of the
    number of fitted vectors; it is null where that exceeds a 64-bit integer.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(1))
                apart = x * whitening.count - whitening.sums
                too_large = (apart.astype(np.float64) ** 2).sum(axis=1) >= 2.0**63
                whitened = whitening.transform(x, components)
                ends = np.arange(len(x) + 1, dtype=np.int32) * whitened.shape[1]
                values = pa.array(whitened.ravel(), from_pandas=True)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(ends), values),
                                                  pa.array((apart * apart).sum(axis=1), mask=too_large)], names=["id", "whitened", "deviation"])

    return rows.select(F.col(id_column).cast("long").alias("id"), "x").mapInArrow(run, "id long, whitened array<double>, deviation long")
