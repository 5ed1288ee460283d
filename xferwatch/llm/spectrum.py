"""Eigendecomposition of a growing scatter matrix by rank-one updates.

A scatter matrix is the sum of the outer products of centred vectors.  Adding one more
outer product moves every eigenvalue up, but not past the next one.  The new eigenvalues
are the roots of the secular equation ``1 + sum(z_i^2 / (d_i - x)) = 0``, where ``d`` are
the old eigenvalues and ``z`` is the added vector in the old eigenbasis.  Eigenvectors that
the vector hardly touches stay as they are, and of equal eigenvalues only one moves; this
deflation leaves a smaller equation to solve.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_EPS = np.finfo(np.float64).eps

# Halvings of the interval that holds a root.
_HALVINGS = 60


@dataclass
class Spectrum:
    """Number and mean of the vectors seen, and the eigenpairs of their scatter, ascending."""

    count: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dims: int) -> Spectrum:
        return cls(0, np.zeros(dims), np.zeros(dims), np.eye(dims))

    def add(self, rows: np.ndarray) -> None:
        """Add vectors.  A batch is first reduced to a triangle with the same scatter, so that
        it takes one update for each dimension, not one for each vector."""
        mean = rows.mean(axis=0)
        self._merge(len(rows), mean, np.linalg.qr(rows - mean, mode="r"))

    def add_spectrum(self, other: Spectrum) -> None:
        """Add all that another spectrum has seen, eigenpair by eigenpair."""
        self._merge(other.count, other.mean, (other.vectors * np.sqrt(np.maximum(other.values, 0))).T)

    def _merge(self, count: int, mean: np.ndarray, updates: np.ndarray) -> None:
        if count == 0:
            return
        total = self.count + count
        # Both sides are centred on their own means; this vector moves them to the common one.
        shift = (mean - self.mean) * np.sqrt(self.count * (count / total))
        self.mean = self.mean + (mean - self.mean) * (count / total)
        self.count = total
        for vector in (*updates, shift):
            self.values, self.vectors = rank_one_update(self.values, self.vectors, vector)


def rank_one_update(values: np.ndarray, vectors: np.ndarray, added: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenpairs, ascending, after adding the outer product of a vector with itself."""
    z, vectors = vectors.T @ added, vectors.copy()
    tolerance = 8 * _EPS * max(float(np.abs(values).max()), float(z @ z))
    if tolerance == 0:
        return values, vectors
    size = float(np.sqrt(z @ z))
    moving = np.flatnonzero(np.abs(z) * size > tolerance)
    # Of (nearly) equal eigenvalues, a rotation gives all of the vector to the last one.
    for a, b in zip(moving[:-1], moving[1:]):
        if values[b] - values[a] <= tolerance:
            length = np.hypot(z[a], z[b])
            c, s = z[b] / length, z[a] / length
            vectors[:, [a, b]] = vectors[:, [a, b]] @ np.array([[c, s], [-s, c]])
            z[a], z[b] = 0.0, length
    moving = moving[np.abs(z[moving]) * size > tolerance]
    values = values.copy()
    if len(moving):
        values[moving], turned = _solve(values[moving], z[moving])
        vectors[:, moving] = vectors[:, moving] @ turned
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def _solve(d: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenpairs of ``diag(d) + z z'``, for ascending distinct ``d`` and ``z`` without zeros."""
    squares = z * z
    gaps = np.append(np.diff(d), squares.sum())
    # Roots are kept as distances from the nearer pole, where they are exact.
    middle = 1 + (squares / (d[None, :] - (d + gaps / 2)[:, None])).sum(axis=1)
    upper = middle < 0
    upper[-1] = False
    origin = np.where(upper, np.append(d[1:], d[-1]), d)
    low, high = np.where(upper, -gaps / 2, 0.0), np.where(upper, 0.0, gaps / 2)
    high[-1] = gaps[-1]
    poles = d[None, :] - origin[:, None]
    for _ in range(_HALVINGS):
        x = (low + high) / 2
        below = 1 + (squares / (poles - x[:, None])).sum(axis=1) < 0
        low, high = np.where(below, x, low), np.where(below, high, x)
    away = poles - ((low + high) / 2)[:, None]
    # The vector for which these roots are exact; it keeps the eigenvectors orthogonal.
    others = d[None, :] - d[:, None] + np.eye(len(d))
    exact = np.sign(z) * np.exp(np.log(np.abs(away / others)).sum(axis=0) / 2)
    turned = (exact[None, :] / away).T
    return origin + (low + high) / 2, turned / np.linalg.norm(turned, axis=0)
