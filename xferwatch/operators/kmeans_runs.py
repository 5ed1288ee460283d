"""Several k-means runs over one training set, all in the same passes over the rows.

Each run is the k-means that MLlib fits: a k-means|| start, then Lloyd rounds until no
centre moves by more than a tolerance.  MLlib reads all rows anew for each run and each
round; here one pass serves every run that has not settled yet.  Tasks send back sums
for each run, cluster and protocol, so what travels is as small as the model.

Rows are first put into cells: some rows of one protocol that are alike in size and
duration.  Where one centre is the nearest to all that a cell can hold, the cell counts
as a whole; only the rows of other cells are compared with the centres one by one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

if TYPE_CHECKING:
    from .clustering import TrainingSet

# Steps of the k-means|| start, and candidates that a step adds for each centre asked for.
START_STEPS = 2
OVERSAMPLING = 2

# Rounds over the weighted candidates when they are reduced to the first centres.
CANDIDATE_ROUNDS = 30

# Rows of a cell, and rows that a task puts into cells at once.
_CELL_ROWS = 64
_SORTED_TOGETHER = 1 << 20

# Cells, and single rows, that are compared with the centres of a run at once.
_CELLS_TOGETHER = 1024
_ROWS_TOGETHER = 4096


def _into_cells(pidx: np.ndarray, size: np.ndarray, duration: np.ndarray) -> pa.RecordBatch:
    """Rows by protocol, cut into strips of like size, and those into cells of like duration."""
    order = np.lexsort((size, pidx))
    protocols, first, which, count = np.unique(pidx[order], return_index=True, return_inverse=True, return_counts=True)
    rank = np.arange(len(order)) - first[which]
    strip = rank // (_CELL_ROWS * np.ceil(np.sqrt(count / _CELL_ROWS)).astype(int))[which]
    order = order[np.lexsort((duration[order], strip, which))]
    # Sorting moves no row out of its strip, and strips are whole cells long.
    starts = np.flatnonzero(rank % _CELL_ROWS == 0)
    points = np.column_stack([size[order], duration[order]])
    ends = (np.append(starts, len(order)) * points.itemsize * 2).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(protocols[which[starts]].astype(np.int32)),
         pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(points)])],
        names=["pidx", "points"])


def _cells_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= _SORTED_TOGETHER:
            yield _into_cells(*(c.to_numpy() for c in pa.Table.from_batches(held).columns))
            held = []
    if sum(b.num_rows for b in held):
        yield _into_cells(*(c.to_numpy() for c in pa.Table.from_batches(held).columns))


class _Cells:
    """Some cells: their rows one after the other, and what is needed of each cell as a whole."""

    def __init__(self, batch: pa.RecordBatch):
        self.pidx, points = batch.column(0).to_numpy(), batch.column(1).to_pylist()
        self.rows = np.array([len(p) for p in points]) // 16
        self.points = np.ascontiguousarray(np.frombuffer(b"".join(points)).reshape(-1, 2).T)
        starts = np.cumsum(self.rows) - self.rows
        low, high = (f.reduceat(self.points, starts, axis=1) for f in (np.minimum, np.maximum))
        self.middle, self.reach = (low + high) / 2, (high - low) / 2
        self.sums = np.add.reduceat(self.points, starts, axis=1)
        self.means = self.sums / self.rows
        self.cell = np.repeat(np.arange(len(points)), self.rows)
        self.scatter = np.add.reduceat(((self.points - self.means[:, self.cell]) ** 2).sum(axis=0), starts)

    @classmethod
    def read(cls, batches: Iterator[pa.RecordBatch]) -> Iterator[_Cells]:
        for batch in batches:
            for i in range(0, batch.num_rows, _CELLS_TOGETHER):
                yield cls(batch.slice(i, _CELLS_TOGETHER))


class _Centres:
    """The centres of one run, and squared distances to them."""

    def __init__(self, centres: np.ndarray, off: np.ndarray, on: np.ndarray):
        p = len(off)
        apart = (off - centres[:, :p]) ** 2
        rest = apart.sum(axis=1, keepdims=True)
        # A row has one indicator on; in the last column, for an unknown protocol, it has none.
        self._parts = np.hstack([np.maximum(rest - apart, 0) + (on - centres[:, :p]) ** 2, rest])
        self._size, self._duration = centres[:, p], centres[:, p + 1]

    def squared(self, centre: np.ndarray, pidx: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Squared distances of points to the given centres; 0 for equal vectors."""
        return (points[0] - self._size[centre]) ** 2 + (points[1] - self._duration[centre]) ** 2 + self._parts[centre, pidx]

    def _to_all(self, pidx: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Each point's squared distance (a column) to each centre (a row)."""
        d2 = self._parts.take(pidx, axis=1)
        d2 += (points[0] - self._size[:, None]) ** 2
        d2 += (points[1] - self._duration[:, None]) ** 2
        return d2

    def nearest(self, cells: _Cells) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The centre nearest to each cell's middle; the rows of cells in which another
        centre may be nearer, and the first of the centres nearest to each of these rows."""
        d2 = self._to_all(cells.pidx, cells.middle)
        near = d2.argmin(axis=0)
        # By how much a centre can gain on the nearest one between the middle and a corner.
        gain = np.abs(self._size[:, None] - self._size[near]) * cells.reach[0]
        gain += np.abs(self._duration[:, None] - self._duration[near]) * cells.reach[1]
        rivals = d2 * (1 - 1e-12) - 2 * gain <= d2.min(axis=0)
        rows = np.flatnonzero((rivals.sum(axis=0) > 1)[cells.cell])
        parts = [rows[i : i + _ROWS_TOGETHER] for i in range(0, len(rows), _ROWS_TOGETHER)]
        found = [self._to_all(cells.pidx[cells.cell[part]], cells.points[:, part]).argmin(axis=0) for part in parts]
        return near, rows, np.concatenate([np.empty(0, int), *found])


class KMeansRuns:
    """The passes over a training set that k-means runs share."""

    def __init__(self, ts: TrainingSet):
        self._rows = ts.rows.select("_pidx", "_zs", "_zt")
        self._cells = self._rows.mapInArrow(_cells_of, "pidx int, points binary").persist(StorageLevel.MEMORY_AND_DISK)
        pairs = [ts.indicator_values(j) for j in range(len(ts.protocols))]
        self._off, self._on = np.array(pairs, float).reshape(-1, 2).T

    def release(self) -> None:
        self._cells.unpersist()

    def _vectors(self, rows: Sequence[tuple[int, float, float]]) -> np.ndarray:
        """Full standardised vectors."""
        out = np.tile(np.append(self._off, [0.0, 0.0]), (len(rows), 1))
        for vector, (pidx, zs, zt) in zip(out, rows):
            if pidx < len(self._on):
                vector[pidx] = self._on[pidx]
            vector[-2:] = zs, zt
        return out

    def totals(self, centres: dict[int, np.ndarray]) -> dict[int, tuple[np.ndarray, np.ndarray, float]]:
        """For each run: the rows nearest to each centre, the sums of their vectors, and the cost."""
        places = {r: _Centres(c, self._off, self._on) for r, c in centres.items()}
        ends = np.cumsum([len(c) for c in centres.values()]).tolist()
        of_run = {r: slice(end - len(c), end) for (r, c), end in zip(centres.items(), ends)}
        width = len(self._off) + 1

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((4, ends[-1], width))
            for cells in _Cells.read(batches):
                for r, part in of_run.items():
                    near, rows, near_row = places[r].nearest(cells)
                    whole = np.ones(len(near), bool)
                    whole[cells.cell[rows]] = False
                    pidx, n = cells.pidx[whole], cells.rows[whole]
                    cost = cells.scatter[whole] + n * places[r].squared(near[whole], pidx, cells.means[:, whole])
                    pidx_row, points = cells.pidx[cells.cell[rows]], cells.points[:, rows]
                    cost_row = places[r].squared(near_row, pidx_row, points)
                    key = np.concatenate([near[whole] * width + pidx, near_row * width + pidx_row])
                    values = np.hstack([[n, *cells.sums[:, whole], cost], [np.ones(len(rows)), *points, cost_row]])
                    for out, value in zip(total[:, part], values):
                        out += np.bincount(key, value, out.size).reshape(out.shape)
            centre, pidx = np.nonzero(total[0])
            yield pa.RecordBatch.from_arrays(
                [pa.array(centre), pa.array(pidx), *map(pa.array, total[:, centre, pidx])],
                names=["centre", "pidx", "n", "size", "duration", "cost"])

        parts = self._cells.mapInArrow(run, "centre long, pidx long, n double, size double, duration double, cost double")
        summed = parts.groupBy("centre", "pidx").agg(*[F.sum(c).alias(c) for c in ("n", "size", "duration", "cost")])
        table = np.array([tuple(r) for r in summed.collect()], float).reshape(-1, 6)
        centre, pidx = table[:, :2].T.astype(int)
        count = ends[-1]
        on = np.zeros((count, width))
        on[centre, pidx] = table[:, 2]
        rows, size, duration, cost = (np.bincount(centre, values, count) for values in table[:, 2:].T)
        on = on[:, :-1]
        sums = np.column_stack([on * self._on + (rows[:, None] - on) * self._off, size, duration])
        return {r: (rows[part], sums[part], float(cost[part].sum())) for r, part in of_run.items()}

    def _far_rows(self, centres: dict[int, np.ndarray], count: int, seed: int) -> DataFrame:
        """``count`` random rows for each run, likelier the farther they are from its centres."""
        places = {r: _Centres(c, self._off, self._on) for r, c in centres.items()}

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            random = np.random.default_rng([seed, TaskContext.get().partitionId()])
            kept = {r: np.empty((4, 0)) for r in centres}
            for cells in _Cells.read(batches):
                pidx = cells.pidx[cells.cell]
                for r, place in places.items():
                    near, rows, near_row = place.nearest(cells)
                    near = near[cells.cell]
                    near[rows] = near_row
                    # The least of exponential waiting times: a draw in proportion to the squared distance.
                    wait = random.exponential(size=len(pidx)) / np.maximum(place.squared(near, pidx, cells.points), 1e-300)
                    first = wait < (kept[r][0, -1] if kept[r].shape[1] == count else np.inf)
                    if first.any():
                        both = np.hstack([kept[r], [wait[first], pidx[first], *cells.points[:, first]]])
                        kept[r] = both[:, np.argsort(both[0])[:count]]
            for r, (wait, pidx, size, duration) in kept.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(wait), r)), pa.array(wait), pa.array(pidx.astype(np.int32)), pa.array(size), pa.array(duration)],
                    names=["run", "wait", "_pidx", "_zs", "_zt"])

        drawn = self._cells.mapInArrow(run, "run long, wait double, _pidx int, _zs double, _zt double")
        rank = F.row_number().over(Window.partitionBy("run").orderBy("wait"))
        return drawn.withColumn("_rank", rank).where(F.col("_rank") <= count)

    def start(self, k: int, runs: int, seed: int) -> dict[int, np.ndarray]:
        """First centres of every run by k-means||: fewer than ``k`` if fewer vectors differ."""
        first = [tuple(r) for r in self._rows.orderBy(F.rand(seed)).limit(runs).collect()]
        # Insertion order keeps the candidates reproducible; a vector is a candidate once.
        candidates = {r: {first[r % len(first)]: None} for r in range(runs)}
        step, looking = 0, set(candidates)
        while looking:
            centres = {r: self._vectors(list(candidates[r])) for r in sorted(looking)}
            before = {r: len(candidates[r]) for r in looking}
            for far in self._far_rows(centres, OVERSAMPLING * k, seed + step).collect():
                candidates[far.run][(far._pidx, far._zs, far._zt)] = None
            step += 1
            looking = {r for r in looking if len(candidates[r]) > before[r] and (step < START_STEPS or len(candidates[r]) < k)}
        vectors = {r: self._vectors(list(c)) for r, c in candidates.items()}
        weights = self.totals(vectors)
        return {r: _reduce(v, weights[r][0], k, np.random.default_rng(seed + r)) for r, v in vectors.items()}


def _reduce(candidates: np.ndarray, weights: np.ndarray, k: int, random: np.random.Generator) -> np.ndarray:
    """``k`` centres of weighted candidates, by k-means++ and Lloyd rounds."""
    if len(candidates) <= k:
        return candidates
    apart = lambda centres: ((candidates[:, None] - centres) ** 2).sum(axis=2)
    chosen = [random.choice(len(candidates), p=weights / weights.sum())]
    while len(chosen) < k:
        # A candidate that no row is nearest to still counts a little, so that k can be found.
        chance = apart(candidates[chosen]).min(axis=1) * np.maximum(weights, 1e-9)
        chosen.append(random.choice(len(candidates), p=chance / chance.sum()))
    centres = candidates[chosen]
    for _ in range(CANDIDATE_ROUNDS):
        nearest = apart(centres).argmin(axis=1)
        moved = centres.copy()
        for j in range(k):
            if weights[nearest == j].sum() > 0:
                moved[j] = np.average(candidates[nearest == j], axis=0, weights=weights[nearest == j])
        if np.array_equal(moved, centres):
            break
        centres = moved
    return centres


def fit_runs(ts: TrainingSet, k: int, runs: int, tol: float, max_iter: int, seed: int) -> list[tuple[np.ndarray, float]]:
    """Centres and cost (sum of squared distances) of every run."""
    passes = KMeansRuns(ts)
    try:
        centres = passes.start(k, runs, seed)
        moving = set(centres)
        for _ in range(max_iter):
            for r, (rows, sums, _) in passes.totals({r: centres[r] for r in sorted(moving)}).items():
                # A centre without rows stays where it is.
                means = np.where(rows[:, None] > 0, sums / np.maximum(rows, 1)[:, None], centres[r])
                if ((means - centres[r]) ** 2).sum(axis=1).max() <= tol**2:
                    moving.discard(r)
                centres[r] = means
            if not moving:
                break
        costs = passes.totals(centres)
        return [(centres[r], costs[r][2]) for r in range(runs)]
    finally:
        passes.release()
