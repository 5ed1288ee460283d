"""Find benchmark items inside documents: MinHash containment search by item size.

A short item inside a long document has a tiny Jaccard similarity to the whole, so
items are partitioned by size, and a document is compared to each partition in
overlapping windows of about the items' size.  An item that a document holds in one
stretch then lies within a window and has a similarity of at least a third with it;
at 32 MinHash values such a pair goes unseen twice in 10^6 cases.  Every hit is
verified by how many of the item's shingles the whole document contains.

The items are a stated query set: they travel to the tasks in blocks of bounded size,
and every block reads the documents once.  Nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import released
from .shingles import mix, plain_words, shingle_hashes

# Places in a quick test of membership: so many for each value, and at most 2 to the power of these.
_PLACES_PER_VALUE = 1024
_PLACE_BITS = 20
_KNOWN_BITS = 24


def _bits(values: int, most: int) -> int:
    """Bits that pick a place among enough for ``values``, so that few values take little memory."""
    return min(most, (_PLACES_PER_VALUE * max(values, 1)).bit_length())


@dataclass(frozen=True)
class ContainmentRule:
    """Share of an item's shingles that a document must hold, and how items are searched."""

    shingle_words: int = 5
    min_contained_percent: int = 80
    hashes: int = 32
    # Item text that is sent to the tasks at once, in characters.
    block_chars: int = 20_000_000


class _SizePartition:
    """Items of ``size / 2 < n <= size`` shingles, by their MinHash values."""

    def __init__(self, size: int, members: list[tuple[int, np.ndarray]], factors: np.ndarray):
        self.step = max(1, size // 2)
        values = np.array([_permuted(shingles, factors).min(axis=1) for _, shingles in members])
        self.items = np.array([index for index, _ in members])
        self.order = np.argsort(values, axis=0)
        self.values = np.take_along_axis(values, self.order, axis=0)
        self.bits = _bits(len(members), _PLACE_BITS)
        self.seen = np.zeros((len(factors), 1 << self.bits), bool)
        for row, column in enumerate(values.T):
            self.seen[row, _place(column, self.bits)] = True

    def candidates(self, permuted: np.ndarray) -> set[int]:
        """Items that share a MinHash value with one of a document's windows."""
        parts = np.minimum.reduceat(permuted, np.arange(0, permuted.shape[1], self.step), axis=1)
        least = parts.copy()
        for shift in (1, 2):
            if parts.shape[1] > shift:
                np.minimum(least[:, :-shift], parts[:, shift:], out=least[:, :-shift])
        rows, columns = np.nonzero(np.take_along_axis(self.seen, _place(least, self.bits), axis=1))
        found = set()
        for row, value in set(zip(rows.tolist(), least[rows, columns].tolist())):
            column = self.values[:, row]
            first, last = np.searchsorted(column, np.uint64(value), "left"), np.searchsorted(column, np.uint64(value), "right")
            found.update(self.items[self.order[first:last, row]].tolist())
        return found


def _permuted(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return shingles[None, :] * factors[:, None] ^ (factors[:, None] >> np.uint64(7))


def _place(values: np.ndarray, bits: int) -> np.ndarray:
    return (values * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)).astype(np.int64)


def _partitions(items: list[np.ndarray], factors: np.ndarray) -> list[_SizePartition]:
    by_size: dict[int, list[tuple[int, np.ndarray]]] = {}
    for index, shingles in enumerate(items):
        if len(shingles):
            by_size.setdefault(1 << int(len(shingles) - 1).bit_length(), []).append((index, shingles))
    return [_SizePartition(size, members, factors) for size, members in sorted(by_size.items())]


def _blocks(items: DataFrame, id_column: str, text_column: str, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    """The items with words, one bounded block after the other."""
    block, chars = [], 0
    for item_id, text in items.select(id_column, text_column).where(F.col(text_column).isNotNull()).toLocalIterator():
        block.append((item_id, text))
        chars += len(text)
        if chars >= block_chars:
            yield block
            block, chars = [], 0
    if block:
        yield block


def contained_items(docs: DataFrame, items: DataFrame, rule: ContainmentRule = ContainmentRule(), doc_id: str = "doc_id",
                    doc_text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Pairs of a document and an item that it contains: (doc_id, item_id, shared, item_shingles).

    Words are compared without case and ASCII punctuation.  An item of fewer words than
    a shingle is one shingle, which only a text of just these words has.  Null and empty
    texts and items contain nothing and are contained in nothing.  Repeated rows are
    reported once for each row.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_id).cast("long"), F.col(doc_text))
    schema = "doc_id long, item_id long, shared long, item_shingles long"
    # An empty frame from Python rows would start a second set of Python workers on every executor.
    found = texts.limit(0).select(*(F.lit(None).cast("long").alias(field.split()[0]) for field in schema.split(", ")))
    for block in _blocks(items, item_id, item_text, rule.block_chars):
        found = found.unionByName(texts.mapInArrow(_search(spark.sparkContext.broadcast(block), rule), schema))
    return found


def _search(block, rule: ContainmentRule):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = mix(np.arange(1, rule.hashes + 1, dtype=np.uint64)) | np.uint64(1)
        sets = [np.unique(shingle_hashes(plain_words(text), rule.shingle_words)) for _, text in block.value]
        partitions = _partitions(sets, factors)
        # Most documents hold no shingle of any item, and need no search.
        unused = np.uint64(64 - _bits(sum(map(len, sets)), _KNOWN_BITS))
        known = np.zeros(1 << (64 - int(unused)), bool)
        for shingles in sets:
            known[shingles >> unused] = True
        for batch in released(batches):
            rows = []
            for doc, text in zip(batch.column(0), batch.column(1)):
                shingles = shingle_hashes(plain_words(text.as_py()), rule.shingle_words)
                if not known[shingles >> unused].any():
                    continue
                candidates: set[int] = set()
                for start in range(0, len(shingles), 50_000):
                    permuted = _permuted(shingles[start : start + 60_000], factors)
                    for partition in partitions:
                        candidates |= partition.candidates(permuted)
                for index in sorted(candidates):
                    shared = int(np.isin(sets[index], shingles).sum())
                    if 100 * shared >= rule.min_contained_percent * len(sets[index]):
                        rows.append((doc.as_py(), block.value[index][0], shared, len(sets[index])))
            columns = list(zip(*rows)) if rows else [[], [], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             names=["doc_id", "item_id", "shared", "item_shingles"])

    return run
