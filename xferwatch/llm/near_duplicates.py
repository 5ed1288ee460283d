"""Near-duplicate documents: a Hamming join over MinHash signatures.

Two documents are linked when the Jaccard similarity of their word-shingle sets
reaches a threshold; the connected components of the links are the classes.

Each set gets a signature of b-bit MinHash symbols, so that two sets of similarity
J differ in about ``(1 - J)`` of the symbols.  The signature is split into chunks.
By the pigeonhole principle, two signatures that differ in fewer than
``chunks * (chunk_errors + 1)`` symbols have a chunk with at most ``chunk_errors``
differences; enumerating which symbols of a chunk are left out turns that chunk
into equal keys.  So the equality join on these keys finds every pair below this
signature distance.  With the defaults (10 chunks of 6 symbols, one error each) a
pair at similarity 0.8 shares no key with probability 2e-5, less above it.

Groups stay linear: equal sets are one node, and every bucket links its members to
one centre instead of to each other.  Members that this leaves outside a bucket's largest
component are compared with another member of it in every bucket they share.  For what
still lies in different components, a prefix-filtered set join finds the links that the centres missed: two
sets that are similar enough share one of their rarest shingles.  Every link is
confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..settings import checkpoint_root
from .batches import released
from .components import components
from .shingles import blank_separated_words, mix, shingle_set

# Shingles whose permutations are held in memory at once.
_BLOCK = 4096


@dataclass(frozen=True)
class NearDuplicateRule:
    """What counts as a near duplicate, and how the signatures look for it."""

    shingle_words: int = 5
    min_similarity_percent: int = 80
    chunks: int = 10
    chunk_symbols: int = 6
    chunk_errors: int = 1
    symbol_bits: int = 16
    words: Callable[[str | None], list[bytes]] = blank_separated_words


def _permutations(count: int) -> tuple[np.ndarray, np.ndarray]:
    seed = mix(np.arange(1, 2 * count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return seed[:count] | np.uint64(1), seed[count:]


def signature(shingles: np.ndarray, count: int, symbol_bits: int) -> np.ndarray:
    """``count`` MinHash symbols of a set of shingle hashes, ``symbol_bits`` bits each."""
    a, b = _permutations(count)
    least = np.full(count, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), _BLOCK):
        block = shingles[i : i + _BLOCK]
        np.minimum(least, (a[:, None] * block[None, :] + b[:, None]).min(axis=1), out=least)
    return mix(least) & np.uint64((1 << symbol_bits) - 1)


def chunk_keys(signatures: np.ndarray, rule: NearDuplicateRule) -> np.ndarray:
    """Join keys of each signature row: for every chunk, its symbols with every
    choice of ``chunk_errors`` of them left out."""
    kept = np.array(list(combinations(range(rule.chunk_symbols), rule.chunk_symbols - rule.chunk_errors)))
    parts = signatures.reshape(len(signatures), rule.chunks, rule.chunk_symbols)[:, :, kept]
    total = np.arange(rule.chunks * len(kept), dtype=np.uint64).reshape(1, rule.chunks, len(kept))
    total = np.repeat(total, len(signatures), axis=0)
    for i in range(parts.shape[3]):
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, :, i])
    return total.reshape(len(signatures), -1).view(np.int64)


def _symbol_type(rule: NearDuplicateRule) -> np.dtype:
    return np.min_scalar_type((1 << rule.symbol_bits) - 1)


def _fingerprints(docs: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Per row of (id, text): set size, a 128-bit digest of the set, and its signature's symbols as bytes."""
    symbols = rule.chunks * rule.chunk_symbols
    narrow = _symbol_type(rule)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            texts = batch.column(1)
            sizes, digests, signatures = [], [], []
            for text in texts:
                found = shingle_set(rule.words(text.as_py()), rule.shingle_words)
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                signatures.append(signature(found, symbols, rule.symbol_bits).astype(narrow).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary())],
                names=["id", "n_shingles", "digest", "signature"])

    return docs.mapInArrow(run, "id long, n_shingles long, digest binary, signature binary")


def _buckets(signed: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """One row (id, n_shingles, key) for each join key of the rows (id, n_shingles, signature)."""
    symbols, narrow = rule.chunks * rule.chunk_symbols, _symbol_type(rule)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in released(batches) if b.num_rows):
            packed = b"".join(batch.column(2).to_pylist())
            keys = chunk_keys(np.frombuffer(packed, narrow).reshape(-1, symbols).astype(np.uint64), rule)
            row = np.repeat(np.arange(len(keys)), keys.shape[1])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), pa.array(keys.ravel())],
                                             names=["id", "n_shingles", "key"])

    return signed.mapInArrow(run, "id long, n_shingles long, key long")


def _shingle_sets(docs: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            sets = [shingle_set(rule.words(t.as_py()), rule.shingle_words).view(np.int64) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"])

    return docs.mapInArrow(run, "id long, shingles array<long>")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose full shingle sets reach the similarity."""
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb")), "b")
            .select("a", "b", "sa", "sb"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = x.values, y.values
                joined = np.concatenate([x.to_numpy(), y.to_numpy()])
                joined.sort(kind="stable")
                common = int(np.count_nonzero(joined[1:] == joined[:-1]))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.mapInArrow(run, "a long, b long")


def _rare_shingle_pairs(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs from different components that may be similar, by their rare shingles.

    Sets of n and m elements reach the similarity with ``common = ceil(percent * (n + m) /
    (100 + percent))`` shared ones.  When all sets are sorted by one common order, the first
    shared element then has rank ``n - common + 1`` at most in one set, and ``m - common + 1``
    in the other.  Sorting rare shingles first keeps the groups small.
    """
    elements = placed.join(sets, "id").select("id", "component", "n_shingles", F.explode("shingles").alias("shingle"))
    frequent = elements.groupBy("shingle").agg(F.count("*").alias("documents"))
    by_rarity = Window.partitionBy("id").orderBy("documents", "shingle")
    # The smallest set that can reach the similarity has ``percent`` of the elements, all of them shared.
    rare = (elements.join(frequent, "shingle").withColumn("rank", F.row_number().over(by_rarity))
            .where(f"rank <= n_shingles - (n_shingles * {percent} + 99) div 100 + 1 and documents > 1"))
    mixed = rare.groupBy("shingle").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y").select("shingle")
    rare = rare.join(mixed, "shingle").select("shingle", "id", "component", "n_shingles", "rank").checkpoint()
    common = f"({percent} * (a.n_shingles + b.n_shingles) + {99 + percent}) div {100 + percent}"
    return (rare.alias("a").join(rare.alias("b"), F.expr(
                "a.shingle = b.shingle and a.id < b.id and a.component != b.component and "
                f"a.rank <= a.n_shingles - {common} + 1 and b.rank <= b.n_shingles - {common} + 1"))
            .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct())


def _near_in_size(n: str, m: str, percent: int) -> str:
    return f"100 * least({n}, {m}) >= {percent} * greatest({n}, {m})"


def _edges(found: DataFrame) -> DataFrame:
    return found.select(F.col("node").alias("a"), F.col("component").alias("b"))


def _apart(members: DataFrame, found: DataFrame) -> DataFrame:
    """Members, with their component, of the buckets that hold more than one component."""
    placed = (members.join(found.withColumnRenamed("node", "id"), "id", "left")
              .select("key", "id", "n_shingles", F.coalesce("component", "id").alias("component")))
    split = placed.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y").select("key")
    return placed.join(split, "key")


def _pairs_with_largest(apart: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Pair the members outside a bucket's largest component with one member of it.

    Each bucket picks its own, by hash.  A text shares many buckets with a large group,
    so it meets many of the group, and the pairs grow with the members.
    """
    sizes = found.groupBy("component").agg(F.count("*").alias("size"))
    chosen = (apart.join(sizes, "component", "left").groupBy("key")
              .agg(F.max_by(F.struct("id", "n_shingles", "component"), F.struct("size", F.xxhash64("id", "key"))).alias("other")))
    return (apart.join(chosen, "key").where("component != other.component").where(_near_in_size("n_shingles", "other.n_shingles", percent))
            .select(F.col("other.id").alias("a"), F.col("id").alias("b")).distinct())


def _moved(found: DataFrame, apart: DataFrame, met: DataFrame) -> DataFrame:
    """Components of the nodes after each one that has met others moved into one of those.

    This takes one step and not as many as the longest chain.  Nodes of equal component
    are linked, while linked ones may still differ, which costs the next search some work
    and no results.
    """
    placed = apart.select("id", "component").distinct()
    moves = (met.join(placed.select(F.col("id").alias("a"), F.col("component").alias("into")), "a")
             .join(placed.select(F.col("id").alias("b"), "component"), "b")
             .groupBy("component").agg(F.min("into").alias("into")))
    return placed.join(moves, "component", "left").select(F.col("id").alias("node"), F.coalesce("into", "component").alias("component"))


def near_duplicate_classes(docs: DataFrame, rule: NearDuplicateRule = NearDuplicateRule(),
                           id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Size of each document's shingle set and its class.

    Returns ``id``, ``n_shingles`` and ``component_id``, the smallest id that the
    document reaches over links, itself included.  A text that is null, empty or
    without words has no shingles and links with nothing.  A row without an id
    stays alone and has no class id.  Ids are expected to be unique; rows that share
    one are linked as one document.  Other columns are not read.
    """
    checkpoint_root(docs.sparkSession)
    percent = rule.min_similarity_percent
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    prints = _fingerprints(texts, rule).checkpoint()
    filled = prints.where("id is not null and digest is not null")
    equal_sets = filled.groupBy("digest").agg(F.min(F.struct("id", "n_shingles", "signature")).alias("first"))
    buckets = _buckets(equal_sets.select("first.id", "first.n_shingles", "first.signature"), rule)
    shared = buckets.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    members = buckets.join(shared, "key").checkpoint()
    sets = _shingle_sets(texts.join(members.select("id").distinct(), "id", "left_semi"), rule).checkpoint()

    # The centre is the member with the most company in all its buckets, the most typical text.
    company = members.groupBy("id").agg(F.sum("members").alias("company"))
    centres = (members.join(company, "id").groupBy("key")
               .agg(F.max_by(F.struct("id", "n_shingles"), F.struct("company", "id")).alias("centre")))
    to_centre = (members.join(centres, "key").where("id != centre.id").where(_near_in_size("n_shingles", "centre.n_shingles", percent))
                 .select(F.col("centre.id").alias("a"), F.col("id").alias("b")).distinct())
    found = components(_linked(to_centre, sets, percent))

    # Texts that only their bucket's centre is too far from meet another member in each bucket.
    apart = _apart(members, found).checkpoint()
    met = _linked(_pairs_with_largest(apart, found, percent), sets, percent).checkpoint()
    # Components only grow, so a bucket that lies in one now needs no second look.
    apart = _apart(apart.drop("component"), _moved(found, apart, met)).select("id", "component", "n_shingles").distinct().checkpoint()
    missed = _linked(_rare_shingle_pairs(apart, sets, percent), sets, percent)
    found = components(_edges(found).unionByName(met).unionByName(missed))

    classes = filled.groupBy("digest").agg(F.min("id").alias("node")).join(found, "node", "left")
    return (prints.drop("signature").join(classes, "digest", "left")
            .select("id", "n_shingles", F.coalesce("component", "node", "id").alias("component_id")))
