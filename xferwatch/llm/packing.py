"""Pack documents into training windows, each with its lexically closest company.

A document fills as many whole windows as it can.  What remains of it is a tail, and
tails share windows: each shard has a BM25 inverted index over the token ids of its
documents; a seed tail asks it for its document's neighbours, and their unused tails
fill the window greedily, the last one cut to fit.  Only the last window of a shard can
be short.

What a document is about follows from its whole text, not from its tail.  Token
frequencies are counted over all documents; there is one for each id of the vocabulary,
so they are bounded and travel to every task.  Documents are dealt to shards by their
most telling tokens, which brings related ones together and splits any group, however
large.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..settings import checkpoint_root
from .tokens import encoder

_IDS = 1 << 16

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
_TOKENIZED = "doc_id long, doc_tokens long, sums array<long>, tail binary, tokens binary, counts binary"
_TOKENIZED_NAMES = [field.split()[0] for field in _TOKENIZED.split(", ")]


@dataclass(frozen=True)
class PackingRule:
    """Window length, the id that ends a document, and the retrieval's settings."""

    window: int = 1024
    end_id: int = 0
    # Documents in one inverted index, about.
    shard_documents: int = 4_000
    # Distinct tokens by which the index knows a document, the most telling ones.
    indexed_tokens: int = 1024
    # Tokens of the seed that the index is asked for, the most telling ones.
    query_tokens: int = 24
    saturation: float = 1.2
    length_weight: float = 0.75


def _checksum(ids: np.ndarray) -> int:
    return crc32(ids.astype("<u4").tobytes())


def _tokenized(docs: DataFrame, folder: str, rule: PackingRule) -> DataFrame:
    """Each document's token count, checksums of its whole windows, the ids of its tail, and
    the distinct ids of its whole text with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(folder).encode
        for batch in batches:
            sizes, sums, tails, tokens, counts = [], [], [], [], []
            for text in batch.column(1):
                ids = np.append(encode(text.as_py() or ""), np.uint16(rule.end_id))
                whole = len(ids) // rule.window * rule.window
                sizes.append(len(ids))
                sums.append([_checksum(ids[i : i + rule.window]) for i in range(0, whole, rule.window)])
                tails.append(ids[whole:].tobytes())
                distinct, times = np.unique(ids, return_counts=True)
                tokens.append(distinct.astype("<u2").tobytes())
                counts.append(times.astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(sums, pa.list_(pa.int64())),
                                              *(pa.array(c, pa.binary()) for c in (tails, tokens, counts))], names=_TOKENIZED_NAMES)

    return docs.mapInArrow(run, _TOKENIZED)


def _rarity(tokenized: DataFrame) -> np.ndarray:
    """Inverse document frequency of every token id over all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, documents = np.zeros(_IDS, np.int64), 0
        for batch in batches:
            documents += batch.num_rows
            counts += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u2"), minlength=_IDS)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(seen, -1)), pa.array(np.append(counts[seen], documents))], names=["token", "documents"])

    summed = tokenized.select("tokens").mapInArrow(run, "token long, documents long").groupBy("token").agg(F.sum("documents").alias("documents"))
    counts = np.zeros(_IDS + 1)
    for token, documents in summed.collect():
        counts[token] = documents
    return np.log(1 + (counts[-1] - counts[:-1] + 0.5) / (counts[:-1] + 0.5)).astype(np.float32)


def _with_lead(tokenized: DataFrame, rarity, rule: PackingRule) -> DataFrame:
    """Add each document's three most telling tokens, by frequency in it and rarity
    elsewhere, and keep the counts of those that the index needs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leads, kept, kept_counts = [], [], []
            for ids, times in zip(batch.column("tokens").to_pylist(), batch.column("counts").to_pylist()):
                tokens, counts = np.frombuffer(ids, "<u2"), np.frombuffer(times, "<u4")
                best = np.argsort(-np.log1p(counts) * rarity.value[tokens], kind="stable")[: rule.indexed_tokens]
                leads.append(tokens[best[:3]].tolist())
                kept.append(tokens[best].tobytes())
                kept_counts.append(counts[best].tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(kept, pa.binary()), pa.array(kept_counts, pa.binary()),
                                              pa.array(leads, pa.list_(pa.int64()))], names=[*_TOKENIZED_NAMES, "lead"])

    return tokenized.mapInArrow(run, _TOKENIZED + ", lead array<long>")


class DocumentIndex:
    """BM25 inverted index over the documents of one shard, from each one's distinct
    tokens, their counts, and its length."""

    def __init__(self, tokens: list[np.ndarray], counts: list[np.ndarray], lengths: np.ndarray, rarity: np.ndarray, rule: PackingRule):
        sizes = [len(t) for t in tokens]
        document = np.repeat(np.arange(len(tokens)), sizes)
        token, counts = np.concatenate(tokens), np.concatenate(counts)
        norm = rule.saturation * (1 - rule.length_weight + rule.length_weight * lengths / max(1.0, lengths.mean()))
        weight = rarity[token] * counts * (rule.saturation + 1) / (counts + norm[document])
        self._tokens, self._weights = token, weight
        self._bounds = np.append(0, np.cumsum(sizes))
        by_token = np.argsort(token, kind="stable")
        self._starts = np.append(0, np.cumsum(np.bincount(token, minlength=_IDS)))
        self._documents, self._scores = document[by_token], weight[by_token]
        self._size, self._asked = len(tokens), rule.query_tokens

    def neighbours(self, seed: int, free: np.ndarray) -> np.ndarray:
        """Free documents that share a telling token with the seed, best first."""
        own = slice(self._bounds[seed], self._bounds[seed + 1])
        asked = self._tokens[own][np.argsort(-self._weights[own], kind="stable")[: self._asked]]
        spans = [slice(self._starts[t], self._starts[t + 1]) for t in asked]
        if not spans:
            return np.empty(0, np.int64)
        score = np.bincount(np.concatenate([self._documents[s] for s in spans]),
                            np.concatenate([self._scores[s] for s in spans]), self._size) * free
        found = np.flatnonzero(score > 0)
        return found[np.argsort(-score[found], kind="stable")]


def fill_windows(tails: list[np.ndarray], index: DocumentIndex, rule: PackingRule) -> list[list[tuple[int, int, int]]]:
    """Windows of (tail, first id, end) pieces; each id lies in exactly one piece."""
    used, free = np.zeros(len(tails), np.int64), np.array([len(t) > 0 for t in tails])
    windows = []
    next_free = 0
    while True:
        while next_free < len(tails) and not free[next_free]:
            next_free += 1
        if next_free == len(tails):
            return windows
        seed, room, window = next_free, rule.window, []

        def take(tail: int) -> None:
            nonlocal room
            end = min(len(tails[tail]), int(used[tail]) + room)
            window.append((tail, int(used[tail]), end))
            room -= end - int(used[tail])
            used[tail] = end
            free[tail] = end < len(tails[tail])

        take(seed)
        for tail in index.neighbours(seed, free) if room else ():
            take(int(tail))
            if room == 0:
                break
        position = next_free
        while room and position < len(tails):
            if free[position]:
                take(position)
            position += 1
        windows.append(window)


def pack(docs: DataFrame, tokenizer_folder: str | None = None, rule: PackingRule = PackingRule(),
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The pieces of all documents, with their sequence and their place in it.

    A piece is ``length`` ids of a document from its id number ``start``.  Each document
    ends with ``end_id``, so a null or empty text is a piece of one id.  The vocabulary's
    folder defaults to the environment variable TOKENIZER_DIR.  Repeated rows are packed
    each on its own.
    """
    checkpoint_root(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    tokenized = _tokenized(docs.select(F.col(id_column).cast("long"), text_column), folder, rule).checkpoint()
    rarity = context.broadcast(_rarity(tokenized))
    shards = max(1, round(tokenized.count() / rule.shard_documents))
    order = [F.get("lead", F.lit(0)), F.get("lead", F.lit(1)), F.get("lead", F.lit(2)), F.xxhash64("doc_id"), F.col("doc_id"), F.crc32("tail")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        held: list[dict] = []
        for batch in batches:
            held.extend(batch.to_pylist())
            while len(held) >= 2 * rule.shard_documents:
                packed, sequence = _shard(held[: rule.shard_documents], rarity.value, sequence, rule)
                del held[: rule.shard_documents]
                yield packed
        if held:
            yield _shard(held, rarity.value, sequence, rule)[0]

    return (_with_lead(tokenized, rarity, rule).repartitionByRange(shards, *order).sortWithinPartitions(*order)
            .select(*_TOKENIZED_NAMES).mapInArrow(run, PIECES))


def _shard(rows: list[dict], rarity: np.ndarray, sequence: int, rule: PackingRule) -> tuple[pa.RecordBatch, int]:
    pieces = []
    for row in rows:
        for i, checksum in enumerate(row["sums"]):
            pieces.append((row["doc_id"], i * rule.window, rule.window, checksum, row["doc_tokens"], sequence, 0))
            sequence += 1
    tails = [np.frombuffer(row["tail"], "<u2") for row in rows]
    index = DocumentIndex([np.frombuffer(row["tokens"], "<u2") for row in rows], [np.frombuffer(row["counts"], "<u4") for row in rows],
                          np.array([row["doc_tokens"] for row in rows]), rarity, rule)
    for window in fill_windows(tails, index, rule):
        offset = 0
        for tail, first, end in window:
            row = rows[tail]
            before = len(row["sums"]) * rule.window
            pieces.append((row["doc_id"], before + first, end - first, _checksum(tails[tail][first:end]), row["doc_tokens"], sequence, offset))
            offset += end - first
        sequence += 1
    names = [field.split()[0] for field in PIECES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*pieces)], names=names), sequence
