"""Token ids of whole documents in packed binary files, in the order of the documents' ids.

See ``packed_ids`` for the format.  The files are written through Spark's text writer,
which copies bytes as they are.  So any file system will do that Spark can write to, and
a task that is lost or run twice leaves no half-written file.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from .packed_ids import TRAILER, IdFile, IdFileWriter, Trailer

VOCABULARY = "word_bpe_49k.json"

# Id that ends each document.
END_ID = 2

# Text in one file, about.
TEXT_BYTES_PER_FILE = 32 << 20

# Stands for a document without an id.
_NO_ID = -(2**63)

# Words whose ids a task remembers before it forgets those that it no longer meets.
_REMEMBERED_WORDS = 200_000

# Bytes of documents whose words are looked up together, about.
_TOGETHER = 8 << 20

# New words that are encoded at once.  The tokenizers library needs some hundred bytes for each of their tokens.
_LEARNED_TOGETHER = 10_000

# Letters with or without marks after them.  The vocabulary takes either as a token's text of its
# own, and the letters need none of its other steps: their small forms are single letters.
_PLAIN = re.compile(r"([a-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")

# Texts with these are not taken apart: letters whose small form depends on the rest of
# the text or is longer, and what may be a special token.
_WHOLE = r"[İΣ]|<\|"


class WordIds:
    """Ids of texts, put together from the remembered ids of their words.

    The vocabulary ignores case, drops white space and joins nothing across it.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._letters = Tokenizer(self._tokenizer.model)
        self._letters.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        suffix, vocabulary = self._tokenizer.model.end_of_word_suffix, self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        whole = pc.match_substring_regex(texts, _WHOLE)
        words = pc.ascii_split_whitespace(pc.ascii_lower(pc.if_else(whole, "", texts)))
        ends, used = words.offsets.to_numpy(), words.values.dictionary_encode()
        del words
        distinct = used.dictionary.to_pylist()
        if len(self._known) > _REMEMBERED_WORDS:
            self._known = {w: self._known[w] for w in distinct if w in self._known}
        new = [w for w in distinct if w not in self._known]
        for i in range(0, len(new), _LEARNED_TOGETHER):
            self._learn(new[i : i + _LEARNED_TOGETHER])
        # Arrow puts the words' ids one after the other, without an index for each id.
        found = pa.array([self._known[w] for w in distinct], pa.large_binary()).take(used.indices)
        _, places, data = found.buffers()
        ids = np.split(np.frombuffer(data or b"", "<u4"), np.frombuffer(places, np.int64)[ends[1:-1]] // 4)
        for i in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
            ids[i] = np.array(self._tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, "<u4")
        return ids

    def _learn(self, words: list[str]) -> None:
        plain = {w: m.groups() for w in words if (m := _PLAIN.fullmatch(w))}
        self._learn_letters(list({letters for letters, _ in plain.values()}.difference(self._known)))
        others = {marks for _, marks in plain.values()}.union(w for w in words if w not in plain)
        self._learn_others(list(others.difference(self._known)))
        self._known.update((w, self._known[letters] + self._known[marks]) for w, (letters, marks) in plain.items() if marks)

    def _learn_letters(self, words: list[str]) -> None:
        [found] = self._letters.encode_batch_fast([" ".join(words).lower()], add_special_tokens=False)
        ids = np.array(found.ids, "<u4")
        self._remember(words, ids, np.append(0, np.flatnonzero(self._ends_word[ids]) + 1))

    def _learn_others(self, words: list[str]) -> None:
        found = self._tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        self._remember(words, np.array(found.ids, "<u4"), np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(words) + 1)))

    def _remember(self, words: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        places = (4 * ends).tolist()
        self._known.update(zip(words, map(ids.tobytes().__getitem__, map(slice, places[:-1], places[1:])), strict=True))


_word_ids: dict[str, WordIds] = {}


def word_ids(path: str) -> WordIds:
    """The ids of a vocabulary file, loaded once per Python worker."""
    if path not in _word_ids:
        _word_ids[path] = WordIds(path)
    return _word_ids[path]


def write_token_files(docs: DataFrame, folder: str, vocabulary: str | None = None, end_id: int = END_ID,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write the token ids of all texts to new files in ``folder``, which must not exist.

    A null text is an empty one and consists of ``end_id`` only.  Documents without an id
    come first; repeated ids are separate documents, side by side.  ``vocabulary`` is the
    path of a file of the tokenizers library, by default ``word_bpe_49k.json`` in the folder
    that the environment variable TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    order = [F.col("id"), F.xxhash64("text")]
    ordered = texts.repartitionByRange(1 + size // TEXT_BYTES_PER_FILE, *order).sortWithinPartitions(*order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, end = None, np.array([end_id], np.uint32)
        rows = lambda part: pa.RecordBatch.from_arrays([pa.array([part], pa.binary())], names=["part"])
        for batch in batches:
            writer = writer or IdFileWriter(TaskContext.get().partitionId())
            step = max(1, _TOGETHER * batch.num_rows // max(1, batch.nbytes))
            for i in range(0, batch.num_rows, step):
                some = batch.slice(i, step)
                yield from map(rows, writer.add(some.column(0).fill_null(_NO_ID).to_pylist(),
                                                [np.append(one, end) for one in word_ids(vocabulary).encode(some.column(1))]))
        if writer:
            yield from map(rows, writer.close())

    ordered.mapInArrow(run, "part binary").select(F.col("part").cast("string")).write.text(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's ``doc_id``, ``start`` (the ids of all documents before it), ``n_tokens``
    and ``ids``, as little-endian unsigned 32-bit integers."""
    files = spark.read.format("binaryFile").load(folder).where("length > 0")
    # One short record of each file reaches the driver.
    ends = [Trailer.of(bytes(r[0])) for r in files.select(F.expr(f"substring(content, -{TRAILER.size + 1})")).collect()]
    ends.sort(key=lambda t: t.part)
    before = dict(zip((t.part for t in ends), accumulate((t.ids for t in ends), initial=0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                file = IdFile(memoryview(content.as_buffer()))
                for a, b in file.runs():
                    firsts, counts = file.firsts[a:b], file.counts[a:b]
                    ids = file.ids(int(firsts[0]), int(firsts[-1] + counts[-1])).astype("<u4")
                    ends = np.append(0, np.cumsum(counts * 4)).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(file.documents[a:b], mask=file.documents[a:b] == _NO_ID), pa.array(firsts + before[file.trailer.part]), pa.array(counts),
                         pa.Array.from_buffers(pa.binary(), b - a, [None, pa.py_buffer(ends), pa.py_buffer(ids)])],
                        names=["doc_id", "start", "n_tokens", "ids"])

    return files.select("content").mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
