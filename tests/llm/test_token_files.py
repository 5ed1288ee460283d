"""Packed token ids: exact round trips of the blocks, the files and the whole job."""

from __future__ import annotations

import os
import random
import tracemalloc
from itertools import product
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from xferwatch.llm import token_files
from xferwatch.llm.packed_ids import BLOCK, IdFile, IdFileWriter, pack_blocks, unpack_blocks
from xferwatch.settings import scratch_dir


def library() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY))


@given(st.integers(0, 2**32 - 1), st.integers(0, 32), st.integers(0, 60), st.integers(0, 2**32))
@settings(max_examples=60, deadline=None)
def test_blocks_are_a_round_trip(least, width, outliers, seed):
    pick = np.random.default_rng(seed)
    ids = np.minimum(least + pick.integers(0, 2**width, 3 * BLOCK), 2**32 - 1)
    ids[pick.integers(0, 3 * BLOCK, outliers)] = pick.integers(0, 2**32, outliers)
    packed, lengths = pack_blocks(ids.astype(np.uint32))
    starts = np.cumsum(lengths) - lengths
    assert lengths.sum() == len(packed)
    assert (unpack_blocks(np.frombuffer(packed, np.uint8), starts) == ids).all()


def test_most_ids_take_the_bits_that_most_need():
    ids = np.arange(1000, 1000 + BLOCK, dtype=np.uint32)
    ids[5] = 60_000
    assert len(pack_blocks(ids)[0]) == 6 + BLOCK * 7 // 8 + 5


def test_a_file_gives_any_document_back():
    pick, writer = np.random.default_rng(3), IdFileWriter(4)
    documents = [pick.integers(0, 50_000, n).astype(np.uint32) for n in (0, 1, 700, 3, 127, 128, 40_000, 2)]
    parts = [*writer.add([5, 6, 7], documents[:3]), *writer.add([8, 9, 10, 11, 12], documents[3:]), *writer.close()]
    file = IdFile(b"".join(part + b"\n" for part in parts))
    assert file.documents.tolist() == list(range(5, 13)) and file.trailer.part == 4
    for first, count, ids in zip(file.firsts, file.counts, documents):
        assert (file.ids(int(first), int(first + count)) == ids).all()
    covered = [i for a, b in file.runs() for i in range(a, b)]
    assert covered == list(range(8))


def test_files_hold_all_texts_in_order(spark, monkeypatch):
    monkeypatch.setattr(token_files, "TEXT_BYTES_PER_FILE", 20_000)
    pick = random.Random(1)
    texts = [None, "", " \n ", "one", "Éa b\tc\x1cd ΑΣ Σ é <|endoftext|> it's 42", "w" * 3000, *(" ".join(pick.choices("some other Words 12 né".split(), k=300)) for _ in range(60))]
    rows = [(i, text, "clash") for i, text in enumerate(texts)] + [(3, "one", "clash"), (None, "no id", "clash")]
    pick.shuffle(rows)
    folder = scratch_dir(spark, "token-files-test")
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string, ids string"), folder)
    assert spark.read.format("binaryFile").load(folder).where("length > 0").count() > 2

    start, encode = 0, library().encode
    found = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert len(found) == len(rows)
    for r, (doc, text, _) in zip(found, sorted(rows, key=lambda r: -1 if r[0] is None else r[0])):
        ids = np.array(encode(text or "", add_special_tokens=False).ids + [token_files.END_ID], "<u4").tobytes()
        assert (r.doc_id, r.start, r.n_tokens, crc32(r.ids)) == (doc, start, len(ids) // 4, crc32(ids))
        start += r.n_tokens


def test_words_are_encoded_once_whatever_their_case_and_marks(monkeypatch):
    words = token_files.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY))
    letters, others = [], []
    for name, seen in (("_learn_letters", letters), ("_learn_others", others)):
        monkeypatch.setattr(words, name, lambda new, learn=getattr(words, name), seen=seen: seen.extend(new) or learn(new))
    texts = ["Haus haus, HAUS!! (haus) größe. größe$$$ größe", "haus; größe it's", ""]
    for _ in range(2):
        ids = words.encode(pa.array(texts))
        assert [i.tolist() for i in ids] == [library().encode(t, add_special_tokens=False).ids for t in texts]
    assert sorted(letters) == ["größe", "haus"]
    assert sorted(others) == ["", "!!", "$$$", "(haus)", ",", ".", ";", "it's"]


def test_encoding_needs_little_memory_beside_the_texts():
    words = token_files.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY))
    texts = pa.array([" ".join(random.Random(5).choices("some other Words 12 né".split(), k=100_000))] * 2)
    words.encode(texts)
    tracemalloc.start()
    try:
        words.encode(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < texts.nbytes


def test_new_words_are_encoded_a_few_at_a_time(monkeypatch):
    words = token_files.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY))
    learned, learn = [], words._learn_letters
    monkeypatch.setattr(words, "_learn_letters", lambda new: learned.append(len(new)) or learn(new))
    text = " ".join("".join(letters) for letters in product("abcdefghijklmnopqrstuvwxyz", repeat=4) if letters[0] < "c")
    [ids] = words.encode(pa.array([text]))
    assert ids.tolist() == library().encode(text, add_special_tokens=False).ids
    assert sum(learned) == 2 * 26**3 and max(learned) <= 10_000


def test_awkward_texts_get_the_ids_of_the_library():
    # Texts made up for this test from letters with unusual small forms, marks, spaces and special tokens.
    pieces = [*"abXYZ  \n\t\r\x0b\x1c\x85.,;:!?'_-$19éÉßÀ×÷ªµñΣσςİıǅŉﬁ中文дД\u0301\u0308\u200dÅK", "'s", " it's ", "<|endoftext|>", "<|ENDOFTEXT|>"]
    pick = random.Random(4)
    texts = ["".join(pick.choices(pieces[: pick.choice([30, len(pieces)])], k=pick.randint(0, 30))) for _ in range(5000)]
    words = token_files.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY))
    want = library().encode_batch(texts, add_special_tokens=False)
    assert all(ids.tolist() == found.ids for ids, found in zip(words.encode(pa.array(texts)), want, strict=True))


def test_an_empty_table_gives_no_documents(spark):
    folder = scratch_dir(spark, "token-files-test")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder)
    assert token_files.read_token_files(spark, folder).count() == 0


def test_other_files_are_refused():
    with pytest.raises(ValueError):
        IdFile(b"x" * 100)
