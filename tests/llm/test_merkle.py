"""The Merkle manifest against a tree that is built level by level."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from xferwatch.llm import merkle, queries

FIELDS = "doc_id long, lang string, text string, root string, tree string, place long"


def node(*children: str) -> str:
    return sha256("".join(children).encode()).hexdigest()


def root_and_paths(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and each leaf's siblings from the lowest level up."""
    places, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for path, place in zip(paths, places):
            path += nodes[place ^ 1 : (place ^ 1) + 1]
        places = [p // 2 for p in places]
        nodes = [node(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


@pytest.mark.parametrize("leaves", [1, 2, 3, 5, 8, 11])
def test_a_growing_tree_equals_one_built_at_once(leaves):
    digests = [sha256(bytes([i])).digest() for i in range(leaves)]
    tree = merkle.GrowingTree(leaves, (leaves - 1).bit_length())
    for digest in digests:
        tree.append(digest)
    top, witnesses = tree.close()
    root, paths = root_and_paths([d.hex() for d in digests])
    assert top.hex() == root
    assert [[s.hex() for s in merkle.siblings(w)] for w in witnesses] == paths
    assert all(merkle.fold(d, w) == top for d, w in zip(digests, witnesses))


def test_every_witness_leads_to_the_root_over_blocks_and_languages(spark):
    rows = [(i, ["de", None, "en", "é", ""][0 if i % 3 else i % 5], f"text {i}") for i in range(300)]
    rows += [(7, "de", "text 7"), (None, "de", None), (400, "lone", "")]
    docs = spark.createDataFrame([(*r, "clash", "clash", 1) for r in rows], FIELDS)
    leaves = docs.withColumn("leaf", merkle.record_digest("doc_id", "text"))
    # Blocks of four leaves make several levels.
    found = merkle.build_manifest(leaves, "lang", ["doc_id"], "leaf", block_height=2)
    found = found.withColumn("folded", merkle.folded_root("leaf", "witness")).collect()

    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    digest = lambda i, text: node(field(i), field(text))
    subroots = {}
    for lang in [None, *sorted({r[1] for r in rows} - {None}, key=str.encode)]:
        own = sorted((r for r in rows if r[1] == lang), key=lambda r: -1 if r[0] is None else r[0])
        subroots[lang] = root_and_paths([digest(i, text) for i, _, text in own])[0]
    root = root_and_paths(list(subroots.values()))[0]
    assert len(found) == len(rows)
    for r in found:
        assert (r.leaf.hex(), r.subroot.hex(), r.root.hex()) == (digest(r.doc_id, r.text), subroots[r.lang], root)
        assert r.folded == r.root and (r.tree, r.place) == ("clash", 1)


def test_an_empty_table_has_no_root(spark):
    docs = spark.createDataFrame([], FIELDS).withColumn("leaf", merkle.record_digest("text"))
    assert merkle.build_manifest(docs, "lang", ["doc_id"], "leaf").count() == 0


def test_only_altered_documents_fail_their_proof(spark, odd):
    proofs = queries.merkle_proofs(spark, odd)
    changed = spark.read.parquet(f"{odd}/documents.parquet").select(
        "doc_id", ((F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0) & F.col("n_chars").isNotNull()).alias("changed"))
    assert proofs.count() == changed.count()
    assert proofs.join(changed, "doc_id").where("verified = changed").isEmpty()
