"""Merkle manifest of a dataset: one root over all rows, and a witness for each row.

A tree takes its leaves one after the other.  What has been appended forms open
subtrees of falling size, and every leaf of them holds a partial witness: the siblings
on its way up to its subtree's top.  When a sibling subtree is complete, the two become
one, and each leaf's witness is extended by the top of the other side.

Long trees are cut into aligned blocks that grow side by side.  The tops of the blocks
are appended to the next level in the same way, and a leaf's witness is extended by
that of its block.  So no task holds more than a block, whatever the size of a tree.

A node is the SHA-256 of its children's digests as hexadecimal text.  A node without a
sibling is hashed alone, up to the height at which one node is left.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from ..settings import checkpoint_root

# Leaves of a block: 2 to the power of this.
BLOCK_HEIGHT = 12

# A witness has one entry for each level: the side that the sibling is on, then its digest.
_ENTRY = 33
_ALONE, _LEFT, _RIGHT = 0, 1, 2


def record_digest(*columns: str) -> Column:
    """SHA-256 of a row's columns: each one ``-`` if null, else its length in bytes, ``:`` and its value."""
    values = [F.col(c).cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.unhex(F.sha2(F.concat(*fields), 256))


def node_digest(*children: bytes) -> bytes:
    return sha256("".join(c.hex() for c in children).encode()).digest()


@dataclass
class _Subtree:
    height: int
    first: int
    top: bytes


class GrowingTree:
    """A tree that takes one leaf at a time and keeps each leaf's witness so far."""

    def __init__(self, capacity: int, height: int):
        self._witnesses = np.zeros((capacity, height, _ENTRY), np.uint8)
        self._height, self._leaves = height, 0
        self._open: list[_Subtree] = []

    def append(self, leaf: bytes) -> None:
        self._open.append(_Subtree(0, self._leaves, leaf))
        self._leaves += 1
        self._join_equals()

    def _join_equals(self) -> None:
        while len(self._open) > 1 and self._open[-2].height == self._open[-1].height:
            right, left = self._open.pop(), self._open.pop()
            self._extend(left.first, right.first, left.height, _RIGHT, right.top)
            self._extend(right.first, self._leaves, left.height, _LEFT, left.top)
            self._open.append(_Subtree(left.height + 1, left.first, node_digest(left.top, right.top)))

    def _extend(self, first: int, end: int, level: int, side: int, sibling: bytes) -> None:
        self._witnesses[first:end, level] = np.frombuffer(bytes([side]) + sibling, np.uint8)

    def close(self) -> tuple[bytes, list[bytes]]:
        """The top at the tree's full height, and the witness of every leaf."""
        while self._open[-1].height < self._height:
            last = self._open.pop()
            self._open.append(_Subtree(last.height + 1, last.first, node_digest(last.top)))
            self._join_equals()
        return self._open[0].top, [w.tobytes() for w in self._witnesses[: self._leaves]]


def fold(leaf: bytes, witness: bytes) -> bytes:
    """The root that a leaf and its witness lead to."""
    for i in range(0, len(witness), _ENTRY):
        side, sibling = witness[i], witness[i + 1 : i + _ENTRY]
        leaf = node_digest(*((leaf,) if side == _ALONE else (sibling, leaf) if side == _LEFT else (leaf, sibling)))
    return leaf


def siblings(witness: bytes) -> list[bytes]:
    """The digests in a witness, from the leaf's level up."""
    return [witness[i + 1 : i + _ENTRY] for i in range(0, len(witness), _ENTRY) if witness[i] != _ALONE]


@F.pandas_udf(BinaryType())
def folded_root(leaf: pd.Series, witness: pd.Series) -> pd.Series:
    """Column form of ``fold``."""
    return pd.Series([fold(a, w) for a, w in zip(leaf, witness)], dtype=object)


@F.pandas_udf(BinaryType())
def proof_digest(witness: pd.Series) -> pd.Series:
    """One digest over all siblings of a witness, to compare proofs by."""
    return pd.Series([node_digest(*siblings(w)) for w in witness], dtype=object)


def _numbered(leaves: DataFrame, order: list[Column]) -> DataFrame:
    """Add each leaf's place in its tree, from 0 without gaps, and the tree's size.

    The rows are dealt to partitions by ranges of the order.  A partition numbers its own
    share of a tree, shifted by the shares before it, so that no task holds a whole tree.
    """
    dealt = leaves.repartitionByRange(F.col("tree"), *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    whole = Window.partitionBy("tree")
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shares = dealt.groupBy("tree", "_part").count().select(
        "tree", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"), F.sum("count").over(whole).alias("size"))
    place = F.row_number().over(Window.partitionBy("tree", "_part").orderBy(*order)) - 1
    return (dealt.withColumn("_place", place).join(shares, ["tree", "_part"])
            .withColumn("place", F.col("_before") + F.col("_place")).drop("_part", "_place", "_before"))


def _grown(nodes: DataFrame, block_height: int) -> DataFrame:
    """Append nodes (tree, place, size, digest) to the aligned blocks of their trees.

    Adds each node's ``block``, its ``witness`` in it and, at the block's first node, the
    block's ``top``.
    """

    def grow(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        size = block["size"][0].as_py()
        tree = GrowingTree(len(block), min(block_height, (size - 1).bit_length()))
        for digest in block["digest"].to_pylist():
            tree.append(digest)
        top, witnesses = tree.close()
        return (block.append_column("witness", pa.array(witnesses, pa.binary()))
                .append_column("top", pa.array([top] + [None] * (len(block) - 1), pa.binary())))

    blocks = nodes.withColumn("block", F.shiftright("place", block_height))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in blocks.schema)
    return blocks.groupBy("tree", "block").applyInArrow(grow, f"{fields}, witness binary, top binary").checkpoint()


def _to_root(grown: DataFrame, block_height: int) -> DataFrame:
    """The witness of every block, ``above``, and the ``root`` of its tree."""
    tops = grown.where("top is not null").select(
        "tree", F.col("block").alias("place"), (F.shiftright(F.col("size") - 1, block_height) + 1).alias("size"), F.col("top").alias("digest"))
    if tops.where("size > 1").isEmpty():
        return tops.select("tree", F.col("place").alias("block"), F.lit(b"").alias("above"), F.col("digest").alias("root"))
    upper = _grown(tops, block_height)
    return upper.join(_to_root(upper, block_height), ["tree", "block"]).select(
        "tree", F.col("place").alias("block"), F.concat("witness", "above").alias("above"), "root")


def build_manifest(rows: DataFrame, tree_column: str, order: list[str], digest_column: str,
                   block_height: int = BLOCK_HEIGHT) -> DataFrame:
    """Subroot, root and witness of every row.

    The rows of each value of ``tree_column`` form a tree in the given order; the tops of
    these trees, in the byte order of their values with null first, are the leaves of the
    tree that gives the root.  Returns the columns of ``rows`` and ``subroot``, ``root`` and
    ``witness`` (binary), which leads from the row's digest to the root; input columns of
    these names are left out.

    Repeated rows are leaves of their own, in no fixed order; a null in the order comes
    first.  An empty table has no root and gives no rows.
    """
    checkpoint_root(rows.sparkSession)
    kept = [F.col("row").getField(c).alias(c) for c in rows.columns if c not in ("subroot", "root", "witness")]
    # Null has the least name, and no value has the same.
    tree = F.coalesce(F.concat(F.lit("="), F.col(tree_column).cast("string")), F.lit(""))
    leaves = rows.select(F.struct("*").alias("row"), tree.alias("tree"), F.col(digest_column).alias("digest"))
    grown = _grown(_numbered(leaves, [F.col("row").getField(c) for c in order]), block_height)
    trees = _to_root(grown, block_height)

    subroots = trees.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest"))
    joined = _grown(_numbered(subroots, [F.col("name")]), block_height)
    top = joined.join(_to_root(joined, block_height), ["tree", "block"]).select(
        F.col("name").alias("tree"), F.concat("witness", "above").alias("_top"), F.col("root").alias("_root"))
    paths = trees.join(top, "tree").select(
        "tree", "block", F.concat("above", "_top").alias("above"), F.col("root").alias("subroot"), F.col("_root").alias("root"))
    return grown.join(paths, ["tree", "block"]).select(*kept, "subroot", "root", F.concat("witness", "above").alias("witness"))
