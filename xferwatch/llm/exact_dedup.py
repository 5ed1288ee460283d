"""Exact deduplication against a history, through a minimal perfect hash of its digests.

The history's distinct SHA-256 digests are hashed to the slots 0 to n-1 of their
section without gaps or collisions.  A slot holds the full digest and the row that
stays for it.  A lookup computes its one possible slot and compares all bytes, so a
text that the history lacks is never mistaken for one it has.

The hash is "hash, displace": digests fall into small groups, and each group stores
the first seed that sends its members to free slots.  Seeds and slots are tables, and
a lookup is two equality joins; a digest with very many copies is just a long run of
equal keys, which adaptive execution can split.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ..settings import checkpoint_root
from .shingles import mix

# Digests in a section, about: what one task places at a time.
SECTION_DIGESTS = 100_000

# Digests that share a seed, on average.
_GROUP_DIGESTS = 4

_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class DigestIndex:
    """Minimal perfect hash of a history's distinct digests.

    ``seeds`` has a row for each group of digests (section, group, seed, size) and
    ``slots`` one for each digest (section, slot, digest, keep_id, copies).
    """

    seeds: DataFrame
    slots: DataFrame
    sections: int


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with A-Z lower-cased and nothing else changed; null is empty."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.unhex(F.sha2(F.translate(F.coalesce(text, F.lit("")), upper, lower), 256))


def slots_of(word: np.ndarray, seed: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """Slot of each digest word under its group's seed."""
    return (mix(word + seed.astype(np.uint64) * _STEP) % np.asarray(size).astype(np.uint64)).astype(np.int64)


def place(group: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seed and slot of each distinct digest, given its group and its hash word.

    The largest groups choose first; within a group, all members share the seed.
    """
    size, groups = len(group), int(group.max()) + 1
    order = np.argsort(group, kind="stable")
    starts = np.searchsorted(group[order], np.arange(groups + 1))
    seeds, slot, taken = np.zeros(size, np.int64), np.empty(size, np.int64), np.zeros(size, bool)
    for g in np.argsort(starts[:-1] - starts[1:], kind="stable"):
        members = order[starts[g] : starts[g + 1]]
        if len(members) == 0:
            break
        tried = 0
        while True:
            trial = np.arange(tried, tried + 64 if len(members) > 1 else tried + 1024)
            spots = slots_of(word[members][None, :], trial[:, None], size)
            good = ~taken[spots].any(axis=1)
            if len(members) > 1:
                ordered = np.sort(spots, axis=1)
                good &= (ordered[:, 1:] != ordered[:, :-1]).all(axis=1)
            if good.any():
                hit = int(np.argmax(good))
                seeds[members], slot[members] = trial[hit], spots[hit]
                taken[spots[hit]] = True
                break
            tried = int(trial[-1]) + 1
    return seeds, slot


def _located(rows: DataFrame, sections: int) -> DataFrame:
    """Add the section, the group and the hash word that a digest always has."""
    return (rows.withColumn("section", F.pmod(F.xxhash64(F.lit(1), "digest"), F.lit(sections)))
            .withColumn("group", F.pmod(F.xxhash64(F.lit(2), "digest"), F.lit(SECTION_DIGESTS // _GROUP_DIGESTS)))
            .withColumn("word", F.xxhash64(F.lit(3), "digest")))


def build_index(history: DataFrame) -> DigestIndex:
    """Index the rows (id, digest) of a history; of equal digests the largest id stays."""
    checkpoint_root(history.sparkSession)
    distinct = history.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("copies")).checkpoint()
    sections = max(1, round(distinct.count() / SECTION_DIGESTS))

    def section(rows: pd.DataFrame) -> pd.DataFrame:
        seeds, slots = place(rows["group"].to_numpy(), rows["word"].to_numpy(np.int64).view(np.uint64))
        return rows.assign(seed=seeds, slot=slots, size=len(rows)).drop(columns="word")

    placed = (_located(distinct, sections).groupBy("section").applyInPandas(
        section, "digest binary, keep_id long, copies long, section long, group long, seed long, slot long, size long")
        .checkpoint())
    return DigestIndex(placed.select("section", "group", "seed", "size").distinct(),
                       placed.select("section", "slot", F.col("digest").alias("held"), "keep_id", "copies"), sections)


@F.pandas_udf(LongType())
def _slot(word: pd.Series, seed: pd.Series, size: pd.Series) -> pd.Series:
    known = size.notna().to_numpy()
    slot = np.full(len(word), -1, np.int64)
    slot[known] = slots_of(word.to_numpy(np.int64).view(np.uint64)[known], seed[known].to_numpy(np.int64),
                           size[known].to_numpy(np.int64))
    return pd.Series(slot)


def dedup_against(rows: DataFrame, index: DigestIndex) -> DataFrame:
    """Which row stays for each row (id, digest), and of how many copies.

    A digest that the history holds keeps the history's row.  The others are grouped
    among themselves, and the largest id stays.  Adds ``keep_id``, ``group_size`` and
    ``in_history``; repeated rows stay separate rows with the same answer, and a row
    without an id can only lose to rows that have one.
    """
    sought = (_located(rows, index.sections).join(index.seeds, ["section", "group"], "left")
              .withColumn("slot", _slot("word", "seed", "size")))
    looked_up = (sought.join(index.slots, ["section", "slot"], "left")
                 .select("id", "digest", "keep_id", F.col("copies").alias("group_size"),
                         F.coalesce(F.col("held") == F.col("digest"), F.lit(False)).alias("in_history")).checkpoint())
    others = looked_up.where("not in_history").select("id", "digest")
    own = others.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    return looked_up.where("in_history").unionByName(
        others.join(own, "digest").withColumn("in_history", F.lit(False)))
