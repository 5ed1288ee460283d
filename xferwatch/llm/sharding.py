"""Assign rows to shards by jump consistent hashing of a stable key.

The shard follows from the key and the shard count alone, without a table of ring
positions.  When shards are appended, a row stays where it is or moves to a new
shard, so only the necessary share of the rows moves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows that one task numbers within a shard, about.
ROWS_PER_RUN = 1_000_000


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key, by the published jump consistent hash.

    All keys jump together; a key is done when its next jump passes the last shard.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    state = keys.astype(np.uint64, copy=True)
    shard = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1.0
        jump = np.floor((shard[moving] + 1) * (2147483648.0 / draw)).astype(np.int64)
        inside = jump < shards
        moving = moving[inside]
        shard[moving] = jump[inside]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Column with the shard of ``key`` (any type); null counts as a key of its own."""

    @F.pandas_udf("int")
    def shard(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(np.int64).view(np.uint64), shards).astype(np.int32))

    return shard(F.xxhash64(key))


def with_slots(rows: DataFrame, shard: str, order: list[str], slot: str = "slot") -> DataFrame:
    """Number the rows of every shard from 0 without gaps.

    Each shard is cut into runs by a hash of the ``order`` columns; runs are numbered
    apart and shifted by the sizes of the runs before them, so that no task holds a
    whole shard.  Only one count for each run is gathered.  Rows equal in ``order`` get
    consecutive numbers in no fixed order.
    """
    total = rows.count()
    shards = 1 + (rows.agg(F.max(shard)).first()[0] or 0)
    runs = max(1, -(-total // (shards * ROWS_PER_RUN)), -(-rows.sparkSession.sparkContext.defaultParallelism * 4 // shards))
    cut = rows.withColumn("_run", F.pmod(F.xxhash64(F.lit(1), *order), F.lit(runs)))
    before = Window.partitionBy(shard).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    starts = (cut.groupBy(shard, "_run").count()
              .select(shard, "_run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    place = F.row_number().over(Window.partitionBy(shard, "_run").orderBy(*order)) - 1
    return (cut.withColumn("_place", place).join(starts, [shard, "_run"])
            .withColumn(slot, F.col("_start") + F.col("_place")).drop("_run", "_start", "_place"))
