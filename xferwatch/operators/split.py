"""Reproducible train/test split by row key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Resolution of the split: the share is decided in steps of 1/10000.
BUCKETS = 10000


def side(key: Column | str, train_share: float = 0.7) -> Column:
    """``train`` or ``test`` from a hash of the key alone.

    The side depends on nothing but the key, so it is the same on every run and
    any partitioning, copies of a row share it, and adding rows moves no
    existing row.  (``randomSplit`` depends on partitioning.)
    """
    k = F.col(key) if isinstance(key, str) else key
    cut = int(round(train_share * BUCKETS))
    return F.when(F.pmod(F.xxhash64(k), F.lit(BUCKETS)) < cut, F.lit("train")).otherwise(F.lit("test"))


def split(df: DataFrame, key: str = "transfer_id", train_share: float = 0.7) -> tuple[DataFrame, DataFrame]:
    """Training and test rows of a frame."""
    tagged = df.withColumn("_side", side(key, train_share))
    return (
        tagged.where(F.col("_side") == "train").drop("_side"),
        tagged.where(F.col("_side") == "test").drop("_side"),
    )
