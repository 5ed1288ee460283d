"""From raw documents to training windows, one stage after the other.

Each stage reads what its predecessor kept and is written as Parquet before the next
one starts, so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xferwatch.llm import decontamination, line_dedup, near_duplicates, packing, toxicity
from xferwatch.llm.queries import severity_labels
from xferwatch.settings import checkpoint_root, scratch_dir
from xferwatch.sources.tables import table

# Rejected ids that are sent to every task; more of them are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not among the rejected ids; rows without an id stay.

    Up to ``BROADCAST_IDS`` ids are sent to every task, so that the texts stay where they are.
    """
    checkpoint_root(docs.sparkSession)
    ids = rejected.select(F.col("id").alias("_rejected")).distinct().checkpoint()
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return docs.join(ids, F.col("doc_id") == F.col("_rejected"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are less likely toxic than not."""
    labels = severity_labels(table(spark, sf_dir, "labels"))
    model = toxicity.fit(toxicity.training_sample(docs, labels))
    return toxicity.drop_toxic(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the lines that a source repeats over its pages, and recount the characters."""
    cleaned = line_dedup.drop_boilerplate(docs)
    count = F.when(F.col("lines_dropped") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", count.cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies, the one with the smallest id."""
    return _without(docs, near_duplicates.near_duplicate_classes(docs).where("id != component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain an item of the benchmark."""
    leaks = decontamination.contained_items(docs, table(spark, sf_dir, "benchmark"))
    return _without(docs, leaks.withColumnRenamed("doc_id", "id"))


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training windows."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    folder = scratch_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
