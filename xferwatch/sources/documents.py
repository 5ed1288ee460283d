"""Document sinks: flat documents under a type name, with stable ids.

A document set is one folder per document type.  Every document carries a
``doc_id`` derived from its type and key fields, so a rerun replaces documents
rather than duplicating them, and a search-engine connector can use the id as
its document id.  JSON is the default format; any Spark writer format and its
options pass through (for example a search connector's format name).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import upsert_partitions

# Separates key fields inside the hashed id, and marks a null field.
_SEP = "\u001f"
_NULL = "\u0000"


def doc_id(doc_type: str, keys: Sequence[str]) -> Column:
    """A stable id: SHA-256 of the type and the key fields, nulls kept distinct."""
    parts = [F.lit(doc_type)] + [F.coalesce(F.col(k).cast("string"), F.lit(_NULL)) for k in keys]
    return F.sha2(F.concat_ws(_SEP, *parts), 256)


def non_empty(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Drop documents whose fields are all null."""
    cond = F.lit(False)
    for f in fields:
        cond = cond | F.col(f).isNotNull()
    return df.where(cond)


def write_documents(
    df: DataFrame,
    root: str,
    doc_type: str,
    keys: Sequence[str],
    fmt: str = "json",
    options: Mapping[str, str] | None = None,
) -> str:
    """Write rows as documents of one type under ``root/doc_type``, replacing it.

    Empty documents are skipped.  Returns the folder written.
    """
    fields = list(df.columns)
    docs = non_empty(df, fields).select(
        F.lit(doc_type).alias("doc_type"), doc_id(doc_type, keys).alias("doc_id"), *fields
    )
    path = f"{root.rstrip('/')}/{doc_type}"
    docs.write.mode("overwrite").format(fmt).options(**(options or {})).save(path)
    return path


def read_documents(spark: SparkSession, root: str, doc_type: str, schema: str, fmt: str = "json") -> DataFrame:
    """Read one document type back with its declared schema (plus type and id)."""
    full = f"doc_type string, doc_id string, {schema}"
    return spark.read.format(fmt).schema(full).load(f"{root.rstrip('/')}/{doc_type}")


def upsert_documents(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    doc_type: str,
    keys: Sequence[str],
    day_column: str = "day",
) -> None:
    """Merge documents into a Parquet document set partitioned by ``day_column``.

    A key already present is replaced, a new key is added, nothing is deleted,
    and only days that receive documents are rewritten.  A key must always fall
    on the same day.
    """
    fields = [c for c in df.columns if c != day_column]
    docs = non_empty(df, fields).select(
        F.lit(doc_type).alias("doc_type"), doc_id(doc_type, keys).alias("doc_id"), *fields, day_column
    )
    upsert_partitions(spark, docs, path, ["doc_id"], day_column)
