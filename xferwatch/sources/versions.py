"""A keyed store that is only appended to.

A batch appends a new version of each row that it changed, and nothing else is written:
the cost of a batch follows its changed rows, not the size of the store.  Readers take
the newest version of each key.  A batch that is replayed appends the same versions again,
which neither changes what readers get nor counts as another version.

Compaction writes the newest versions as a new base.  From then on readers take that base
and the batches after it; the versions it replaced are not read again, and the files that
hold only such versions can be expired by whatever manages the storage.

    PATH/log/day=...            versions, with the number of the batch that wrote them
    PATH/base/ID                a compacted base, which counts once its marker exists
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .tables import list_children, path_exists, write_marker

_MARKER = "_COMMITTED"

# Versions of a key: those that its row in the base stands for, and one for each later batch.
_VERSIONS = "max(_before) + count(distinct case when _before = 0 then _batch end)"


@dataclass(frozen=True)
class VersionStore:
    """Rows of the given columns, one for each value of ``keys``.

    ``schema`` is a DDL string that includes ``day date``, by which files are grouped; a key
    must always fall on the same day.  A store takes its batch numbers from one writer, such
    as a stream with its checkpoint.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]

    def append(self, rows: DataFrame, batch: int | Column) -> None:
        """Append new versions; of equal keys in one batch, any one counts."""
        number = batch if isinstance(batch, Column) else F.lit(batch)
        versions = rows.select(*StructType.fromDDL(self.schema).names, number.cast("long").alias("_batch"))
        versions.write.mode("append").partitionBy("day").parquet(f"{self.path}/log")

    def newest(self, among: DataFrame | None = None) -> DataFrame:
        """The newest version of each key, or only of the keys that ``among`` holds.

        ``among`` may have any of the key columns and ``day``, which limits the files read.
        """
        return self._newest(among).select(*StructType.fromDDL(self.schema).names)

    def with_versions(self) -> DataFrame:
        """The newest versions with ``versions``, how many each key has had."""
        return self._newest(None, _VERSIONS).drop("_batch")

    def compact(self) -> None:
        """Replace the stored versions by the newest ones; without new versions, nothing is written."""
        log = self._log()
        last = log.agg(F.max("_batch")).first()[0]
        base = self._base_name()
        if last is None or base and last <= int(base.split("-")[0]):
            return
        # Batches that arrive meanwhile stay in the log.
        folder = f"{self.path}/base/{last:020d}-{uuid.uuid4().hex[:8]}"
        kept = self._newest(None, _VERSIONS, last)
        kept.write.partitionBy("day").parquet(folder)
        write_marker(self.spark, f"{folder}/{_MARKER}")

    def _log(self) -> DataFrame:
        path = f"{self.path}/log"
        schema = f"{self.schema}, _batch long"
        return self.spark.read.schema(schema).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def _base_name(self) -> str | None:
        """The newest base that was written to its end."""
        names = sorted(list_children(self.spark, f"{self.path}/base"), reverse=True)
        return next((n for n in names if path_exists(self.spark, f"{self.path}/base/{n}/{_MARKER}")), None)

    def _newest(self, among: DataFrame | None, versions: str | None = None, last: int | None = None) -> DataFrame:
        # In the log, no version has others before it that are no longer stored.
        rows = self._log().withColumn("_before", F.lit(0).cast("long"))
        if last is not None:
            rows = rows.where(F.col("_batch") <= last)
        base = self._base_name()
        if base:
            compacted = self.spark.read.schema(f"{self.schema}, _batch long, versions long").parquet(f"{self.path}/base/{base}")
            rows = rows.where(F.col("_batch") > int(base.split("-")[0])).unionByName(compacted.withColumnRenamed("versions", "_before"))
        if among is not None:
            rows = rows.join(among.distinct(), among.columns, "left_semi")
        values = [n for n in StructType.fromDDL(self.schema).names if n not in self.keys]
        counted = [] if versions is None else [F.expr(versions).alias("versions")]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "_batch").alias("_row"), F.max("_batch").alias("_batch"), *counted)
        return newest.select(*self.keys, "_row.*", "_batch", *(["versions"] if counted else []))
