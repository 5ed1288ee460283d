"""The scan cursor: the insert time up to which the log has been scored.

Logically a one-row table ``(insertedtime timestamp)``.  It is stored as an
append-only log of versions: a write adds one small file holding the new value
and a higher version number, and a reader takes the newest.  A write either
commits its file or leaves nothing, so a failed write leaves the old value in
place; writing the same value twice leaves the same cursor.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import path_exists

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def to_utc(micros: int | None) -> dt.datetime | None:
    """A timezone-aware UTC datetime from microseconds since the epoch."""
    return None if micros is None else _EPOCH + dt.timedelta(microseconds=int(micros))


def read_cursor_table(df: DataFrame, column: str = "insertedtime") -> dt.datetime | None:
    """The value of a one-row cursor table, or None when it is empty."""
    row = df.agg(F.max(F.unix_micros(F.col(column))).alias("m")).collect()[0]
    return to_utc(row.m)


def earliest_micros(df: DataFrame, column: str = "inserted_at") -> dt.datetime | None:
    """Smallest non-null value of a timestamp column, as a UTC datetime."""
    row = df.agg(F.min(F.unix_micros(F.col(column))).alias("m")).collect()[0]
    return to_utc(row.m)


class CursorStore:
    """A versioned cursor at ``path``, written by one job at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._version: int | None = None

    def _versions(self) -> DataFrame | None:
        if not path_exists(self.spark, self.path):
            return None
        return self.spark.read.schema("version bigint, insertedtime timestamp").parquet(self.path)

    def read(self) -> dt.datetime | None:
        """The current cursor, or None when none was ever written."""
        log = self._versions()
        if log is None:
            return None
        row = (
            log.orderBy(F.col("version").desc())
            .select("version", F.unix_micros("insertedtime").alias("m"))
            .limit(1)
            .collect()
        )
        self._version = int(row[0].version) if row else 0
        return to_utc(row[0].m) if row else None

    def table(self) -> DataFrame:
        """The cursor as its logical one-row table (empty when unset)."""
        log = self._versions()
        if log is None:
            return self.spark.createDataFrame([], "insertedtime timestamp")
        newest = log.agg(F.max("version").alias("v"))
        return log.join(newest, log.version == newest.v).select("insertedtime")

    def write(self, value: dt.datetime) -> None:
        """Insert the cursor when none exists, otherwise replace it."""
        if self._version is None:
            log = self._versions()
            top = log.agg(F.max("version").alias("v")).collect()[0].v if log is not None else None
            self._version = top or 0
        version = self._version + 1
        row = self.spark.createDataFrame([(version, value)], "version bigint, insertedtime timestamp")
        row.coalesce(1).write.mode("append").parquet(self.path)
        self._version = version
