"""Rollups of outbound transfers per time bucket.

Three document views, all over outbound rows and keyed by an unpadded bucket
label ``insertedat``:

* ``transferstats``: floor-rank duration percentiles per (bucket, protocol,
  exact file size);
* ``protocolview`` and ``apiview``: total, smallest and largest file size per
  (bucket, protocol) and (bucket, api).  Despite the names, ``totaltransfer``,
  ``mintransfer`` and ``maxtransfer`` measure file size, not duration.

Protocol and API values are grouped exactly as stored: case and blanks make
distinct groups.  Every row counts, repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.percentiles import approx_percentiles, floor_rank_of_large_groups, floor_rank_percentiles
from ..functions.timefmt import time_bucket, time_label
from ..settings import ROLLUP_PERCENTS
from ..sources.transfer_log import non_null, outbound

VIEWS = ("transferstats", "protocolview", "apiview")

DOCUMENT_COLUMNS = (
    ("view", T.StringType()),
    ("insertedat", T.StringType()),
    ("protocol", T.StringType()),
    ("api", T.StringType()),
    ("filesize", T.LongType()),
    ("percentile50", T.DoubleType()),
    ("percentile90", T.DoubleType()),
    ("percentile99", T.DoubleType()),
    ("totaltransfer", T.LongType()),
    ("mintransfer", T.LongType()),
    ("maxtransfer", T.LongType()),
)


def _bucketed(df: DataFrame, grain: str, *extra: str) -> DataFrame:
    return df.select(time_bucket("inserted_at", grain).alias("_bucket"), *extra)


def duration_percentiles(log: DataFrame, grain: str = "second", percents=ROLLUP_PERCENTS) -> DataFrame:
    """``transferstats``: floor-rank duration percentiles per bucket, protocol and size.

    What a server sends within a minute fits one task; an hour or a day of one size may not.
    """
    rows = non_null(outbound(log), "protocol", "file_size", "transfer_time", "inserted_at")
    keyed = _bucketed(rows, grain, "protocol", F.col("file_size").alias("filesize"), "transfer_time")
    ranks = floor_rank_of_large_groups if grain in ("hour", "day") else floor_rank_percentiles
    stats = ranks(keyed, ["_bucket", "protocol", "filesize"], "transfer_time", percents)
    return stats.select(
        time_label("_bucket").alias("insertedat"),
        "protocol",
        "filesize",
        *[F.col(f"percentile{p}") for p in percents],
    )


def size_volume(log: DataFrame, by: str, grain: str = "second") -> DataFrame:
    """Total, smallest and largest file size per bucket and ``by`` column.

    Null durations count.  Partial sums, minima and maxima combine map-side, so
    a hot protocol or API shuffles one partial row per task, not its rows.
    """
    rows = non_null(outbound(log), by, "file_size", "inserted_at")
    keyed = _bucketed(rows, grain, by, "file_size")
    agg = keyed.groupBy("_bucket", by).agg(
        F.sum("file_size").alias("totaltransfer"),
        F.min("file_size").alias("mintransfer"),
        F.max("file_size").alias("maxtransfer"),
    )
    return agg.select(
        time_label("_bucket").alias("insertedat"), by, "totaltransfer", "mintransfer", "maxtransfer"
    )


def protocol_volume(log: DataFrame, grain: str = "second") -> DataFrame:
    """``protocolview``: file-size volume per bucket and protocol."""
    return size_volume(log, "protocol", grain)


def api_volume(log: DataFrame, grain: str = "second") -> DataFrame:
    """``apiview``: file-size volume per bucket and API."""
    return size_volume(log, "api", grain)


def as_documents(view: str, df: DataFrame) -> DataFrame:
    """Widen one view to the shared document layout, other views' columns null."""
    present = set(df.columns)
    return df.select(
        F.lit(view).alias("view"),
        *[
            (F.col(name) if name in present else F.lit(None)).cast(dtype).alias(name)
            for name, dtype in DOCUMENT_COLUMNS[1:]
        ],
    )


def rollup_documents(log: DataFrame, grain: str = "second") -> dict[str, DataFrame]:
    """The three rollup views of one log, each in the shared document layout.

    Callers that run all three should persist the outbound slice of the log
    first; each view is its own aggregation over it.
    """
    return {
        "transferstats": as_documents("transferstats", duration_percentiles(log, grain)),
        "protocolview": as_documents("protocolview", protocol_volume(log, grain)),
        "apiview": as_documents("apiview", api_volume(log, grain)),
    }


def approx_duration_percentiles(log: DataFrame, grain: str = "hour", percents=ROLLUP_PERCENTS,
                                 accuracy: int = 10000) -> DataFrame:
    """Approximate duration percentiles per bucket and protocol.

    One mergeable quantile sketch per group: bounded memory however large the
    group, with a rank error of at most ``n / accuracy``.
    """
    rows = non_null(outbound(log), "protocol", "transfer_time", "inserted_at")
    keyed = rows.select(time_bucket("inserted_at", grain).alias(grain), "protocol", "transfer_time")
    return approx_percentiles(keyed, [grain, "protocol"], "transfer_time", percents, accuracy=accuracy)
