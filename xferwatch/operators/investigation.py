"""What operators ask after scoring: which transfers were missed, why one is anomalous,
which belong together, and where transfers got slower."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import sqltext
from ..functions.percentiles import floor_rank_from_counts
from ..functions.timefmt import utc_date
from ..sources.model_store import ScoringModel
from ..sources.transfer_log import scorable
from .features import raw_feature_columns
from .scoring import fence, standardized


def missed_transfers(log: DataFrame, arrivals: DataFrame, runs: DataFrame) -> DataFrame:
    """Usable transfers that every scoring run responsible for them came too early to see.

    ``arrivals`` has ``transfer_id`` and ``arrived_at``, ``runs`` has ``run_id``,
    ``slice_start`` and ``slice_end``.  A run scores the insert times of its half-open
    slice and sees what arrived before the slice's end.  One row per missed transfer, with
    ``missed_by`` (the lowest such run) and its first ``arrived_at``.

    Runs are matched by the days they cover, so the range condition is tested against a
    day's runs only.
    """
    rows = scorable(log).select("transfer_id", "protocol", "file_size", "transfer_time", "inserted_at").distinct()
    first = arrivals.groupBy("transfer_id").agg(F.min("arrived_at").alias("arrived_at"))
    last = F.col("slice_end") - F.expr("interval 1 microsecond")
    by_day = (runs.where("slice_start < slice_end")
              .select("run_id", "slice_start", "slice_end",
                      F.explode(F.sequence(utc_date("slice_start"), utc_date(last))).alias("_day")))
    covered = (F.col("_day") == utc_date("inserted_at")) & (F.col("inserted_at") >= F.col("slice_start")) & (
        F.col("inserted_at") < F.col("slice_end"))
    kept = ["transfer_id", "protocol", "file_size", "transfer_time", "inserted_at", "arrived_at"]
    return (rows.join(first, "transfer_id").join(by_day, covered).groupBy(*kept)
            .agg(F.min("run_id").alias("missed_by"), F.bool_or(F.col("arrived_at") < F.col("slice_end")).alias("_seen"))
            .where(~F.col("_seen")).drop("_seen"))


def _at(values: list[float], position: Column) -> Column:
    return F.element_at(F.expr(sqltext.doubles(values)), position)


def explain_anomalies(scored: DataFrame, model: ScoringModel) -> DataFrame:
    """For each distinct anomalous transfer, the feature that puts it farthest from its centre.

    A feature's part is its squared standardised difference from the cluster's centroid;
    on a tie the earlier feature counts.  ``share`` is that part of all parts, ``actual``
    the transfer's raw value and ``usual`` the centroid's value in raw units.
    """
    anomalous = scored.where("is_anomaly").select("transfer_id", "protocol", "file_size", "transfer_time", "cluster", "distance").distinct()
    centre = F.expr("CASE cluster " + " ".join(
        f"WHEN {cluster} THEN {sqltext.doubles(centroid)}" for cluster, centroid in zip(model.clusters, model.centroids)) + " END")
    parts = F.zip_with(F.array(*standardized(model)), "_centre", lambda z, c: (z - c) * (z - c))
    measured = fence(anomalous.withColumn("_centre", centre).select(
        "*", parts.alias("_parts"), F.array(*raw_feature_columns(model.protocols)).alias("_raw")))
    place = F.array_position("_parts", F.array_max("_parts")).cast("int")
    found = fence(measured.withColumn("_place", place))
    at = F.col("_place")
    scale = _at([s if s > 0 else 1.0 for s in model.stdevs], at)
    return found.select(
        "transfer_id", "cluster", "distance",
        F.element_at(F.array(*[F.lit(name) for name in model.features]), at).alias("feature"),
        (F.element_at("_parts", at) / F.aggregate("_parts", F.lit(0.0), lambda total, part: total + part)).alias("share"),
        F.element_at("_raw", at).alias("actual"),
        F.round(F.element_at("_centre", at) * scale + _at(list(model.means), at), 6).alias("usual"))


def _joined_spells(spells: DataFrame, keys: list[str], gap: dt.timedelta) -> DataFrame:
    """Merge the spells of each key that begin at most ``gap`` after the one before them ended."""
    order = Window.partitionBy(*keys).orderBy("incident_start", "incident_end")
    pause = F.unix_micros("incident_start") - F.unix_micros(F.lag("incident_end").over(order))
    begins = F.coalesce(pause > int(gap.total_seconds() * 1_000_000), F.lit(True))
    numbered = spells.withColumn("_begins", begins.cast("long")).withColumn(
        "_incident", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*keys, "_incident").agg(
        F.min("incident_start").alias("incident_start"), F.max("incident_end").alias("incident_end"),
        F.sum("transfers").alias("transfers"), F.sum("total_size").alias("total_size")).drop("_incident")


def incidents(anomalous: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Group each account's anomalous transfers into spells with no pause longer than ``gap``.

    ``anomalous`` has ``account``, ``inserted_at`` and ``file_size``, one row per transfer.
    Transfers of the same instant are added up first, spells are then formed within each
    hour and joined across hours: an account with very many anomalies is spread over
    tasks by hour, and what it leaves to join is bounded by time, not by its transfers.
    """
    instants = (anomalous.groupBy("account", F.col("inserted_at").alias("incident_start"))
                .agg(F.count("*").alias("transfers"), F.sum("file_size").alias("total_size"))
                .withColumn("incident_end", F.col("incident_start"))
                .withColumn("_hour", F.floor(F.unix_micros("incident_start") / F.lit(3_600_000_000))))
    within = _joined_spells(instants, ["account", "_hour"], gap).drop("_hour")
    return _joined_spells(within, ["account"], gap).select("account", "incident_start", "incident_end", "transfers", "total_size")


def duration_regressions(log: DataFrame, days: int = 7, percent: int = 90) -> DataFrame:
    """Each day's floor-rank duration percentile per protocol and size against the days before.

    The baseline is all rows of the same protocol and size on the ``days`` calendar days
    before.  Equal durations are counted first; only these counts are sent on to the later
    days for which they are a baseline, and only to days that have rows of the group.
    """
    group = ["day", "protocol", "file_size"]
    counts = (scorable(log).groupBy(utc_date("inserted_at").alias("day"), "protocol", "file_size", "transfer_time")
              .agg(F.count("*").alias("copies")))
    daily = floor_rank_from_counts(counts, group, "transfer_time", "copies", (percent,))
    sizes = counts.groupBy(*group).agg(F.sum("copies").alias("n"))
    earlier = (counts.withColumn("day", F.explode(F.transform(F.sequence(F.lit(1), F.lit(days)), lambda d: F.date_add("day", d))))
               .join(sizes.select(*group), group, "left_semi")
               .groupBy(*group, "transfer_time").agg(F.sum("copies").alias("copies")))
    baseline = floor_rank_from_counts(earlier, group, "transfer_time", "copies", (percent,), "baseline")
    baseline_sizes = earlier.groupBy(*group).agg(F.sum("copies").alias("baseline_n"))
    now, before = F.col(f"percentile{percent}"), F.col(f"baseline{percent}")
    return (daily.select(*group, now).join(sizes, group).join(baseline.select(*group, before), group).join(baseline_sizes, group)
            .select("day", "protocol", F.col("file_size").alias("filesize"), "n", "baseline_n", now.alias(f"p{percent}"),
                    before.alias(f"baseline_p{percent}"), F.when(before != 0, now / before).alias("change")))
