"""Named reports for the people who act on anomalies, over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clustering, investigation, scoring
from ..settings import ASSIGN_ROUND_DIGITS, LLOYD_ROUNDS, K, scratch_dir, use_utc
from ..sources.model_store import inline_model, load_model, read_model_tables, save_model
from ..sources.tables import table
from ..sources.transfer_log import in_range, scorable
from . import jobs
from .queries import TRAINING_END


def late_transfer_rescoring(spark: SparkSession, tables: str) -> DataFrame:
    """Score the transfers that past runs missed because they arrived late, and merge their documents.

    The scan cursor stays where it is.
    """
    use_utc(spark)
    model = jobs.load_checked_model(read_model_tables(spark, tables))
    return jobs.rescore_missed(
        spark, table(spark, tables, "transfer_log"), table(spark, tables, "transfer_arrivals"),
        table(spark, tables, "scan_runs"), model, f"{scratch_dir(spark, 'late-rescoring')}/documents")


def anomaly_explanations(spark: SparkSession, tables: str) -> DataFrame:
    """For each anomaly, the feature that puts it farthest from its cluster's centre."""
    use_utc(spark)
    model = jobs.load_checked_model(read_model_tables(spark, tables))
    return investigation.explain_anomalies(scoring.score(scorable(table(spark, tables, "transfer_log")), model), model)


def anomaly_incidents(spark: SparkSession, tables: str) -> DataFrame:
    """Spells of anomalous transfers per account, with no pause over 30 minutes."""
    use_utc(spark)
    model = jobs.load_checked_model(read_model_tables(spark, tables))
    columns = ["transfer_id", "account", "protocol", "file_size", "transfer_time", "inserted_at"]
    scored = scoring.score(scorable(table(spark, tables, "transfer_log")), model, columns)
    return investigation.incidents(scored.where("is_anomaly").select("transfer_id", "account", "file_size", "inserted_at").distinct())


def duration_regressions(spark: SparkSession, tables: str) -> DataFrame:
    """Each day's p90 duration per protocol and size against the seven days before."""
    use_utc(spark)
    return investigation.duration_regressions(table(spark, tables, "transfer_log"))


def retrained_model_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Transfers whose verdict would change if the model were retrained on the log before the cut.

    The retrained model is saved as a version of its own; the stored one stays.
    """
    use_utc(spark)
    log = table(spark, tables, "transfer_log")
    stored = jobs.load_checked_model(read_model_tables(spark, tables))
    fitted = clustering.fit(in_range(scorable(log), None, TRAINING_END), k=K, method="lloyd", rounds=LLOYD_ROUNDS)
    root = scratch_dir(spark, "retrained-model")
    try:
        retrained = inline_model(load_model(spark, root, save_model(spark, root, fitted.tables)))
    finally:
        fitted.release()
    columns = ["transfer_id", "protocol", "file_size", "transfer_time"]
    verdict = lambda name: [F.col("is_anomaly").alias(f"{name}_anomaly"), F.col("distance").alias(f"{name}_distance"),
                            F.col("threshold").alias(f"{name}_threshold")]
    before = scoring.score(in_range(scorable(log), TRAINING_END, None), stored, columns).select(*columns, *verdict("stored"))
    kept = before.columns
    both = scoring.score(before, retrained, kept, round_digits=ASSIGN_ROUND_DIGITS).select(*kept, *verdict("new"))
    return both.where("stored_anomaly != new_anomaly").select(
        "transfer_id", "stored_anomaly", "new_anomaly", "stored_distance", "stored_threshold", "new_distance", "new_threshold").distinct()
