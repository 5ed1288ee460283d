"""Defaults shared by the jobs, and session helpers.

The defaults are the values the original rollup and anomaly jobs use: outbound
transfers are those whose direction is exactly ``send``; rollups use one-second
buckets and the percentiles 50, 90 and 99; the model has 13 clusters, the best
of 10 runs at tolerance 1e-6, and calls a transfer anomalous beyond the 99th
percentile of its cluster's training distances.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Direction value of an outbound transfer, compared exactly.
OUTBOUND = "send"

# Rollup percentiles (floor rank) and the anomaly threshold percentiles (type 6).
ROLLUP_PERCENTS = (50, 90, 99)
THRESHOLD_PERCENTS = (75, 80, 85, 90, 95, 99, 100)
ANOMALY_PERCENT = 99

# k-means settings of the anomaly model.
K = 13
KMEANS_RUNS = 10
KMEANS_TOL = 1e-6
KMEANS_MAX_ITER = 20

# Reproducible Lloyd fit: rounds, and the rounding that makes it portable.
LLOYD_ROUNDS = 3
ASSIGN_ROUND_DIGITS = 7
CENTROID_ROUND_DIGITS = 9

# Scoring polls every five seconds.
POLL_INTERVAL = "5 seconds"

# Upper bounds on model-sized tables that are inlined into expressions.  Every
# load checks them, so nothing unbounded is ever pulled to the driver.
MAX_VOCABULARY = 4096
MAX_CLUSTERS = 4096


def use_utc(spark: SparkSession) -> None:
    """Buckets and labels are in UTC; make the session agree."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write intermediate "
            "tables need a shared folder that every executor can reach"
        )
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/xferwatch/{name}-{uuid.uuid4().hex[:12]}"
