"""The anomaly model as four tables, saved together as one version.

* ``vocabulary`` (protocol, protocol_index): position of each protocol's
  indicator in the feature vector;
* ``scaler`` (feature_index, feature, mean, stdev): the training mean and
  population standard deviation of each feature;
* ``centroids`` (cluster, centroid array<double>): cluster centres in
  standardised space;
* ``distances`` (cluster, distance): every training row's distance to its
  centre, from which the per-cluster thresholds are computed.

The first three are model-sized and are inlined into scoring expressions once
their sizes are checked.  The distance history grows with the training set and
stays distributed: only its k per-cluster thresholds reach the driver.  They are
computed when a version is saved and stored in it as the table ``thresholds``, so
that scoring with a saved model does not read the history.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ..functions.percentiles import type6_percentiles
from ..settings import ANOMALY_PERCENT, MAX_CLUSTERS, MAX_VOCABULARY, THRESHOLD_PERCENTS
from .tables import list_children, path_exists, table, write_marker

PARTS = ("vocabulary", "scaler", "centroids", "distances")
COMMIT_MARKER = "_COMMITTED"


@dataclass(frozen=True)
class ModelTables:
    """The four model tables as DataFrames, and the thresholds of a saved version."""

    vocabulary: DataFrame
    scaler: DataFrame
    centroids: DataFrame
    distances: DataFrame
    thresholds: DataFrame | None = None


@dataclass(frozen=True)
class ScoringModel:
    """The model-sized parts of a model, ready to inline into expressions."""

    protocols: tuple[str, ...]
    means: tuple[float, ...]
    stdevs: tuple[float, ...]
    features: tuple[str, ...]
    clusters: tuple[int, ...]
    centroids: tuple[tuple[float, ...], ...]
    # thresholds[percent][cluster]; a cluster without history maps to None.
    thresholds: dict[int, dict[int, float | None]] = field(default_factory=dict)

    @property
    def dims(self) -> int:
        return len(self.means)

    def threshold(self, percent: int = ANOMALY_PERCENT) -> dict[int, float | None]:
        return self.thresholds[percent]


def read_model_tables(spark: SparkSession, folder: str, prefix: str = "model_") -> ModelTables:
    """Read the four tables from a folder of tables named ``model_*``."""
    return ModelTables(*(table(spark, folder, f"{prefix}{part}") for part in PARTS))


SmallParts = tuple[list, list, list]


def small_parts(tables: ModelTables) -> SmallParts:
    """Vocabulary, scaler and centroid rows, each checked to be model-sized.

    The three tables are read in one job: each is capped one row past its bound
    (so an oversized table is detected without reading it whole) and shipped as
    JSON lines, whose doubles parse back to the same values.
    """
    parts = {
        "vocabulary": (tables.vocabulary, ("protocol", "protocol_index"), MAX_VOCABULARY),
        "scaler": (tables.scaler, ("feature_index", "feature", "mean", "stdev"), MAX_VOCABULARY + 2),
        "centroids": (tables.centroids, ("cluster", "centroid"), MAX_CLUSTERS),
    }
    lines = None
    for name, (df, cols, bound) in parts.items():
        part = df.select(F.lit(name).alias("part"), F.to_json(F.struct(*cols)).alias("row")).limit(bound + 1)
        lines = part if lines is None else lines.unionByName(part)
    out: dict[str, list] = {name: [] for name in parts}
    for r in lines.collect():
        cols = parts[r.part][1]
        fields = json.loads(r.row)
        out[r.part].append(Row(**{c: fields.get(c) for c in cols}))
    for name, (_, _, bound) in parts.items():
        if len(out[name]) > bound:
            raise ValueError(f"{name} has more than {bound} rows; it is not model-sized")
    return out["vocabulary"], out["scaler"], out["centroids"]


def history_thresholds(tables: ModelTables, percents=(ANOMALY_PERCENT,)) -> DataFrame:
    """Row count ``n`` and type-6 percentiles of each history cluster, as stored if they are."""
    columns = [f"p{p}" for p in percents]
    if tables.thresholds is not None and set(columns) <= set(tables.thresholds.columns):
        return tables.thresholds.select("cluster", "n", *columns)
    return type6_percentiles(tables.distances.select("cluster", "distance"), ["cluster"], "distance", percents)


def cluster_thresholds(tables: ModelTables, percents=(ANOMALY_PERCENT,)) -> DataFrame:
    """Type-6 percentiles of each centroid cluster's training distances.

    One row per centroid cluster; a cluster without history has n = 0 and null
    percentiles.
    """
    return (
        tables.centroids.select("cluster")
        .join(history_thresholds(tables, percents), "cluster", "left")
        .select("cluster", F.coalesce("n", F.lit(0)).alias("n"), *[f"p{p}" for p in percents])
    )


def history_percentiles(tables: ModelTables, percents=(ANOMALY_PERCENT,)) -> list:
    """Per history cluster: row count and type-6 percentiles (one row each)."""
    return history_thresholds(tables, percents).collect()


def inline_model(tables: ModelTables, percents=(ANOMALY_PERCENT,), parts: SmallParts | None = None,
                 history: list | None = None) -> ScoringModel:
    """Check and gather the model-sized parts, and the per-cluster thresholds."""
    vocab, scaler, cents = parts or small_parts(tables)
    protocols_by_index = sorted((int(r.protocol_index), r.protocol) for r in vocab)
    if [i for i, _ in protocols_by_index] != list(range(len(protocols_by_index))):
        raise ValueError("vocabulary indices are not 0..P-1 without gaps")
    protocols = tuple(p for _, p in protocols_by_index)
    p = len(protocols)

    scaler = sorted(scaler, key=lambda r: r.feature_index)
    if [r.feature_index for r in scaler] != list(range(p + 2)):
        raise ValueError("scaler does not have feature indices 0..P+1")

    cents = sorted(cents, key=lambda r: r.cluster)
    for r in cents:
        if r.centroid is None or len(r.centroid) != p + 2 or any(x is None for x in r.centroid):
            raise ValueError(f"centroid of cluster {r.cluster} does not have {p + 2} values")

    thresholds: dict[int, dict[int, float | None]] = {q: {} for q in percents}
    if percents:
        rows = history if history is not None else history_percentiles(tables, percents)
        clusters = {int(r.cluster) for r in cents}
        for r in rows:
            if r.cluster is None or int(r.cluster) not in clusters:
                continue
            for q in percents:
                v = r[f"p{q}"]
                thresholds[q][int(r.cluster)] = None if v is None else float(v)

    return ScoringModel(
        protocols=protocols,
        means=tuple(float(r.mean) for r in scaler),
        stdevs=tuple(float(r.stdev) for r in scaler),
        features=tuple(r.feature for r in scaler),
        clusters=tuple(int(r.cluster) for r in cents),
        centroids=tuple(tuple(float(x) for x in r.centroid) for r in cents),
        thresholds=thresholds,
    )


# Versioned storage ---------------------------------------------------------


def _version_name(n: int) -> str:
    return f"version={n:06d}"


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Versions under a model root whose four tables were all written."""
    out = []
    for name in list_children(spark, root):
        if name.startswith("version=") and path_exists(spark, f"{root}/{name}/{COMMIT_MARKER}"):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def save_model(spark: SparkSession, root: str, tables: ModelTables, version: int | None = None,
               extra: dict[str, DataFrame] | None = None) -> int:
    """Write the four tables as a new version under ``root`` and return it.

    An existing version is never overwritten: every table is written in
    error-if-exists mode, and the version counts as written only once its
    commit marker exists, after all tables.  The thresholds are computed from the
    history as it was written.  ``extra`` tables (such as a fit's metrics) are
    written into the same version folder.
    """
    if version is None:
        existing = [int(n.split("=", 1)[1]) for n in list_children(spark, root) if n.startswith("version=")]
        version = (max(existing) + 1) if existing else 1
    folder = f"{root.rstrip('/')}/{_version_name(version)}"
    if path_exists(spark, folder):
        raise FileExistsError(f"model version {version} already exists under {root}")
    for part in PARTS:
        getattr(tables, part).write.mode("errorifexists").parquet(f"{folder}/{part}")
    saved = ModelTables(*(spark.read.schema(getattr(tables, part).schema).parquet(f"{folder}/{part}") for part in PARTS))
    history_thresholds(saved, THRESHOLD_PERCENTS).write.mode("errorifexists").parquet(f"{folder}/thresholds")
    for name, df in (extra or {}).items():
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")
    write_marker(spark, f"{folder}/{COMMIT_MARKER}")
    return version


def load_model(spark: SparkSession, root: str, version: int | None = None) -> ModelTables:
    """Load one committed version, by default the newest."""
    versions = committed_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no committed model version under {root}")
    if version is None:
        version = versions[-1]
    if version not in versions:
        raise FileNotFoundError(f"model version {version} under {root} is missing or incomplete")
    folder = f"{root.rstrip('/')}/{_version_name(version)}"
    stored = [*PARTS, "thresholds"] if path_exists(spark, f"{folder}/thresholds") else PARTS
    return ModelTables(*(spark.read.parquet(f"{folder}/{part}") for part in stored))
