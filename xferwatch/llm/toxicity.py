"""Severity of toxic language, by cumulative-link ordinal regression.

Documents have a grade from 0 (clean) upwards.  One set of weights over the words and
word beginnings of a text gives a score; ordered thresholds cut the score into grades,
``P(grade > k) = sigmoid(score - threshold_k)``.  All thresholds share the weights, so
that every graded example teaches every boundary.  The result is the expected grade.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import released

_WORD = re.compile(r"[^\W\d_]+")

# Words whose features a task remembers before it starts afresh.
_REMEMBERED_WORDS = 100_000

# Features that a task counts before it hands the counts on.
_COUNTED_FEATURES = 100_000


@dataclass(frozen=True)
class TrainingRule:
    """Bounds of the training sample and of the model."""

    max_documents: int = 20_000
    max_features: int = 4_000
    # Beginnings of words, in letters, that are features beside the whole words.
    prefixes: tuple[int, ...] = (4, 5, 6)
    min_documents: int = 5
    steps: int = 300
    ridge: float = 0.002


@dataclass(frozen=True)
class SeverityModel:
    """Weight of each feature, and the ascending thresholds between the grades."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]
    prefixes: tuple[int, ...]


def word_features(word: str, prefixes: tuple[int, ...]) -> list[str]:
    """A word, and its beginnings marked by a dash."""
    return [word, *(word[:n] + "-" for n in prefixes if len(word) > n)]


def text_features(text: str | None, prefixes: tuple[int, ...]) -> set[str]:
    words = set(_WORD.findall((text or "").lower()))
    return {feature for word in words for feature in word_features(word, prefixes)}


def training_sample(docs: DataFrame, labels: DataFrame, rule: TrainingRule = TrainingRule()) -> DataFrame:
    """At most ``max_documents`` graded documents (text, grade), picked by a hash of their id."""
    graded = labels.where("grade is not null and doc_id is not null").select("doc_id", "grade")
    chosen = graded.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rule.max_documents)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "grade")


def count_features(batches: Iterator[pa.RecordBatch], prefixes: tuple[int, ...], most: int = _COUNTED_FEATURES) -> Iterator[pa.RecordBatch]:
    """In how many of the (text, grade) rows each feature is, apart for clean and toxic ones.

    The counts come in parts of about ``most`` features, to be summed, so that a task's
    memory does not grow with the words of its texts.
    """
    found: tuple[Counter, Counter] = (Counter(), Counter())

    def part(toxic: bool) -> pa.RecordBatch:
        counter = found[toxic]
        counts = pa.RecordBatch.from_arrays([pa.array(counter.keys(), pa.string()), pa.array([int(toxic)] * len(counter), pa.int32()),
                                             pa.array(counter.values(), pa.int64())], names=["feature", "toxic", "documents"])
        counter.clear()
        return counts

    for batch in released(batches):
        for text, grade in zip(batch.column(0), batch.column(1)):
            toxic = grade.as_py() > 0
            found[toxic].update(text_features(text.as_py(), prefixes))
            if len(found[toxic]) >= most:
                yield part(toxic)
    for toxic in (False, True):
        if found[toxic]:
            yield part(toxic)


def _presence(sample: DataFrame, rule: TrainingRule) -> tuple[list[str], list[bytes], np.ndarray]:
    """The telling features in order, which of them each sampled document has, and its grade.

    Feature counts by clean or not are summed in the cluster; only features that are
    told apart by grade come to the driver, then the places of each document's features
    among them, as ascending big-endian numbers.  These sort as the features do.
    """
    prefixes = rule.prefixes

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return count_features(batches, prefixes)

    sizes = {bool(r["toxic"]): r["count"] for r in sample.groupBy((F.col("grade") > 0).alias("toxic")).count().collect()}
    clean, toxic = sizes.get(False, 0) + 1, sizes.get(True, 0) + 1
    counts = (sample.mapInArrow(count, "feature string, toxic int, documents long").groupBy("feature")
              .agg(F.sum(F.col("documents") * F.col("toxic")).alias("t"), F.sum(F.col("documents") * (1 - F.col("toxic"))).alias("c"))
              .where(F.col("t") + F.col("c") >= rule.min_documents))
    lift = F.log((F.col("t") + 0.5) / toxic) - F.log((F.col("c") + 0.5) / clean)
    strength = F.abs(lift) / F.sqrt(1 / (F.col("t") + 0.5) + 1 / (F.col("c") + 0.5))
    telling = sorted(r["feature"] for r in counts.orderBy(strength.desc(), "feature").limit(rule.max_features).collect())

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {feature: i for i, feature in enumerate(telling)}
        for batch in released(batches):
            found = [sorted(place[f] for f in text_features(t.as_py(), prefixes) if f in place) for t in batch.column(0)]
            features = pa.array([np.array(places, ">u4").tobytes() for places in found], pa.binary())
            yield pa.RecordBatch.from_arrays([features, batch.column(1)], names=["features", "grade"])

    rows = sample.mapInArrow(pick, "features binary, grade int").collect()
    return telling, [bytes(r["features"]) for r in rows], np.array([r["grade"] for r in rows], np.int64)


def fit(sample: DataFrame, rule: TrainingRule = TrainingRule()) -> SeverityModel:
    """Fit the ordinal regression on a bounded sample of graded texts.

    A sample with a single grade, or an empty one, gives a model that always expects the
    lowest grade.
    """
    sample = sample.select("text", F.col("grade").cast("int").alias("grade")).persist()
    try:
        names, documents, grades = _presence(sample, rule)
    finally:
        sample.unpersist()
    top = int(grades.max()) if len(grades) else 0
    if top == 0 or grades.min() == top:
        return SeverityModel({}, (np.inf,), rule.prefixes)
    order = sorted(range(len(documents)), key=lambda i: (grades[i], documents[i]))
    documents, grades = [documents[i] for i in order], grades[order]
    rows = np.repeat(np.arange(len(documents)), [len(d) // 4 for d in documents])
    columns = np.frombuffer(b"".join(documents), ">u4").astype(np.int64)
    weights, thresholds = fit_cumulative_link(rows, columns, grades, len(names), top, rule)
    return SeverityModel(dict(zip(names, weights.tolist())), tuple(thresholds.tolist()), rule.prefixes)


def fit_cumulative_link(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, features: int, top: int,
                        rule: TrainingRule) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that maximise the penalised likelihood, by Adam steps.

    Each threshold asks its own yes-or-no question, "is the grade above k?", of the shared score.
    """
    above = grades[:, None] > np.arange(top)[None, :]
    share = np.clip(above.mean(axis=0), 1e-4, 1 - 1e-4)
    state = np.concatenate([np.zeros(features), np.log((1 - share) / share)])
    first, second = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, rule.steps + 1):
        score = np.bincount(rows, state[columns], len(grades))
        error = 1 / (1 + np.exp(np.clip(state[features:][None, :] - score[:, None], -30, 30))) - above
        slope = np.concatenate([np.bincount(columns, error.sum(axis=1)[rows], features) / len(grades) + rule.ridge * state[:features] / 10,
                                -error.mean(axis=0)])
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        state -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-9)
    return state[:features], np.sort(state[features:])


def _grade_chances(model: SeverityModel) -> Callable[[pa.Array], np.ndarray]:
    """A function from texts to each one's probability of exceeding each grade."""
    weights, thresholds, prefixes = model.weights, np.array(model.thresholds), model.prefixes
    remembered: dict[str, tuple[str, ...]] = {}

    def chances(texts: pa.Array) -> np.ndarray:
        scores = np.zeros(len(texts))
        for i, text in enumerate(texts):
            found: set[str] = set()
            for word in set(_WORD.findall((text.as_py() or "").lower())):
                features = remembered.get(word)
                if features is None:
                    if len(remembered) >= _REMEMBERED_WORDS:
                        remembered.clear()
                    features = remembered[word] = tuple(f for f in word_features(word, prefixes) if f in weights)
                found.update(features)
            scores[i] = sum(weights[f] for f in sorted(found))
        return 1 / (1 + np.exp(np.clip(thresholds[None, :] - scores[:, None], -700, 700)))

    return chances


def drop_toxic(docs: DataFrame, model: SeverityModel, max_probability: float = 0.5, text_column: str = "text") -> DataFrame:
    """The rows, with all their columns, whose probability of being toxic at all is below the limit.

    One pass over the rows, without a shuffle.  Null and empty texts are judged by the
    thresholds alone, and repeated rows stay or go together.
    """
    shared, place = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chances = _grade_chances(shared.value)
        for batch in released(batches):
            yield batch.filter(pa.array(chances(batch.column(place))[:, 0] < max_probability))

    return docs.mapInArrow(run, docs.schema)


def expected_severity(docs: DataFrame, model: SeverityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Expected grade and probability of being toxic at all: (id, severity, toxic_probability).

    Null and empty texts have no features and are judged as such, by the thresholds alone.
    Repeated rows get equal answers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chances = _grade_chances(shared.value)
        for batch in released(batches):
            above = chances(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(above.sum(axis=1)), pa.array(above[:, 0])],
                                             names=["id", "severity", "toxic_probability"])

    return docs.select(F.col(id_column).cast("long"), text_column).mapInArrow(run, "id long, severity double, toxic_probability double")
