"""Secrets in texts: known formats, and strings that look random.

Two character Markov models, one of random strings and one of ordinary identifiers,
are counted from labelled samples.  A long token is a secret when its transitions are
far likelier under the first model than under the second (log-likelihood ratio).
Everything runs as DataFrame functions; the trained ratios are one table of 128 x 128
ASCII transitions.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .spans import find_spans, once, ordered_spans

# Formats that are always secrets: key = value, access keys, long hexadecimal strings.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
ASSIGN_VALUE = r"[A-Za-z0-9+/_.=-]+"
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"

KINDS = ("assign", "access", "hex", "random")

# What the models read: runs of key characters that begin a word.
_TOKEN = r"\b[A-Za-z0-9+/_=-]{%d,}+"
_ALPHABET = 66


@dataclass(frozen=True)
class RandomStringRule:
    """Shortest token to judge, and the evidence that makes it a secret, in nats."""

    min_length: int = 16
    min_evidence: float = 12.0
    # Shortest token that the models learn from.
    learn_length: int = 8


def known_secrets(text: Column) -> Column:
    """Spans of the known formats in a text."""
    long_value = lambda value: F.char_length(F.regexp_replace(value, "^" + ASSIGN, "")) >= 8
    return F.concat(find_spans(text, ASSIGN + ASSIGN_VALUE, "assign", long_value, needs=":="),
                    find_spans(text, ACCESS, "access", needs=["AKIA"]), find_spans(text, HEX, "hex"))


def labelled_tokens(texts: DataFrame, text: str, rule: RandomStringRule = RandomStringRule()) -> DataFrame:
    """Samples (token, secret) from a corpus, each distinct token once: one in a known
    format is a secret, and every other one that recurs is an ordinary identifier.  A
    token that occurs once and has no known format may be either, and teaches nothing."""
    runs = lambda of: F.regexp_extract_all(of, F.lit(_TOKEN % rule.learn_length), F.lit(0))
    counted = texts.select(F.explode(runs(F.col(text))).alias("token")).groupBy("token").agg(F.count("*").alias("times"))
    values = F.regexp_extract_all(F.col(text), F.lit(f"{ASSIGN}({ASSIGN_VALUE})"), F.lit(1))
    assigned = (texts.where(F.contains(F.col(text), F.lit("=")) | F.contains(F.col(text), F.lit(":"))).select(F.explode(values).alias("value")).where(F.char_length("value") >= 8)
                .select(F.explode(runs(F.col("value"))).alias("token")).distinct().withColumn("assigned", F.lit(True)))
    secret = F.col("assigned").isNotNull() | F.col("token").rlike(f"{ACCESS}|{HEX}")
    return counted.join(assigned, "token", "left").select("token", secret.alias("secret"), "times").where("secret or times > 1").drop("times")


def _characters(token: Column) -> Column:
    """A token's characters, taken apart in one pass however long it is."""
    return F.filter(F.split(token, ""), lambda c: c != "")


def transition_evidence(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of ASCII characters, random over ordinary.

    ``samples`` has ``token`` and ``secret``.  Each sample has the same weight, however
    often it occurs, so that a secret in many copies does not pass for an identifier.
    Unseen transitions count as one, so without samples of a class its model is uniform.
    At most 128 x 128 sums reach the driver.
    """
    characters, steps_taken = _characters(F.col("token")), F.char_length("token") - 1
    steps = F.zip_with(F.slice(characters, 1, steps_taken), F.slice(characters, 2, steps_taken), lambda a, b: F.concat(a, b))
    pairs = (samples.where(F.char_length("token") > 1).select("secret", F.explode(steps).alias("pair"))
             .groupBy("pair").agg(F.count_if("secret").alias("random"), F.count_if(~F.col("secret")).alias("ordinary")))
    return _ratios([(r["pair"], r["random"], r["ordinary"]) for r in pairs.collect()])


def _ratios(counts: list[tuple[str, int, int]]) -> list[float]:
    import numpy as np

    seen = np.ones((2, 128, 128))
    for pair, random, ordinary in counts:
        seen[:, ord(pair[0]), ord(pair[1])] += (random, ordinary)
    rates = seen / (seen.sum(axis=2, keepdims=True) - 128 + _ALPHABET)
    return np.log(rates[0] / rates[1]).round(6).ravel().tolist()


def evidence(token: Column, transitions: list[float]) -> Column:
    """How much likelier an ASCII token is as a random string than as an identifier, in nats."""
    table = F.from_json(F.lit(json.dumps(transitions)), "array<double>")
    start = F.struct(F.lit(None).cast("int").alias("last"), F.lit(0.0).alias("total"))
    step = lambda done, c: F.struct(F.ascii(c).alias("last"), (
        done["total"] + F.coalesce(F.get(table, done["last"] * 128 + F.ascii(c)), F.lit(0.0))).alias("total"))
    return F.aggregate(_characters(token), start, step, lambda done: done["total"])


def find_secrets(docs: DataFrame, text_column: str = "text", rule: RandomStringRule = RandomStringRule(),
                 transitions: list[float] | None = None) -> DataFrame:
    """Add ``known_spans`` and ``secret_spans`` (the known ones and the random strings).

    Without given ``transitions`` the models learn from all of ``docs``.  Null and empty
    texts have no spans.  A random string that overlaps a known secret is not repeated.
    Input columns with the names of these two are replaced.
    """
    docs = docs.drop("known_spans", "secret_spans")
    text = F.coalesce(F.col(text_column), F.lit(""))
    if transitions is None:
        transitions = transition_evidence(labelled_tokens(docs.select(text.alias("text")), "text", rule))
    random = find_spans(text, _TOKEN % rule.min_length, "random", lambda token: evidence(token, transitions) >= rule.min_evidence)
    found = once(docs, _known=known_secrets(text), _random=random)
    fresh = F.filter("_random", lambda r: ~F.exists("_known", lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"])))
    ordered = once(found, secret_spans=ordered_spans(F.concat("_known", fresh), KINDS, kind_first=False))
    return (ordered.withColumn("known_spans", F.filter("secret_spans", lambda s: s["kind"] != "random"))
            .drop("_known", "_random"))
