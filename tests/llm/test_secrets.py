"""Evidence of random strings against plain sums, and very long tokens.

All tokens are made up for the tests.
"""

from __future__ import annotations

import random
import time

import pytest

from xferwatch.llm import secrets


def test_evidence_is_the_sum_over_neighbouring_characters(spark):
    pick = random.Random(4)
    transitions = [round(pick.uniform(-2, 2), 3) for _ in range(128 * 128)]
    tokens = ["".join(pick.choices("abcXYZ019+/_=-", k=n)) for n in (1, 2, 3, 16, 400)]
    rows = spark.createDataFrame([(t,) for t in tokens], "token string")
    for token, found in rows.select("token", secrets.evidence(rows["token"], transitions)).collect():
        assert found == pytest.approx(sum(transitions[ord(a) * 128 + ord(b)] for a, b in zip(token, token[1:])))


def test_a_token_of_a_million_characters_takes_seconds(spark):
    token = "".join(random.Random(5).choices("ghijklXYZ019", k=1_000_000))
    docs = spark.createDataFrame([(1, f"data {token} end", "clash", "clash", "clash")], "doc_id long, text string, known string, random string, secret_spans string")
    began = time.time()
    found = secrets.find_secrets(docs, transitions=[1.0] * 128 * 128).collect()[0]
    assert [(s.kind, s.start, s.end) for s in found.secret_spans] == [("random", 5, 1_000_005)] and time.time() - began < 60
    assert (found.known, found.random) == ("clash", "clash")
