"""Personal data against the plain patterns, and terms in texts whose length changes with case.

All addresses and names are made up for the tests.
"""

from __future__ import annotations

import random
import re
import time

from xferwatch.llm import personal_data

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}


def plain_spans(kind: str, text: str) -> list[tuple[str, int, int]]:
    small = lambda value: kind != "ip" or all(int(part) <= 255 for part in value.split("."))
    return [(kind, m.start(), m.end()) for m in re.finditer(PLAIN[kind], text) if small(m.group())]


def test_addresses_match_the_plain_patterns_even_side_by_side(spark):
    pick = random.Random(2)
    texts = ["".join(pick.choices("a1._@-é ", k=30)) for _ in range(3000)] + ["".join(pick.choices("12.", k=40)) for _ in range(1000)]
    texts += ["a@b.c_d@e.f", "a@b.c@d.e", "1.2.3.4.5.6.7.8", "x1.2.3.4"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    for r in rows.select("text", personal_data.personal_spans(rows["text"]).alias("spans")).collect():
        found = [(s.kind, s.start, s.end) for s in r.spans if s.kind in PLAIN]
        assert found == plain_spans("email", r.text) + plain_spans("ip", r.text), r.text


def test_long_runs_take_no_longer_than_their_length(spark):
    rows = spark.createDataFrame([("a" * 1_000_000 + " b@c.de",), ("1" * 1_000_000 + " 1.2.3.4",)], "text string")
    began = time.time()
    found = rows.select(personal_data.personal_spans(rows["text"]).alias("spans")).collect()
    assert [[s.kind for s in r.spans] for r in found] == [["email"], ["ip"]] and time.time() - began < 60


def test_terms_are_removed_where_they_stand(spark):
    rows = [(i, f"İİİ note {i * 7919} write to Zebulon at zz@mail.example", "clash", "clash") for i in range(6)]
    rows += [(100 + i, f"İİİ note {i * 7919} write to someone at noon", "clash", "clash") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, known_spans string, clean_text string")
    got = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    for i in range(6):
        text = rows[i][1]
        terms = [text[s.start : s.end] for s in got[i].personal_spans if s.kind == "term"]
        assert terms == ["Zebulon"]
        assert got[i].clean_text == text.replace("Zebulon", "").replace("zz@mail.example", "[email]")
