"""Each corpus operator against a brute-force version, on small rows with odd ones among them.

All texts, keys and addresses are made up for the tests.
"""

from __future__ import annotations

import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from xferwatch.llm import (decontamination, exact_dedup, line_dedup, near_duplicates, packing, personal_data, secrets,
                           sharding, toxicity, url_reputation)
from xferwatch.llm.components import components
from xferwatch.llm.shingles import blank_separated_words, plain_words, shingle_set
from xferwatch.llm.tokens import encoder

DOCS = "doc_id long, text string, source string, id string, key string"


def words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghij", k=5)) for _ in range(n)]


@pytest.fixture(scope="module")
def corpus(spark):
    base = words(1, 120)
    texts = [" ".join(base), " ".join(base).upper(), " ".join(base[:-3] + ["x", "y", "z"]), " ".join(base[:60] + words(2, 60)),
             None, "", " \n ", "one", "ONE", " ".join(words(3, 3000) + base[:40] + words(4, 500))]
    texts += [" ".join(base[:i] + [f"w{i}"] + base[i + 1 :]) for i in range(0, 120, 12)]
    rows = [(i, text, f"s{i % 2}", "clash", "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS), {i: text for i, text in enumerate(texts)}


def test_near_duplicate_classes_match_all_pairs(corpus):
    docs, texts = corpus
    rule = near_duplicates.NearDuplicateRule(shingle_words=2)
    sets = {i: set(shingle_set(blank_separated_words(t), 2).tolist()) for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:
        for i in texts:
            for j in texts:
                if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r.id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_classes(docs, rule).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in texts}


def test_near_duplicates_of_an_empty_table(corpus):
    assert near_duplicates.near_duplicate_classes(corpus[0].where("false")).count() == 0


def test_contained_items_match_exact_containment(spark, corpus):
    docs, texts = corpus
    base = words(1, 120)
    items = {0: " ".join(base[5:30]), 1: " ".join(base[:9]).title() + "!", 2: " ".join(words(9, 20)), 3: None, 4: "", 5: "one"}
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    sets = {i: set(shingle_set(plain_words(t), 5).tolist()) for i, t in items.items()}
    want = {(d, i) for d, t in texts.items() for i, s in sets.items()
            if s and 100 * len(s & set(shingle_set(plain_words(t), 5).tolist())) >= 80 * len(s)}
    assert {(r.doc_id, r.item_id) for r in decontamination.contained_items(docs, table).collect()} == want
    assert (9, 0) in want and (7, 5) in want


def test_contained_items_start_no_workers_for_python_rows(spark):
    docs = spark.sql("select 1L as doc_id, 'one two three four five six' as text")
    items = spark.sql("select 7L as item_id, 'Two three four, five six' as text")
    found = decontamination.contained_items(docs, items)
    assert [tuple(r) for r in found.collect()] == [(1, 7, 1, 1)]
    assert "ExistingRDD" not in found._jdf.queryExecution().toString()
    none = decontamination.contained_items(docs, items.where("false"))
    assert none.schema == found.schema and none.isEmpty()


def test_feature_counts_come_in_bounded_parts():
    texts, grades = [" ".join(words(i, 50)) for i in range(40)], [i % 3 for i in range(40)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts), pa.array(grades)], names=["text", "grade"])
    parts = [part.to_pylist() for part in toxicity.count_features(iter([batch]), (4,), most=300)]
    assert len(parts) > 5 and max(map(len, parts)) < 300 + 100
    want = Counter((f, int(g > 0)) for t, g in zip(texts, grades) for f in toxicity.text_features(t, (4,)))
    got = Counter()
    for row in (row for part in parts for row in part):
        got[row["feature"], row["toxic"]] += row["documents"]
    assert got == want


def test_exact_dedup_keeps_history_and_groups_the_rest(spark):
    rows = lambda pairs: spark.createDataFrame(pairs, "id long, text string").select("id", exact_dedup.text_digest("text").alias("digest"))
    index = exact_dedup.build_index(rows([(i, f"text {i % 700}") for i in range(1000)] + [(5000, None)]))
    slots = index.slots.collect()
    assert sorted(r.slot for r in slots) == list(range(len(slots)))
    found = exact_dedup.dedup_against(rows([(1, "TEXT 3"), (2, "new"), (3, "New"), (4, ""), (2, "new")]), index).collect()
    got = sorted((r.id, r.keep_id, r.group_size, r.in_history) for r in found)
    assert got == [(1, 703, 2, True), (2, 3, 3, False), (2, 3, 3, False), (3, 3, 3, False), (4, 5000, 1, True)]


def test_jump_hash_moves_rows_only_to_the_new_shard():
    keys = np.random.default_rng(0).integers(0, 2**63, 20_000).astype(np.uint64)
    for shards in (1, 2, 16):
        before, after = sharding.jump_hash(keys, shards), sharding.jump_hash(keys, shards + 1)
        moved = before != after
        assert (after[moved] == shards).all() and abs(moved.mean() - 1 / (shards + 1)) < 0.02


def test_slots_are_gapless(spark):
    rows = spark.range(500).selectExpr("id % 3 as shard", "id")
    for shard, slots in sharding.with_slots(rows, "shard", ["id"]).groupBy("shard").agg({"slot": "collect_list"}).collect():
        assert sorted(slots) == list(range(len(slots)))


def test_boilerplate_goes_and_copies_stay(spark):
    rows = [(i, f"own {i}\nsubscribe now\nend {i}", "site") for i in range(20)] + [(50 + i, "a\nb\nc", "site") for i in range(9)]
    docs = spark.createDataFrame([*rows, (99, None, "site"), (98, "", None)], "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(docs, rule=line_dedup.BoilerplateRule(max_share=0.2)).collect()}
    assert got[3] == "own 3\nend 3" and got[50] == "a\nb\nc" and got[99] is None and got[98] == ""


def test_boilerplate_blocks_and_first_lines_go_from_every_page(spark):
    rows = [(i, f"home\nabout us and our terms\n\nown {i}\n\nfollow us\nall rights reserved", "site") for i in range(20)]
    # Many copies of one page make the others no rarer.
    docs = spark.createDataFrame(rows + [(100 + i, "a\nb", "site") for i in range(500)], "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(docs, rule=line_dedup.BoilerplateRule(max_share=0.2)).collect()}
    assert all(got[i] == f"\nown {i}\n" for i in range(20)) and got[100] == "a\nb"


def test_severity_on_held_out_texts(spark):
    def text(i: int) -> tuple[str, int]:
        grade = i % 3
        return " ".join(words(i, 30) + [["", "rudeword", "rudeword vileword"][grade]]), grade

    model = toxicity.fit(spark.createDataFrame([text(i) for i in range(300)], "text string, grade int"))
    held_out = [(i, *text(i)) for i in range(300, 390)]
    docs = spark.createDataFrame([*held_out, (1000, None, 0), (1001, "", 0)], "doc_id long, text string, grade int")
    severity = {r.id: r.severity for r in toxicity.expected_severity(docs, model).collect()}
    assert np.mean([round(severity[i]) == grade for i, _, grade in held_out]) > 0.95
    assert severity[1000] == severity[1001] < 0.5


def test_severity_training_takes_little_memory_outside_the_cluster(spark):
    known, pick = words(1, 600), random.Random(2)
    sample = spark.createDataFrame([(" ".join(pick.sample(known, 300)), i % 2) for i in range(2000)], "text string, grade int").persist()
    sample.count()
    tracemalloc.start()
    try:
        model = toxicity.fit(sample, toxicity.TrainingRule(steps=1))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    # Each text has about 600 features, which take 4 bytes each to send and 8 to compute with.
    assert len(model.weights) > 1000 and peak < 2000 * 600 * 50


def test_secrets_in_known_formats_and_random_strings(spark):
    pick = random.Random(5)
    secret = lambda: "".join(pick.choices("ABCDEFGHJKMNPQRSTUVWXYZ0123456789xyzqw", k=32))
    rows = [(i, f"é token = {secret()} then {' '.join(w * 2 for w in words(i, 40))}") for i in range(1500)]
    docs = spark.createDataFrame([*rows, (5000, f"see {secret()} here"), (5001, None), (5002, "secret: short")], "doc_id long, text string")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secret_spans] for r in secrets.find_secrets(docs).collect()}
    assert got[0] == [("assign", 2, 42)] and got[5000] == [("random", 4, 36)] and got[5001] == got[5002] == []


def test_a_random_string_is_found_however_often_it_is_copied(spark):
    # The secrets are random letters, made up for the test; identifiers consist of syllables.
    pick = random.Random(6)
    secret = lambda: "".join(pick.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ", k=32))
    names = ["".join(pick.choices("KA ZU MIN TOR VEX QUI WAL PY GRO DEF HAB JUC LYX SON".split(), k=6)) for _ in range(2000)]
    rows = [f"token = {secret()} then {' '.join(pick.choices(names, k=10))}" for _ in range(1500)]
    copied = secret()
    docs = spark.createDataFrame(list(enumerate(rows + [f"see {copied} here"] * 3000)), "doc_id long, text string")
    got = {r.doc_id: [s.kind for s in r.secret_spans] for r in secrets.find_secrets(docs).collect()}
    assert all(got[i] == ["assign"] for i in range(1500)) and all(got[i] == ["random"] for i in range(1500, 4500))


def test_personal_data_and_a_revealing_name(spark):
    rows = [(i, f"{w} write to Zebulon at zz@mail.example or {w}") for i, w in enumerate(words(1, 6))]
    rows += [(100 + i, " write to someone at noon or " + " ".join(words(i, 9))) for i in range(400)]
    rows += [(900, "ip 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111, call +1 (212) 555-0100"), (901, None)]
    got = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [s.kind for s in got[0].known_spans] == ["email"] and "Zebulon" not in got[0].clean_text and "[email]" in got[0].clean_text
    assert got[900].clean_text == "ip [ip] not 10.0.0.256, card [card], call [phone]"
    assert got[901].clean_text is None and got[100].clean_text == rows[6][1]


def test_urls_follow_rules_then_reputation(spark):
    rules = [url_reputation.UrlRule("org", "/", "allow"), url_reputation.UrlRule("bad.org", "/x/", "block")]
    urls = ["http://A.bad.org/x/1?q", "http://bad.org/y", "http://notbad.org/x/", "http://org", None, "no scheme"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.id: (r.host, r.path, r.rule, r.verdict) for r in url_reputation.judge_urls(pages, rules).collect()}
    assert got[0] == ("a.bad.org", "/x/1", "bad.org/x/", "block") and got[1][2:] == ("org/", "allow")
    assert got[2][2] == "org/" and got[3][:3] == ("org", "", None) and got[4][:3] == got[5][:3] == ("", "", None)


def test_hosts_of_thin_pages_are_blocked_without_a_rule(spark):
    full, thin = "<p>" + "some words " * 80 + "</p>", "<script>" + "x = 1; " * 200 + "</script><p>buy</p><STYLE>p{}</style>"
    rows = [(i, f"http://{host}.net/{i}", html, "clash") for i, (host, html) in enumerate(
        [("good", full)] * 30 + [("farm", thin)] * 30 + [("farm", full)] * 2 + [("farm", None), ("ruled", thin)])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, bad string")
    shown = {r.html: r.n for r in pages.select("html", url_reputation.visible_characters(F.col("html")).alias("n")).collect()}
    assert shown == {full: len("some words " * 80) - 1, thin: 3, None: None}
    rules = [url_reputation.UrlRule("ruled.net", "/", "allow")]
    got = url_reputation.judge_urls(pages, rules, bad=url_reputation.is_thin(F.col("html"))).collect()
    assert {(r.host, r.verdict) for r in got} == {("good.net", "allow"), ("farm.net", "block"), ("ruled.net", "allow")}
    assert len(got) == len(rows)


def test_sites_below_a_suffix_of_two_labels_have_their_own_reputation(spark):
    rows = [(f"h{i}.{site}.co.uk", site == "bad") for i in range(20) for site in ("bad", "good") for _ in range(5)]
    rows += [("new.bad.co.uk", None), ("new.good.co.uk", None), ("co.uk", None), ("a.b.example.com", None)]
    hosts = spark.createDataFrame(rows, "host string, bad boolean")
    settings = url_reputation.ReputationSettings(suffixes=("co.uk",))
    rate = {r.host: r.rate for r in url_reputation.host_reputation(hosts, settings).collect()}
    assert rate["new.bad.co.uk"] > 0.8 and rate["new.good.co.uk"] < 0.2 and {"co.uk", "a.b.example.com"} <= set(rate)


def test_packing_is_a_round_trip(corpus):
    docs, texts = corpus
    pieces = packing.pack(docs).collect()
    for doc in texts:
        own = sorted((p.start, p.length, p.doc_tokens) for p in pieces if p.doc_id == doc)
        assert [start for start, _, _ in own] == [sum(n for _, n, _ in own[:i]) for i in range(len(own))]
        assert sum(n for _, n, _ in own) == own[0][2]
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert filled.get(p.sequence_id, 0) == p.offset
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 1024 and sum(n < 1024 for n in filled.values()) <= 1


def test_the_end_of_a_long_document_joins_documents_on_its_subject(spark):
    subjects = "music river castle doctor engine garden winter soldier market planet kitchen library".split()
    # The subject stands in the first window only; the last 32 tokens of all long documents are alike.
    long = [(i, f" {w}" * 30 + " the" * 65) for i, w in enumerate(subjects)]
    short = [(100 + i, f" {w}" * 31) for i, w in enumerate(subjects)]
    docs = spark.createDataFrame(long + short, "doc_id long, text string")
    windows = {}
    for p in packing.pack(docs, rule=packing.PackingRule(window=64)).collect():
        windows.setdefault(p.sequence_id, set()).add(p.doc_id)
    assert all(any({i, 100 + i} <= docs for docs in windows.values()) for i in range(len(subjects)))


@pytest.mark.parametrize("text", ["a <|endoftext|> b", "x\n <|endoftext|>\n\n y", " two  blanks ", "it's 's", "", "é b"])
def test_token_ids_equal_those_of_the_tokenizers_library(text):
    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    assert encoder(folder).encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_components_of_chains_stars_and_loops(spark):
    picks = np.random.default_rng(5)
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 230)]
    mesh = [(int(a), int(b)) for a, b in picks.integers(300, 400, (90, 2))]
    edges = chain + star + mesh + [(5, 5), (None, 3), (141, 100), (100, 141)]
    parent: dict[int, int] = {}

    def top(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and a != b:
            low, high = sorted((top(a), top(b)))
            parent[high] = low
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted((r.node, r.component) for r in found) == sorted((x, top(x)) for x in parent)
    assert components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_drop_toxic_keeps_whole_rows_that_the_scores_allow(spark):
    model = toxicity.SeverityModel({"awful": 4.0}, (2.0, 3.0), (4,))
    rows = [(1, "an awful text", None), (2, "a fine text", "a"), (3, None, "b"), (None, "", "c"), (2, "a fine text", "a"), (None, "awful", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, severity string")
    kept = toxicity.drop_toxic(docs, model)
    assert kept.schema == docs.schema
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(str(r) for r in rows if "awful" not in (r[1] or ""))
    assert toxicity.drop_toxic(docs.where("false"), model).isEmpty()


def test_search_tables_are_as_small_as_the_items_allow():
    factors = np.arange(1, 33, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    few = decontamination._partitions([np.arange(1, 9, dtype=np.uint64)] * 10, factors)
    assert sum(partition.seen.nbytes for partition in few) < 2**20
