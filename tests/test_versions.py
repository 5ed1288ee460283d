"""The append-only store: replays, late batches and compaction."""

from __future__ import annotations

import datetime as dt

import pytest

from xferwatch.settings import scratch_dir
from xferwatch.sources.versions import VersionStore

DAY = dt.date(2016, 1, 7)


@pytest.fixture
def store(spark):
    return VersionStore(spark, scratch_dir(spark, "versions-test"), "name string, value long, day date", ["name"])


def append(store, batch, **values):
    store.append(store.spark.createDataFrame([(k, v, DAY) for k, v in values.items()], store.schema), batch)


def now(store):
    return {r.name: r.value for r in store.newest().collect()}


def counts(store):
    return {r.name: r.versions for r in store.with_versions().collect()}


def files(store):
    return store.spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{store.path}/log").count()


def test_a_missing_or_empty_store_has_no_rows(store):
    assert now(store) == {}
    append(store, 0)
    assert now(store) == counts(store) == {}
    store.compact()
    assert now(store) == {}


def test_readers_get_the_newest_version_and_replays_add_none(store):
    append(store, 0, a=1, b=1)
    append(store, 1, a=2)
    append(store, 1, a=2)
    append(store, 0, a=1, b=1)
    assert now(store) == {"a": 2, "b": 1} and counts(store) == {"a": 2, "b": 1}


def test_compaction_keeps_documents_and_counts(store):
    append(store, 0, a=1, b=1, c=None)
    append(store, 3, a=2)
    store.compact()
    assert now(store) == {"a": 2, "b": 1, "c": None} and counts(store) == {"a": 2, "b": 1, "c": 1}
    store.compact()
    assert len(store.spark.read.parquet(f"{store.path}/base").select("name").collect()) == 3
    # A replay of a batch that was compacted changes nothing, a later batch does.
    append(store, 3, a=2)
    append(store, 4, b=5, d=1)
    assert now(store) == {"a": 2, "b": 5, "c": None, "d": 1} and counts(store) == {"a": 2, "b": 2, "c": 1, "d": 1}
    store.compact()
    assert now(store) == {"a": 2, "b": 5, "c": None, "d": 1} and counts(store) == {"a": 2, "b": 2, "c": 1, "d": 1}


def test_a_batch_writes_only_what_it_changed(store):
    append(store, 0, **{f"k{i}": i for i in range(1000)})
    before = files(store)
    append(store, 1, k5=6)
    assert files(store) == before + 1 and now(store)["k5"] == 6


def test_reading_some_keys(store):
    append(store, 0, a=1, b=1)
    append(store, 1, a=2, b=2)
    among = store.spark.createDataFrame([("a", DAY), ("a", DAY)], "name string, day date")
    assert [(r.name, r.value) for r in store.newest(among).collect()] == [("a", 2)]
