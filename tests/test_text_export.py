"""Text exports: columns by position, text that holds separators, and damaged records."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from xferwatch.plans import jobs
from xferwatch.settings import scratch_dir
from xferwatch.sources.text_export import DAMAGED_RECORDS, ExportLayout, read_export
from xferwatch.sources.transfer_log import TRANSFER_LOG_SCHEMA

UTC = dt.timezone.utc


def record(fields: dict[str, str], names=TRANSFER_LOG_SCHEMA.names) -> str:
    return ",".join(fields.get(name, "") for name in names)


def load(spark, text: str, layout=ExportLayout(), times: int = 1):
    folder = scratch_dir(spark, "export-test")
    source = f"{folder}/source".removeprefix("file:")
    os.makedirs(source)
    with open(f"{source}/export.csv", "w", newline="") as out:
        out.write(text)
    for _ in range(times):
        jobs.log_export_ingest(spark, source, f"{folder}/log", f"{folder}/damaged", layout)
    rows = {r.transfer_id: r for r in jobs.read_ingested(spark, f"{folder}/log").collect()}
    return rows, spark.read.schema(DAMAGED_RECORDS).parquet(f"{folder}/damaged").collect()


ROW = {"direction": "send", "protocol": '"SFTP"', "file_size": "12", "transfer_time": "0.1", "inserted_at": "2016-01-07 09:05:03.25"}


@pytest.mark.parametrize("text", ['a,b', 'say ""x"", then', "two\nlines", "two\r\nlines,\n\n", " blank ", "é\\", '""', ",", "\\\"\""])
def test_no_text_shifts_a_column_or_damages_a_record(spark, text):
    quoted = f'"{text}"'
    lines = [record(ROW | {"transfer_id": "1", "account": quoted, "api": quoted, "comment": quoted}), record(ROW | {"transfer_id": "2"})]
    rows, damaged = load(spark, "\n".join(lines) + "\n")
    assert damaged == [] and sorted(rows) == [1, 2]
    assert rows[1].api == text.replace('""', '"') and rows[2].api is None
    for r in rows.values():
        assert (r.direction, r.protocol, r.file_size, r.transfer_time) == ("send", "SFTP", 12, 0.1)


def test_null_and_empty_text_differ_and_times_are_in_utc(spark):
    lines = [record(ROW | {"transfer_id": "1", "api": '""'}), record(ROW | {"transfer_id": "2", "file_size": "many"})]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows, _ = load(spark, "\n".join(lines))
        seconds = {r.inserted_at.astimezone(UTC) for r in rows.values()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows[1].api == "" and rows[2].api is None and rows[2].file_size is None
    assert seconds == {dt.datetime(2016, 1, 7, 9, 5, 3, 250_000, UTC)}


def test_damaged_records_are_set_aside_once(spark):
    whole = record(ROW | {"transfer_id": "1"})
    short, long = record(ROW | {"transfer_id": "2"}, TRANSFER_LOG_SCHEMA.names[:18]), whole.replace("1,", "3,", 1) + ",more"
    rows, damaged = load(spark, "\n".join([whole, short, long, whole]) + "\n", times=2)
    assert sorted(rows) == [1]
    assert {(r.transfer_id, r.record.strip()) for r in damaged} == {(2, short), (3, long)} and len(damaged) == 2


def test_another_layout(spark):
    names = ["inserted_at", "api", "transfer_id", "direction", "protocol", "file_size", "transfer_time"]
    layout = ExportLayout(7, {name: i for i, name in enumerate(names)})
    rows, damaged = load(spark, record(ROW | {"transfer_id": "5", "api": "x"}, names), layout)
    assert damaged == [] and (rows[5].api, rows[5].file_size) == ("x", 12)


def test_one_file_is_read_by_many_tasks_and_no_record_is_lost_between_them(spark):
    text = 'two ""lines"",\nand\n\nmore'
    lines = [record(ROW | {"transfer_id": str(i), "api": f'"{text}"' if i % 3 else '"one"'}) for i in range(300)]
    long_text = "many\n" * 2000
    lines.insert(150, record(ROW | {"transfer_id": "300", "api": f'"{long_text}"'}))
    folder = scratch_dir(spark, "export-test").removeprefix("file:")
    os.makedirs(folder)
    with open(f"{folder}/export.csv", "w", newline="") as out:
        out.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        intact, damaged = read_export(spark, folder)
        assert intact.rdd.getNumPartitions() > 10
        rows = {r.transfer_id: r.api for r in intact.collect()}
        assert damaged.count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert rows == {i: text.replace('""', '"') if i % 3 else "one" for i in range(300)} | {300: long_text}
