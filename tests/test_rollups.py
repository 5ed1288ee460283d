"""Rollups on hand-sized rows, and partition independence."""

from __future__ import annotations

import datetime as dt

from xferwatch.operators import rollups


def _hand_log(spark):
    def t(clock):
        return dt.datetime.fromisoformat(f"2016-01-07 {clock}")

    rows = [
        (1, t("09:05:03.100"), "send", "FTP", 100, 1.0, "a"),
        (2, t("09:05:03.400"), "send", "FTP", 100, 4.0, "a"),
        (3, t("09:05:03.900"), "send", "FTP", 100, 2.0, "b"),
        (4, t("09:05:03.999"), "send", "FTP", 100, 3.0, "b"),
        (5, t("09:05:03.500"), "send", "FTP", 500, 9.0, "a"),
        (6, t("09:05:04.000"), "send", "HTTP", 200, 0.5, "a"),
        (7, t("09:05:04.200"), "receive", "HTTP", 900, 7.0, "a"),
        (8, t("09:05:04.300"), "send", "HTTP", 300, None, "b"),
    ]
    schema = ("transfer_id long, inserted_at timestamp, direction string, protocol string, "
              "file_size long, transfer_time double, api string")
    return spark.createDataFrame(rows, schema)


def test_hand_sized_rollups(spark):
    log = _hand_log(spark)
    stats = {(r.insertedat, r.protocol, r.filesize): (r.percentile50, r.percentile90, r.percentile99)
             for r in rollups.duration_percentiles(log).collect()}
    assert stats == {
        ("2016-1-7 9:5:3", "FTP", 100): (3.0, 4.0, 4.0),
        ("2016-1-7 9:5:3", "FTP", 500): (9.0, 9.0, 9.0),
        ("2016-1-7 9:5:4", "HTTP", 200): (0.5, 0.5, 0.5),
    }
    vol = {(r.insertedat, r.protocol): (r.totaltransfer, r.mintransfer, r.maxtransfer)
           for r in rollups.protocol_volume(log).collect()}
    assert vol == {("2016-1-7 9:5:3", "FTP"): (900, 100, 500), ("2016-1-7 9:5:4", "HTTP"): (500, 200, 300)}
    api = {(r.insertedat, r.api): (r.totaltransfer, r.mintransfer, r.maxtransfer)
           for r in rollups.api_volume(log).collect()}
    assert api == {
        ("2016-1-7 9:5:3", "a"): (700, 100, 500),
        ("2016-1-7 9:5:3", "b"): (200, 100, 100),
        ("2016-1-7 9:5:4", "a"): (200, 200, 200),
        ("2016-1-7 9:5:4", "b"): (300, 300, 300),
    }


def test_floor_rank_on_one_to_ten(spark):
    from xferwatch.functions.percentiles import floor_rank_percentiles

    df = spark.createDataFrame([(1, float(v)) for v in range(1, 11)], "g int, v double")
    r = floor_rank_percentiles(df, ["g"], "v").collect()[0]
    assert (r.percentile50, r.percentile90, r.percentile99) == (6.0, 10.0, 10.0)


def test_partitioning_does_not_change_rollups(spark, sf001):
    log = spark.read.parquet(f"{sf001}/spike_log.parquet")
    a = rollups.duration_percentiles(log).collect()
    b = rollups.duration_percentiles(log.repartition(3)).collect()
    assert sorted(a) == sorted(b)


def test_typed_projection_converts_or_nulls(spark):
    from xferwatch.sources.transfer_log import scorable, typed

    # Made-up rows of a log whose columns all arrived as text.
    raw = spark.createDataFrame(
        [
            ("1", "send", "FTP", "100", "1.5", "a", "2016-01-07 09:05:03.0"),
            ("2", "send", "FTP", "lots", "2.0", "a", "2016-01-07 09:05:04"),
            ("3", "send", "FTP", "300", "n/a", "b", "not a time"),
        ],
        "transfer_id string, direction string, protocol string, file_size string, transfer_time string, "
        "api string, inserted_at string",
    )
    rows = {r.transfer_id: r for r in typed(raw).collect()}
    assert rows[1].file_size == 100 and rows[1].transfer_time == 1.5
    assert rows[1].inserted_at == dt.datetime(2016, 1, 7, 9, 5, 3)
    assert rows[2].file_size is None
    assert rows[3].transfer_time is None and rows[3].inserted_at is None
    assert [r.transfer_id for r in scorable(typed(raw)).collect()] == [1]


def test_day_grain_rollup_of_hand_rows(spark):
    log = _hand_log(spark)
    stats = {(r.insertedat, r.protocol, r.filesize): (r.percentile50, r.percentile90, r.percentile99)
             for r in rollups.duration_percentiles(log, "day").collect()}
    assert stats == {
        ("2016-1-7 0:0:0", "FTP", 100): (3.0, 4.0, 4.0),
        ("2016-1-7 0:0:0", "FTP", 500): (9.0, 9.0, 9.0),
        ("2016-1-7 0:0:0", "HTTP", 200): (0.5, 0.5, 0.5),
    }


def test_read_log_with_declared_schema(spark, sf001):
    from xferwatch.sources.transfer_log import TRANSFER_LOG_SCHEMA, read_log

    log = read_log(spark, f"{sf001}/transfer_log.parquet", schema=TRANSFER_LOG_SCHEMA)
    assert log.schema == TRANSFER_LOG_SCHEMA
    plan = rollups.protocol_volume(log)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    # Only the named columns are read, and the direction test reaches the scan.
    assert "comment" not in scan and "file_name" not in scan
    assert "EqualTo(direction,send)" in scan


def test_partitioned_jdbc_read_needs_bounds(spark):
    import pytest

    from xferwatch.sources.transfer_log import read_log_jdbc

    with pytest.raises(ValueError):
        read_log_jdbc(spark, "jdbc:unused://host/db", "transfer_log", partition_column="transfer_id",
                      num_partitions=8)


def test_buckets_and_labels_ignore_the_session_time_zone(spark, sf001):
    from xferwatch.functions.timefmt import day_label, time_bucket, time_label, utc_date

    log = spark.read.parquet(f"{sf001}/spike_log.parquet")
    probe = spark.createDataFrame(
        [(dt.datetime(2016, 1, 7, 9, 5, 3, 999000, tzinfo=dt.timezone.utc),),
         (dt.datetime(2016, 3, 13, 7, 30, 0, tzinfo=dt.timezone.utc),),
         (dt.datetime(1969, 12, 31, 23, 59, 59, 500000, tzinfo=dt.timezone.utc),)],
        "t timestamp",
    )

    def labels():
        return [
            (r.s, r.h, r.d, str(r.u))
            for r in probe.select(
                time_label(time_bucket("t", "second")).alias("s"),
                time_label(time_bucket("t", "hour")).alias("h"),
                day_label("t").alias("d"),
                utc_date("t").alias("u"),
            ).collect()
        ]

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        utc = (labels(), sorted(rollups.duration_percentiles(log, "day").collect()))
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        elsewhere = (labels(), sorted(rollups.duration_percentiles(log, "day").collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == elsewhere
    assert utc[0] == [
        ("2016-1-7 9:5:3", "2016-1-7 9:0:0", "2016-1-7", "2016-01-07"),
        ("2016-3-13 7:30:0", "2016-3-13 7:0:0", "2016-3-13", "2016-03-13"),
        ("1969-12-31 23:59:59", "1969-12-31 23:0:0", "1969-12-31", "1969-12-31"),
    ]
