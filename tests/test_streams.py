"""Streams: a restart neither loses nor double-counts, and the end state equals batch."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from xferwatch.operators import rollups, scoring
from xferwatch.plans import jobs, queries
from xferwatch.sources.model_store import inline_model, read_model_tables
from xferwatch.streaming import rollup_stream, scoring_stream
from xferwatch.streaming.sources import read_log_stream


def arriving_files(folder, name, pieces=3):
    """Split a table into files by arrival position; return (source dir, file paths in order)."""
    src = tempfile.mkdtemp(prefix=f"{name}-arrivals-")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    n = con.execute(f"SELECT count(*) FROM read_parquet('{folder}/{name}.parquet')").fetchone()[0]
    bounds = [n * i // pieces for i in range(pieces + 1)]
    staged = tempfile.mkdtemp(prefix=f"{name}-staged-")
    paths = []
    for i in range(pieces):
        path = f"{staged}/{name}-{i}.parquet"
        con.execute(f"""
            COPY (SELECT * EXCLUDE (file_row_number)
                  FROM read_parquet('{folder}/{name}.parquet', file_row_number = true)
                  WHERE file_row_number >= {bounds[i]} AND file_row_number < {bounds[i + 1]}
                  ORDER BY file_row_number)
            TO '{path}' (FORMAT parquet)
        """)
        paths.append(path)
    return src, paths


def arrive(src, path):
    os.link(path, f"{src}/{os.path.basename(path)}")


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def rows(df, cols=None):
    return sorted(tuple(r) for r in (df.select(*cols) if cols else df).collect())


@pytest.fixture(scope="module")
def spike(sf001):
    return arriving_files(sf001, "spike_log")


def test_volume_stream_survives_restart(spark, sf001, spike, tmp_path):
    src, files = spike
    arrive(src, files[0])
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    run(rollup_stream.volume_stream(spark, read_log_stream(spark, src), "protocol", sink, ckpt,
                                    available_now=True))
    partial = rows(rollup_stream.read_volume(spark, sink, "protocol"))
    for f in files[1:]:
        arrive(src, f)
    run(rollup_stream.volume_stream(spark, read_log_stream(spark, src), "protocol", sink, ckpt,
                                    available_now=True))
    final = rows(rollup_stream.read_volume(spark, sink, "protocol"))
    batch = rows(queries.protocol_volume_per_second(spark, sf001))
    assert final == batch
    assert partial != final


def test_percentile_stream_equals_batch(spark, sf001, tmp_path):
    src, files = arriving_files(sf001, "spike_log")
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    for f in files:
        arrive(src, f)
        run(rollup_stream.percentile_stream(spark, read_log_stream(spark, src), sink, ckpt, available_now=True))
    got = rows(rollup_stream.read_percentiles(spark, sink))
    assert got == rows(queries.duration_percentiles_per_second(spark, sf001))


def test_scoring_stream_equals_batch_after_restarts(spark, sf001, tmp_path):
    src, files = arriving_files(sf001, "transfer_log")
    model = inline_model(read_model_tables(spark, sf001))
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    for f in files:
        arrive(src, f)
        run(scoring_stream.scoring_stream(spark, read_log_stream(spark, src), model, sink, ckpt,
                                          available_now=True))
    # Running again with nothing new changes nothing.
    run(scoring_stream.scoring_stream(spark, read_log_stream(spark, src), model, sink, ckpt, available_now=True))
    got = rows(scoring_stream.read_stream_anomalies(spark, sink))
    want = rows(jobs.anomaly_documents_of(spark.read.parquet(f"{sf001}/transfer_log.parquet"), model))
    assert got == want


def test_minute_counts_stream_counts_each_transfer_once(spark, sf001, tmp_path):
    src, files = arriving_files(sf001, "transfer_log", pieces=2)
    model = inline_model(read_model_tables(spark, sf001))
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    for f in files:
        arrive(src, f)
        run(scoring_stream.anomaly_counts_stream(spark, read_log_stream(spark, src), model, sink, ckpt,
                                                 available_now=True))
    got = rows(scoring_stream.read_minute_counts(spark, sink))
    scored = scoring.score(queries._distinct_scorable(spark, sf001), model)
    want = rows(scored.groupBy(rollups.time_bucket("inserted_at", "minute").alias("m"))
                .agg(F.count(F.lit(1)), F.count_if("is_anomaly")))
    assert got == want


def test_poll_report_counts_each_transfer_in_the_poll_of_its_first_arrival(spark, sf001, tmp_path):
    src, files = arriving_files(sf001, "transfer_log", pieces=2)
    model = inline_model(read_model_tables(spark, sf001))
    arrivals = spark.read.parquet(f"{sf001}/transfer_arrivals.parquet")
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    for f in files:
        arrive(src, f)
        run(scoring_stream.poll_report_stream(spark, read_log_stream(spark, src), arrivals, model, sink, ckpt, available_now=True))
    got = rows(scoring_stream.read_poll_report(spark, sink))
    scored = scoring.score(queries._distinct_scorable(spark, sf001), model)
    first = arrivals.groupBy("transfer_id").agg(F.min("arrived_at").alias("arrived_at"))
    want = rows(scored.join(first, "transfer_id").groupBy(F.window("arrived_at", "5 seconds").start.alias("poll"))
                .agg(F.count("*"), F.count_if("is_anomaly")))
    assert got == want
