"""Headerless text exports of the transfer log, whose columns are found by position.

An export has one comma-separated record for each transfer.  Text that holds commas,
quotes or line breaks stands in double quotes, with its quotes doubled.  A field with
nothing in it is null; a pair of quotes is an empty text.

A record can span lines, and many tasks read a large file.  A line break is part of a text
when the file holds an odd number of quotes before it, so each block's quotes are counted
first.  Records that begin in one block and end in another are put together from their parts.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .transfer_log import TRANSFER_LOG_SCHEMA, TYPED_COLUMNS

DAMAGED_RECORDS = "file string, transfer_id bigint, record string"

# Stands for a field with nothing in it while a record is taken apart.
_NOTHING = "\u0000"


@dataclass(frozen=True)
class ExportLayout:
    """How many fields a record has, and at which place, from 0, each typed column is."""

    fields: int = len(TRANSFER_LOG_SCHEMA)
    positions: Mapping[str, int] = field(
        default_factory=lambda: {name: TRANSFER_LOG_SCHEMA.names.index(name) for name in TYPED_COLUMNS})


def _pieces(open_blocks: set[tuple[str, int]]):
    """Joins the lines of each block to records; a record that its block does not hold whole
    is a piece, which ``ends`` the record or does not."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = lambda block, ends, texts: pa.RecordBatch.from_arrays(
            [pa.array([block[0]] * len(texts), pa.string()), pa.array([block[1]] * len(texts), pa.int64()),
             pa.array([ends] * len(texts), pa.bool_()), texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())],
            names=["file", "block", "ends", "record"])
        block, held, entered = None, [], False
        for batch in batches:
            file, start, lines = batch.columns
            places = start.to_numpy()
            # Blocks follow one another; a new one shows by its place or its file.
            changed = (places[1:] != places[:-1]) | pc.not_equal(file[1:], file[:-1]).to_numpy(zero_copy_only=False)
            bounds = [0, *(np.flatnonzero(changed) + 1).tolist(), batch.num_rows]
            for a, b in zip(bounds, bounds[1:]):
                if a == b:
                    continue
                if block != (file[a].as_py(), int(places[a])):
                    if held:
                        yield rows(block, False, ["\n".join(held)])
                    block, held = (file[a].as_py(), int(places[a])), []
                    entered = inside = block in open_blocks
                some = lines[a:b]
                odd = pc.count_substring(some, '"').to_numpy() % 2 == 1
                if not inside and not odd.any():
                    yield rows(block, None, some)
                    continue
                whole = []
                for line, turns in zip(some.to_pylist(), odd.tolist()):
                    held.append(line)
                    inside ^= turns
                    if not inside:
                        if entered:
                            yield rows(block, True, ["\n".join(held)])
                        else:
                            whole.append("\n".join(held))
                        held, entered = [], False
                yield rows(block, None, whole)
        if held:
            yield rows(block, False, ["\n".join(held)])

    return run


def _records(spark: SparkSession, path: str) -> DataFrame:
    """Every record's ``file`` and text, ``record``."""
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    before = F.sum("quotes").over(Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    counted = lines.groupBy("file", "block").agg(F.sum(quotes.cast("long")).alias("quotes")).withColumn("before", before)
    # One short row for each block that begins inside a text.
    open_blocks = {(r.file, r.block) for r in counted.where("before % 2 = 1").collect()}
    pieces = lines.mapInArrow(_pieces(open_blocks), "file string, block long, ends boolean, record string")
    whole = pieces.where("ends is null").select("file", "record")
    if not open_blocks:
        # A text that is still open where its file ends has no more pieces.
        return pieces.select("file", "record")
    in_file = Window.partitionBy("file").orderBy("block", F.desc("ends"))
    ended = F.coalesce(F.sum(F.col("ends").cast("int")).over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = pieces.where("ends is not null").withColumn("number", ended).groupBy("file", "number").agg(
        F.array_sort(F.collect_list(F.struct("block", "record"))).alias("parts"))
    return whole.unionByName(parts.select("file", F.array_join("parts.record", "\n").alias("record")))


def read_export(spark: SparkSession, path: str, layout: ExportLayout = ExportLayout()) -> tuple[DataFrame, DataFrame]:
    """The typed rows of intact records, and the ``file``, key (if it can be read) and text of damaged ones.

    A record is damaged when it has more or fewer fields than the layout.  Values that do not
    convert become null.  Times without a zone are in UTC, whatever the session's time zone.
    """
    names = [f"_{i}" for i in range(layout.fields)]
    schema = ", ".join(f"{n} string" for n in [*names, "_damaged"])
    options = dict(multiLine="true", quote='"', escape='"', nullValue=_NOTHING, emptyValue="", lineSep="\n", maxCharsPerColumn="-1",
                   maxColumns=str(10 * layout.fields), mode="PERMISSIVE", columnNameOfCorruptRecord="_damaged")
    # Taken apart once for each record: filters do not pass the generator.
    records = _records(spark, path).where("record != ''").select("file", F.inline(F.array(F.from_csv("record", schema, options))))
    columns = []
    for name, dtype in TYPED_COLUMNS.items():
        source, kind = names[layout.positions[name]], dtype.simpleString()
        value = f"try_cast({source} as {kind})"
        columns.append(F.expr(f"coalesce(try_cast({source} || 'Z' as timestamp), {value})" if kind == "timestamp" else value).alias(name))
    return (records.where("_damaged is null").select(*columns),
            records.where("_damaged is not null").select("file", columns[0], F.col("_damaged").alias("record")))
