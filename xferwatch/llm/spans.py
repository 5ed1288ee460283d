"""Where patterns match in a text, as DataFrame columns.

A span is a struct (start, end, kind, value); offsets count code points from 0 and the
end is exclusive.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOCK = 100

SPANS = "array<struct<start:int,end:int,kind:string,value:string>>"


def once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed a single time per row, however often they are used.

    The optimizer would copy a costly expression to each place that uses it; it does not
    do so across the one-row ``inline`` here.
    """
    return df.select("*", F.inline(F.array(F.struct(*(value.alias(name) for name, value in columns.items())))))


def find_spans(text: Column, pattern: str | Column, kind: str, keep: Callable[[Column], Column] | None = None,
               needs: Sequence[str] = ()) -> Column:
    """Leftmost non-overlapping matches of a pattern; ``keep`` judges each matched string.

    The pattern may differ by row.  ``needs`` lists characters or words one of which every match holds: a text without
    any of them is not searched.

    The text is split at the matches, and the lengths of the pieces add up to the offsets.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("before"), found.alias("value"))
    none = F.array().cast(SPANS)

    def add_part(done: Column, part: Column) -> Column:
        start = done["at"] + F.char_length(part["before"])
        end = start + F.coalesce(F.char_length(part["value"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), part["value"].alias("value"))
        keeps = part["value"].isNotNull() if keep is None else part["value"].isNotNull() & keep(part["value"])
        return F.struct(end.alias("at"), F.when(keeps, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    def add_block(done: Column, block: Column) -> Column:
        moved = F.transform(block["spans"], lambda s: F.struct(
            (s["start"] + done["at"]).alias("start"), (s["end"] + done["at"]).alias("end"), s["kind"].alias("kind"), s["value"].alias("value")))
        return F.struct((done["at"] + block["at"]).alias("at"), F.concat(done["blocks"], F.array(moved)).alias("blocks"))

    # Appending copies an array, so spans are gathered in blocks: the work grows with their number.
    in_blocks = lambda all_parts: F.transform(F.sequence(F.lit(0), ((F.size(all_parts) - 1) / _BLOCK).cast("int")), lambda b: F.aggregate(
        F.slice(all_parts, b * _BLOCK + 1, _BLOCK), F.struct(F.lit(0).alias("at"), none.alias("spans")), add_part))
    # The one-element array binds the parts to a name, so that they are computed once.
    blocks = F.get(F.transform(F.array(parts), in_blocks), F.lit(0))
    spans = F.aggregate(blocks, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("blocks")), add_block,
                        lambda done: F.flatten(done["blocks"]))
    # Only texts with a match are split; most have none.
    matches = reduce(or_, (F.contains(text, F.lit(x)) for x in needs), F.lit(not needs)) & (F.size(found) > 0)
    return F.when(matches, spans).otherwise(none)


def ordered_spans(spans: Column, kinds: Sequence[str], kind_first: bool) -> Column:
    """Spans sorted by start and then kind, or by kind and then start, kinds as listed."""
    rank = lambda s: F.array_position(F.lit(list(kinds)), s["kind"])
    keyed = F.transform(spans, lambda s: F.struct(
        (rank(s) if kind_first else s["start"].cast("long")).alias("a"),
        (s["start"].cast("long") if kind_first else rank(s)).alias("b"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda k: k["span"])


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def replace_spans(text: Column, spans: Column, substitute: Callable[[Column], Column]) -> Column:
    """The text with each span replaced; spans are sorted by start, and one that begins
    inside an earlier one is covered by it."""

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        fresh = span["start"] >= done["at"]
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(done["out"], gap, substitute(span))).otherwise(done["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(spans, start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.char_length(text))))
