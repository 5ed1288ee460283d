"""Remove boilerplate lines by how large a share of a site's pages repeats them.

A line counts once for each page of its site that holds it, and copies of a page count
as one: pages are copies when their lines are the same, apart from blank lines and blanks
around a line.  A line is boilerplate when these pages exceed a share of the site's pages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..settings import checkpoint_root


@dataclass(frozen=True)
class BoilerplateRule:
    """Share of a site's pages that a line must exceed, and pages it needs at least."""

    max_share: float = 0.01
    min_pages: int = 3
    # Boilerplate tables up to this many bytes are sent to every executor.
    broadcast_bytes: int = 8_000_000


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(docs: DataFrame, site: str, text: str, rule: BoilerplateRule = BoilerplateRule()) -> DataFrame:
    """Hashes of the boilerplate lines of each site: (site, line, pages, site_pages).

    Blank lines never count.  Rows without a site form a site of their own.
    """
    lines = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1), lambda x: F.trim(x) != "")
    pages = docs.select(F.coalesce(F.col(site), F.lit("")).alias("site"), F.transform(lines, _line_key).alias("lines")).distinct()
    totals = pages.groupBy("site").agg(F.count("*").alias("site_pages"))
    # The outer form keeps both uses of the distinct pages alike, so that they are found once.
    counts = (pages.select("site", F.explode_outer(F.array_distinct("lines")).alias("line")).where("line is not null")
              .groupBy("site", "line").agg(F.count("*").alias("pages")).where(F.col("pages") >= rule.min_pages))
    return counts.join(totals, "site").where(F.col("pages") > rule.max_share * F.col("site_pages"))


def drop_boilerplate(docs: DataFrame, site: str = "source", text: str = "text",
                     rule: BoilerplateRule = BoilerplateRule()) -> DataFrame:
    """The documents with their site's boilerplate lines removed.

    All columns stay, and ``lines_dropped`` is added.  The other lines keep their order.
    A null text stays null; a text of boilerplate alone becomes empty.
    """
    checkpoint_root(docs.sparkSession)
    found = boilerplate_lines(docs, site, text, rule).select("site", "line").checkpoint()
    by_site = found.groupBy("site").agg(F.collect_list("line").alias("_boilerplate")).withColumnRenamed("site", "_site")
    # A site has at most (lines per page / max_share) such lines, 8 bytes each.
    if found.count() * 32 <= rule.broadcast_bytes:
        by_site = F.broadcast(by_site)
    marked = docs.join(by_site, F.coalesce(F.col(site), F.lit("")) == F.col("_site"), "left")
    lines = F.split(text, "\n", -1)
    kept = F.filter(lines, lambda x: ~F.array_contains("_boilerplate", _line_key(x)))
    split = marked.withColumn("_kept", F.when(F.col("_boilerplate").isNotNull(), kept).otherwise(lines))
    return (split.withColumn("lines_dropped", F.coalesce(F.size(lines) - F.size("_kept"), F.lit(0)))
            .withColumn(text, F.when(F.col("lines_dropped") > 0, F.array_join("_kept", "\n")).otherwise(F.col(text)))
            .drop("_kept", "_boilerplate", "_site"))
