"""Connected components of an edge table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..settings import checkpoint_root


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    ``edges`` has the columns ``a`` and ``b`` (any order, repeats allowed, nulls and
    self-loops ignored).  The result has ``node`` and ``component``.  Each step moves
    every node's neighbours to the smallest node in sight, so that a chain halves and
    a star is settled at once; only whether all are settled reaches the driver.
    """
    checkpoint_root(edges.sparkSession)
    links = (edges.where("a != b")
             .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct().checkpoint())
    while not _settled(links):
        links = _small_star(_large_star(links)).checkpoint()
    return links.selectExpr("stack(2, node, to, to, to) as (node, component)").distinct().checkpoint()


def _settled(links: DataFrame) -> bool:
    """Whether every node has one link, to a node that has none: each component is a star."""
    ends = links.selectExpr("stack(2, node, 1, 0, to, 0, 1) as (node, up, down)")
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 or up = 1 and down = 1").isEmpty()


def _large_star(links: DataFrame) -> DataFrame:
    """Connect every node's larger neighbours to its smallest neighbour (or itself)."""
    both = links.selectExpr("stack(2, node, to, to, node) as (node, to)")
    least = both.groupBy("node").agg(F.min("to").alias("least"))
    return (both.join(least, "node").where(F.col("to") > F.col("node"))
            .select(F.col("to").alias("node"), F.least("node", "least").alias("to")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("to").alias("least"))
    moved = F.when(F.col("to") == F.col("least"), F.col("node")).otherwise(F.col("to"))
    return links.join(least, "node").select(moved.alias("node"), F.col("least").alias("to")).distinct()
