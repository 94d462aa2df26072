"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.workspace import pin


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Link every node's neighbours, and the node, to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    joined = edges.join(smallest, "a")
    linked = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(smallest.select("a", F.col("low").alias("b")))
    return linked.where("a <> b")


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node links to one other and none of those links on."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("links"), F.lit(0).alias("linked")).unionByName(edges.select(F.col("b").alias("node"), F.lit(0).alias("links"), F.lit(1).alias("linked")))
    degrees = ends.groupBy("node").agg(F.sum("links").alias("links"), F.max("linked").alias("linked"))
    return degrees.where("links > 1 or links = 1 and linked = 1").isEmpty()


def connected_components(edges: DataFrame, most_steps: int | None = None) -> DataFrame:
    """The component of every node that has an edge.

    ``edges`` has two bigint columns ``a`` and ``b``; direction, repeats and loops do
    not matter.  Returns ``node`` and ``component``, the smallest node reachable.
    Each step links neighbours to the smallest node among them, first over all
    neighbours and then over smaller ones only, until only stars are left.  That takes
    a number of steps that grows with the logarithm of the longest path, and no step
    gathers a node's neighbours in one place.  With ``most_steps`` it may stop sooner;
    a component can then come out in several parts.
    """
    now = edges.where("a <> b").select("a", "b")
    steps = 0
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_smallest(both).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        now = pin(_to_smallest(larger).distinct())
        steps += 1
        if steps == most_steps or _only_stars(now):
            return now.unionByName(now.select(F.col("b").alias("a"), "b")).groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
