"""Connected components by alternating large-star and small-star steps.

Every step is a grouping and a join, so no component has to fit into a task.
After each pair of steps the edges are stored, and the loop ends once they no
longer change: then each node points straight at the least node it can reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendsmith.llm.common import sized, stored


def _least(edges: DataFrame) -> DataFrame:
    """The least node next to each node; stored, so that Spark can split the join with the many edges of a hub."""
    return sized(edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.join(_least(both), "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = _least(down)
    moved = down.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).filter("u != v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (u, v: long) but the roots themselves.

    The root is the least node of the component. Self-loops and repeated
    edges do not matter; no edges give no rows.
    """
    edges = stored(edges.filter("u != v").distinct())
    seen = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("u", "v") % 1_000_003)).first()
        if now == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = now
        edges = stored(_small_star(_large_star(edges)))
