"""Connected components of a link table, in rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hushwire.llm.storage import drop, stored


def _least(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("m"))


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(u, v)``.

    The component is the least node reachable.  Each round first hangs the
    larger neighbours of every node on its least neighbour, then the smaller
    ones, until only stars around the least nodes are left.  A node with very
    many links is one side of a join, which adaptive execution can split.
    """
    flat = links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    edges, before = stored(flat.distinct(), "links"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
        before = now
        both = edges.union(edges.select("v", "u"))
        least = _least(both).withColumn("m", F.least("u", "m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.distinct()
        small = large.join(_least(large), "u")
        small = small.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        replaced, edges = edges, stored(small.where("u != v").distinct(), "links")
        drop(replaced)
