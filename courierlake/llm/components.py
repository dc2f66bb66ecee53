"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierlake.llm.common import cut


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """One contraction: each node ``u`` points its larger neighbours (large
    star), or itself and its smaller neighbours (small star), at the smallest
    node it knows. The minimum is a partial aggregate, so a node with millions
    of links is never gathered in one place."""
    if large:
        both = edges.union(edges.select("v", "u")).toDF("u", "v")
    else:
        both = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    joined = both.join(least, "u")
    if large:
        out = joined.filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        out = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", "m"))
    return out.filter("u <> v").distinct()


def components(links: DataFrame) -> DataFrame:
    """``links`` (u, v: long node ids) -> one row (node, component) for every
    linked node, where ``component`` is the smallest node reachable. Nodes
    without links do not appear; NULL ends and self-links are ignored."""
    edges = cut(links.toDF("u", "v").filter("u <> v").distinct())
    before = None
    while True:
        edges = cut(_stars(_stars(edges, large=True), large=False))
        # Sums of hashes tell whether the edge set still changes.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
        before = now
