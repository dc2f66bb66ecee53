"""Connected groups from pairwise links, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierlake.session import ensure_checkpoint_dir


def connected_groups(links: DataFrame) -> DataFrame:
    """(node, group) for every node of ``links`` (columns a, b); a group is named
    by its smallest node. Links that repeat, turn round or join a node with
    itself do no harm.

    Each turn hangs the larger neighbours of a node on its smallest neighbour,
    then its smaller ones. Chains halve with each turn, so few are needed. Every
    turn is written to the checkpoint folder; only the nodes' minima are
    aggregated, so a node with very many links is no large group in one task."""
    ensure_checkpoint_dir(links.sparkSession)
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")

    def hang(edges: DataFrame, on_larger: bool) -> DataFrame:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if on_larger else edges
        least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("least"))
        moved = both.join(least, "a")
        if on_larger:
            moved = moved.filter("b > a").select("b", "least")
        else:
            moved = moved.select("b", "least").unionByName(least.select(F.col("a").alias("b"), "least"))
        return moved.filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()

    edges = links.filter("a != b").select(larger, smaller).distinct().checkpoint()
    while True:
        new = hang(hang(edges, True), False).checkpoint()
        if new.count() == edges.count() and new.join(edges, ["a", "b"], "left_anti").isEmpty():
            break
        edges = new
    return edges.select(F.col("a").alias("node"), F.col("b").alias("group")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("group")).distinct()
    )
