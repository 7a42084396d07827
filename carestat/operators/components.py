"""Connected components of a graph of long ids, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def component_labels(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``label``, the smallest node reachable, for each node with an edge.

    ``edges`` has columns ``a`` and ``b``. Each step points the larger
    neighbours of a node, then the smaller ones, at the smallest neighbour; the
    graph keeps its components and turns into one star per component. Minima
    are combined before shuffling, and no neighbour list is ever gathered.
    Every step is checkpointed to the shared folder.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        # larger neighbours of each node move to the smallest node beside it
        sides = _both_ways(edges)
        lowest = sides.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = sides.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # smaller neighbours, and the node itself, move to the smallest neighbour
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        edges = small.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            small.select("a", F.col("low").alias("b"))).where("a <> b").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct())
