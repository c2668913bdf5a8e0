"""Connected components of a graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsense.sources.sinks import stage


def _large_star(edges: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node to the smallest node next to it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours to the smallest of them. Edges run from ``a`` down to ``b``."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return (edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(least.withColumnRenamed("least", "b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest member) of every node that has an edge.

    ``edges`` has two long columns ``a`` and ``b``; direction, repeats and
    loops do not matter.  No step gathers a node's neighbours in one place:
    each takes a minimum per node and joins it back.  The rounds needed grow
    with the logarithm of the graph's diameter.
    """
    known = None
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        edges = stage(_small_star(_large_star(edges)).distinct(), "component-edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == known:
            break
        known = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
