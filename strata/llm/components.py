"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.inline(F.array(F.struct(F.col("a"), F.col("b")), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for each node of an edge.

    ``edges`` has two columns of one ordered type, ``a`` and ``b``. Each round
    links every larger neighbour of a node to the node's smallest neighbour, then
    does so among the smaller ones, until every component is a star around its
    smallest node. The number of rounds grows with the logarithm of the longest
    chain. Each round's edges are written to the checkpoint folder, so that lost
    executors cost one round at most.

    Loops and repeated edges don't matter; rows with a null are left out.
    """
    edges = edges.where("a is not null and b is not null and a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        ways = _both_ways(edges)
        lowest = ways.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        wide = ways.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        lowest = wide.groupBy("a").agg(F.min("b").alias("root"))
        linked = wide.join(lowest, "a")
        after = linked.select("a", F.col("root").alias("b")).union(linked.where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))).distinct().checkpoint()
        if after.count() == edges.count() and after.exceptAll(edges).isEmpty():
            return after.select(F.col("a").alias("node"), F.col("b").alias("root")).union(after.select("b", "b").distinct())
        edges = after
