"""Connected components by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import stored


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """Tie every node's larger neighbours to the smallest node it sees, itself included."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("least").alias("a"), "b").where("a != b")


def _towards_smaller(edges: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the smallest of these. Here a < b."""
    least = edges.groupBy("b").agg(F.min("a").alias("least"))
    return (edges.join(least, "b").where("a != least").select(F.col("least").alias("a"), F.col("a").alias("b"))
            .union(least.select(F.col("least").alias("a"), "b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for all nodes of ``edges`` (a, b).

    Both steps keep who is connected with whom; repeated, they turn each
    component into a star around its smallest node. The number of rounds grows
    with the logarithm of the longest path, not with the size of a component.
    """
    edges = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a != b").distinct()
    before = None
    while True:
        edges = stored(_towards_smaller(_towards_smallest(edges)), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
