"""Connected components of a graph stored as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import materialize


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select(F.col("b"), F.col("a")))


def _hook(pairs: DataFrame) -> DataFrame:
    """Each pair (a, b) with the smallest node that ``a`` is linked to, itself included."""
    least = pairs.groupBy("a").agg(F.min("b").alias("least")).select(
        F.col("a").alias("of"), F.least("a", "least").alias("least"))
    return pairs.join(least, F.col("a") == F.col("of"))


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node of ``edges`` (columns a and b).

    Returns node and component for each node that occurs in an edge.  Large-star
    and small-star steps alternate: the first links every larger neighbour of a
    node to the smallest one, the second does so for the smaller neighbours, until
    every component is a star around its smallest node.  The number of rounds grows
    with the logarithm of a component's size, and no step gathers the neighbours of
    a node in one place.  Each round is written to the shared folder, so a lost
    executor never sets the loop back.
    """
    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .where("a <> b").distinct(), "component-edges")
    seen = state(now)
    while True:
        large = _hook(_both_ways(now)).where(F.col("b") > F.col("a")).select(
            F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _hook(large)
        now = materialize(small.select(F.col("b").alias("a"), F.col("least").alias("b"))
                          .union(small.select("a", F.col("least").alias("b")))
                          .where("a <> b").distinct(), "component-edges")
        before, seen = seen, state(now)
        if seen == before:
            break
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
