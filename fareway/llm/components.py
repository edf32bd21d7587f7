"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.session import stored


def _nearest(edges: DataFrame) -> DataFrame:
    """Edges (a, b) with the smallest b of each a."""
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("least")), "a")


def components(edges: DataFrame) -> DataFrame:
    """Smallest member of the component of every node that has one smaller than itself.

    `edges` has long columns a and b; loops and repeated edges do no harm. Returns node and
    component. Every step points neighbours at the smallest node around, first all larger
    neighbours, then all smaller ones, until nothing changes: the number of steps grows with
    the logarithm of the graph's size, and a node with many neighbours is aggregated in parts.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = stored(edges, "edges")
    state = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_nearest(both).where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        small = _nearest(large)
        edges = stored(small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                       .unionAll(small.select("a", F.col("least").alias("b"))).distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
