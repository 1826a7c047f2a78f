"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for all linked nodes.

    ``links`` has columns ``a`` and ``b``.  Alternates two steps that hang every
    node on its least neighbour until all components are stars: first the
    larger neighbours of each node, then the smaller ones.  The number of links
    never grows, and each step is a pre-aggregated minimum and a join.
    """
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        edges = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .distinct())
        edges = edges.checkpoint()
        least = edges.groupBy("a").agg(F.min("b").alias("root"))
        smaller = edges.join(least, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = smaller.unionByName(least.withColumnRenamed("root", "b")).distinct().checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
