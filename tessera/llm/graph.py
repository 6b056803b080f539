"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import stage


def components(edges: DataFrame) -> DataFrame:
    """Give every node of ``edges`` (a, b: long) the smallest node it is connected to.

    Returns node and root, for the nodes that have an edge to another node. Works by
    alternating star steps: each node hooks its larger neighbours to the smallest neighbour,
    then its smaller ones. The number of passes grows with the logarithm of the number of
    nodes. Every pass is stored in the shared folder, so a lost executor costs at most one
    pass, and minima are aggregated before they are joined back, so a hub's edges stay spread.
    """
    links = F.col("a") != F.col("b")
    ordered = edges.where(links).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now, before = stage(ordered.distinct()), None
    while True:
        size = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if size == before or not size[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = size
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = stage(large.where(links).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = stage(small.unionByName(least.select("a", F.col("m").alias("b"))).where(links).distinct())
