"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (``a``, ``b``) to the smallest node it reaches.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to its smallest one, then its smaller ones.  Every round works on
    edges with shuffles on nodes and writes them to the shared folder, so a lost
    executor costs one round at most and no node list is ever collected.
    Returns ``node``, ``root``; nodes without a link to another are absent.
    """
    shared_dir(links.sparkSession)
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .distinct().checkpoint())
    smallest = F.min("v").over(Window.partitionBy("u"))
    state = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.withColumn("m", F.least("u", smallest)).where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        small = large.withColumn("m", smallest)
        edges = (small.select("u", F.col("m").alias("v"))
                 .union(small.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")))
                 .distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now
