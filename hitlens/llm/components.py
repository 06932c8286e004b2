"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.llm.columns import stage


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has the columns ``a`` and ``b``; the result has ``node`` and ``component``
    for every node that is linked with another one. Alternates the two star operations of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): each round hangs
    the larger, then the smaller neighbours of every node on the smallest one, until all
    edges lead to a root. Every round is a few joins and aggregations; no node's neighbours
    are ever gathered in one place. Loops, NULLs and repeated links change nothing.
    """
    edges = stage(spark, links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                  .distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        hung = large.join(low, "u")
        edges = stage(spark, hung.select("u", F.col("m").alias("v"))
                      .union(hung.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))).distinct(), "stars")
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
        state = seen
