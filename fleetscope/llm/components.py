"""Connected components of a graph of links, as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Smallest reachable id of every node that has a link, as (node, component).

    Each round links a node's larger neighbours to its smallest one, then its smallest neighbour to
    its other smaller ones, until every component is a star around its smallest node.  Minima are
    combined before they are shuffled, and each round is checkpointed, so that lost executors don't
    set it back.  Nulls and links of a node to itself are left out.
    """
    edges = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = both.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("m")).select("node", F.least("node", "m").alias("m"))
        large = (edges.join(smallest, F.col("low") == F.col("node"))
                 .select("high", F.col("m").alias("low"))
                 .unionByName(smallest.where("m < node").select(F.col("node").alias("high"), F.col("m").alias("low"))).distinct())
        least = large.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("m"))
        edges = (large.join(least, F.col("high") == F.col("node"))
                 .select(F.when(F.col("low") == F.col("m"), F.col("high")).otherwise(F.col("low")).alias("high"), F.col("m").alias("low"))
                 .where("high <> low").distinct().checkpoint())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        before = state
