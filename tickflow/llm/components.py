"""Connected components of a graph whose edges never leave the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.shared import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of all nodes with an edge.

    ``edges`` has the columns ``a`` and ``b``. Each round hangs the neighbours
    of every node on the smallest of them, first the larger neighbours, then
    the smaller ones, until every component is a star; the rounds needed grow
    with the logarithm of the longest path. Every round is checkpointed.
    """
    low, high = F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
    stars = checkpointed(edges.where("a <> b").select(high, low).distinct())
    before = None
    while (now := _signature(stars)) != before:
        before = now
        both = stars.union(stars.select("low", "high")).toDF("node", "near")
        smallest = both.groupBy("node").agg(F.least("node", F.min("near")).alias("least"))
        larger = both.where("near > node").join(smallest, "node").select(F.col("near").alias("high"), F.col("least").alias("low"))
        larger = larger.distinct()
        smallest = larger.groupBy("high").agg(F.min("low").alias("least"))
        joined = larger.join(smallest, "high")
        hung = joined.where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        stars = checkpointed(hung.union(smallest).distinct())
    roots = stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)


def _signature(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())
