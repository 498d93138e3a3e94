"""Connected components of a graph given as links, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.session import checkpoint_root


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    """Each node with the smallest node among itself and its neighbours."""
    return links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node``, ``component``.

    ``links`` has columns ``a`` and ``b`` of one type that can be ordered, such as numbers, texts or structs of them.
    Links to oneself and nulls are ignored, repeated and reversed links count once, and nodes without links are
    not returned. Every step replaces links by links to a smaller node, so the number of links never grows; hubs are
    handled by partial minima and joins that can split a hot node. Steps are checkpointed.
    """
    checkpoint_root(spark)
    links = (links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_lowest_neighbour(both), "a").filter("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")))
        down = (large.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
        low = _lowest_neighbour(down)
        links = (down.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(low.select("a", F.col("low").alias("b")))
                 .filter("a != b").distinct().checkpoint())
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
