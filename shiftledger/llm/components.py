"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.llm.storage import saved


def connected(links: DataFrame) -> DataFrame:
    """The smallest node each node reaches: ``node`` and ``root``, for all nodes of ``links`` (a, b) but the roots.

    Alternating stars: each node ties its larger neighbours, then its smaller
    ones, to the smallest it knows, until nothing changes. The number of rounds
    grows with the logarithm of the longest path. Minima are aggregates and the
    rest are joins, so a node with very many links needs no room in any task.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while state != (state := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        stars = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = stars.groupBy("a").agg(F.min("b").alias("low"))
        rest = stars.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = saved(rest.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
