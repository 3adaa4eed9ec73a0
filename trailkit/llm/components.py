"""Connected components of a graph whose links are the rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailkit.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """Give every node of ``links`` (columns ``a``, ``b``) the smallest node it can reach.

    Alternates two contractions until nothing changes: each node hands its larger neighbours,
    then its smaller ones, to the smallest node it knows. The number of passes grows with the
    logarithm of the longest chain. Returns ``node`` and ``component``; an empty table gives
    an empty table. Links of a node to itself are ignored.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    mark = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")))
    state = edges.select(mark).first()[0]
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .distinct())
        large = stored(large, "large-star")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionAll(least.select("a", F.col("least").alias("b"))).distinct())
        edges = stored(small, "small-star")
        before, state = state, edges.select(mark).first()[0]
        if state == before:
            break
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionAll(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
