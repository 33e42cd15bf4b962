"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finpanel.llm.storage import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select("low", "high"))
    least = both.groupBy("high").agg(F.least("high", F.min("low")).alias("least"))
    return both.where("low > high").join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` but the smallest of each component.

    `links` has two columns (high, low) of comparable ids with high > low; component is
    the smallest id reachable. Each pass is written to the shared folder, so that a lost
    executor costs one pass. A node with very many links is only ever aggregated or
    joined to one row, which adaptive execution splits.
    """
    links, before = stored(links.toDF("high", "low").distinct(), "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return links.toDF("node", "component")
        links, before = stored(_small_star(_large_star(links)), "links"), state
