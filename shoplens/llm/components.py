"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _with_least(links: DataFrame) -> DataFrame:
    """Links (node, other) with the least of the node and all its others."""
    least = links.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    return links.join(least, "node")


def components(links: DataFrame) -> DataFrame:
    """The smallest node id that each linked node can reach.

    ``links`` has the long columns ``node`` and ``other`` in either direction.
    Every round hangs larger neighbours, then smaller ones, below the smallest
    node in sight until all links of a component point to its smallest node.
    Rounds are written to the shared checkpoint folder, so lost executors cost
    one round at most. Returns ``node`` and ``component``; nodes without links
    are not listed.
    """
    links = links.where("node <> other").select(F.greatest("node", "other").alias("node"),
                                                F.least("node", "other").alias("other")).distinct().checkpoint()
    state = None
    while True:
        both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = _with_least(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        larger = larger.where("node <> other").distinct()
        nearest = _with_least(larger)
        smaller = (nearest.select(F.col("other").alias("node"), F.col("least").alias("other"))
                   .union(nearest.select("node", F.col("least").alias("other"))).where("node <> other").distinct())
        links = smaller.checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            return links.groupBy("node").agg(F.min("other").alias("component"))
        state = now
