"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node in ``links(a, b)``; root is the component's smallest node.

    Large-star and small-star steps replace each node's links by links to its
    smallest neighbour until nothing changes, which takes a number of rounds
    logarithmic in the component size. Every step is a join and a grouped
    minimum over links; no component is ever gathered in one place.
    """
    links = stored(_small_star(links.where("a <> b")), "links")
    seen = _summary(links)
    while True:
        links = stored(_small_star(_large_star(links)), "links")
        now = _summary(links)
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(links.select("b", "b").distinct())


def _large_star(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest of its neighbours and itself."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them; a > b in each link."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).distinct()


def _summary(links: DataFrame) -> tuple:
    """Row count and an order-free checksum."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
