"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _smallest(links: DataFrame) -> DataFrame:
    """For each node ``a``, the smallest of itself and its neighbours."""
    return stored(links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low")), "smallest-neighbours")


def connected_components(links: DataFrame) -> DataFrame:
    """For ``links`` (a, b: numbers), one row per linked node: node and component, the smallest node it reaches.

    Alternates two steps until nothing changes: each node hangs its larger
    neighbours, then its smaller ones, on the smallest of them. Both only join
    and aggregate links, so that a node with very many neighbours is split over
    tasks. Links of a node with itself say nothing and are left out, and so are
    links with a null end.
    """
    links = stored(links.where("a != b").select("a", "b").distinct(), "links")
    state = None
    while True:
        both = _both_ways(links)
        large = both.join(_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = stored(large.where("a != b").distinct(), "links")
        # Now every link leads from a node to a smaller one.
        low = _smallest(down)
        small = down.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(small.union(low.select("a", F.col("low").alias("b"))).where("a != b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stored(links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots), "components")
