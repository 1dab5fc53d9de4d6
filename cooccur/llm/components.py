"""Connected components of a link table by iterative joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cooccur.llm.common import store


def _point_to_smallest(links: DataFrame, only_smaller: bool) -> DataFrame:
    """Connect the neighbours of every node to the smallest node among them.

    All neighbours, or only the smaller ones.  The minimum is found by a combined
    aggregation and joined back, so a node may have any number of neighbours."""
    near = links.select("a", "b") if only_smaller else links.select("a", "b").union(links.select("b", "a"))
    smallest = store(near.groupBy("a").agg(F.min("b").alias("low")), "smallest-neighbour")
    smallest = smallest.select("a", F.least("a", "low").alias("low"))
    moved = near.join(smallest, "a")
    if only_smaller:
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(smallest.select("a", F.col("low").alias("b")))
    else:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``root``, the smallest node reachable, for each ``node`` of ``links`` (a, b).

    Alternates two steps that keep components whole and shorten paths until every
    node points straight at its root.  Each round is written to the shared folder."""
    low, high = F.least("a", "b"), F.greatest("a", "b")
    links = store(links.where("a != b").select(high.alias("a"), low.alias("b")).distinct(), "links")
    before = None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            break
        before = mark
        links = store(_point_to_smallest(links, only_smaller=False), "links")
        links = store(_point_to_smallest(links, only_smaller=True), "links")
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
