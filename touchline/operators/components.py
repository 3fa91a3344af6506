"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.session import cut_lineage


def _to_least_neighbour(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest one."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _smaller_to_least(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``a, b`` other than the smallest of its component, its root.

    Alternates two steps until links no longer change, which takes few rounds also for long chains. Both steps
    only take minima per node, so a node with very many links is never gathered in one place.
    """
    now = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    sign = None
    while True:
        mark = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == sign or not mark[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        sign = mark
        now = cut_lineage(_smaller_to_least(_to_least_neighbour(now)).distinct())
