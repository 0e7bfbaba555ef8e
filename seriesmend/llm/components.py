"""Connected components of a link table, by alternating star operations.

Each round points every node's larger neighbours to its smallest neighbour, then
its smaller ones. The number of rounds grows with the logarithm of the longest
chain, and no step gathers a node's neighbours in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmend.llm.texts import cut_lineage


def _pointed(links: DataFrame, both_ways: bool) -> DataFrame:
    """One star step over links (a, b) with a > b."""
    seen = links
    if both_ways:
        seen = links.union(links.select("b", "a"))
    least = seen.groupBy("a").agg(F.min("b").alias("least"))
    if both_ways:
        least = least.select("a", F.least("a", "least").alias("least"))
        moved = seen.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = moved.union(least.select("a", F.col("least").alias("b")))
    return moved.distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """From links (a, b) between numbers: each linked node with its component's smallest, as (node, component).

    Links from a node to itself and repeated links change nothing; nodes with
    no other link have no row.
    """
    found = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        found = cut_lineage(_pointed(_pointed(found, both_ways=True), both_ways=False))
        now = found.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return found.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
