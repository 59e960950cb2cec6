"""Connected components of a graph whose links stay in Spark tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.shared import SharedTables


def _towards_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Links neighbours of each node to the least node around it: the larger ones, or those up to the node itself."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    near = links.join(least, "a")
    if larger_only:
        return near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return near.select("b", "least").union(least.select("a", "least")).toDF("a", "b").where("a > b")


def connected_components(links: DataFrame, tables: SharedTables) -> DataFrame:
    """The least node that each linked node can reach, as ``node`` and ``component``.

    ``links`` has the columns ``a`` and ``b`` of one ordered type, in any order and with repeats.  Alternating star
    steps bring every node next to the least node of its component; each takes two shuffles, and the number of steps
    grows with the logarithm of the component's size.
    """
    links = tables.save(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = links.union(links.select("b", "a"))
        outward = _towards_least(both, larger_only=True).distinct()
        joined = tables.save(_towards_least(outward, larger_only=False).distinct())
        tables.drop(links)
        links = joined
