"""Connected components of a graph given as a table of links.

Links are redirected to ever smaller neighbours until every component is a
star around its smallest node. The number of passes grows with the logarithm
of the longest chain, not with its length, and a node with very many links is
reduced on the map side, so no task gathers a whole component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.store import TableStore


def _raise_to_least(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest neighbour, or to itself if that is smaller."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(links.select("low", "high"))
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return both.join(least, "node").where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()


def _join_at_least(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    ends = F.explode(F.array("high", "low")).alias("high")
    return links.join(least, "high").select(ends, F.col("least").alias("low")).where("high > low").distinct()


def _all_stars(links: DataFrame) -> bool:
    """True if no node has two smaller neighbours, or a smaller and a larger one."""
    ends = links.select(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("low", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty()


def connected_components(store: TableStore, links: DataFrame) -> DataFrame:
    """``high`` and ``low``: every node but the smallest of its component, and that smallest one.

    ``links`` has the columns ``high`` and ``low``, in either order of size.
    Links of a node to itself or to null count for nothing. Each pass is
    written to ``store``, so a lost executor never repeats earlier passes.
    """
    downward = links.select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low")).where("high > low")
    links = store.publish("component_links", downward.distinct())
    while not _all_stars(links):
        links = store.publish("component_links", _join_at_least(_raise_to_least(links)))
    return links
