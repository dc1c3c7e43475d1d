"""Connected components of a distributed graph by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portico.llm.frames import stage


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    Returns ``node`` and ``component`` for nodes that have a link to another node; a
    component's smallest node has no row.  Each pass points every node's neighbours at the
    smallest one, so long paths shrink by about half per pass.  A hub's links are spread
    by adaptive skew handling, since only map-side combined minima are grouped.
    """
    links = links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("low"))
    links = stage(links.where("node <> low").distinct(), "links")
    while not _all_stars(links):
        both = links.union(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
        links = stage(_small_star(_large_star(both)), "links")
    return links.select("node", F.col("low").alias("component"))


def _large_star(both: DataFrame) -> DataFrame:
    centre = both.groupBy("node").agg(F.min("low").alias("centre"))
    centre = centre.select("node", F.least("node", "centre").alias("centre"))
    return both.where("low > node").join(centre, "node").select(F.col("low").alias("node"), F.col("centre").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    links = links.where("node <> low")
    centre = links.groupBy("node").agg(F.min("low").alias("centre"))
    moved = links.join(centre, "node").select(F.col("low").alias("node"), F.col("centre").alias("low"))
    return moved.where("node <> low").union(centre).distinct()


def _all_stars(links: DataFrame) -> bool:
    """Whether each node has one link, to a node that has none."""
    ends = links.select("node", F.lit(1).alias("out"), F.lit(0).alias("into")).union(
        links.select("low", F.lit(0), F.lit(1)))
    ends = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
    return ends.where("out > 1 or (out > 0 and into > 0)").isEmpty()
