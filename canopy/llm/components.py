"""Connected components of a table of links, computed by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.session import checkpoint_root


def _towards_least(links: DataFrame) -> DataFrame:
    """One round: hang every neighbour of a node on the least node near it.

    `links` holds (node, near) with near < node. First all larger neighbours move to the least
    neighbour, then all smaller ones; both keep components whole and shorten every path.
    """
    both = links.unionByName(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
    least = both.groupBy("node").agg(F.min(F.least("node", "near")).alias("root"))
    links = (both.where("near > node").join(least, "node")
             .select(F.col("near").alias("node"), F.col("root").alias("near")).distinct())
    least = links.groupBy("node").agg(F.min("near").alias("root"))
    moved = (links.join(least, "node").where("near != root")
             .select(F.col("near").alias("node"), F.col("root").alias("near")))
    return moved.unionByName(least.select("node", F.col("root").alias("near"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in `links` (columns a and b); component is its least id.

    Links from an id to itself and repeated links change nothing. Each round is cut off by a
    checkpoint in the shared folder; only a count and a checksum reach the driver.
    """
    checkpoint_root(links.sparkSession)
    links = (links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
             .where("node != near").distinct().checkpoint())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))
                          ).first()
        if state == seen or not state[0]:
            break
        seen = state
        links = _towards_least(links).checkpoint()
    return links.select(F.col("node").alias("id"), F.col("near").alias("component")).unionByName(
        links.select(F.col("near").alias("id"), F.col("near").alias("component")).distinct())
