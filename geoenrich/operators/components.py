"""Connected components of a table of links, by alternating star steps.

Each round hangs every node's larger neighbours on its smallest one, then its smaller neighbours
too, until every component is a star around its smallest node. The number of rounds grows with the
logarithm of the longest chain of links. A node's neighbours are never gathered: a round consists of
minima, which are aggregated before the shuffle, and joins that split nodes with very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..storage import stored
from .joins import join_checked


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (``a``, ``b``: bigint) that is linked with another.

    ``component`` is the smallest node that can be reached.
    """
    stars = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("hub")).distinct(), "links")
    before = None
    while (now := _content(stars)) != before:
        before = now
        ways = stars.union(stars.select("hub", "node")).toDF("node", "next")
        nearest = ways.groupBy("node").agg(F.least(F.min("next"), F.first("node")).alias("hub"))
        hung = stored(join_checked(ways.where("next > node"), nearest, ["node"]).select(F.col("next").alias("node"), "hub").distinct(), "links")
        lowest = hung.groupBy("node").agg(F.min("hub").alias("lowest"))
        moved = join_checked(hung, lowest, ["node"])
        stars = stored(moved.select("node", F.col("lowest").alias("hub")).union(moved.where("hub > lowest").select("hub", "lowest")).distinct(), "links")
    return stars.select("node", F.col("hub").alias("component")).union(stars.select("hub", "hub").distinct())


def _content(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "hub").cast("decimal(38,0)"))).first())
