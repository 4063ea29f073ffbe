"""Connected components of a table of links, by alternating large-star and small-star steps.

Each step is a shuffle by node with a map-side minimum, and the table never grows
beyond its first size, however large a component is. Steps are cut by `checkpoint`,
so a lost executor does not lose them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b): the smallest node that links lead to.

    Direction, repeated links and links of a node to itself do not matter. An empty table gives an empty one.
    """
    links = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()).checkpoint()
    nodes = links
    links = links.where("a <> b")
    while True:
        state = _state(links)
        links = _small_star(_large_star(links)).checkpoint()
        if _state(links) == state:
            break
    # Now every link leads from a node straight to its component's smallest node.
    every = nodes.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    found = every.join(links.withColumnRenamed("a", "node"), "node", "left")
    return found.select("node", F.coalesce("b", "node").alias("component"))


def _state(links: DataFrame) -> tuple:
    """Number of links and a checksum of them."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = links.select("a", "b").union(links.select(F.col("b"), F.col("a")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return moved.where("a <> b").distinct()
