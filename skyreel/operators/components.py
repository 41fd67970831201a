"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyreel.sources.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that ``edges`` (columns ``a`` and ``b``) name: node, component.

    A component is named by its smallest node. An edge from a node to itself only lists the node. Each step
    first points every node's greater neighbours, then its smaller ones, at the least node known beside it, so
    the number of steps grows with the logarithm of the longest chain. Counting an edge list's rows and hashes
    tells when nothing changes; no edge reaches the driver.
    """
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    # From here on, ``a`` is the greater end.
    state, links = None, _directed(edges)
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()) != state:
        state = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        greater = both.where("b > a").join(least, "a").select("b", F.col("least").alias("a"))
        links = _directed(greater)
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        smaller = links.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        links = _directed(smaller)
    return nodes.join(links.select(F.col("a").alias("node"), F.col("b").alias("component")), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def _directed(edges: DataFrame) -> DataFrame:
    """Each edge between two different nodes once, from the greater to the smaller, stored."""
    ends = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return stored(ends.distinct(), "links")
