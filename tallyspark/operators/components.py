"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach.

    links: columns a and b (long), in any order and repeated at will. Returns node and component_id for
    every node that has a link to another one.
    """
    stars = smallest_reachable(links)
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component_id")).union(stars.select("b", "b").distinct())


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Each linked node a, but for the smallest of its component, with that smallest one, b.

    The result links the same nodes as links does, so it can stand for them among further links. Each
    pass hangs nodes onto the smallest neighbour of their neighbourhood, first from above and then from
    below, so long chains shrink quickly and no node's neighbours are gathered in one place. A pass is
    checkpointed in the session's shared folder.
    """
    shared_dir(links.sparkSession)
    edges = _tidy(links).checkpoint()
    before = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if found == before or not found[0]:
            return edges
        before = found
        edges = _from_below(_from_above(edges)).checkpoint()


def _tidy(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node a to its smaller node b."""
    ends = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return ends.where("a <> b").distinct()


def _from_above(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest node beside it. Links may repeat."""
    lowest = edges.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("low"))
    return edges.join(lowest, "b", "left").select("a", F.coalesce("low", "b").alias("b"))


def _from_below(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _tidy(moved.union(lowest))
