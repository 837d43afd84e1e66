"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.session import reusable


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) of every linked node, ``root`` being the smallest node of its component.

    ``links`` has two comparable non-null columns ``a`` and ``b``.  Each round
    hangs the larger neighbours of every node, then the smaller ones, under
    its smallest neighbour, until every component is a star; the number of
    rounds grows with the logarithm of the longest chain.  Minima are combined
    before the shuffle, so a node with very many links is no single task's
    work.  An empty list gives an empty result.
    """
    def hang(edges: DataFrame, larger: bool) -> DataFrame:
        """Each edge (a, b) replaced by (b, least neighbour of a), over all or only the smaller neighbours."""
        if larger:
            edges = edges.union(edges.select("b", "a"))
        least = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        moved = edges.join(least, "a")
        if larger:
            return moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        return (moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
                .union(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct())

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    # Edges always point from the larger node to the smaller one.
    edges = reusable(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .where("a <> b").distinct())
    last, now = None, state(edges)
    while now != last:
        edges = reusable(hang(hang(edges, larger=True), larger=False))
        last, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
