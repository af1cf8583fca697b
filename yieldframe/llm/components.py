"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import stored


def _lowest(edges: DataFrame) -> DataFrame:
    """Each edge's ``a`` beside the lowest node that ``a`` or its neighbours ``b`` hold.

    The lowest nodes are stored first: Spark splits a hot key in a join with a
    table, but not in a join with an aggregate on the same key.
    """
    low = stored(edges.groupBy("a").agg(F.min("b").alias("low")), "components-low")
    return edges.join(low.select("a", F.least("a", "low").alias("low")), "a")


def _towards_low(edges: DataFrame) -> DataFrame:
    """One round: larger neighbours, then smaller ones, move to the lowest node they see."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    larger = _lowest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    smaller = _lowest(stored(larger, "components-larger"))
    moved = smaller.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
    return moved.union(smaller.select("a", F.col("low").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """The lowest node that every other node can reach: columns ``node`` and ``root``.

    ``edges`` has two columns, the ends of an undirected edge. Nodes are numbers
    or strings without nulls; edges of a node to itself, repeated edges and the
    order of the ends don't matter. The lowest node of each component is no
    ``node`` of its own row, nor is one that only has an edge to itself. Each round
    of alternating star contractions stores its edges; the number of rounds grows
    with the logarithm of the longest path, and the only thing that the driver sees
    is a count and a checksum per round.
    """
    a, b = edges.columns
    now = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct()
    before = None
    while True:
        now = stored(now, "components")
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = mark
        now = _towards_low(now)
