"""Connected components of a graph that is given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayledger.llm.common import discard, stored


def _nearest(edges: DataFrame) -> DataFrame:
    """Each node with the least node among itself and its neighbours."""
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))


def component_roots(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``: the least node that each node of ``edges`` (a, b) reaches.

    In turns, every node's larger neighbours and then its smaller ones are hung on its least
    neighbour, until each component is a star around its least node. The number of turns
    grows with the logarithm of the longest path; each is written out before the next.
    Nodes are longs; loops (a = b) and repeated edges do no harm.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "component-edges")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.where("b > a").join(_nearest(edges), "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        loops = edges.where("a = b")
        large = stored(larger.unionByName(loops).distinct(), "component-edges")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        smaller = large.join(least, "a")
        hung = smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        small = stored(hung.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "component-edges")
        discard(edges)
        discard(large)
        roots = small.select(F.col("b").alias("a")).join(small.where("a <> b"), "a", "left_semi")
        split = small.where("a <> b").groupBy("a").count().where("count > 1")
        if roots.isEmpty() and split.isEmpty():
            nodes = small.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return nodes.unionByName(small.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()
        edges = small
