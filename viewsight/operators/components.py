"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewsight.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of `edges` (columns a, b: both numbers or both texts) is connected to, as (node, component).

    Alternating star contraction: every edge is hung on the smallest neighbour
    of one of its ends, first for larger and then for smaller neighbours, until
    each component is a star around its smallest node. The number of rounds grows
    with the logarithm of the longest path. Each round is written to the shared
    folder. A node's smallest neighbour is an aggregate that combines before
    its shuffle, so a node with very many edges does not gather them in one task.
    Nodes without an edge to another node do not appear.
    """
    edges = _distinct(edges.select("a", "b"))
    mark = _mark(edges)
    while True:
        edges = _distinct(_large_star(edges))
        edges = _distinct(_small_star(edges))
        before, mark = mark, _mark(edges)
        if mark == before:
            break
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(edges.select("b", "b").distinct())


def _distinct(edges: DataFrame) -> DataFrame:
    """Edges from the larger to the smaller node, once each."""
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return materialize(edges.distinct(), "component-edges")


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.pmod(F.xxhash64("b", "a"), F.lit(1 << 30)))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Join every larger neighbour of a node to the smallest of the node and its neighbours."""
    smallest = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
    larger = edges.select(F.col("b").alias("node"), F.col("a").alias("v"))
    return larger.join(smallest, "node", "left").select(F.col("v").alias("a"), F.coalesce("m", "node").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Join a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    return edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(smallest.select("a", "m"))
