"""Connected components of a graph given as a table of edges.

Each round alternates two steps. First every node hands its larger neighbours to its
smallest neighbour, then every node hands its smaller ones to the smallest. Both keep
what is connected, and together they fold paths in half, so the number of rounds grows
with the logarithm of the longest path, whatever the order of the ids. The end is
reached when every edge leads from a node to the smallest node of its component.

Minima are combined per task before the shuffle, and a node with very many edges is
split by the skew handling of joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raidlake.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b).

    ``component`` is the smallest node that can be reached, the node itself included.
    Edges with a null are ignored. Both columns need the same, sortable type.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.where("a IS NOT NULL AND b IS NOT NULL").select("a", "b")
    alone = edges.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while (state := _state(edges)) != before:
        before = state
        edges = _to_smallest(_larger_to_smallest(edges)).checkpoint()
    leaves = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return leaves.union(roots).union(alone).groupBy("node").agg(F.min("component").alias("component"))


def _state(edges: DataFrame) -> tuple:
    """Number of edges and a checksum; both stay the same only when the edges do."""
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def _larger_to_smallest(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _to_smallest(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(smallest.select("a", F.col("m").alias("b"))).distinct()
