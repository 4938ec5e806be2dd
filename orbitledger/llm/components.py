"""Connected components of a distributed edge list.

Alternating large-star and small-star steps (Kiveris et al., "Connected Components in
MapReduce and Beyond") rewrite the edges until every node points at the smallest node of its
component. The number of edges never grows, no task holds a whole component, and a node with
very many neighbours costs a partial minimum and a join that adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitledger.sources.tables import write_snapshot


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (longs ``a``, ``b``).

    Loops and repeated edges are allowed. Each pass is written to the shared folder, so the
    lineage stays short and a lost executor repeats one pass at most.
    """
    pairs = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = write_snapshot(pairs.distinct(), "component_edges")
    before = _digest(current)
    while True:
        current = write_snapshot(_small_star(_large_star(current)), "component_edges")
        after = _digest(current)
        if after == before:
            break
        before = after
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _digest(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x")).first()
    return row.n, row.x


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect the larger neighbours of every node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("_least")).select("a", F.least("a", "_least").alias("_least"))
    return both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("_least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect the smaller neighbours of every node, and the node itself, to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("_least"))
    others = edges.join(smallest, "a").where("b != _least").select(F.col("b").alias("a"), F.col("_least").alias("b"))
    return others.unionByName(smallest.select("a", F.col("_least").alias("b"))).distinct()
