"""In which order datasets can be made again, given what each was made from.

A dataset stands one layer above the highest of its sources. Most datasets have a single
source, so they hang in long chains. Chains are shortened first: every dataset with one
source learns which dataset above it has none or several, and how far away it is, by following
pointers that double their reach each time. What is left is peeled: a dataset is placed once
all its sources are. Datasets on a cycle, or made from one, are never placed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitledger.sources.tables import write_snapshot


def _chain_ends(edges: DataFrame, single: DataFrame) -> DataFrame:
    """``node, top, steps`` of datasets with one source; ``top`` is null where a cycle has no end.

    ``top`` is the nearest dataset above with no source or several.
    """
    open_ends = write_snapshot(
        edges.join(single, "node").select("node", F.col("source").alias("top"), F.lit(1).cast("bigint").alias("steps")), "chains"
    )
    settled, left = None, open_ends.count()
    while left:
        known = open_ends if settled is None else open_ends.unionByName(settled)
        above = known.select(F.col("node").alias("top"), F.col("top").alias("_top"), F.col("steps").alias("_steps"))
        if settled is None:
            above = above.withColumn("_done", F.lit(False))
        else:
            done = settled.select(F.col("node").alias("top"), F.lit(True).alias("_done"))
            above = above.join(done, "top", "left")
        # A pointer to something that is no chain member has reached its end.
        moved = open_ends.join(above, "top", "left").select(
            "node",
            F.coalesce("_top", "top").alias("top"),
            (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps"),
            (F.col("_top").isNull() | F.coalesce("_done", F.lit(False))).alias("ended"),
        )
        moved = write_snapshot(moved, "chains")
        ended = moved.where("ended").drop("ended")
        settled = ended if settled is None else settled.unionByName(ended)
        open_ends, before = moved.where("NOT ended").drop("ended"), left
        left = open_ends.count()
        if left == before:  # every chain with an end gets shorter each time; these go round in circles
            break
    endless = open_ends.select("node", F.lit(None).cast("string").alias("top"), "steps")
    return endless if settled is None else settled.unionByName(endless)


def _placed(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``node, layer`` of everything that can be placed.

    ``links`` has one row per dataset with several sources and source: ``node``, the dataset
    ``top`` above the source (null: never placed) and the ``steps`` to it.
    """
    found = latest = write_snapshot(roots.select("node", F.lit(0).cast("bigint").alias("layer")), "layers")
    waiting = links.groupBy("node").agg(F.count(F.lit(1)).alias("missing"), F.lit(0).cast("bigint").alias("layer"))
    waiting = write_snapshot(waiting, "waiting_datasets")
    while not waiting.isEmpty():
        above = latest.select(F.col("node").alias("top"), F.col("layer").alias("_layer"))
        reached = links.join(above, "top").groupBy("node").agg(
            F.count(F.lit(1)).alias("_met"), F.max(F.col("_layer") + F.col("steps")).alias("_layer")
        )
        left = waiting.join(reached, "node", "left").select(
            "node",
            (F.col("missing") - F.coalesce("_met", F.lit(0))).alias("missing"),
            F.greatest("layer", "_layer").alias("layer"),
        )
        left = write_snapshot(left, "waiting_datasets")
        latest = left.where("missing = 0").select("node", "layer")
        if latest.isEmpty():
            break
        found, waiting = found.unionByName(latest), left.where("missing > 0")
    return found


def rebuild_order(datasets: DataFrame, lineage: DataFrame) -> DataFrame:
    """The layer of every dataset above all its sources, or null if a cycle keeps it from having one.

    Includes datasets that only the lineage names. Repeated edges count once and edges with a
    missing end are ignored.
    """
    edges = lineage.select(F.col("dataset_ref").alias("node"), F.col("source_dataset_ref").alias("source")).dropna().distinct()
    edges = write_snapshot(edges, "lineage_edges")
    own = datasets.select(F.col("id").alias("node"), "dataset_type_ref")
    nodes = own.select("node").unionByName(edges.select("node")).unionByName(edges.select(F.col("source").alias("node")))
    counts = write_snapshot(edges.groupBy("node").agg(F.count(F.lit(1)).alias("sources")), "source_counts")
    nodes = write_snapshot(nodes.distinct().join(counts, "node", "left"), "lineage_nodes")

    chains = write_snapshot(_chain_ends(edges, nodes.where("sources = 1").select("node")), "chain_ends")
    ends = chains.select(F.col("node").alias("source"), "top", "steps", F.lit(True).alias("_chained"))
    several = edges.join(nodes.where("sources > 1").select("node"), "node").join(ends, "source", "left")
    links = several.select(
        "node",
        F.when(F.col("_chained"), F.col("top")).otherwise(F.col("source")).alias("top"),
        (F.coalesce("steps", F.lit(0)) + 1).alias("steps"),
    )
    placed = _placed(nodes.where("sources IS NULL"), write_snapshot(links, "lineage_links"))

    above = placed.select(F.col("node").alias("top"), F.col("layer").alias("_layer"))
    chained = chains.join(above, "top").select("node", (F.col("_layer") + F.col("steps")).alias("layer"))
    layers = placed.unionByName(chained)
    found = nodes.select("node").join(layers, "node", "left").join(own, "node", "left")
    return found.select(F.col("node").alias("dataset_ref"), F.col("layer").cast("int").alias("layer"), "dataset_type_ref")
