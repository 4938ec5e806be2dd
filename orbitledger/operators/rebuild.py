"""Rebuilding the catalog browser's caches, and what a purge would reach."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitledger.sources.tables import write_snapshot


def rebuild_product_summaries(types: DataFrame, datasets: DataFrame, spatial: DataFrame, lineage: DataFrame) -> DataFrame:
    """Dataset count, sensing range and related types of every dataset type.

    Dataset edges are first reduced to the few distinct pairs of types they connect.
    """
    typed = datasets.select("id", F.col("dataset_type_ref").alias("type"))
    times = spatial.select("id", "center_time").where(F.col("center_time").isNotNull())
    times = times.groupBy("id").agg(F.min("center_time").alias("first"), F.max("center_time").alias("last"))
    counts = typed.join(times, "id", "left").groupBy("type").agg(
        F.count(F.lit(1)).alias("dataset_count"), F.min("first").alias("time_earliest"), F.max("last").alias("time_latest")
    )
    made = typed.select(F.col("id").alias("dataset_ref"), F.col("type").alias("made"))
    source = typed.select(F.col("id").alias("source_dataset_ref"), F.col("type").alias("source"))
    edges = lineage.select("dataset_ref", "source_dataset_ref").join(made, "dataset_ref").join(source, "source_dataset_ref")
    pairs = edges.select("made", "source").distinct()
    for end in ("made", "source"):
        pairs = pairs.join(types.select(F.col("id").alias(end)), end, "left_semi")

    def related(own: str, other: str, name: str) -> DataFrame:
        return pairs.groupBy(F.col(own).alias("type")).agg(F.array_sort(F.collect_set(other)).alias(name))

    names = types.select(F.col("id").alias("type"), "name")
    joined = names.join(counts, "type", "left").join(related("source", "made", "derived_product_refs"), "type", "left")
    joined = joined.join(related("made", "source", "source_product_refs"), "type", "left")
    none = F.array().cast("array<int>")
    return joined.select(
        F.col("type").alias("id"),
        "name",
        F.coalesce("dataset_count", F.lit(0)).cast("bigint").alias("dataset_count"),
        "time_earliest",
        "time_latest",
        F.coalesce("derived_product_refs", none).alias("derived_product_refs"),
        F.coalesce("source_product_refs", none).alias("source_product_refs"),
    )


def rebuild_time_overviews(datasets: DataFrame, spatial: DataFrame) -> DataFrame:
    """Datasets per type for all time, each year and each month, from one count per month."""
    typed = datasets.where(F.col("dataset_type_ref").isNotNull()).select("id", F.col("dataset_type_ref").alias("product_ref"))
    placed = typed.join(spatial.where(F.col("center_time").isNotNull()).select("id", "center_time"), "id")
    month = F.date_trunc("month", "center_time").cast("timestamp_ntz").alias("month")
    months = placed.groupBy("product_ref", month).agg(F.count(F.lit(1)).alias("n"))
    year = F.date_trunc("year", "month").cast("timestamp_ntz")
    periods = F.explode(
        F.array(
            F.struct(F.lit("all").alias("period_type"), F.lit(None).cast("timestamp_ntz").alias("start_time")),
            F.struct(F.lit("year").alias("period_type"), year.alias("start_time")),
            F.struct(F.lit("month").alias("period_type"), F.col("month").alias("start_time")),
        )
    )
    rows = months.select("product_ref", "n", periods.alias("p")).select("product_ref", "p.*", "n")
    return rows.groupBy("product_ref", "period_type", "start_time").agg(F.sum("n").alias("dataset_count"))


def rebuild_counts(datasets: DataFrame, spatial: DataFrame) -> DataFrame:
    """Datasets per type in all, by year, by month and by region, from one count per month and region."""
    typed = datasets.where(F.col("dataset_type_ref").isNotNull()).select("id", F.col("dataset_type_ref").alias("product_ref"))
    placed = typed.join(spatial.where(F.col("center_time").isNotNull()).select("id", "center_time", "region_code"), "id")
    month = F.date_trunc("month", "center_time").cast("timestamp_ntz").alias("month")
    cells = placed.groupBy("product_ref", month, "region_code").agg(F.count(F.lit(1)).alias("n"))
    no_region, no_time = F.lit(None).cast("string"), F.lit(None).cast("timestamp_ntz")
    kinds = {
        "all": (no_region, no_time),
        "year": (no_region, F.date_trunc("year", "month").cast("timestamp_ntz")),
        "month": (no_region, F.col("month")),
        "region": (F.col("region_code"), no_time),
    }
    groups = F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), region.alias("region_code"), start.alias("start_time"))
        for kind, (region, start) in kinds.items()
    ]))
    rows = cells.select("product_ref", "n", groups.alias("g")).select("product_ref", "g.*", "n")
    return rows.groupBy("product_ref", "kind", "region_code", "start_time").agg(F.sum("n").alias("dataset_count"))


def purge_impact(datasets: DataFrame, lineage: DataFrame, purged: DataFrame) -> DataFrame:
    """Datasets that would lose an ancestor if ``purged`` (column ``id``) went, with the fewest steps to one.

    Goes one generation further at a time, each from the datasets found last, until none is
    new. Every generation is written, so a lost executor repeats one step at most.
    """
    edges = lineage.select(F.col("source_dataset_ref").alias("ref"), F.col("dataset_ref").alias("made")).dropna().distinct()
    edges = write_snapshot(edges, "lineage_edges")
    seen = latest = write_snapshot(purged.select(F.col("id").alias("ref"), F.lit(0).alias("distance")).distinct(), "purge_impact")
    while True:
        made = edges.join(latest, "ref").select(F.col("made").alias("ref"), (F.col("distance") + 1).alias("distance")).distinct()
        latest = write_snapshot(made.join(seen, "ref", "left_anti"), "purge_impact")
        if latest.isEmpty():
            break
        seen = seen.unionByName(latest)
    reached = seen.where("distance > 0").select(F.col("ref").alias("dataset_ref"), "distance")
    types = datasets.select(F.col("id").alias("dataset_ref"), "dataset_type_ref")
    return reached.join(types, "dataset_ref", "left")
