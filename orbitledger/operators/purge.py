"""Cascading purges across the catalog, lineage and summary caches.

Each purge returns the surviving tables; nothing is deleted in place. Purged dataset ids
stay distributed and are removed with anti joins; a lineage edge goes when either end is
purged, which is two chained anti joins instead of an OR-join (a nested loop). Ledger, log
and staged tables are not touched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def purged_since(datasets: DataFrame, day: dt.date) -> DataFrame:
    """Datasets added on or after ``day`` (UTC date); NULL ``added`` is never purged."""
    return datasets.where(F.to_date(F.col("added")) >= F.lit(day))


def without_datasets(locations: DataFrame, purged: DataFrame) -> DataFrame:
    ids = purged.select(F.col("id").alias("dataset_ref"))
    return locations.join(ids, "dataset_ref", "left_anti").select(*locations.columns)


def lineage_without(lineage: DataFrame, purged: DataFrame) -> DataFrame:
    """Edges whose neither end is purged; repeated edges are kept."""
    ids = purged.select("id")
    keep = lineage.join(ids, lineage["dataset_ref"] == ids["id"], "left_anti")
    keep = keep.join(ids, keep["source_dataset_ref"] == ids["id"], "left_anti")
    return keep.select(*lineage.columns)


def spatial_without(spatial: DataFrame, purged: DataFrame) -> DataFrame:
    return spatial.join(purged.select("id"), "id", "left_anti").select(*spatial.columns)


def reset_product_extents(summaries: DataFrame, purged: DataFrame) -> DataFrame:
    """Clear the cached time range and footprint of every type that lost datasets.

    The affected types are taken from the purged datasets before they are removed.
    """
    affected = purged.select(F.col("dataset_type_ref").cast("int").alias("_type")).where(
        F.col("_type").isNotNull()
    ).distinct()
    joined = summaries.join(affected, summaries["id"].cast("int") == affected["_type"], "left")
    hit = F.col("_type").isNotNull()
    cleared = {"time_earliest", "time_latest", "footprint"}
    cols = [
        F.when(hit, F.lit(None).cast(summaries.schema[c].dataType)).otherwise(F.col(c)).alias(c)
        if c in cleared else F.col(c)
        for c in summaries.columns
    ]
    return joined.select(*cols, hit.alias("_reset"))


def purge_since(
    datasets: DataFrame,
    locations: DataFrame,
    lineage: DataFrame,
    spatial: DataFrame,
    summaries: DataFrame,
    day: dt.date,
    purged: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Remove datasets added on or after ``day`` with their locations, edges and spatial rows.

    ``purged`` may pass in the already materialised purged datasets (``id``,
    ``dataset_type_ref``), so the five anti joins read them instead of rescanning ``datasets``.
    """
    if purged is None:
        purged = purged_since(datasets, day)
    reset = reset_product_extents(summaries, purged)
    return {
        "datasets": datasets.where(F.coalesce(F.to_date("added") < F.lit(day), F.lit(True))),
        "scene_locations": without_datasets(locations, purged),
        "dataset_lineage": lineage_without(lineage, purged),
        "dataset_spatial": spatial_without(spatial, purged),
        "product_summaries": reset.drop("_reset"),
    }


def purge_counts(before: dict[str, DataFrame], after: dict[str, DataFrame], summaries_reset: DataFrame) -> DataFrame:
    """Rows each table lost, plus the number of summary rows that were reset."""
    spark = summaries_reset.sparkSession
    rows = [(name, before[name].count() - after[name].count()) for name in before]
    rows.append(("product_summaries", summaries_reset.where(F.col("_reset")).count()))
    return spark.createDataFrame(rows, "table_name string, removed bigint")


def resolve_type(dataset_types: DataFrame, name: str) -> int:
    """Id of the dataset type called ``name``; an unknown name is an error."""
    found = dataset_types.where(F.col("name") == F.lit(name)).select("id").limit(2).collect()
    if not found:
        raise ValueError(f"unknown dataset type {name!r}")
    if len(found) > 1:
        raise ValueError(f"dataset type name {name!r} is not unique")
    return int(found[0]["id"])


def scrub_product_refs(summaries: DataFrame, type_id: int) -> DataFrame:
    """Drop the purged type's summary and remove its id from every reference array."""
    refs = {"derived_product_refs", "source_product_refs"}
    tid = F.lit(type_id).cast("smallint")
    cols = [F.array_remove(F.col(c), tid).alias(c) if c in refs else F.col(c) for c in summaries.columns]
    return summaries.where(~(F.col("id").cast("int") == F.lit(type_id))).select(*cols)


def purge_product(
    dataset_types: DataFrame,
    datasets: DataFrame,
    locations: DataFrame,
    lineage: DataFrame,
    spatial: DataFrame,
    summaries: DataFrame,
    name: str,
    side_tables: dict[str, tuple[DataFrame, str]] | None = None,
    purged: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Remove a whole dataset type by name with everything that refers to it.

    ``side_tables`` maps a per-type cache table name to ``(table, type key column)``;
    ``purged`` may pass in the materialised datasets of the type (see :func:`purged_of_type`).
    """
    type_id = resolve_type(dataset_types, name)
    of_type = F.col("dataset_type_ref") == F.lit(type_id)
    if purged is None:
        purged = datasets.where(of_type)
    out = {
        "dataset_types": dataset_types.where(F.col("id") != F.lit(type_id)),
        "datasets": datasets.where(~F.coalesce(of_type, F.lit(False))),
        "scene_locations": without_datasets(locations, purged),
        "dataset_lineage": lineage_without(lineage, purged),
        "dataset_spatial": spatial.where(~F.coalesce(of_type, F.lit(False))),
        "product_summaries": scrub_product_refs(summaries, type_id),
    }
    for table_name, (table, key) in (side_tables or {}).items():
        out[table_name] = purge_side_table(table, key, type_id)
    return out


def purge_side_table(table: DataFrame, key: str, type_id: int) -> DataFrame:
    """Rows of a per-type cache table that do not belong to ``type_id``."""
    return table.where(~F.coalesce(F.col(key).cast("int") == F.lit(type_id), F.lit(False)))


def purged_of_type(dataset_types: DataFrame, datasets: DataFrame, name: str) -> DataFrame:
    """Datasets of the dataset type called ``name`` (an unknown name is an error)."""
    type_id = resolve_type(dataset_types, name)
    return datasets.where(F.col("dataset_type_ref") == F.lit(type_id))
