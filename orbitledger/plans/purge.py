"""Ready-made purges: everything added since a day, or a whole dataset type.

Each job writes every surviving table of the purge and then makes them current together
(see :mod:`orbitledger.sources.versions`), so no reader sees a half-finished purge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitledger import schemas
from orbitledger.operators import purge as pg
from orbitledger.operators import rebuild
from orbitledger.operators.ordering import with_fresh_ids
from orbitledger.plans.common import Tables
from orbitledger.sources.tables import write_snapshot

PURGE_DAY = dt.date(2025, 6, 1)
PURGE_TYPE = "s2_l2a_cog"
# Caches with rows per dataset type, which go with the type.
TYPE_CACHES = ("product_counts", "product_ranges")

PURGE_PRODUCT_SIDE_TABLES_SQL = " UNION ALL ".join(
    f"""SELECT '{cache}' AS table_name, count(*) AS rows_before,
  count(*) FILTER (WHERE product_ref IS DISTINCT FROM (SELECT id FROM dataset_types WHERE name = '{PURGE_TYPE}')) AS rows_after
FROM {cache}"""
    for cache in TYPE_CACHES
)


def _catalog(t: Tables) -> dict[str, DataFrame]:
    return {
        "datasets": t.datasets,
        "scene_locations": t.scene_locations,
        "dataset_lineage": t.dataset_lineage,
        "dataset_spatial": t.dataset_spatial,
        "product_summaries": t.product_summaries,
    }


def _survivors(t: Tables, day: dt.date) -> dict[str, DataFrame]:
    """What is left of every catalog table without the datasets added on or after ``day``."""
    c = _catalog(t)
    # The purged ids are read by several anti joins: write them once instead of rescanning.
    purged = write_snapshot(pg.purged_since(c["datasets"], day).select("id", "dataset_type_ref"), "purged_datasets")
    return pg.purge_since(c["datasets"], c["scene_locations"], c["dataset_lineage"], c["dataset_spatial"],
                          c["product_summaries"], day, purged)


def run_purge_since(
    spark: SparkSession, tables_dir: str, day: dt.date = PURGE_DAY, state_dir: str | None = None
) -> dict[str, DataFrame]:
    """Purge datasets added on or after ``day``; returns the surviving tables as published."""
    t = Tables(spark, tables_dir, state_dir)
    out = _survivors(t, day)
    t.publish(f"purge since {day}", out)
    return {name: t.read(name) for name in out}


def purge_since_datasets(spark: SparkSession, tables_dir: str, day: dt.date = PURGE_DAY, state_dir: str | None = None) -> DataFrame:
    """Datasets that survive a purge of everything added since a day."""
    return run_purge_since(spark, tables_dir, day, state_dir)["datasets"]


def purge_since_locations(spark: SparkSession, tables_dir: str, day: dt.date = PURGE_DAY, state_dir: str | None = None) -> DataFrame:
    """Location index rows that survive a purge of everything added since a day."""
    return run_purge_since(spark, tables_dir, day, state_dir)["scene_locations"]


def purge_since_lineage(spark: SparkSession, tables_dir: str, day: dt.date = PURGE_DAY, state_dir: str | None = None) -> DataFrame:
    """Lineage edges that survive a purge of everything added since a day."""
    return run_purge_since(spark, tables_dir, day, state_dir)["dataset_lineage"]


def purge_since_spatial(spark: SparkSession, tables_dir: str, day: dt.date = PURGE_DAY, state_dir: str | None = None) -> DataFrame:
    """Catalog-browser spatial rows that survive a purge of everything added since a day."""
    return run_purge_since(spark, tables_dir, day, state_dir)["dataset_spatial"]


def purge_since_summaries(spark: SparkSession, tables_dir: str, day: dt.date = PURGE_DAY, state_dir: str | None = None) -> DataFrame:
    """Product summaries after a purge of everything added since a day, with affected extents cleared."""
    return run_purge_since(spark, tables_dir, day, state_dir)["product_summaries"]


def purge_since_counts(
    spark: SparkSession, tables_dir: str, day: dt.date = PURGE_DAY, state_dir: str | None = None
) -> DataFrame:
    """Rows each table lost in a purge of everything added since a day."""
    t = Tables(spark, tables_dir, state_dir)
    before = {k: v for k, v in _catalog(t).items() if k != "product_summaries"}
    purged = pg.purged_since(t.datasets, day)
    reset = pg.reset_product_extents(t.product_summaries, purged)
    written = run_purge_since(spark, tables_dir, day, state_dir)
    after = {k: written[k] for k in before}
    return pg.purge_counts(before, after, reset)


def purge_and_rebuild(spark: SparkSession, tables_dir: str, day: dt.date = PURGE_DAY, state_dir: str | None = None) -> DataFrame:
    """Purge everything added since a day and rebuild the browser's summaries and counts from the rest.

    All tables become current together: after a stop, readers still see the old ones and the job
    can run again. Summaries of types that lost datasets have no footprint. Returns the new counts.
    """
    t = Tables(spark, tables_dir, state_dir)
    out = _survivors(t, day)
    footprints = out["product_summaries"].groupBy(F.col("id").cast("int").alias("id")).agg(F.max("footprint").alias("footprint"))
    summaries = rebuild.rebuild_product_summaries(t.dataset_types, out["datasets"], out["dataset_spatial"], out["dataset_lineage"])
    summaries = summaries.join(footprints, "id", "left")
    counts = rebuild.rebuild_counts(out["datasets"], out["dataset_spatial"])
    order = [F.col(c).asc() for c in ("product_ref", "kind", "start_time", "region_code")]
    out["product_summaries"] = summaries.select(*[F.col(f.name).cast(f.dataType) for f in schemas.PRODUCT_SUMMARIES])
    out["product_counts"] = with_fresh_ids(counts, "count_id", 0, order).select(*schemas.PRODUCT_COUNTS.names)
    t.publish(f"purge since {day} and rebuild", out)
    return t.product_counts.select("product_ref", "kind", "region_code", "start_time", "dataset_count")


def _purged_ids_sql(day: dt.date) -> str:
    return f"SELECT id FROM datasets WHERE CAST(added AS DATE) >= DATE '{day.isoformat()}'"


def purge_since_sql(day: dt.date) -> dict[str, str]:
    """Reference SQL of every surviving table of a purge since ``day``."""
    p = _purged_ids_sql(day)
    return {
        "datasets": f"SELECT * FROM datasets WHERE id NOT IN ({p})",
        "scene_locations": f"SELECT * FROM scene_locations WHERE dataset_ref IS NULL OR dataset_ref NOT IN ({p})",
        "dataset_lineage": (
            f"SELECT * FROM dataset_lineage WHERE (dataset_ref IS NULL OR dataset_ref NOT IN ({p})) "
            f"AND (source_dataset_ref IS NULL OR source_dataset_ref NOT IN ({p}))"
        ),
        "dataset_spatial": f"SELECT * FROM dataset_spatial WHERE id NOT IN ({p})",
        "product_summaries": f"""
SELECT s.id, s.name, s.dataset_count,
  CASE WHEN a.t IS NULL THEN s.time_earliest END AS time_earliest,
  CASE WHEN a.t IS NULL THEN s.time_latest END AS time_latest,
  CASE WHEN a.t IS NULL THEN s.footprint END AS footprint,
  s.derived_product_refs, s.source_product_refs
FROM product_summaries s LEFT JOIN (
  SELECT DISTINCT dataset_type_ref AS t FROM datasets
  WHERE CAST(added AS DATE) >= DATE '{day.isoformat()}' AND dataset_type_ref IS NOT NULL) a ON a.t = s.id
""",
    }


_SINCE = purge_since_sql(PURGE_DAY)
PURGE_SINCE_DATASETS_SQL = _SINCE["datasets"]
PURGE_SINCE_LOCATIONS_SQL = _SINCE["scene_locations"]
PURGE_SINCE_LINEAGE_SQL = _SINCE["dataset_lineage"]
PURGE_SINCE_SPATIAL_SQL = _SINCE["dataset_spatial"]
PURGE_SINCE_SUMMARIES_SQL = _SINCE["product_summaries"]


def purge_and_rebuild_sql(day: dt.date) -> str:
    """Reference SQL of the counts over what survives a purge since ``day``."""
    kinds = {
        "all": ("CAST(NULL AS VARCHAR)", "CAST(NULL AS TIMESTAMP)"),
        "year": ("CAST(NULL AS VARCHAR)", "CAST(date_trunc('year', center_time) AS TIMESTAMP)"),
        "month": ("CAST(NULL AS VARCHAR)", "CAST(date_trunc('month', center_time) AS TIMESTAMP)"),
        "region": ("region_code", "CAST(NULL AS TIMESTAMP)"),
    }
    return f"""
WITH d AS (SELECT d.dataset_type_ref AS product_ref, s.center_time, s.region_code
           FROM ({purge_since_sql(day)['datasets']}) d JOIN dataset_spatial s ON s.id = d.id
           WHERE d.dataset_type_ref IS NOT NULL AND s.center_time IS NOT NULL)
""" + " UNION ALL ".join(
        f"SELECT product_ref, '{kind}' AS kind, {region} AS region_code, {start} AS start_time, count(*) AS dataset_count FROM d GROUP BY 1, 3, 4"
        for kind, (region, start) in kinds.items()
    )


PURGE_AND_REBUILD_SQL = purge_and_rebuild_sql(PURGE_DAY)

PURGE_SINCE_COUNTS_SQL = f"""
SELECT 'datasets' AS table_name, CAST((SELECT count(*) FROM datasets) - (SELECT count(*) FROM ({_SINCE['datasets']})) AS BIGINT) AS removed
UNION ALL SELECT 'scene_locations', CAST((SELECT count(*) FROM scene_locations) - (SELECT count(*) FROM ({_SINCE['scene_locations']})) AS BIGINT)
UNION ALL SELECT 'dataset_lineage', CAST((SELECT count(*) FROM dataset_lineage) - (SELECT count(*) FROM ({_SINCE['dataset_lineage']})) AS BIGINT)
UNION ALL SELECT 'dataset_spatial', CAST((SELECT count(*) FROM dataset_spatial) - (SELECT count(*) FROM ({_SINCE['dataset_spatial']})) AS BIGINT)
UNION ALL SELECT 'product_summaries', CAST((SELECT count(*) FROM product_summaries WHERE id IN (
  SELECT dataset_type_ref FROM datasets WHERE CAST(added AS DATE) >= DATE '{PURGE_DAY.isoformat()}')) AS BIGINT)
"""


def run_purge_product(
    spark: SparkSession, tables_dir: str, name: str = PURGE_TYPE, state_dir: str | None = None
) -> dict[str, DataFrame]:
    """Purge dataset type ``name`` with its caches (unknown names fail before anything is written)."""
    t = Tables(spark, tables_dir, state_dir)
    purged = write_snapshot(pg.purged_of_type(t.dataset_types, t.datasets, name).select("id"), "purged_datasets")
    out = pg.purge_product(
        t.dataset_types, t.datasets, t.scene_locations, t.dataset_lineage, t.dataset_spatial,
        t.product_summaries, name, {cache: (t.read(cache), "product_ref") for cache in TYPE_CACHES}, purged,
    )
    t.publish(f"purge of {name}", out)
    return {table: t.read(table) for table in out}


def purge_product_side_tables(
    spark: SparkSession, tables_dir: str, name: str = PURGE_TYPE, state_dir: str | None = None
) -> DataFrame:
    """Purge a dataset type and tell how many rows its per-type caches had and kept."""
    before = Tables(spark, tables_dir, state_dir)
    before = {cache: before.read(cache) for cache in TYPE_CACHES}
    after = run_purge_product(spark, tables_dir, name, state_dir)
    rows = [(cache, before[cache].count(), after[cache].count()) for cache in TYPE_CACHES]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")


def purge_product_types(spark: SparkSession, tables_dir: str, name: str = PURGE_TYPE, state_dir: str | None = None) -> DataFrame:
    """Dataset types that survive purging type s2_l2a_cog."""
    return run_purge_product(spark, tables_dir, name, state_dir)["dataset_types"]


def purge_product_datasets(spark: SparkSession, tables_dir: str, name: str = PURGE_TYPE, state_dir: str | None = None) -> DataFrame:
    """Datasets that survive purging type s2_l2a_cog."""
    return run_purge_product(spark, tables_dir, name, state_dir)["datasets"]


def purge_product_locations(spark: SparkSession, tables_dir: str, name: str = PURGE_TYPE, state_dir: str | None = None) -> DataFrame:
    """Location index rows that survive purging type s2_l2a_cog."""
    return run_purge_product(spark, tables_dir, name, state_dir)["scene_locations"]


def purge_product_lineage(spark: SparkSession, tables_dir: str, name: str = PURGE_TYPE, state_dir: str | None = None) -> DataFrame:
    """Lineage edges that survive purging type s2_l2a_cog."""
    return run_purge_product(spark, tables_dir, name, state_dir)["dataset_lineage"]


def purge_product_spatial(spark: SparkSession, tables_dir: str, name: str = PURGE_TYPE, state_dir: str | None = None) -> DataFrame:
    """Spatial cache rows that survive purging type s2_l2a_cog."""
    return run_purge_product(spark, tables_dir, name, state_dir)["dataset_spatial"]


def purge_product_summaries(spark: SparkSession, tables_dir: str, name: str = PURGE_TYPE, state_dir: str | None = None) -> DataFrame:
    """Product summaries after purging type s2_l2a_cog, with its id scrubbed from references."""
    return run_purge_product(spark, tables_dir, name, state_dir)["product_summaries"]


def purge_product_sql(name: str) -> dict[str, str]:
    """Reference SQL of every surviving table of purging dataset type ``name``."""
    tid = f"(SELECT id FROM dataset_types WHERE name = '{name}')"
    purged = f"SELECT id FROM datasets WHERE dataset_type_ref = {tid}"
    return {
        "dataset_types": f"SELECT * FROM dataset_types WHERE id <> {tid}",
        "datasets": f"SELECT * FROM datasets WHERE dataset_type_ref IS NULL OR dataset_type_ref <> {tid}",
        "scene_locations": f"SELECT * FROM scene_locations WHERE dataset_ref IS NULL OR dataset_ref NOT IN ({purged})",
        "dataset_lineage": (
            f"SELECT * FROM dataset_lineage WHERE (dataset_ref IS NULL OR dataset_ref NOT IN ({purged})) "
            f"AND (source_dataset_ref IS NULL OR source_dataset_ref NOT IN ({purged}))"
        ),
        "dataset_spatial": f"SELECT * FROM dataset_spatial WHERE dataset_type_ref IS NULL OR dataset_type_ref <> {tid}",
        "product_summaries": f"""
WITH t AS (SELECT id AS tid FROM dataset_types WHERE name = '{name}')
SELECT s.id, s.name, s.dataset_count, s.time_earliest, s.time_latest, s.footprint,
  list_filter(s.derived_product_refs, lambda x: x IS NULL OR x <> t.tid) AS derived_product_refs,
  list_filter(s.source_product_refs, lambda x: x IS NULL OR x <> t.tid) AS source_product_refs
FROM product_summaries s CROSS JOIN t WHERE s.id <> t.tid
""",
    }


_PRODUCT = purge_product_sql(PURGE_TYPE)
PURGE_PRODUCT_TYPES_SQL = _PRODUCT["dataset_types"]
PURGE_PRODUCT_DATASETS_SQL = _PRODUCT["datasets"]
PURGE_PRODUCT_LOCATIONS_SQL = _PRODUCT["scene_locations"]
PURGE_PRODUCT_LINEAGE_SQL = _PRODUCT["dataset_lineage"]
PURGE_PRODUCT_SPATIAL_SQL = _PRODUCT["dataset_spatial"]
PURGE_PRODUCT_SUMMARIES_SQL = _PRODUCT["product_summaries"]

