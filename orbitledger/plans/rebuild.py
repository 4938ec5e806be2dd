"""Ready-made jobs that rebuild the catalog browser's caches or weigh a purge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from orbitledger.operators import lineage, purge, rebuild
from orbitledger.plans.common import Tables
from orbitledger.sources.tables import write_snapshot

IMPACT_DAY = dt.date(2022, 1, 1)


def rebuild_product_summaries(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Dataset count, sensing range and related types of every dataset type, as a new table."""
    t = Tables(spark, tables_dir, state_dir)
    rebuilt = rebuild.rebuild_product_summaries(t.dataset_types, t.datasets, t.dataset_spatial, t.dataset_lineage)
    return write_snapshot(rebuilt, "rebuilt_summaries")


REBUILD_PRODUCT_SUMMARIES_SQL = """
WITH e AS (
  SELECT DISTINCT m.dataset_type_ref AS made, s.dataset_type_ref AS source
  FROM dataset_lineage l JOIN datasets m ON m.id = l.dataset_ref JOIN datasets s ON s.id = l.source_dataset_ref
  WHERE m.dataset_type_ref IN (SELECT id FROM dataset_types) AND s.dataset_type_ref IN (SELECT id FROM dataset_types))
SELECT t.id, t.name,
  (SELECT count(*) FROM datasets d WHERE d.dataset_type_ref = t.id) AS dataset_count,
  (SELECT min(center_time) FROM dataset_spatial p JOIN datasets d ON d.id = p.id WHERE d.dataset_type_ref = t.id) AS time_earliest,
  (SELECT max(center_time) FROM dataset_spatial p JOIN datasets d ON d.id = p.id WHERE d.dataset_type_ref = t.id) AS time_latest,
  coalesce((SELECT list(made ORDER BY made) FROM e WHERE e.source = t.id), []) AS derived_product_refs,
  coalesce((SELECT list(source ORDER BY source) FROM e WHERE e.made = t.id), []) AS source_product_refs
FROM dataset_types t
"""


def rebuild_time_overviews(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Dataset counts per type for all time, each year and each month, as a new table."""
    t = Tables(spark, tables_dir, state_dir)
    return write_snapshot(rebuild.rebuild_time_overviews(t.datasets, t.dataset_spatial), "rebuilt_overviews")


REBUILD_TIME_OVERVIEWS_SQL = """
WITH d AS (SELECT d.dataset_type_ref AS product_ref, s.center_time AS t FROM datasets d JOIN dataset_spatial s ON s.id = d.id
           WHERE d.dataset_type_ref IS NOT NULL AND s.center_time IS NOT NULL)
SELECT product_ref, 'all' AS period_type, CAST(NULL AS TIMESTAMP) AS start_time, count(*) AS dataset_count FROM d GROUP BY 1
UNION ALL SELECT product_ref, 'year', CAST(date_trunc('year', t) AS TIMESTAMP), count(*) FROM d GROUP BY 1, 3
UNION ALL SELECT product_ref, 'month', CAST(date_trunc('month', t) AS TIMESTAMP), count(*) FROM d GROUP BY 1, 3
"""


def purge_impact(
    spark: SparkSession, tables_dir: str, day: dt.date = IMPACT_DAY, state_dir: str | None = None
) -> DataFrame:
    """Datasets that would lose an ancestor in a purge of everything added since a day."""
    t = Tables(spark, tables_dir, state_dir)
    return rebuild.purge_impact(t.datasets, t.dataset_lineage, purge.purged_since(t.datasets, day))


PURGE_IMPACT_SQL = f"""
WITH RECURSIVE p AS (SELECT id FROM datasets WHERE CAST(added AS DATE) >= DATE '{IMPACT_DAY.isoformat()}'),
e AS (SELECT DISTINCT dataset_ref, source_dataset_ref FROM dataset_lineage WHERE dataset_ref IS NOT NULL AND source_dataset_ref IS NOT NULL),
r(ref, distance) AS (
  SELECT id, 0 FROM p
  UNION SELECT e.dataset_ref, r.distance + 1 FROM r JOIN e ON e.source_dataset_ref = r.ref WHERE r.distance < 50)
SELECT r.ref AS dataset_ref, min(r.distance) AS distance, any_value(d.dataset_type_ref) AS dataset_type_ref
FROM r LEFT JOIN datasets d ON d.id = r.ref WHERE r.ref NOT IN (SELECT id FROM p) GROUP BY r.ref
"""


def rebuild_order(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The order in which datasets can be made again, each after everything it was made from."""
    t = Tables(spark, tables_dir, state_dir)
    return lineage.rebuild_order(t.datasets, t.dataset_lineage)


# Cycles show by paths that are longer than there are datasets in the lineage.
REBUILD_ORDER_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT dataset_ref AS made, source_dataset_ref AS source FROM dataset_lineage
                     WHERE dataset_ref IS NOT NULL AND source_dataset_ref IS NOT NULL),
n AS (SELECT id FROM datasets UNION SELECT made FROM e UNION SELECT source FROM e),
p(id, layer) AS (
  SELECT id, 0 FROM n
  UNION SELECT e.made, p.layer + 1 FROM p JOIN e ON e.source = p.id WHERE p.layer <= (SELECT count(*) FROM e))
SELECT p.id AS dataset_ref, CASE WHEN max(layer) <= (SELECT count(*) FROM e) THEN max(layer) END AS layer,
  any_value(d.dataset_type_ref) AS dataset_type_ref
FROM p LEFT JOIN datasets d ON d.id = p.id GROUP BY p.id
"""
