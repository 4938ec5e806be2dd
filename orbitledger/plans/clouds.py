"""Ready-made cloud coverage and counterpart jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orbitledger.operators import clouds, quicklooks
from orbitledger.plans import sql_parts as q
from orbitledger.plans.common import Tables

# Tiles the coverage page shows in the example campaign (the index spells one in lower case).
COVERAGE_TILES = ("32VNM", "33wxq")


def _skips(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir, state_dir)
    return clouds.cloud_skips(t.log_lines, t.executions, t.staged_locations)


def cloud_skips(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Coverage percentages of every skip line with its scene's sensing time and tile."""
    return _skips(spark, tables_dir, state_dir)


def _metric_sql(key: str) -> str:
    pat = f"'{key}:\\s*([0-9.]+)%'"
    return f"CASE WHEN regexp_matches(message, {pat}) THEN TRY_CAST(regexp_extract(message, {pat}, 1) AS DOUBLE) END AS {key}"


def _found_sql() -> str:
    return " OR ".join(f"regexp_matches(message, '{k}:\\s*([0-9.]+)%')" for k in clouds.METRICS)


CLOUD_SKIPS_SQL = f"""
SELECT g.id AS log_id, g.job_id, {', '.join(_metric_sql(k) for k in clouds.METRICS)},
  {q.acquisition('s.uri_body')} AS acquisition_time, {q.tile('s.uri_body')} AS tile_name
FROM log_lines g JOIN executions e ON e.id = g.job_id
JOIN (SELECT DISTINCT id, uri_body FROM staged_locations) s ON s.id = e.src_product_id
WHERE strpos(g.message, 'Skip') > 0 AND ({_found_sql()})
"""


def coverage_tiles(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Tiles with any coverage row."""
    return clouds.coverage_tiles(_skips(spark, tables_dir, state_dir))


COVERAGE_TILES_SQL = f"SELECT DISTINCT tile_name FROM ({CLOUD_SKIPS_SQL}) c WHERE tile_name IS NOT NULL"


def coverage_series(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Coverage points of every tile, one row per line and metric."""
    return clouds.coverage_series(_skips(spark, tables_dir, state_dir), ["all"])


def coverage_series_sql(tiles: tuple[str, ...]) -> str:
    """Reference SQL of the coverage points for ``tiles`` (``all`` keeps every row)."""
    where = "" if "all" in tiles else "WHERE tile_name IN (" + ", ".join(f"'{t}'" for t in tiles) + ")"
    return f"""
SELECT log_id, job_id, tile_name, acquisition_time, metric, pct FROM (
  SELECT * FROM ({CLOUD_SKIPS_SQL}) c {where}
) UNPIVOT INCLUDE NULLS (pct FOR metric IN ({', '.join(clouds.METRICS)}))
"""


COVERAGE_SERIES_SQL = coverage_series_sql(("all",))


def tile_cloud_stats(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Skip lines, jobs and cloud percentages per tile."""
    return clouds.tile_cloud_stats(_skips(spark, tables_dir, state_dir))


TILE_CLOUD_STATS_SQL = f"""
SELECT tile_name, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT job_id) AS BIGINT) AS jobs,
  CAST(count(cc) AS BIGINT) AS cc_lines, avg(cc) AS mean_cc, max(cc) AS max_cc
FROM ({CLOUD_SKIPS_SQL}) c GROUP BY tile_name
"""


def clear_scene_before(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The last processed scene before each one that was skipped for clouds."""
    t = Tables(spark, tables_dir, state_dir)
    return clouds.clear_scene_before(_skips(spark, tables_dir, state_dir), t.executions, t.staged_locations)


CLEAR_SCENE_BEFORE_SQL = f"""
WITH s AS (SELECT * FROM ({CLOUD_SKIPS_SQL}) c WHERE tile_name IS NOT NULL AND acquisition_time IS NOT NULL),
b AS (SELECT {q.tile('uri_body')} AS tile, {q.acquisition('uri_body')} AS t, min(id) AS id FROM staged_locations
      WHERE id IN (SELECT src_product_id FROM executions WHERE status = 'finished') GROUP BY 1, 2)
SELECT s.log_id, s.job_id, s.tile_name, s.acquisition_time, b.id AS before_id, b.t AS before_time,
  datediff('microsecond', b.t, s.acquisition_time) AS gap_us
FROM s ASOF LEFT JOIN b ON b.tile = s.tile_name AND s.acquisition_time > b.t
"""


def counterpart_quicklooks(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The official Level-2A counterpart and quicklook of every job output."""
    t = Tables(spark, tables_dir, state_dir)
    return quicklooks.counterpart_quicklooks(t.executions, t.scene_locations)


COUNTERPART_QUICKLOOKS_SQL = f"""
WITH o AS (
  SELECT id AS job_id, nullif(split_part({q.last_segment('dst_path')}, '_', 3), '') AS stamp,
    nullif(split_part({q.last_segment('dst_path')}, '_', 6), '') AS tile
  FROM executions WHERE dst_path IS NOT NULL AND dst_path <> ''),
l AS (
  SELECT {q.stamp_after('uri_body', 'MSIL2A_')} AS stamp, 'T' || {q.tile('uri_body')} AS tile,
    arg_min(uri_body, id) AS body
  FROM scene_locations WHERE strpos(uri_body, 'MSIL2A_') > 0 GROUP BY 1, 2),
m AS (SELECT o.job_id, 's3:' || replace(split_part(l.body, '.COG', 1), '-cog-01', '') AS l2a_uri
      FROM o LEFT JOIN l ON l.stamp = o.stamp AND l.tile = o.tile)
SELECT job_id, l2a_uri, l2a_uri || '/' || replace(string_split(l2a_uri, '/')[-1], '.SAFE', '') || '-ql.jpg' AS quicklook_path
FROM m
"""


def job_detail(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The job page for every job."""
    t = Tables(spark, tables_dir, state_dir)
    return quicklooks.job_detail(t.executions, t.scene_locations, t.log_lines)


JOB_DETAIL_SQL = f"""
WITH a AS (SELECT job_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS lines FROM log_lines GROUP BY job_id),
p AS (
  SELECT e.id AS job_id, coalesce({q.product_name('l.uri_body')}, 'Unknown Product') AS product_name,
    nullif(e.dst_path, '') AS dst_path
  FROM executions e LEFT JOIN scene_locations l ON l.id = e.src_product_id),
c AS ({COUNTERPART_QUICKLOOKS_SQL})
SELECT p.job_id, p.product_name, p.dst_path, a.first_ts, a.last_ts, CAST(coalesce(a.lines, 0) AS BIGINT) AS lines,
  c.quicklook_path
FROM p LEFT JOIN a ON a.job_id = p.job_id LEFT JOIN c ON c.job_id = p.job_id
"""
