"""Ready-made catalog jobs: typed scenes, path forms, region selection and staging."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orbitledger import schemas
from orbitledger.operators import catalog, spelling
from orbitledger.plans import sql_parts as q
from orbitledger.plans.common import Tables
from orbitledger.plans.tiles import GRID_DOC, TILE_BOUNDS_SQL
from orbitledger.sources import tile_grid
from orbitledger.sources.storage import fresh_location
from orbitledger.sources.tables import write_snapshot

# The example campaign's region: its tiles (the index spells one in lower case) and start day.
REGION_TILES = ("32VNM", "33wxq")
REGION_AFTER = dt.date(2024, 6, 30)


CATALOG_COLUMNS = [*catalog.LOCATION_COLUMNS, "baseline", "acquisition_time", "tile_name", "product_uri"]


def write_scene_catalog(typed: DataFrame, location: str) -> None:
    """Store a typed catalog partitioned by sensing year, sorted by tile and time in each file.

    Readers that filter on ``acquisition_year`` skip whole folders, and Parquet min/max
    statistics let tile and time filters skip row groups. Sorting on the year first means
    each task writes one year's file at a time; no shuffle is needed.
    """
    with_year = typed.withColumn("acquisition_year", F.year("acquisition_time"))
    ordered = with_year.sortWithinPartitions("acquisition_year", "tile_name", "acquisition_time")
    ordered.write.mode("errorifexists").partitionBy("acquisition_year").parquet(location)


def read_scene_catalog(spark: SparkSession, location: str) -> DataFrame:
    """A stored catalog with its ``acquisition_year`` partition column (NULL for untimed scenes)."""
    parsed = "baseline int, acquisition_time timestamp_ntz, tile_name string, product_uri string, acquisition_year int"
    columns = [*schemas.LOCATIONS.fields, *StructType.fromDDL(parsed).fields]
    return spark.read.schema(StructType(columns)).parquet(location)


def scene_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the whole location index into typed scenes and store it as the scene catalog."""
    typed = catalog.scene_catalog(Tables(spark, tables_dir).scene_locations)
    location = fresh_location(spark, "scene_catalog")
    write_scene_catalog(typed, location)
    return read_scene_catalog(spark, location).select(*CATALOG_COLUMNS)


SCENE_CATALOG_SQL = f"""
SELECT id, dataset_ref, uri_scheme, uri_body, added, {q.baseline('uri_body')} AS baseline,
  {q.acquisition('uri_body')} AS acquisition_time, {q.tile('uri_body')} AS tile_name,
  {q.product_uri('uri_body')} AS product_uri
FROM scene_locations
"""


def location_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every path form of every location."""
    return catalog.location_paths(Tables(spark, tables_dir).scene_locations)


LOCATION_PATHS_SQL = f"""
WITH p AS (
  SELECT id, {q.full_uri('uri_scheme', 'uri_body')} AS full_uri, uri_body,
    {q.source_path('uri_scheme', 'uri_body')} AS source_path, {q.product_name('uri_body')} AS product_name
  FROM scene_locations)
SELECT id, full_uri, source_path, product_name,
  CASE WHEN uri_body IS NULL THEN NULL
       WHEN strpos(uri_body, 'MSIL1C_') > 0 THEN regexp_replace(product_name, '\\.SAFE$', '')
       ELSE uri_body END AS display_name,
  CASE WHEN starts_with(full_uri, 's3://') THEN split_part(substr(full_uri, 6), '/', 1) END AS bucket,
  CASE WHEN starts_with(full_uri, 's3://') THEN
    CASE WHEN strpos(substr(full_uri, 6), '/') > 0 THEN substr(substr(full_uri, 6), strpos(substr(full_uri, 6), '/') + 1) ELSE '' END
  END AS object_key
FROM p
"""


def select_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level-1C index rows of the campaign tiles sensed after the start day."""
    return catalog.select_region(Tables(spark, tables_dir).scene_locations, REGION_TILES, REGION_AFTER)


def _region_sql() -> str:
    tiles = " OR ".join(f"strpos(lower(uri_body), 't{t.lower()}') > 0" for t in REGION_TILES)
    rest = "regexp_extract(uri_body, '^(?s).*MSIL1C_(.*)$', 1)"
    day = f"(CASE WHEN regexp_matches({rest}, '^[0-9]{{8}}T') THEN try_strptime(substr({rest}, 1, 8), '%Y%m%d') END)"
    return f"""
SELECT id, dataset_ref, uri_scheme, uri_body, added FROM scene_locations
WHERE ({tiles}) AND uri_body LIKE '%MSIL1C_%' AND strpos(uri_body, 'MSIL1C_') > 0
  AND CAST({day} AS DATE) > DATE '{REGION_AFTER.isoformat()}'
"""


SELECT_REGION_SQL = _region_sql()


def stage_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the campaign region to the staged table (insert-if-absent) as a new staged table."""
    t = Tables(spark, tables_dir)
    rows = catalog.select_region(t.scene_locations, REGION_TILES, REGION_AFTER)
    return write_snapshot(catalog.stage_locations(t.staged_locations, rows), "staged_locations")


STAGE_REGION_SQL = f"""
WITH s AS (SELECT DISTINCT id, dataset_ref, uri_scheme, uri_body, added FROM staged_locations),
r AS ({SELECT_REGION_SQL})
SELECT * FROM s UNION ALL SELECT * FROM r WHERE id NOT IN (SELECT id FROM s)
"""


def reindexed_scenes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scenes indexed more than once."""
    return catalog.reindexed_scenes(Tables(spark, tables_dir).scene_locations)


REINDEXED_SCENES_SQL = f"""
SELECT scene_name, CAST(count(*) AS BIGINT) AS copies, min(id) AS min_id, max(id) AS max_id
FROM (SELECT id, {q.scene_name('uri_body')} AS scene_name FROM scene_locations WHERE uri_body IS NOT NULL) s
GROUP BY scene_name HAVING count(*) >= 2
"""


def scene_coverage_by_tile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indexed and staged Level-1C scenes per tile with their sensing range."""
    t = Tables(spark, tables_dir)
    return catalog.scene_coverage_by_tile(t.scene_locations, t.staged_locations)


SCENE_COVERAGE_BY_TILE_SQL = f"""
WITH s AS (
  SELECT id, {q.tile('uri_body')} AS tile_name, {q.acquisition('uri_body')} AS t
  FROM scene_locations WHERE strpos(uri_body, 'MSIL1C_') > 0),
st AS (SELECT DISTINCT id FROM staged_locations)
SELECT tile_name, CAST(count(*) AS BIGINT) AS scenes, CAST(count(DISTINCT st.id) AS BIGINT) AS staged,
  CAST(count(DISTINCT CAST(t AS DATE)) AS BIGINT) AS days, min(t) AS first_time, max(t) AS last_time
FROM s LEFT JOIN st ON st.id = s.id WHERE tile_name IS NOT NULL GROUP BY tile_name
"""


def sensing_gaps(spark: SparkSession, tables_dir: str, min_days: int = 30) -> DataFrame:
    """Periods of more than ``min_days`` days without an indexed scene, per tile."""
    return catalog.sensing_gaps(Tables(spark, tables_dir).scene_locations, min_days)


SENSING_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT {q.tile('uri_body')} AS tile_name, CAST({q.acquisition('uri_body')} AS DATE) AS day
           FROM scene_locations WHERE strpos(uri_body, 'MSIL1C_') > 0),
g AS (SELECT tile_name, day AS gap_from, lead(day) OVER (PARTITION BY tile_name ORDER BY day) AS gap_to
      FROM d WHERE tile_name IS NOT NULL AND day IS NOT NULL)
SELECT tile_name, gap_from, gap_to, CAST(gap_to - gap_from AS INTEGER) AS gap_days FROM g WHERE gap_to - gap_from > 30
"""


def scenes_in_area(
    spark: SparkSession, tables_dir: str, doc_name: str = GRID_DOC,
    min_x: float = 5.0, min_y: float = 60.0, max_x: float = 12.0, max_y: float = 69.5,
) -> DataFrame:
    """Level-1C scenes whose tile touches a box in degrees, with the share of the tile inside."""
    t = Tables(spark, tables_dir)
    bounds = tile_grid.tile_bounds(tile_grid.read_tile_grid(t.tile_grid_docs, doc_name))
    return catalog.scenes_in_area(t.scene_locations, bounds, min_x, min_y, max_x, max_y)


SCENES_IN_AREA_SQL = f"""
WITH b AS (SELECT *, least(max_x, 12.0::DOUBLE) - greatest(min_x, 5.0::DOUBLE) AS w,
             least(max_y, 69.5::DOUBLE) - greatest(min_y, 60.0::DOUBLE) AS h, (max_x - min_x) * (max_y - min_y) AS area
           FROM ({TILE_BOUNDS_SQL}) t)
SELECT id, tile_name, {q.acquisition('uri_body')} AS acquisition_time, {q.product_uri('uri_body')} AS product_uri,
  CASE WHEN area <> 0 THEN w * h / area END AS covered
FROM (SELECT *, {q.tile('uri_body')} AS tile_name FROM scene_locations WHERE strpos(uri_body, 'MSIL1C_') > 0) s
JOIN b ON b.name = s.tile_name WHERE w >= 0 AND h >= 0
"""


# A study area with a notch in its northern side and a hole.
STUDY_AREA = (
    '{"type": "Polygon", "coordinates": [[[5, 60], [12, 60], [12, 69.5], [8, 63], [5, 69.5], [5, 60]],'
    " [[7, 61], [9, 61], [9, 62], [7, 62], [7, 61]]]}"
)


def scenes_in_polygon(
    spark: SparkSession, tables_dir: str, doc_name: str = GRID_DOC, area: str = STUDY_AREA
) -> DataFrame:
    """Level-1C scenes whose tile lies partly in an area of any shape, with the share inside."""
    t = Tables(spark, tables_dir)
    return catalog.scenes_in_polygon(t.scene_locations, tile_grid.read_tile_grid(t.tile_grid_docs, doc_name), area)


def staged_scene_names(staged: DataFrame) -> DataFrame:
    """The scene names of the staged rows, as a name list for the scene lookup."""
    return catalog.with_scene_name(staged).select(F.col("scene_name").alias("name"))


def match_names(spark: SparkSession, tables_dir: str, names: DataFrame, state_dir: str | None = None) -> DataFrame:
    """The index row of each requested scene name (column ``name``); names without one are kept."""
    return catalog.match_scene_names(Tables(spark, tables_dir, state_dir).scene_locations, names)


def misspelt_names(spark: SparkSession, tables_dir: str, names: DataFrame, state_dir: str | None = None) -> DataFrame:
    """Indexed scenes at most two edits away from each requested name (column ``name``)."""
    return spelling.misspelt_scene_names(Tables(spark, tables_dir, state_dir).scene_locations, names)


def stage_names(spark: SparkSession, tables_dir: str, names: DataFrame, state_dir: str | None = None) -> DataFrame:
    """Stage the requested scenes that are in the index; returns the staged table.

    Names that match nothing are kept as table ``unmatched_scene_names``.
    """
    t = Tables(spark, tables_dir, state_dir)
    matches = write_snapshot(catalog.match_scene_names(t.scene_locations, names), "scene_matches")
    found = matches.where(F.col("id").isNotNull()).select(*catalog.LOCATION_COLUMNS)
    staged = catalog.stage_locations(t.staged_locations, found)
    t.publish("stage_names", {"staged_locations": staged}, {"unmatched_scene_names": catalog.unmatched_names(matches)})
    return t.staged_locations
