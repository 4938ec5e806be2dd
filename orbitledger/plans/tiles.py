"""Ready-made tile grid jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orbitledger.plans.common import Tables
from orbitledger.sources import tile_grid

GRID_DOC = "s2_grid_north.json"


def read_tile_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tiles of the northern grid document, one row per name."""
    return tile_grid.read_tile_grid(Tables(spark, tables_dir).tile_grid_docs, GRID_DOC)


def tile_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounding box of every tile of the northern grid document."""
    return tile_grid.tile_bounds(read_tile_grid(spark, tables_dir))


def read_tile_grid_sql(doc_name: str) -> str:
    """Reference SQL of the tiles of one grid document (last element per name wins)."""
    return f"""
WITH d AS (SELECT from_json(body, '[{{"name":"VARCHAR","geometry":"VARCHAR"}}]') AS tiles
           FROM tile_grid_docs WHERE doc_name = '{doc_name}'),
e AS (SELECT t.tile.name AS name, t.tile.geometry AS geometry, t.pos
      FROM d, LATERAL (SELECT unnest(tiles) AS tile, generate_subscripts(tiles, 1) AS pos) t)
SELECT name, arg_max(geometry, pos) AS geometry FROM e WHERE name IS NOT NULL GROUP BY name
"""


READ_TILE_GRID_SQL = read_tile_grid_sql(GRID_DOC)

_NUM = r"-?[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?"
_POS = r"\[\s*(" + _NUM + r")\s*,\s*(" + _NUM + r")\s*(?:,\s*" + _NUM + r"\s*)*\]"


def tile_bounds_sql(doc_name: str) -> str:
    """Reference SQL of the bounding boxes of every tile of a grid document."""
    xs = f"list_transform(regexp_extract_all(geometry, '{_POS}', 1), lambda v: CAST(v AS DOUBLE))"
    ys = f"list_transform(regexp_extract_all(geometry, '{_POS}', 2), lambda v: CAST(v AS DOUBLE))"
    return f"""
SELECT name, geometry, list_min({xs}) AS min_x, list_min({ys}) AS min_y, list_max({xs}) AS max_x, list_max({ys}) AS max_y
FROM ({read_tile_grid_sql(doc_name)}) g
"""


TILE_BOUNDS_SQL = tile_bounds_sql(GRID_DOC)
