"""Tile grid documents: a JSON array of ``{"name", "geometry"}`` with GeoJSON geometry text.

Parsing stays on the JVM (``from_json``); the array is exploded with positions so the last
element with a name wins, and bounding boxes come from the numeric positions of the
GeoJSON text at any nesting depth, so Polygons, MultiPolygons, collections and 3-D
positions need no geometry library.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRID_SCHEMA = "array<struct<name:string,geometry:string>>"

_NUMBER = r"-?[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?"
# A GeoJSON position: `[x, y` optionally followed by more coordinates, then `]`.
POSITION = r"\[\s*(" + _NUMBER + r")\s*,\s*(" + _NUMBER + r")\s*(?:,\s*" + _NUMBER + r"\s*)*\]"


class TileGridError(ValueError):
    """The requested grid document is missing or is not a valid tile list."""


def read_tile_grid(docs: DataFrame, doc_name: str) -> DataFrame:
    """One row per tile name of a grid document, with the geometry of its last occurrence.

    Fails when no document has that name, or when its body is anything but one valid JSON
    array of objects with a name and a geometry.
    """
    body = F.trim(F.translate("body", "\t\r\n", "   "))
    # Spark ignores text behind a value. As the only element of an outer array it is noticed.
    outer = F.from_json(F.concat(F.lit("["), body, F.lit("]")), f"array<{GRID_SCHEMA}>", {"allowSingleQuotes": "false"})
    doc = docs.where(F.col("doc_name") == F.lit(doc_name)).select(
        F.when(body.startswith("[") & (F.size(outer) == 1), F.get(outer, F.lit(0))).alias("tiles")
    )
    complete = F.forall("tiles", lambda tile: tile["name"].isNotNull() & tile["geometry"].isNotNull())
    # doc_name is unique, so this check reads at most one row.
    check = doc.select(F.coalesce(complete, F.lit(False)).alias("ok")).limit(1).collect()
    if not check:
        raise TileGridError(f"no tile grid document named {doc_name!r}")
    if not check[0]["ok"]:
        raise TileGridError(f"tile grid document {doc_name!r} is not a valid JSON tile list")
    items = doc.select(F.posexplode("tiles").alias("pos", "tile")).select(
        "pos", F.col("tile.name").alias("name"), F.col("tile.geometry").alias("geometry")
    )
    return items.groupBy("name").agg(F.max_by("geometry", "pos").alias("geometry"))


def tile_bounds(tiles: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Planar bounding box of every tile, or of the listed names (an unknown name fails)."""
    chosen = tiles
    if names is not None:
        wanted = list(dict.fromkeys(names))
        chosen = tiles.where(F.col("name").isin(wanted))
        known = {r["name"] for r in chosen.select("name").collect()}
        missing = [n for n in wanted if n not in known]
        if missing:
            raise TileGridError(f"unknown tile names: {missing}")
    g = F.col("geometry")
    xs = F.transform(F.regexp_extract_all(g, F.lit(POSITION), 1), lambda v: v.cast("double"))
    ys = F.transform(F.regexp_extract_all(g, F.lit(POSITION), 2), lambda v: v.cast("double"))
    return chosen.select(
        "name", "geometry",
        F.array_min(xs).alias("min_x"), F.array_min(ys).alias("min_y"),
        F.array_max(xs).alias("max_x"), F.array_max(ys).alias("max_y"),
    )
