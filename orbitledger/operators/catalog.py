"""Catalog jobs over the location index: typed scenes, path forms, selection and staging."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbitledger.functions import uri
from orbitledger.functions.polygons import covered_by

LOCATION_COLUMNS = ["id", "dataset_ref", "uri_scheme", "uri_body", "added"]


def scene_catalog(locations: DataFrame) -> DataFrame:
    """Every index row with its baseline, sensing time, tile and product URI parsed out.

    A narrow projection: no shuffle, and rows that do not parse get NULLs instead of failing.
    """
    body = F.col("uri_body")
    return locations.select(
        *LOCATION_COLUMNS,
        uri.baseline(body).alias("baseline"),
        uri.acquisition_time(body).alias("acquisition_time"),
        uri.tile_name(body).alias("tile_name"),
        uri.product_uri(body).alias("product_uri"),
    )


def location_paths(locations: DataFrame) -> DataFrame:
    """The path forms a location is shown and fetched by."""
    full = uri.full_uri("uri_scheme", "uri_body")
    return locations.select(
        "id",
        full.alias("full_uri"),
        uri.source_path("uri_scheme", "uri_body").alias("source_path"),
        uri.product_name("uri_body").alias("product_name"),
        uri.display_name("uri_body").alias("display_name"),
        uri.bucket(full).alias("bucket"),
        uri.object_key(full).alias("object_key"),
    )


def sensing_day(body: F.Column) -> F.Column:
    """The date of the eight digits right after the last ``MSIL1C_``, when a ``T`` follows."""
    rest = uri.after_last(body, uri.L1C_MARKER)
    digits = F.when(rest.rlike(r"^[0-9]{8}T"), F.substring(rest, 1, 8))
    return uri.parse_day(digits)


def select_region(locations: DataFrame, tiles: Iterable[str], after: dt.date) -> DataFrame:
    """Level-1C index rows naming one of ``tiles`` (any case) sensed on a day after ``after``."""
    body = F.col("uri_body")
    lowered = F.lower(body)
    names = [f"t{t.lower()}" for t in tiles]
    names_match = F.exists(F.array(*[F.lit(n) for n in names]), lambda n: F.instr(lowered, n) > 0)
    return locations.where(
        names_match
        & body.like("%MSIL1C_%")
        & (sensing_day(body) > F.lit(after))
    ).select(*LOCATION_COLUMNS)


def stage_locations(staged: DataFrame, rows: DataFrame) -> DataFrame:
    """Insert-if-absent by id: staged rows win, so running it again changes nothing."""
    # Staged rows with one id are copies, so distinct keeps exactly one per id.
    current = staged.select(*LOCATION_COLUMNS).distinct()
    additions = rows.select(*LOCATION_COLUMNS).dropDuplicates(["id"]).join(
        current.select("id"), "id", "left_anti"
    )
    return current.unionByName(additions)


def with_scene_name(locations: DataFrame) -> DataFrame:
    return locations.withColumn("scene_name", uri.scene_name("uri_body"))


def match_scene_names(locations: DataFrame, names: DataFrame) -> DataFrame:
    """One row per requested scene name with the lowest-id index row of that scene, or NULLs.

    ``names`` has a ``name`` column. Instead of a substring search over the index this is an
    equi-join on the parsed scene name, and ``min_by`` keeps one row per scene with partial
    aggregation before the shuffle.
    """
    wanted = names.select(F.col("name").cast("string")).where(F.col("name").isNotNull()).distinct()
    indexed = with_scene_name(locations).join(
        wanted, F.col("scene_name") == F.col("name"), "left_semi"
    )
    best = indexed.groupBy("scene_name").agg(
        F.min_by(F.struct(*LOCATION_COLUMNS), F.col("id")).alias("loc")
    )
    joined = wanted.join(best, wanted["name"] == best["scene_name"], "left")
    return joined.select("name", *[F.col(f"loc.{c}").alias(c) for c in LOCATION_COLUMNS])


def unmatched_names(matches: DataFrame) -> DataFrame:
    """Requested names that matched no index row."""
    return matches.where(F.col("id").isNull()).select("name")


def reindexed_scenes(locations: DataFrame) -> DataFrame:
    """Scenes held by two or more index rows, with the id range the lookup resolves within."""
    named = with_scene_name(locations).where(F.col("scene_name").isNotNull())
    return (
        named.groupBy("scene_name")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("min_id"), F.max("id").alias("max_id"))
        .where(F.col("copies") >= 2)
    )


def scene_coverage_by_tile(locations: DataFrame, staged: DataFrame) -> DataFrame:
    """Per tile: indexed Level-1C scenes, how many are staged, sensing days and time range."""
    body = F.col("uri_body")
    scenes = locations.where(F.instr(body, uri.L1C_MARKER) > 0).select(
        "id", uri.tile_name(body).alias("tile_name"), uri.acquisition_time(body).alias("t")
    ).where(F.col("tile_name").isNotNull())
    staged_ids = staged.select(F.col("id").alias("staged_id")).distinct()
    flagged = scenes.join(staged_ids, scenes["id"] == staged_ids["staged_id"], "left")
    # Index ids are unique, so scenes are counted plainly; grouping by day first gives the days.
    by_day = flagged.groupBy("tile_name", F.to_date("t").alias("day")).agg(
        F.count(F.lit(1)).alias("scenes"),
        F.count("staged_id").alias("staged"),
        F.min("t").alias("first_time"),
        F.max("t").alias("last_time"),
    )
    return by_day.groupBy("tile_name").agg(
        F.sum("scenes").alias("scenes"),
        F.sum("staged").alias("staged"),
        F.count("day").alias("days"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )


def _sensed_scenes(locations: DataFrame) -> DataFrame:
    """Level-1C index rows with a tile."""
    body = F.col("uri_body")
    rows = locations.where(F.instr(body, uri.L1C_MARKER) > 0).select(
        "id",
        uri.tile_name(body).alias("tile_name"),
        uri.acquisition_time(body).alias("acquisition_time"),
        uri.product_uri(body).alias("product_uri"),
    )
    return rows.where(F.col("tile_name").isNotNull())


def sensing_gaps(locations: DataFrame, min_days: int) -> DataFrame:
    """Per tile, pairs of neighbouring sensing days more than ``min_days`` apart.

    Scenes are reduced to distinct days first, so a tile has some thousand rows at most.
    """
    days = _sensed_scenes(locations).select("tile_name", F.to_date("acquisition_time").alias("gap_from")).dropna().distinct()
    following = F.lead("gap_from").over(Window.partitionBy("tile_name").orderBy("gap_from"))
    gaps = days.withColumn("gap_to", following).withColumn("gap_days", F.datediff("gap_to", "gap_from"))
    return gaps.where(F.col("gap_days") > min_days)


def scenes_in_area(locations: DataFrame, bounds: DataFrame, min_x: float, min_y: float, max_x: float, max_y: float) -> DataFrame:
    """Level-1C scenes whose tile touches a box in degrees, with the share of the tile inside it.

    ``bounds`` holds one bounding box per tile name.
    """
    wide = F.least("max_x", F.lit(max_x)) - F.greatest("min_x", F.lit(min_x))
    high = F.least("max_y", F.lit(max_y)) - F.greatest("min_y", F.lit(min_y))
    area = (F.col("max_x") - F.col("min_x")) * (F.col("max_y") - F.col("min_y"))
    near = bounds.where((wide >= 0) & (high >= 0)).select("name", F.when(area != 0, wide * high / area).alias("covered"))
    scenes = _sensed_scenes(locations).join(near, F.col("tile_name") == F.col("name"))
    return scenes.select("id", "tile_name", "acquisition_time", "product_uri", "covered")


def scenes_in_polygon(locations: DataFrame, tiles: DataFrame, area: str, least_share: float = 1e-6) -> DataFrame:
    """Level-1C scenes whose tile lies partly in ``area``, with the share of the tile's surface inside.

    ``tiles`` holds one GeoJSON ``geometry`` per ``name``; ``area`` is the text of a GeoJSON
    Polygon or MultiPolygon of any shape. Tiles that only touch it do not count.
    """
    near = tiles.select("name", covered_by(F.col("geometry"), area).alias("covered")).where(F.col("covered") > least_share)
    scenes = _sensed_scenes(locations).join(near, F.col("tile_name") == F.col("name"))
    return scenes.select("id", "tile_name", "acquisition_time", "product_uri", "covered")
