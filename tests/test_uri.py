"""Scene attributes and path forms parsed from location URIs, on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest

from orbitledger.functions import uri
from orbitledger.operators import catalog

SCENE = "S2C_MSIL1C_20210424T095343_N0213_R059_T31WVB_20210424T143655"

# Made-up index rows covering the URI shapes and the ways they go wrong.
ROWS = [
    (1, "s3", f"//s2-l1c/2021/4/24/{SCENE}.stac.json"),
    (2, "s3", f"//s2-l1c/2021/4/24/{SCENE}.stac_item.json"),
    (3, "s3", f"//s2-l1c/2021/4/24/{SCENE}/stac_item.json"),
    (4, "s3", "//s2-l1c/2021/13/24/S2A_MSIL1C_20211324T095343_N0213_R059_T31WVB_20211324T143655.stac.json"),
    (5, "s3", "//s2-l1c/x/S2A_msil1c_20210424T095343_N0213_R059_T31WVB_20210424T143655.stac.json"),
    (6, "s3", "//s2-l1c/x/S2A_MSIL1C_20210424T095343_N0213_R059_T3WVB_20210424T143655.stac.json"),
    (7, "s3", "//s2-l1c/x/S2A_MSIL1C_20210424T095343_N05X1_R059_T31WVB_20210424T143655.stac.json"),
    (8, "s3", f"//s2-l1c/x/{SCENE}.stac.json  "),
    (9, "s3", f"//s2-l1c/x/{SCENE}.stac.json.stac.json"),
    (10, None, None),
    (11, "s3", "//eo7:s2-l2a-cog-01-2024/1/11/S2B_MSIL2A_20240111T105341_N0400_R074_T36TCA_20240111T140701.SAFE.COG/stac_item.json"),
    (12, "file", "//tmp/models/landcover/9/stac_item.json"),
    (13, "s3", "//bucket_only"),
    (14, None, f"//s2-l1c/{SCENE}.stac.json"),
]


@pytest.fixture(scope="module")
def locations(spark):
    return spark.createDataFrame(
        [(i, f"ds-{i}", s, b, dt.datetime(2024, 1, 1)) for i, s, b in ROWS],
        "id bigint, dataset_ref string, uri_scheme string, uri_body string, added timestamp_ntz",
    )


@pytest.fixture(scope="module")
def scenes(locations):
    return {r.id: r for r in catalog.scene_catalog(locations).collect()}


@pytest.fixture(scope="module")
def paths(locations):
    return {r.id: r for r in catalog.location_paths(locations).collect()}


def test_well_formed_scene(scenes):
    r = scenes[1]
    assert r.baseline == 213
    assert r.acquisition_time == dt.datetime(2021, 4, 24, 9, 53, 43)
    assert r.tile_name == "31WVB"
    assert r.product_uri == f"s3://s2-l1c/2021/4/24/{SCENE}.SAFE"


def test_both_metadata_suffixes_are_removed(scenes):
    assert scenes[2].product_uri == scenes[1].product_uri


def test_directory_style_item_keeps_its_name(scenes):
    assert scenes[3].product_uri == f"s3://s2-l1c/2021/4/24/{SCENE}/stac_item.json.SAFE"
    assert scenes[3].tile_name == "31WVB"


def test_invalid_month_gives_null_time(scenes):
    assert scenes[4].acquisition_time is None
    assert scenes[4].tile_name == "31WVB"


def test_lower_case_product_level_has_no_time(scenes):
    assert scenes[5].acquisition_time is None


def test_four_character_tile_is_null(scenes):
    assert scenes[6].tile_name is None


def test_bad_baseline_is_null(scenes):
    assert scenes[7].baseline is None
    assert scenes[7].tile_name == "31WVB"


def test_trailing_blanks_are_kept(scenes):
    assert scenes[8].product_uri == f"s3://s2-l1c/x/{SCENE}.stac.json  .SAFE"


def test_doubled_suffix_loses_one(scenes):
    assert scenes[9].product_uri == f"s3://s2-l1c/x/{SCENE}.stac.json.SAFE"


def test_null_body_gives_nulls(scenes):
    r = scenes[10]
    assert (r.baseline, r.acquisition_time, r.tile_name, r.product_uri) == (None, None, None, None)


def test_level_2a_entry(scenes, paths):
    assert scenes[11].acquisition_time is None
    assert scenes[11].tile_name == "36TCA"
    assert paths[11].bucket == "eo7:s2-l2a-cog-01-2024"
    assert paths[11].object_key.startswith("1/11/S2B_MSIL2A_")
    assert paths[11].display_name == ROWS[10][2]


def test_path_forms(paths):
    r = paths[1]
    assert r.full_uri == f"s3://s2-l1c/2021/4/24/{SCENE}.stac.json"
    assert r.source_path == f"s3://s2-l1c/2021/4/24/{SCENE}.SAFE"
    assert r.product_name == SCENE
    assert r.display_name == SCENE
    assert (r.bucket, r.object_key) == ("s2-l1c", f"2021/4/24/{SCENE}.stac.json")


def test_other_schemes_have_no_bucket(paths):
    assert paths[12].full_uri == "file://tmp/models/landcover/9/stac_item.json"
    assert (paths[12].bucket, paths[12].object_key) == (None, None)
    assert paths[12].product_name == "stac_item.json"


def test_bucket_without_key(paths):
    assert (paths[13].bucket, paths[13].object_key) == ("bucket_only", "")


def test_null_scheme_gives_null_paths(paths):
    r = paths[14]
    assert (r.full_uri, r.source_path, r.bucket, r.object_key) == (None, None, None, None)
    assert r.product_name == SCENE


def test_scene_names_and_reindexed(spark, locations):
    names = {r.id: r.scene_name for r in catalog.with_scene_name(locations).collect()}
    assert names[1] == names[2] == names[3] == SCENE
    assert names[11].endswith(".SAFE.COG")
    dup = {r.scene_name: r for r in catalog.reindexed_scenes(locations).collect()}
    assert dup[SCENE].copies == 4
    assert (dup[SCENE].min_id, dup[SCENE].max_id) == (1, 14)


def test_match_scene_names_takes_lowest_id_and_keeps_misses(spark, locations):
    names = spark.createDataFrame([(SCENE,), ("nope",), (None,), (SCENE,)], "name string")
    got = {r.name: r.id for r in catalog.match_scene_names(locations, names).collect()}
    assert got == {SCENE: 1, "nope": None}


def test_select_region_ignores_tile_case_and_needs_a_later_day(spark, locations):
    got = catalog.select_region(locations, ["31wvb"], dt.date(2021, 4, 23)).select("id").collect()
    assert sorted(r.id for r in got) == [1, 2, 3, 7, 8, 9, 14]
    none = catalog.select_region(locations, ["31WVB"], dt.date(2021, 4, 24)).count()
    assert none == 0


def test_stage_locations_is_insert_if_absent(spark, locations):
    staged = locations.where("id IN (1, 2)").unionByName(locations.where("id = 1"))
    once = catalog.stage_locations(staged, locations.where("id IN (2, 3)"))
    assert sorted(r.id for r in once.collect()) == [1, 2, 3]
    twice = catalog.stage_locations(once, locations.where("id IN (2, 3)"))
    assert sorted(r.id for r in twice.collect()) == [1, 2, 3]


def test_stamps_ignore_the_session_time_zone(spark):
    # Made-up stamps: a daylight-saving gap in Oslo, a leap second, a leap day.
    rows = spark.createDataFrame(
        [("a_MSIL1C_20230326T023000_x",), ("a_MSIL1C_20230101T101060_x",), ("a_MSIL1C_20240229T000000_x",)],
        "uri_body string",
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Oslo")
    try:
        got = [r.t for r in rows.select(uri.acquisition_time("uri_body").alias("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [dt.datetime(2023, 3, 26, 2, 30), None, dt.datetime(2024, 2, 29)]
