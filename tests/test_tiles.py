"""Tile grid documents: geometry shapes, duplicates and invalid documents."""

from __future__ import annotations

import json

import pytest

from orbitledger import schemas
from orbitledger.sources import tile_grid

POLY = {"type": "Polygon", "coordinates": [[[1, 2], [3.5, 2], [3.5, 4], [1, 2]]]}
MULTI = {"type": "MultiPolygon", "coordinates": [[[[0, 0], [1, 0], [1, 1], [0, 0]]], [[[-5, -6], [9, -6], [9, 7e0], [-5, -6]]]]}
COLL = {"type": "GeometryCollection", "geometries": [
    {"type": "Point", "coordinates": [179.5, -10]}, {"type": "LineString", "coordinates": [[-179.5, 10], [0, 0]]}]}
THREE_D = {"type": "Polygon", "coordinates": [[[10, 20, 300], [11, 21, -5], [10, 20, 300]]]}


@pytest.fixture(scope="module")
def docs(spark):
    # Made-up grid documents: one with every geometry kind and a repeated name, one invalid.
    tiles = [
        {"name": "AAA", "geometry": json.dumps(POLY)},
        {"name": "BBB", "geometry": json.dumps(MULTI)},
        {"name": "CCC", "geometry": json.dumps(COLL)},
        {"name": "DDD", "geometry": json.dumps(THREE_D)},
        {"name": "AAA", "geometry": json.dumps({"type": "Polygon", "coordinates": [[[7, 8], [9, 8], [7, 8]]]})},
    ]
    return spark.createDataFrame(
        [("grid.json", json.dumps(tiles)), ("broken.json", '[{"name": "X", "geometry": ')], schemas.TILE_GRID_DOCS
    )


def test_last_duplicate_wins(docs):
    got = {r.name: r.geometry for r in tile_grid.read_tile_grid(docs, "grid.json").collect()}
    assert set(got) == {"AAA", "BBB", "CCC", "DDD"}
    assert json.loads(got["AAA"])["coordinates"][0][0] == [7, 8]


def test_bounds_of_every_shape(docs):
    tiles = tile_grid.read_tile_grid(docs, "grid.json")
    got = {r.name: (r.min_x, r.min_y, r.max_x, r.max_y) for r in tile_grid.tile_bounds(tiles).collect()}
    assert got["AAA"] == (7.0, 8.0, 9.0, 8.0)
    assert got["BBB"] == (-5.0, -6.0, 9.0, 7.0)
    assert got["CCC"] == (-179.5, -10.0, 179.5, 10.0)
    assert got["DDD"] == (10.0, 20.0, 11.0, 21.0)


def test_listed_names(docs):
    tiles = tile_grid.read_tile_grid(docs, "grid.json")
    assert {r.name for r in tile_grid.tile_bounds(tiles, ["BBB", "CCC", "BBB"]).collect()} == {"BBB", "CCC"}
    with pytest.raises(tile_grid.TileGridError):
        tile_grid.tile_bounds(tiles, ["BBB", "ZZZ"])


def test_invalid_or_unknown_document_fails(docs):
    with pytest.raises(tile_grid.TileGridError):
        tile_grid.read_tile_grid(docs, "broken.json")
    with pytest.raises(tile_grid.TileGridError):
        tile_grid.read_tile_grid(docs, "missing.json")


@pytest.mark.parametrize(
    "body",
    [
        '{"name": "A", "geometry": "[1, 2]"}',
        '[{"name": "A", "geometry": "[1, 2]"}] trailing',
        '[{"name": "A", "geometry": "[1, 2]"}], "x": [1]',
        "[{'name': 'A', 'geometry': '[1, 2]'}]",
        '[{"name": "A"}]',
        '[{"geometry": "[1, 2]"}]',
        '[{"name": "A", "geometry": null}]',
        "[1]",
        "",
    ],
)
def test_other_json_and_bad_json_are_refused(spark, body):
    docs = spark.createDataFrame([("x", body)], schemas.TILE_GRID_DOCS)
    with pytest.raises(tile_grid.TileGridError):
        tile_grid.read_tile_grid(docs, "x")


def test_white_space_around_the_array_is_fine(spark):
    docs = spark.createDataFrame([("x", '\n [{"name": "A", "geometry": "[1, 2]"}]\r\n')], schemas.TILE_GRID_DOCS)
    assert [r.name for r in tile_grid.read_tile_grid(docs, "x").collect()] == ["A"]
