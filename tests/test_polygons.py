"""Shares of shapes inside areas, worked out by hand and against random points."""

from __future__ import annotations

import json
import random

import numpy as np
import pytest

from orbitledger.functions.polygons import borders, polygons, share_inside
from orbitledger.operators.catalog import scenes_in_polygon


def _ring(*corners):
    return [list(c) for c in corners]


def _box(x, y, end_x, end_y):
    return _ring((x, y), (end_x, y), (end_x, end_y), (x, end_y), (x, y))


def _share(shape, area):
    return share_inside(borders(shape), borders(area))


SQUARE = [[_box(0, 0, 2, 2)]]


@pytest.mark.parametrize("shape, area, share", [
    (SQUARE, [[_box(0, 0, 2, 2)]], 1.0),
    (SQUARE, [[_box(1, 0, 5, 5)]], 0.5),
    (SQUARE, [[_box(2, 0, 3, 2)]], 0.0),  # only a shared border
    (SQUARE, [[_ring((0, 0), (2, 0), (0, 2))]], 0.5),  # a ring that is not closed
    (SQUARE, [[_box(-1, -1, 3, 3)[::-1], _box(0.5, 0.5, 1.5, 1.5)]], 0.75),  # a hole, the other way round
    (SQUARE, [[_ring((-1, -1), (3, -1), (3, 3), (1, 0), (-1, 3))]], 1.5 / 4),  # a notch down to the southern side
    (SQUARE, [[_box(0, 0, 1, 2)], [_box(0.5, 0, 1.5, 2)]], 0.75),  # overlapping polygons count once
    ([[_box(0, 0, 2, 2)], [_box(1, 0, 3, 2)]], [[_box(0, 0, 1, 2)]], 1 / 3),
    ([[_box(0, 0, 4, 4), _box(1, 1, 3, 3)]], [[_box(0, 0, 2, 4)]], 0.5),
])
def test_shares_by_hand(shape, area, share):
    assert _share(shape, area) == pytest.approx(share, abs=1e-12)


def test_shares_of_random_stars_equal_those_of_random_points():
    draw, points = random.Random(1), np.random.default_rng(1).uniform(-1.2, 1.2, (40_000, 2))

    def star():
        turns = sorted(draw.uniform(0, 2 * np.pi) for _ in range(9))
        return [[[draw.uniform(0.3, 1.2) * np.cos(t), draw.uniform(0.3, 1.2) * np.sin(t)] for t in turns]]

    def inside(ring):
        found = np.zeros(len(points), dtype=bool)
        for (x, y), (end_x, end_y) in zip(ring, ring[1:] + ring[:1]):
            spans = (x > points[:, 0]) != (end_x > points[:, 0])
            found ^= spans & (points[:, 1] < y + (end_y - y) * (points[:, 0] - x) / (end_x - x))
        return found

    for _ in range(10):
        one, other = star(), star()
        within = inside(one[0])
        assert _share([one], [other]) == pytest.approx((within & inside(other[0])).sum() / within.sum(), abs=0.03)


def test_polygons_at_any_depth():
    box = [_box(0, 0, 1, 1)]
    nested = {"type": "GeometryCollection", "geometries": [
        {"type": "Point", "coordinates": [1, 2]},
        {"type": "GeometryCollection", "geometries": [{"type": "MultiPolygon", "coordinates": [box, box]}]},
        {"type": "Polygon", "coordinates": box},
    ]}
    assert polygons(nested) == [box] * 3
    assert polygons({"type": "LineString", "coordinates": [[0, 0], [1, 1]]}) == [] == polygons(None)


def test_scenes_of_tiles_partly_inside(spark):
    geometry = {"32VNM": {"type": "Polygon", "coordinates": [[[0, 0, 9], [2, 0, 9], [2, 2, 9], [0, 2, 9], [0, 0, 9]]]},
                "33WXQ": {"type": "Polygon", "coordinates": [_box(2, 0, 3, 1)]}, "31UFU": {"type": "Point", "coordinates": [1, 1]}}
    tiles = spark.createDataFrame([(n, json.dumps(g)) for n, g in geometry.items()], "name string, geometry string")
    body = "//b/S2A_MSIL1C_20200101T101010_N0500_R001_T{}_20200101T121212.stac.json"
    scenes = [(n, "d", "s3", body.format(t) if t else None, None) for n, t in enumerate([*geometry, "32VNM", None])]
    table = spark.createDataFrame(scenes, "id bigint, dataset_ref string, uri_scheme string, uri_body string, added timestamp_ntz")
    area = json.dumps({"type": "Polygon", "coordinates": [_box(1, 0, 2, 2)]})
    assert sorted((r.id, r.covered) for r in scenes_in_polygon(table, tiles, area).collect()) == [(0, 0.5), (3, 0.5)]
    with pytest.raises(ValueError, match="no surface"):
        scenes_in_polygon(table, tiles, '{"type": "Point", "coordinates": [1, 1]}')
