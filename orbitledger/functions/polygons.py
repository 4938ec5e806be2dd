"""Exact shared surface of shapes given as GeoJSON text, in planar square degrees.

Both shapes are cut into upright strips at every corner and wherever two borders cross. No
border begins, ends or crosses another one inside a strip, so the shared height changes evenly
across it, and its height in the middle times its width is its exact surface. Shapes may be
concave, have holes, overlap themselves and consist of any number of polygons.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def polygons(geometry: dict | None) -> list[list]:
    """All polygons of a geometry at any depth, each a list of rings; points and lines are left out."""
    kind = (geometry or {}).get("type")
    if kind == "Polygon":
        return [geometry["coordinates"]]
    if kind == "MultiPolygon":
        return list(geometry["coordinates"])
    if kind == "GeometryCollection":
        return [p for part in geometry["geometries"] for p in polygons(part)]
    return []


def borders(shape: list[list]) -> np.ndarray:
    """Border lines as rows (left x, left y, right x, right y, polygon number); upright ones are not needed."""
    rows = []
    for number, rings in enumerate(shape):
        for ring in rings:
            for (x, y, *_), (next_x, next_y, *_) in zip(ring, [*ring[1:], *ring[:1]]):
                if x != next_x:
                    rows.append((*min((x, y), (next_x, next_y)), *max((x, y), (next_x, next_y)), number))
    return np.array(rows, dtype=float).reshape(-1, 5)


def _crossings(lines: np.ndarray) -> np.ndarray:
    """Where two of the lines cross, by x."""
    x, y, end_x, end_y = lines.T[:4]
    slope = (end_y - y) / (end_x - x)
    base = y - slope * x
    one, other = np.triu_indices(len(lines), 1)
    differ = slope[one] != slope[other]
    one, other = one[differ], other[differ]
    at = (base[other] - base[one]) / (slope[one] - slope[other])
    return at[(at > np.maximum(x[one], x[other])) & (at < np.minimum(end_x[one], end_x[other]))]


def _inside(lines: np.ndarray, at: float) -> list[tuple[float, float]]:
    """The stretches of the upright line at ``at`` inside any polygon, in order and apart."""
    x, y, end_x, end_y, owner = lines[(lines[:, 0] < at) & (lines[:, 2] > at)].T
    heights = y + (end_y - y) * (at - x) / (end_x - x)
    ordered = heights[np.lexsort((heights, owner))]  # a polygon is entered and left in turn
    found: list[tuple[float, float]] = []
    for low, high in sorted(zip(ordered[::2].tolist(), ordered[1::2].tolist())):
        if found and low <= found[-1][1]:
            found[-1] = (found[-1][0], max(high, found[-1][1]))
        else:
            found.append((low, high))
    return found


def share_inside(shape: np.ndarray, area: np.ndarray) -> float | None:
    """The part of ``shape`` that lies in ``area`` (both as border lines); None without a surface."""
    if not len(shape):
        return None
    left, right = shape[:, 0].min(), shape[:, 2].max()
    low, high = shape[:, [1, 3]].min(), shape[:, [1, 3]].max()
    area = area[(area[:, 0] < right) & (area[:, 2] > left)]
    level = (area[:, [1, 3]].min(axis=1) <= high) & (area[:, [1, 3]].max(axis=1) >= low)
    met = np.concatenate([shape, area[level]])
    cuts = np.unique(np.concatenate([shape[:, [0, 2]].ravel(), area[:, [0, 2]].ravel(), _crossings(met)]))
    cuts = cuts[(cuts >= left) & (cuts <= right)]
    whole = shared = 0.0
    for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        own, others = (_inside(lines, (start + end) / 2) for lines in (shape, area))
        whole += (end - start) * sum(b - a for a, b in own)
        overlaps = (min(b, d) - max(a, c) for a, b in own for c, d in others)
        shared += (end - start) * sum(o for o in overlaps if o > 0)
    return shared / whole if whole else None


def covered_by(geometry: Column, area: str) -> Column:
    """Share of each GeoJSON text's surface inside ``area`` (the text of a Polygon or MultiPolygon)."""
    inside = borders(polygons(json.loads(area)))
    if not len(inside):
        raise ValueError("the area has no surface")

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            shapes = (borders(polygons(json.loads(text))) if text else np.empty((0, 5)) for text in batch.to_pylist())
            yield pa.array([share_inside(shape, inside) for shape in shapes], pa.float64())

    return F.arrow_udf(run, "double")(geometry)
