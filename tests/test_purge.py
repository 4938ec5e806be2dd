"""Purges on a small made-up catalog: cut-off days, edges, unknown types, reruns."""

from __future__ import annotations

import datetime as dt

import pytest

from orbitledger import schemas
from orbitledger.operators import purge as pg
from orbitledger.operators import rebuild
from orbitledger.plans import purge as plan
from orbitledger.plans.common import Tables
from tests.helpers import duck, rows_of

DAY = dt.date(2025, 6, 1)


@pytest.fixture(scope="module")
def catalog(spark):
    def at(d):
        return dt.datetime(2025, 6, d, 0, 0)

    datasets = spark.createDataFrame(
        [("a", 1, at(1)), ("b", 1, dt.datetime(2025, 5, 31, 23, 59, 59)), ("c", 2, None), ("d", 2, at(2)), ("e", None, at(3))],
        schemas.DATASETS,
    )
    locations = spark.createDataFrame(
        [(1, "a", "s3", "x", None), (2, "b", "s3", "y", None), (3, None, "s3", "z", None), (4, "zz", "s3", "w", None)],
        schemas.LOCATIONS,
    )
    lineage = spark.createDataFrame(
        [("a", "b", "src"), ("b", "c", "src"), ("b", "c", "src"), ("c", "d", "src"), ("q", None, "src")],
        schemas.DATASET_LINEAGE,
    )
    spatial = spark.createDataFrame(
        [("a", 1, None, "T1"), ("b", 1, None, "T1"), ("ghost", 2, None, None), ("n", None, None, None)],
        schemas.DATASET_SPATIAL,
    )
    summaries = spark.createDataFrame(
        [(1, "l1c", 2, at(1), at(2), "{}", [2, 3, 2], None), (2, "l2a", 2, at(1), at(2), "{}", [], [1, 2]),
         (3, "x", 0, None, None, None, None, [2])],
        schemas.PRODUCT_SUMMARIES,
    )
    types = spark.createDataFrame([(1, "l1c", None), (2, "l2a", "d"), (3, "x", " ")], schemas.DATASET_TYPES)
    return dict(datasets=datasets, locations=locations, lineage=lineage, spatial=spatial, summaries=summaries, types=types)


def test_purge_since_cuts_on_the_day(catalog):
    c = catalog
    out = pg.purge_since(c["datasets"], c["locations"], c["lineage"], c["spatial"], c["summaries"], DAY)
    assert sorted(r.id for r in out["datasets"].collect()) == ["b", "c"]
    assert sorted(r.id for r in out["scene_locations"].collect()) == [2, 3, 4]
    assert sorted(tuple(r) for r in out["dataset_lineage"].collect()) == [
        ("b", "c", "src"), ("b", "c", "src"), ("q", None, "src")]
    assert sorted(r.id for r in out["dataset_spatial"].collect()) == ["b", "ghost", "n"]
    reset = {r.id: r.time_earliest for r in out["product_summaries"].collect()}
    assert reset[1] is None and reset[2] is None and reset[3] is None
    again = pg.purge_since(out["datasets"], out["scene_locations"], out["dataset_lineage"], out["dataset_spatial"],
                           out["product_summaries"], DAY)
    for name in ("datasets", "scene_locations", "dataset_lineage", "dataset_spatial"):
        assert again[name].count() == out[name].count()


def test_purge_since_after_all_data_removes_nothing(catalog):
    c = catalog
    out = pg.purge_since(c["datasets"], c["locations"], c["lineage"], c["spatial"], c["summaries"], dt.date(2030, 1, 1))
    assert out["datasets"].count() == 5 and out["dataset_lineage"].count() == 5
    assert {r.id: r.footprint for r in out["product_summaries"].collect()}[1] == "{}"


def test_purge_product_scrubs_references(catalog):
    c = catalog
    out = pg.purge_product(c["types"], c["datasets"], c["locations"], c["lineage"], c["spatial"], c["summaries"], "l2a")
    assert sorted(r.id for r in out["dataset_types"].collect()) == [1, 3]
    assert sorted(r.id for r in out["datasets"].collect()) == ["a", "b", "e"]
    assert sorted(r.id for r in out["dataset_spatial"].collect()) == ["a", "b", "n"]
    refs = {r.id: (r.derived_product_refs, r.source_product_refs) for r in out["product_summaries"].collect()}
    assert refs == {1: ([3], None), 3: (None, [])}
    assert sorted(tuple(r) for r in out["dataset_lineage"].collect()) == [("a", "b", "src"), ("q", None, "src")]


def test_unknown_type_fails(catalog):
    c = catalog
    with pytest.raises(ValueError):
        pg.purge_product(c["types"], c["datasets"], c["locations"], c["lineage"], c["spatial"], c["summaries"], "nope")


@pytest.mark.parametrize("day", [dt.date(2025, 6, 1), dt.date(2030, 1, 1)])
def test_purge_and_rebuild_switches_all_tables_and_repeats_without_change(spark, small_dir, tmp_path, day):
    state = str(tmp_path / "state")
    counts = rows_of(plan.purge_and_rebuild(spark, small_dir, day, state).collect())
    assert counts == rows_of(duck(small_dir).execute(plan.purge_and_rebuild_sql(day)).fetchall())
    t = Tables(spark, small_dir, state)
    assert len(t.jobs) == 1
    kept = duck(small_dir).execute(plan.purge_since_sql(day)["dataset_lineage"]).fetchall()
    assert rows_of(t.dataset_lineage.collect()) == rows_of(kept)
    rebuilt = rebuild.rebuild_product_summaries(t.dataset_types, t.datasets, t.dataset_spatial, t.dataset_lineage)
    summaries = rows_of(t.product_summaries.drop("footprint").collect())
    assert summaries == rows_of(rebuilt.select(*t.product_summaries.drop("footprint").columns).collect())
    footprints = {r.id: r.footprint for r in t.product_summaries.collect()}
    expected = {r.id: r.footprint for r in plan.purge_since_summaries(spark, small_dir, day).collect()}
    assert footprints == {n: expected.get(n) for n in footprints}
    assert rows_of(plan.purge_and_rebuild(spark, small_dir, day, state).collect()) == counts
    assert rows_of(Tables(spark, small_dir, state).product_summaries.drop("footprint").collect()) == summaries
