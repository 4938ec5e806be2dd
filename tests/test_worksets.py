"""Work sets on made-up staged scenes: backlog, feed switch, ordering and candidates."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orbitledger import schemas
from orbitledger.operators import worksets as w

T = dt.datetime(2026, 1, 1)


def _body(tile: str, stamp: str, n: int) -> str:
    return f"//b/S2A_MSIL1C_{stamp}_N0511_R001_T{tile}_x{n}.stac.json"


# Made-up staged scenes: id -> (tile, sensing stamp); 4 appears twice, 7 has no tile.
SCENES = {
    1: ("18LVK", "20250611T143702"),
    2: ("18LVK", "20250611T143702"),
    3: ("18LVK", "20251002T150119"),
    4: ("52TEN", "20240127T021955"),
    5: ("18LVK", "20230914T144210"),
    6: ("52TEN", "20241220T020838"),
    7: ("9QZ", "20220505T120000"),
}


@pytest.fixture(scope="module")
def staged(spark):
    rows = [(i, None, "s3", _body(t, s, i), T) for i, (t, s) in SCENES.items()]
    rows.append((4, None, "s3", _body(*SCENES[4], 4), T))
    rows.append((8, None, "s3", "//b/other/stac_item.json", T))
    return spark.createDataFrame(rows, schemas.LOCATIONS)


@pytest.fixture(scope="module")
def executions(spark):
    rows = [
        (100, 1, "w", "process", 6, None, "failed", 2, T, T, T, "e"),
        (101, 2, "w", "process", 5, None, "finished", 1, T, T, T, None),
        (102, 1, "w", "process", 3, None, "failed", None, T, T, T, "e"),
        (103, 1, "w", "process", 2, "", "failed", 1, T, T, T, "e"),
    ]
    return spark.createDataFrame(rows, schemas.EXECUTIONS)


def _settings(spark, value):
    rows = [("ui_note", '"on"')] + ([("power", value)] if value is not None else [])
    return spark.createDataFrame(rows, schemas.SETTINGS)


def test_backlog_excludes_every_held_scene(staged, executions):
    ids = sorted(r.src_product_id for r in w.backlog(staged, executions).collect())
    assert ids == [1, 4, 7]


def test_backlog_by_processor_counts_other_processors_work(staged, executions):
    got = {(r.processor_id, r.src_product_id) for r in w.backlog_by_processor(staged, executions, [1, 2]).collect()}
    assert {(1, 5), (2, 6), (2, 3)} <= got
    assert (1, 6) not in got and (2, 5) not in got


def test_pattern_wildcards(staged, executions):
    assert w.backlog(staged, executions, "MSIL_C").count() == 3
    assert w.backlog(staged, executions, "stac%json").count() == 4


@pytest.mark.parametrize("value, on", [('"on"', True), ('"off"', False), ("on", False), ('"ON"', False),
                                       (None, False), ('{"on": 1}', False), ('["on"]', False),
                                       ('"on" junk', False), ('"on""on"', False), (' "on" ', True), ("'on'", False)])
def test_feed_switch(spark, staged, executions, value, on):
    gated = w.gate_feed(w.backlog(staged, executions), _settings(spark, value))
    assert (gated.count() > 0) == on


def test_next_batch_order_and_tie_break(spark, staged, executions):
    feed = w.backlog(staged.where("id <> 7"), executions.where("id = 101"))
    ranked = [(r.rank, r.src_product_id) for r in w.next_batch(feed, 5).orderBy("rank").collect()]
    # Tiles in order, newest first; 1 and 2 were sensed together, so the lower id goes first.
    assert ranked == [(1, 3), (2, 1), (3, 2), (4, 6), (5, 4)]


def test_next_batch_does_not_depend_on_partitioning(spark, staged, executions):
    feed = w.backlog(staged, executions.where("id = 101"))
    expected = w.next_batch(feed, 4).collect()
    for parts in (1, 3, 7):
        assert w.next_batch(feed.repartition(parts), 4).collect() == expected
        assert sorted(w.next_batch(feed.repartition(parts), None).collect()) == sorted(
            w.next_batch(feed, None).collect()
        )


def test_caller_priority(spark, staged, executions):
    feed = w.backlog(staged, executions.where("id = 101"))
    by_time = w.next_batch(feed, 2, w.priority_from([("acquisition_time", "asc")])).orderBy("rank").collect()
    assert [r.src_product_id for r in by_time] == [7, 4]
    by_fn = w.next_batch(feed, 1, lambda df: df.withColumn("priority", -F.col("src_product_id")))
    assert [r.src_product_id for r in by_fn.collect()] == [7]


def test_retry_candidates_fewest_attempts_first(staged, executions):
    got = [(r.rank, r.job_id) for r in w.retry_candidates(executions, staged, 1).orderBy("rank").collect()]
    assert got == [(1, 103), (2, 100), (3, 102)]
    limited = {r.job_id for r in w.retry_candidates(executions, staged, 1, retry_limit=2).collect()}
    assert limited == {103, 102}


def test_reprocess_candidates_skip_scenes_the_new_processor_holds(staged, executions):
    got = {r.job_id: r.old_prod_uri for r in w.reprocess_candidates(executions, staged, 1, 2).collect()}
    assert got == {100: None, 102: None, 103: None}
    assert 101 not in got


def test_work_list_rejects_unknown_action(spark, staged, executions):
    with pytest.raises(ValueError):
        w.work_list(["explode"], staged=staged, executions=executions, settings=_settings(spark, '"on"'), n=1)


def test_tile_progress_adds_up(staged, executions):
    for row in w.tile_progress(staged, executions, 1).collect():
        total = row.not_started + row.running + row.canceled + row.failed + row.finished + row.skipped
        assert total == row.staged


def test_empty_ledger_leaves_every_matching_scene(spark, staged):
    empty = spark.createDataFrame([], schemas.EXECUTIONS)
    ids = sorted(r.src_product_id for r in w.backlog(staged, empty).collect())
    assert ids == [1, 2, 3, 4, 5, 6, 7]
    first = w.next_batch(w.backlog(staged, empty), 3).orderBy("rank").collect()
    assert [r.src_product_id for r in first] == [3, 1, 2]


def test_tile_progress_counts_scenes_not_ledger_rows(spark, staged, executions):
    doubled = executions.unionByName(
        spark.createDataFrame([(104, 1, "w", "process", 6, None, "running", 1, T, T, T, None)], schemas.EXECUTIONS)
    )
    rows = {r.tile_name: r for r in w.tile_progress(staged, doubled, 1).collect()}
    doubled_tile, other = rows["52TEN"], rows["18LVK"]
    assert (doubled_tile.staged, doubled_tile.failed, doubled_tile.running, doubled_tile.not_started) == (2, 1, 1, 1)
    assert (other.staged, other.failed, other.running, other.not_started) == (4, 2, 0, 2)
