"""Reports on a small made-up campaign, with every expected row worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from orbitledger import schemas
from orbitledger.operators import catalog, clouds, history, purge, quicklooks, rebuild, reports

T0 = dt.datetime(2026, 3, 1, 8, 0)


def at(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def scene(tile: str, stamp: str) -> str:
    return f"S2B_MSIL1C_{stamp}_N0510_R107_T{tile}_20260101T000000"


# Made-up index: three scenes (one indexed twice), an official counterpart and an entry that is no scene.
ALPHA, BETA, GAMMA = scene("07VEK", "20250402T201519"), scene("07VEK", "20250513T201519"), scene("60KXF", "20250101T222541")
COUNTERPART = "S2B_MSIL2A_20250402T201519_N0511_R107_T07VEK_20250403T000000"
LOCATIONS = [
    (1, "d1", "s3", f"//raw/2025/4/2/{ALPHA}.stac.json", at(-900)),
    (2, "d2", "s3", f"//raw/2025/5/13/{BETA}.stac.json", at(-900)),
    (3, "d3", "s3", f"//raw/2025/1/1/{GAMMA}.stac.json", at(-900)),
    (4, "d1", "s3", f"//raw/again/{ALPHA}.stac.json", at(-100)),
    (5, "d5", "s3", f"//tenant:bucket-cog-01-2025/4/2/{COUNTERPART}.SAFE.COG/stac_item.json", at(-100)),
    (6, None, "s3", "//raw/readme.json", at(-100)),
]
OUT = "s3://out/S2B_MSIL2A_20250402T201519_D001_R107_T07VEK_20260301T080000.COG"
# (id, processor, worker, source, output, status, attempts, error)
JOBS = [
    (10, 1, "w1", 1, OUT, "finished", 1, None),
    (11, 1, "w1", 2, None, "failed", 2, "OSError,disk full"),
    (12, 1, "w2", 3, "", "failed", 1, "OSError,other"),
    (13, 2, "w2", 1, None, "running", 1, None),
    (14, 2, None, 2, None, "failed", None, None),
]
# (id, job, minute, message)
LINES = [
    (100, 10, 1, "Step 'fetch' succeeded in 1.50 seconds."),
    (101, 10, 4, "Final status set to FINISHED"),
    (102, 11, 2, "Step 'fetch' failed after 2.25 seconds. Reason: OSError,disk full"),
    (103, 11, 3, "Final status set to FAILED"),
    (104, 11, 9, "Retrying job. Old worker ID: w1, new worker ID: w9, attempt: 2"),
    (105, 11, 12, "Step 'fetch' failed after 0.75 seconds. Reason: OSError,disk full"),
    (106, 12, 5, "dc: 1.00%. wc: 0.50%. sc:0%. cc: 80.00%. Skip."),
    (107, 12, None, "Final status set to SKIPPED"),
    (108, 99, 7, "Update started from 1 to 2"),
]


@pytest.fixture(scope="module")
def locations(spark):
    return spark.createDataFrame(LOCATIONS, schemas.LOCATIONS)


@pytest.fixture(scope="module")
def executions(spark):
    rows = [(i, p, w, "process", s, d, st, a, T0, None, at(20), e) for i, p, w, s, d, st, a, e in JOBS]
    return spark.createDataFrame(rows, schemas.EXECUTIONS)


@pytest.fixture(scope="module")
def logs(spark):
    return spark.createDataFrame([(i, j, m, None if t is None else at(t)) for i, j, t, m in LINES], schemas.LOG_LINES)


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_counterpart_quicklooks_and_job_page(executions, locations, logs):
    safe = f"s3://tenant:bucket-2025/4/2/{COUNTERPART}.SAFE"
    quick = f"{safe}/{COUNTERPART}-ql.jpg"
    assert rows(quicklooks.counterpart_quicklooks(executions, locations)) == [(10, safe, quick)]
    page = {r.job_id: r for r in quicklooks.job_detail(executions, locations, logs).collect()}
    assert tuple(page[10])[1:] == (ALPHA, OUT, at(1), at(4), 2, quick)
    assert tuple(page[12])[1:] == (GAMMA, None, at(5), at(5), 2, None)
    assert tuple(page[13])[1:] == (ALPHA, None, None, None, 0, None)


def test_products_and_their_logs(spark, executions, locations, logs):
    assert rows(reports.job_products(executions, locations)) == [
        (10, ALPHA, OUT), (11, BETA, None), (12, GAMMA, None), (13, ALPHA, None), (14, BETA, None)
    ]
    wanted = spark.createDataFrame([(f"s3://raw/2025/5/13/{BETA}.SAFE",), ("s3://nothing.SAFE",), (None,)], "product_uri string")
    found = reports.logs_for_products(logs, executions, locations, wanted).collect()
    assert sorted(r.log_id for r in found) == [102, 103, 104, 105]


def test_failures_by_type_and_step(executions, logs):
    assert rows(reports.failure_reasons(executions)) == [(1, "OSError", 2, 2, 2), (2, None, 1, 0, None)]
    assert rows(reports.step_failure_reasons(logs)) == [("fetch", "OSError", 2, 1)]


def test_cloud_figures(executions, locations, logs):
    skips = clouds.cloud_skips(logs, executions, locations)
    assert skips.count() == 1 and skips.first().tile_name == "60KXF"
    assert rows(clouds.coverage_tiles(skips)) == [("60KXF",)]
    assert clouds.tile_cloud_stats(skips).count() == 1


def test_tile_coverage_counts_copies_and_days(locations):
    staged = locations.where("id IN (1, 3)")
    found = {r.tile_name: (r.scenes, r.staged, r.days) for r in catalog.scene_coverage_by_tile(locations, staged).collect()}
    assert found == {"07VEK": (3, 1, 2), "60KXF": (1, 1, 1)}


def test_attempts_from_the_log(logs):
    got = {(r.job_id, r.attempt): tuple(r)[2:] for r in history.attempt_history(logs).collect()}
    assert got == {
        (10, 1): ("process", None, 2, at(1), at(4), 180_000_000, "finished"),
        (11, 1): ("process", None, 2, at(2), at(3), 60_000_000, "failed"),
        (11, 2): ("retry", "w9", 2, at(9), at(12), 180_000_000, None),
        (12, 1): ("process", None, 2, at(5), at(5), 0, "skipped"),
        (99, 1): ("update", None, 1, at(7), at(7), 0, None),
    }


def test_a_job_with_many_attempts_is_never_gathered(spark):
    retry = "if(id % 3 = 1, 'Retrying job. ', 'Step done')"
    lines = spark.range(30_000).selectExpr("id", "1L AS job_id", "timestamp_seconds(id div 2) AS ts", f"{retry} AS message")
    found = history.attempt_history(lines)
    assert "collect_list" not in found._jdf.queryExecution().toString()
    got = {r.attempt: (r.began, r.lines) for r in found.collect()}
    assert got == {1: ("process", 1), **{n: ("retry", 3) for n in range(2, 10_001)}, 10_001: ("retry", 2)}


def test_ledger_and_log_disagree_on_the_retried_job(executions, logs):
    # Job 11 was retried last but is failed; job 12's final line has no time, so it tells nothing.
    assert rows(history.ledger_log_conflicts(executions, logs)) == [(11, "failed", "running", at(9))]


def test_processors_are_compared_both_ways(executions):
    forward = rows(history.processor_comparison(executions, 1, 2))
    assert forward == [("failed", "failed", 1), ("finished", "running", 1)]
    assert sorted((b, a, n) for a, b, n in rows(history.processor_comparison(executions, 2, 1))) == forward


def test_gaps_and_areas(spark, locations):
    assert rows(catalog.sensing_gaps(locations, 40)) == [("07VEK", dt.date(2025, 4, 2), dt.date(2025, 5, 13), 41)]
    assert rows(catalog.sensing_gaps(locations, 41)) == []
    bounds = spark.createDataFrame(
        [("07VEK", 0.0, 0.0, 2.0, 2.0), ("60KXF", 3.0, 0.0, 3.0, 1.0)], "name string, min_x double, min_y double, max_x double, max_y double"
    )
    found = {r.id: r.covered for r in catalog.scenes_in_area(locations, bounds, 1.0, 1.0, 3.0, 5.0).collect()}
    assert found == {1: 0.25, 2: 0.25, 4: 0.25, 3: None}  # the second tile only touches the box and has no area


# Made-up lineage: c from b from a; d from c and from a; a cycle e <-> f; g from outside the catalog.
EDGES = [("b", "a"), ("c", "b"), ("c", "b"), ("d", "c"), ("d", "a"), ("e", "f"), ("f", "e"), ("e", "d"), ("g", "x"), (None, "a"), ("h", None)]


def test_purge_impact_and_rebuilt_caches(spark):
    datasets = spark.createDataFrame([(i, t, at(0)) for i, t in (("a", 1), ("b", 2), ("c", 2), ("d", 3), ("e", None))], schemas.DATASETS)
    lineage = spark.createDataFrame([(m, s, "source") for m, s in EDGES], schemas.DATASET_LINEAGE)
    gone = datasets.where("id = 'a'")
    assert rows(rebuild.purge_impact(datasets, lineage, gone)) == [("b", 1, 2), ("c", 2, 2), ("d", 1, 3), ("e", 2, None), ("f", 3, None)]
    assert rebuild.purge_impact(datasets, lineage, gone.limit(0)).count() == 0
    assert purge.purged_since(datasets, dt.date(2027, 1, 1)).count() == 0
    spatial = spark.createDataFrame([("a", 9, at(0), "t"), ("b", 9, at(5), "t"), ("c", 9, None, "t"), ("z", 1, at(9), "t")], schemas.DATASET_SPATIAL)
    types = spark.createDataFrame([(1, "one", None), (2, "two", None), (3, "three", None), (4, "four", None)], schemas.DATASET_TYPES)
    assert rows(rebuild.rebuild_product_summaries(types, datasets, spatial, lineage)) == [
        (1, "one", 1, at(0), at(0), [2, 3], []),
        (2, "two", 2, at(5), at(5), [2, 3], [1, 2]),
        (3, "three", 1, None, None, [], [1, 2]),
        (4, "four", 0, None, None, [], []),
    ]
    month = dt.datetime(2026, 3, 1)
    assert rows(rebuild.rebuild_time_overviews(datasets, spatial)) == rows(
        spark.createDataFrame(
            [(t, p, s, 1) for t in (1, 2) for p, s in (("all", None), ("year", dt.datetime(2026, 1, 1)), ("month", month))],
            "a int, b string, c timestamp_ntz, d bigint",
        )
    )


def test_an_empty_index_gives_an_empty_catalog(spark, tmp_path):
    from orbitledger.plans import catalog as jobs

    spark.createDataFrame([], schemas.LOCATIONS).write.parquet(f"{tmp_path}/scene_locations.parquet")
    found = jobs.scene_catalog(spark, str(tmp_path))
    assert found.count() == 0 and found.columns == jobs.CATALOG_COLUMNS
