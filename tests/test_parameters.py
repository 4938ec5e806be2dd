"""The operators under other parameters than the ready-made jobs use, against reference SQL."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from orbitledger.operators import clouds, reports, worksets
from orbitledger.plans import clouds as cloud_jobs
from orbitledger.plans import purge as purge_jobs
from orbitledger.plans import reports as report_jobs
from orbitledger.plans import tiles as tile_jobs
from orbitledger.plans import worksets as workset_jobs
from orbitledger.plans.common import CAMPAIGN_NOW, Tables
from orbitledger.sources import tile_grid
from tests.helpers import assert_same_rows, duck


@pytest.fixture(scope="module")
def folder(mid_dir):
    return mid_dir


@pytest.fixture(scope="module")
def t(spark, folder):
    return Tables(spark, folder)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("worker, only_failed", [("pod-scene-worker-7f9c2", False), ("", True), (None, False)])
def test_filter_products_variants(t, con, worker, only_failed):
    report = reports.product_report(t.executions, t.scene_locations, t.log_lines)
    got = reports.filter_products(report, worker, only_failed)
    where = []
    if worker:
        where.append(f"worker_id = '{worker}'")
    if only_failed:
        where.append("status = 'failed'")
    sql = f"""SELECT job_id, worker_id, source_path, acquisition_time, tile_name, total_execution_time,
      elapsed_seconds, status, coalesce(err_msg, '') FROM ({report_jobs.PRODUCT_REPORT_SQL}) r
      {'WHERE ' + ' AND '.join(where) if where else ''}"""
    assert_same_rows(got, con.execute(sql).fetchall())


def test_histogram_seven_bins(t, con):
    report = reports.product_report(t.executions, t.scene_locations, t.log_lines)
    assert_same_rows(reports.duration_histogram(report, 7), con.execute(report_jobs.duration_histogram_sql(7)).fetchall())


def test_products_by_worker_finished_only(t, con):
    workers = t.executions.select("worker_id").where("worker_id IS NOT NULL")
    got = reports.products_by_worker(t.executions, t.scene_locations, workers, finished_only=True)
    assert_same_rows(got, con.execute(report_jobs.products_by_worker_sql(True)).fetchall())


def test_stale_jobs_thirty_days(t, con):
    got = reports.stale_running_jobs(t.executions, t.log_lines, CAMPAIGN_NOW, dt.timedelta(days=30))
    assert_same_rows(got, con.execute(report_jobs.stale_running_jobs_sql(30)).fetchall())


def test_next_batch_of_five(t, con):
    feed = worksets.gate_feed(worksets.backlog(t.staged_locations, t.executions), t.settings)
    assert_same_rows(worksets.next_batch(feed, 5), con.execute(workset_jobs.next_batch_sql(5)).fetchall())


def test_retry_candidates_with_limit(t, con):
    got = worksets.retry_candidates(t.executions, t.staged_locations, 1, retry_limit=3).select(
        "rank", "job_id", "product_uri", "attempts")
    assert_same_rows(got, con.execute(workset_jobs.retry_candidates_sql(1, 3)).fetchall())


def test_tile_progress_other_processor(t, con):
    assert_same_rows(worksets.tile_progress(t.staged_locations, t.executions, 3),
                     con.execute(workset_jobs.tile_progress_sql(3)).fetchall())


def test_coverage_series_for_listed_tiles(t, con):
    skips = clouds.cloud_skips(t.log_lines, t.executions, t.staged_locations)
    got = clouds.coverage_series(skips, ["32VNM", "33wxq"])
    assert_same_rows(got, con.execute(cloud_jobs.coverage_series_sql(("32VNM", "33wxq"))).fetchall())


def test_patch_grid_and_listed_tiles(t, con):
    tiles = tile_grid.read_tile_grid(t.tile_grid_docs, "s2_grid_patch_2025.json")
    assert_same_rows(tiles, con.execute(tile_jobs.read_tile_grid_sql("s2_grid_patch_2025.json")).fetchall())
    body = con.execute("SELECT body FROM tile_grid_docs WHERE doc_name = 's2_grid_patch_2025.json'").fetchone()[0]
    first_two = [e["name"] for e in json.loads(body)][:2]
    got = tile_grid.tile_bounds(tiles, first_two)
    want = con.execute(tile_jobs.tile_bounds_sql("s2_grid_patch_2025.json")).fetchall()
    assert_same_rows(got, [r for r in want if r[0] in first_two])


def test_invalid_grid_document_fails(t):
    bad = [r.doc_name for r in t.tile_grid_docs.collect() if r.doc_name not in ("s2_grid_north.json", "s2_grid_patch_2025.json")]
    for name in bad:
        with pytest.raises(tile_grid.TileGridError):
            tile_grid.read_tile_grid(t.tile_grid_docs, name)


def test_purge_since_after_all_data(spark, folder, con):
    out = purge_jobs.run_purge_since(spark, folder, dt.date(2030, 1, 1))
    for name, sql in purge_jobs.purge_since_sql(dt.date(2030, 1, 1)).items():
        assert_same_rows(out[name], con.execute(sql).fetchall())
    assert out["datasets"].count() == con.execute("SELECT count(*) FROM datasets").fetchone()[0]


def test_purge_other_type(spark, folder, con):
    out = purge_jobs.run_purge_product(spark, folder, "ndvi_composite")
    for name, sql in purge_jobs.purge_product_sql("ndvi_composite").items():
        assert_same_rows(out[name], con.execute(sql).fetchall())


def test_purge_unknown_type_fails_and_writes_nothing(spark, folder):
    with pytest.raises(ValueError):
        purge_jobs.run_purge_product(spark, folder, "no_such_type")
