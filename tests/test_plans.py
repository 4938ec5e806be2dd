"""Physical plans: no Python outside the step runner, filters and columns reach the scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from orbitledger.functions import uri
from orbitledger.operators import catalog, clouds, quicklooks, reports, worksets
from orbitledger.plans.common import Tables


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def _jobs(t):
    return {
        "scene_catalog": catalog.scene_catalog(t.scene_locations),
        "product_report": reports.product_report(t.executions, t.scene_locations, t.log_lines),
        "worker_summary": reports.worker_summary(t.executions, t.log_lines),
        "cloud_skips": clouds.cloud_skips(t.log_lines, t.executions, t.staged_locations),
        "counterparts": quicklooks.counterpart_quicklooks(t.executions, t.scene_locations),
        "next_batch": worksets.next_batch(worksets.gate_feed(worksets.backlog(t.staged_locations, t.executions), t.settings), 5),
        "match": catalog.match_scene_names(t.scene_locations, t.staged_locations.select(
            uri.scene_name("uri_body").alias("name"))),
    }


@pytest.fixture(scope="module")
def plans(spark, small_dir):
    return {name: plan_of(df) for name, df in _jobs(Tables(spark, small_dir)).items()}


def test_no_python_and_no_cartesian_products(plans):
    for name, plan in plans.items():
        for marker in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
            assert marker not in plan, f"{name} has {marker}"


def test_skip_filter_is_pushed_into_the_log_scan(plans):
    assert "StringContains(message,Skip)" in plans["cloud_skips"]


def test_log_scan_reads_only_needed_columns(plans):
    assert "ReadSchema: struct<job_id:bigint,ts:timestamp_ntz>" in plans["product_report"]


def test_next_batch_is_a_top_n(plans):
    assert "TakeOrderedAndProject" in plans["next_batch"]


def test_feed_gate_broadcasts_at_most_one_row(plans):
    plan = plans["next_batch"]
    assert "BroadcastNestedLoopJoin LeftSemi BuildRight" in plan
    # The broadcast side is the settings flag cut to one row.
    assert "GlobalLimit" in plan and "Arguments: 1" in plan


def test_lookups_are_equi_joins(plans):
    for name in ("counterparts", "match"):
        assert "NestedLoopJoin" not in plans[name]
