"""Report edge cases: run times, the histogram, step timer lines and stale jobs."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from orbitledger import schemas
from orbitledger.operators import reports

T0 = dt.datetime(2026, 1, 1)


def _logs(spark, rows):
    return spark.createDataFrame(rows, schemas.LOG_LINES)


def test_durations_null_single_and_long(spark):
    logs = _logs(spark, [
        (1, 10, "a", None), (2, 10, "b", None),
        (3, 11, "a", T0),
        (4, 12, "a", T0), (5, 12, "b", T0 + dt.timedelta(seconds=249, microseconds=500000)),
        (6, 13, "a", T0), (7, 13, "b", T0 + dt.timedelta(hours=1, minutes=15)),
    ])
    got = {r.job_id: r for r in reports.with_duration_text(reports.job_durations(logs)).collect()}
    assert (got[10].first_ts, got[10].elapsed_us, got[10].total_execution_time) == (None, None, "N/A")
    assert (got[11].elapsed_us, got[11].total_execution_time) == (0, "00:00")
    assert (got[12].elapsed_seconds, got[12].total_execution_time) == (249, "04:09")
    assert got[13].total_execution_time == "75:00"


def _report(spark, seconds):
    return spark.createDataFrame([(i, s) for i, s in enumerate(seconds)], "job_id long, elapsed_seconds long")


def _numpy_like(values, bins):
    lo, hi = min(values), max(values)
    counts = [0] * bins
    for x in values:
        counts[bins // 2 if hi == lo else min(bins - 1, (x - lo) * bins // (hi - lo))] += 1
    return counts


@pytest.mark.parametrize("values, bins", [([5, 5, 5], 50), ([0, 100], 7), ([3, 9, 27, 81, 243, 729, 2187], 50),
                                          (list(range(0, 1000, 13)), 7), ([42], 3)])
def test_histogram_counts_and_edges(spark, values, bins):
    rows = reports.duration_histogram(_report(spark, values + [None]), bins).orderBy("bin").collect()
    assert [r.bin for r in rows] == list(range(bins))
    assert [r["count"] for r in rows] == _numpy_like(values, bins)
    assert sum(r["count"] for r in rows) == len(values)
    assert rows[-1].hi == pytest.approx(max(values) if max(values) != min(values) else min(values) + 0.5)


def test_histogram_labels(spark):
    rows = reports.duration_histogram(_report(spark, [0, 600]), 4).orderBy("bin").collect()
    assert [r.label for r in rows] == ["0:00", "2:30", "5:00", "7:30"]


def test_histogram_without_values_is_empty(spark):
    assert reports.duration_histogram(_report(spark, [None]), 5).count() == 0


def test_step_timings_read_only_timer_lines(spark):
    # Made-up log lines: three timer lines and lines that look similar but are not.
    logs = _logs(spark, [
        (1, 1, "Step 'fetch' succeeded in 1.25 seconds.", T0),
        (2, 1, "Step 'fetch' succeeded in 10.50 seconds.", T0),
        (3, 1, "Step 'warp' failed after 3.10 seconds. Reason: ValueError,bad", T0),
        (4, 1, "Step 'warp' failed after 3.1 seconds.", T0),
        (5, 1, "step 'warp' succeeded in 1.00 seconds.", T0),
        (6, 1, "Final status set to FAILED", T0),
    ])
    got = {(r.step, r.outcome): r for r in reports.step_timings(logs).collect()}
    assert set(got) == {("fetch", "succeeded"), ("warp", "failed")}
    assert (got["fetch", "succeeded"].runs, got["fetch", "succeeded"].total_seconds) == (2, Decimal("11.75"))
    assert got["warp", "failed"].max_seconds == Decimal("3.10")


def test_stale_running_jobs_use_latest_activity(spark):
    ex = spark.createDataFrame([
        (1, 1, "w", "process", 1, None, "running", 1, T0, None, T0, None),
        (2, 1, "w", "process", 2, None, "running", 1, T0, None, T0, None),
        (3, 1, "w", "process", 3, None, "failed", 1, T0, None, T0, None),
    ], schemas.EXECUTIONS)
    logs = _logs(spark, [(1, 2, "x", T0 + dt.timedelta(days=9)), (2, 2, "y", None)])
    now = T0 + dt.timedelta(days=10)
    got = {r.job_id: r.idle_us for r in reports.stale_running_jobs(ex, logs, now, dt.timedelta(days=2)).collect()}
    assert got == {1: 10 * 86400 * 1_000_000}


@settings(max_examples=10, deadline=None, phases=[Phase.generate], suppress_health_check=list(HealthCheck))
@given(st.lists(st.integers(0, 100_000), min_size=1, max_size=80), st.integers(1, 60))
def test_histogram_matches_brute_force(spark, values, bins):
    rows = reports.duration_histogram(_report(spark, values), bins).orderBy("bin").collect()
    lo, hi = min(values), max(values)
    a, b = (lo - 0.5, lo + 0.5) if hi == lo else (float(lo), float(hi))
    width = (b - a) / bins
    assert [r["count"] for r in rows] == _numpy_like(values, bins)
    for r in rows:
        assert r.lo == pytest.approx(a + r.bin * width) and r.hi == pytest.approx(a + (r.bin + 1) * width)
        s = math.floor(a + r.bin * width)
        assert r.label == f"{s // 60}:{s % 60:02d}"


def test_worker_summary_edge_cases(spark):
    ex = spark.createDataFrame([
        (1, 1, "w1", "process", 1, None, "running", 1, T0, None, T0, None),
        (2, 1, "w1", "process", 2, None, "canceled", 1, T0, None, T0 + dt.timedelta(hours=1), None),
        (3, 1, "w2", "process", 3, None, "finished", 1, T0, T0, T0, None),
        (4, 1, None, "process", 4, None, "failed", 1, T0, T0, T0 + dt.timedelta(days=5), None),
    ], schemas.EXECUTIONS)
    logs = _logs(spark, [(1, 3, "x", T0 + dt.timedelta(days=2)), (2, 3, "y", None), (3, 4, "z", T0)])
    got = {r.worker_id: r for r in reports.worker_summary(ex, logs).collect()}
    assert set(got) == {"w1", "w2"}
    w1 = got["w1"]
    assert (w1.total_jobs, w1.running_jobs, w1.finished_jobs, w1.failed_jobs, w1.skipped_jobs) == (2, 1, 0, 0, 0)
    assert w1.last_seen == T0 + dt.timedelta(hours=1)
    assert got["w2"].last_seen == T0 + dt.timedelta(days=2)
