"""Patterns in the job log: run-time quantiles, message templates and changes of the failure rate."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from orbitledger.operators import onset
from orbitledger.operators.log_templates import log_templates
from orbitledger.operators.run_times import run_time_quantiles, summarise_run_times
from orbitledger.plans import mining
from orbitledger.plans.common import Tables

LOG = "id bigint, job_id bigint, message string, ts timestamp_ntz"
DAY = dt.datetime(2026, 1, 1)


def _within(seconds: list[float], value: float, q: float) -> bool:
    shorter, not_longer = (sum(f(s) for s in seconds) / len(seconds) for f in (lambda s: s < value, lambda s: s <= value))
    return value in seconds and shorter <= q + 0.01 and not_longer >= q - 0.01


def test_quantiles_of_any_span_from_daily_summaries(spark):
    draw, rows = random.Random(1), []
    for n in range(30_000):
        seconds = round(draw.lognormvariate(3, 1.5), 2) if n % 3 else 5.0
        rows.append((n, n % 50, f"Step 'cut' {draw.choice(('succeeded in', 'failed after'))} {seconds:.2f} seconds. x", DAY + dt.timedelta(hours=n % 960)))
    rows += [(40_000, 1, "Step 'cut' succeeded in 1.00 seconds.", None), (40_001, 1, "Step 'rare' skipped after 7.25 seconds.", DAY)]
    summaries = summarise_run_times(spark.createDataFrame(rows, LOG).repartition(7)).cache()
    for first, last in ((0, 39), (3, 3), (10, 30)):
        days = [(DAY + dt.timedelta(days=d)).date() for d in (first, last)]
        seconds = [float(m.split()[4]) for _, _, m, t in rows if t and "'cut'" in m and days[0] <= t.date() <= days[1]]
        got = {r.step: r for r in run_time_quantiles(summaries, *days).collect()}
        assert got["cut"].runs == len(seconds)
        assert all(_within(seconds, got["cut"][name], q) for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)))
        assert ("rare" in got) == (first == 0)
    assert tuple(run_time_quantiles(summaries, DAY.date(), DAY.date()).where("step = 'rare'").first()) == ("rare", 1, 7.25, 7.25, 7.25)


def test_summaries_are_kept_and_only_new_lines_are_added(spark, small_dir, tmp_path):
    state = f"{tmp_path}/state"
    before = sorted(mining.run_time_quantiles(spark, small_dir, state_dir=state).collect())
    assert sum(r.runs for r in before) > 0
    t = Tables(spark, small_dir, state)
    line = [(10**12, 1, "Step 'made_up_for_the_test' succeeded in 2.50 seconds.", DAY)]
    t.publish("log", added={"log_lines": spark.createDataFrame(line, LOG)})
    assert sorted(mining.run_time_quantiles(spark, small_dir, state_dir=state).collect()) == before  # the log is not read
    mining.summarise_run_times(spark, small_dir, state_dir=state)
    after = sorted(mining.run_time_quantiles(spark, small_dir, state_dir=state).collect())
    assert [r for r in after if r.step != "made_up_for_the_test"] == before and len(after) == len(before) + 1


def test_templates_keep_common_words_and_merge_the_rest(spark):
    texts = ["disk full on node4", "disk full on  node5 now", "disk\tfull on a b c now", "", " \n", "42", "disk full on x y"]
    rows = [(n, n % 2, text, DAY + dt.timedelta(days=n) if n else None) for n, text in enumerate(texts)]
    found = {r.template: tuple(r)[1:] for r in log_templates(spark.createDataFrame(rows, LOG).repartition(3), 3).collect()}
    day = [DAY + dt.timedelta(days=n) for n in range(7)]
    assert found == {  # "now" is in two of seven lines, too few to be common at one in three
        "disk full on <*>": (4, 2, day[1], day[6]),
        "": (2, 2, day[3], day[4]),
        "<*>": (1, 1, day[5], day[5]),
    }
    assert log_templates(spark.createDataFrame([], LOG), 3).count() == 0


def _plain_changes(reports, failed, min_score):
    """The same cuts, from the definition."""
    def fit(a, b):
        n, f = sum(reports[a:b]), sum(failed[a:b])
        return sum(x * np.log(x / n) for x in (f, n - f) if x)

    def cut(a, b):
        scores = [(2 * (fit(a, c) + fit(c, b) - fit(a, b)), c) for c in range(a + 1, b)]
        best = max(scores, default=(-1.0, 0))[0]
        if best < min_score:
            return []
        at = min(c for s, c in scores if s >= best - 1e-9)
        return cut(a, at) + [at] + cut(at, b)

    return cut(0, len(reports))


def test_planted_changes_are_found_and_steady_series_stay_whole(spark):
    draw = np.random.default_rng(2)
    reports = draw.integers(20, 60, 120)
    rates = np.repeat([0.1, 0.6, 0.1], [50, 30, 40])
    failed = draw.binomial(reports, rates)
    assert onset.change_days(reports.astype(float), failed.astype(float), 20) == [50, 80]
    steady = draw.binomial(reports, 0.2)
    assert onset.change_days(reports.astype(float), steady.astype(float), 20) == []
    for _ in range(20):
        few = draw.integers(1, 6, 25)
        bad = draw.binomial(few, np.repeat(draw.random(5), 5))
        assert onset.change_days(few.astype(float), bad.astype(float), 6) == _plain_changes(few.tolist(), bad.tolist(), 6)

    rows, ids = [], iter(range(10**6))
    for day, (n, f) in enumerate(zip(reports.tolist(), failed.tolist())):
        for k in range(n):
            status = "FAILED" if k < f else draw.choice(["FINISHED", "SKIPPED"])
            rows.append((next(ids), k % 3, f"Final status set to {status}", DAY + dt.timedelta(days=day, hours=5)))
    rows += [(next(ids), 1, "Final status set to FAILED ", DAY), (next(ids), 1, "Final status set to FAILED", None), (next(ids), 99, rows[0][2], DAY)]
    jobs = spark.createDataFrame([(0, 4), (1, 4), (2, 4), (3, 5)], "id bigint, processor_id int")
    got = onset.failure_onset(onset.daily_reports(spark.createDataFrame(rows, LOG), jobs), 20).collect()
    parts = [(0, 50), (50, 80), (80, 120)]
    share = [failed[a:b].sum() / reports[a:b].sum() for a, b in parts]
    assert [(r.processor_id, r.day) for r in sorted(got)] == [(4, (DAY + dt.timedelta(days=d)).date()) for d in (50, 80)]
    assert [r.rate_before for r in sorted(got)] == pytest.approx(share[:2])
    assert [r.rate_after for r in sorted(got)] == pytest.approx(share[1:])
