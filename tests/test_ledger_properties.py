"""Report application on random ledgers equals a plain-Python application of the same rules."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from orbitledger import schemas
from orbitledger.operators import ledger

T0 = dt.datetime(2026, 1, 1)
STATUSES = ["running", "running", "failed", "finished", "canceled", "skipped"]

jobs_st = st.lists(st.tuples(st.sampled_from([1, 2]), st.sampled_from(STATUSES)), min_size=1, max_size=25)
reports_st = st.lists(
    st.tuples(
        st.integers(0, 30),  # job id, some unknown
        st.sampled_from([1, 2]),
        st.sampled_from(["finished", "failed", "skipped"]),
        st.sampled_from([None, "", "s3://out/x", "ValueError,bad"]),
        st.integers(0, 3),  # few distinct times, so ties happen
    ),
    min_size=1,
    max_size=60,
)


def _ledger_rows(jobs):
    return [
        (i + 1, p, "w", "process", 100 + i, None, s, 1, T0, None, T0, "old")
        for i, (p, s) in enumerate(jobs)
    ]


def _report_rows(reports):
    rows = [(seq, j, p, st_, d, T0 + dt.timedelta(minutes=m)) for seq, (j, p, st_, d, m) in enumerate(reports)]
    return rows + rows[: len(rows) // 4]  # a replayed delivery repeats some rows exactly


def _expected(ledger_rows, report_rows, key):
    current = {r[0]: list(r) for r in ledger_rows}
    original = {r[0]: (r[1], r[6]) for r in ledger_rows}
    winners = {}
    for seq, job, proc, status, detail, ts in sorted(set(report_rows), key=key):
        if job in original and original[job] == (proc, "running") and job not in winners:
            winners[job] = (status, detail, ts)
    for job, (status, detail, ts) in winners.items():
        row = current[job]
        row[6], row[9], row[10] = status, ts, ts
        if status == "finished":
            row[5] = detail
        else:
            row[11] = detail if detail is not None else ""
    return sorted(tuple(r) for r in current.values()), len(winners)


def _sequential(ledger_rows, report_rows):
    """Reports applied one at a time in arrival (seq) order against the changing ledger."""
    current = {r[0]: list(r) for r in ledger_rows}
    for seq, job, proc, status, detail, ts in sorted(set(report_rows)):
        row = current.get(job)
        if row is None or row[1] != proc or row[6] != "running":
            continue
        row[6], row[9], row[10] = status, ts, ts
        if status == "finished":
            row[5] = detail
        else:
            row[11] = detail if detail is not None else ""
    return sorted(tuple(r) for r in current.values())


@settings(max_examples=8, deadline=None, phases=[Phase.generate], suppress_health_check=list(HealthCheck))
@given(jobs_st, reports_st)
def test_apply_outcomes_matches_the_rules(spark, jobs, reports):
    ledger_rows, report_rows = _ledger_rows(jobs), _report_rows(reports)
    ex = spark.createDataFrame(ledger_rows, schemas.EXECUTIONS)
    oc = spark.createDataFrame(report_rows, schemas.OUTCOMES)
    want, applied = _expected(ledger_rows, report_rows, key=lambda r: (r[5], r[0]))
    assert sorted(tuple(r) for r in ledger.apply_outcomes(ex, oc).collect()) == want
    rejected = ledger.rejected_outcomes(ex, oc).count()
    assert applied + rejected == len({r[0] for r in report_rows})
    by_seq = ledger.apply_winners(ex, ledger.winning_outcomes(ex, oc, order=("seq",)))
    assert sorted(tuple(r) for r in by_seq.collect()) == _sequential(ledger_rows, report_rows)
