"""Ledger changes on a small made-up ledger: guards, replays and invariants."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orbitledger import schemas
from orbitledger.operators import ledger, worksets

T0 = dt.datetime(2026, 1, 1, 12, 0, 0)
NOW = dt.datetime(2026, 9, 1)


def _ts(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


# Made-up ledger: (id, processor, worker, action, product, dst, status, attempts, err)
LEDGER = [
    (1, 1, "w1", "process", 101, None, "running", 1, None),
    (2, 1, "w1", "process", 102, None, "running", 1, "Old,error"),
    (3, 2, "w2", "process", 101, "s3://o/3", "finished", 1, None),
    (4, 1, None, "process", 103, None, "failed", None, "ValueError,bad band"),
    (5, 1, "w3", "delete", 104, "s3://o/5", "finished", 1, None),
    (6, 1, "w3", None, 105, None, "finished", 2, None),
    (7, 2, "w2", "process", 106, None, "running", 3, None),
]


@pytest.fixture(scope="module")
def executions(spark):
    rows = [
        (i, p, w, a, s, d, st, at, _ts(0), None, _ts(1), e) for i, p, w, a, s, d, st, at, e in LEDGER
    ]
    return spark.createDataFrame(rows, schemas.EXECUTIONS)


# Made-up worker reports: (seq, job, processor, status, detail, minutes)
REPORTS = [
    (10, 1, 1, "finished", "s3://o/1", 5),
    (11, 1, 1, "failed", "late", 6),
    (12, 2, 1, "failed", None, 5),
    (13, 2, 1, "skipped", "tie but higher seq", 5),
    (14, 3, 2, "failed", "not running", 5),
    (15, 7, 1, "finished", "wrong processor", 5),
    (16, 99, 1, "finished", "unknown", 5),
    (10, 1, 1, "finished", "s3://o/1", 5),
    (17, 7, 2, "skipped", "", 9),
]


@pytest.fixture(scope="module")
def outcomes(spark):
    return spark.createDataFrame(
        [(s, j, p, st, d, _ts(m)) for s, j, p, st, d, m in REPORTS], schemas.OUTCOMES
    )


def test_apply_outcomes_takes_first_valid_report(executions, outcomes):
    nxt = {r.id: r for r in ledger.apply_outcomes(executions, outcomes).collect()}
    assert (nxt[1].status, nxt[1].dst_path, nxt[1].finished_time) == ("finished", "s3://o/1", _ts(5))
    assert nxt[1].err_msg is None
    assert (nxt[2].status, nxt[2].err_msg) == ("failed", "")
    assert nxt[3].status == "finished" and nxt[3].dst_path == "s3://o/3"
    assert (nxt[7].status, nxt[7].err_msg, nxt[7].updated_at) == ("skipped", "", _ts(9))
    assert len(nxt) == len(LEDGER)


def test_rejected_reasons_and_accounting(executions, outcomes):
    rejected = {r.seq: r.reason for r in ledger.rejected_outcomes(executions, outcomes).collect()}
    assert rejected == {
        11: "not running", 13: "not running", 14: "not running", 15: "other processor", 16: "unknown job",
    }
    applied = {r.seq for r in ledger.winning_outcomes(executions, outcomes).collect()}
    assert applied == {10, 12, 17}
    assert applied | set(rejected) == {r[0] for r in REPORTS}
    assert not applied & set(rejected)


def test_applying_again_changes_nothing(executions, outcomes):
    once = ledger.apply_outcomes(executions, outcomes)
    twice = ledger.apply_outcomes(once, outcomes)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_outcome_log_lines(executions, outcomes):
    lines = {r.job_id: r.message for r in ledger.outcome_log_lines(ledger.winning_outcomes(executions, outcomes)).collect()}
    assert lines == {1: "Final status set to FINISHED", 2: "Final status set to FAILED", 7: "Final status set to SKIPPED"}


def test_open_jobs_skips_held_pairs_and_is_idempotent(spark, executions):
    batch = spark.createDataFrame([(101,), (102,), (200,), (201,), (200,)], "src_product_id bigint")
    nxt = ledger.open_jobs(executions, batch, 2, "w9", NOW)
    new = nxt.where(F.col("id") > 7).orderBy("id").collect()
    assert [(r.id, r.src_product_id) for r in new] == [(8, 102), (9, 200), (10, 201)]
    assert all(r.status == "running" and r.attempts == 1 and r.action == "process" for r in new)
    assert all(r.start_time == NOW and r.updated_at == NOW and r.finished_time is None for r in new)
    again = ledger.open_jobs(nxt, batch, 2, "w9", NOW)
    assert again.count() == nxt.count()
    pairs = nxt.groupBy("processor_id", "src_product_id").count().where("count > 1").count()
    assert pairs == 0


def test_requeue_counts_null_attempts_as_zero(spark, executions):
    cands = spark.createDataFrame([(4,)], "job_id bigint")
    nxt = {r.id: r for r in ledger.requeue_failed(executions, cands, "w9", NOW).collect()}
    assert (nxt[4].status, nxt[4].worker_id, nxt[4].attempts, nxt[4].updated_at) == ("running", "w9", 1, NOW)
    assert nxt[4].err_msg == "ValueError,bad band"
    line = ledger.requeue_log_lines(executions, cands, "w9", NOW).collect()[0]
    assert line.message == "Retrying job. Old worker ID: , new worker ID: w9, attempt: 1"


def test_reassign_keeps_ids_and_uniqueness(spark, executions):
    staged = spark.createDataFrame(
        [(s, None, "s3", f"//b/S2A_MSIL1C_20240101T000000_N0511_R001_T32VNM_x{s}.stac.json", None)
         for s in (101, 102, 103, 104, 105, 106)],
        schemas.LOCATIONS,
    )
    pool = worksets.reprocess_pool(executions, staged, 1, 2)
    assert sorted(r.job_id for r in pool.collect()) == [2, 4, 5, 6]
    nxt = ledger.reassign_processor(executions, pool, 2, "w9", NOW, deleting=True)
    rows = {r.id: r for r in nxt.collect()}
    assert rows[5].processor_id == 2 and rows[5].action == "delete" and rows[5].dst_path == "s3://o/5"
    assert rows[1].processor_id == 1
    assert nxt.groupBy("processor_id", "src_product_id").count().where("count > 1").count() == 0
    lines = {r.job_id: r.message for r in ledger.reassign_log_lines(executions, pool, 2, NOW).collect()}
    assert lines[2] == "Update started from 1 to 2"


def test_drop_deleted_keeps_null_actions(executions):
    kept = {r.id for r in ledger.drop_deleted(executions).collect()}
    assert kept == {1, 2, 3, 4, 6, 7}


def test_new_log_rows_reject_missing_job_or_text(spark):
    logs = spark.createDataFrame([(40, 1, "a", _ts(0))], schemas.LOG_LINES)
    # Made-up new lines, two of them invalid.
    lines = spark.createDataFrame([(1, "x"), (None, "y"), (2, None), (2, "z")], "job_id bigint, message string")
    rows, rejected = ledger.new_log_rows(logs, lines, NOW)
    assert sorted((r.id, r.job_id, r.message) for r in rows.collect()) == [(41, 1, "x"), (42, 2, "z")]
    assert sorted(r.reason for r in rejected.collect()) == ["no job", "no message"]


def test_ledger_audit_lists_every_problem(spark, executions, ):
    bad = spark.createDataFrame(
        [(20, 1, None, "explode", 101, None, "Running", 1, None, None, _ts(0), None),
         (21, 1, None, "process", 101, None, "running", 1, None, None, _ts(0), None)],
        schemas.EXECUTIONS,
    )
    locs = spark.createDataFrame([(101, None, None, None, None)], schemas.LOCATIONS)
    got = {(r.job_id, r.problem) for r in ledger.ledger_audit(executions.unionByName(bad), locs).collect()}
    assert (20, "bad status") in got and (20, "bad action") in got
    assert {(1, "duplicate product"), (20, "duplicate product"), (21, "duplicate product")} <= got
    assert (2, "missing location") in got and (1, "missing location") not in got


def test_clock_values_ignore_the_session_time_zone(spark, executions):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Santiago")
    try:
        cands = spark.createDataFrame([(4,)], "job_id bigint")
        row = ledger.requeue_failed(executions, cands, "w9", NOW).where("id = 4").collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row.updated_at == NOW
