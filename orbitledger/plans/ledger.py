"""Ready-made ledger jobs: claims, report application, requeues, hand-overs, audits.

Every job that changes the ledger reads the current ledger and log of ``state_dir``, writes
the next ones beside them and publishes both together (see
:mod:`orbitledger.sources.versions`), so the next job on the same ``state_dir`` builds on it.
Without a ``state_dir`` a job starts from the tables as given and its changes stay private.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitledger.functions import uri
from orbitledger.operators import ledger as lg
from orbitledger.operators import reports
from orbitledger.operators import worksets as w
from orbitledger.operators.ordering import with_fresh_ids
from orbitledger.plans import sql_parts as q
from orbitledger.plans.common import CAMPAIGN_NOW, CAMPAIGN_WORKER, Tables
from orbitledger.plans.worksets import (
    BATCH_SIZE,
    PATTERN,
    next_batch_sql,
    reprocess_candidates_sql,
    retry_candidates_sql,
)
from orbitledger.sources.tables import write_snapshot

CLAIM_SIZE = 500
NOW_SQL = f"TIMESTAMP '{CAMPAIGN_NOW:%Y-%m-%d %H:%M:%S}'"
LEDGER_SQL_COLUMNS = ", ".join(lg.LEDGER_COLUMNS)


def log_rows(logs: DataFrame, lines: DataFrame) -> DataFrame:
    """``job_id, ts, message`` lines as rows of the log, with fresh ids above its largest."""
    order = [F.col("job_id").asc(), F.col("ts").asc(), F.col("message").asc()]
    numbered = with_fresh_ids(lines.select("job_id", "ts", "message"), "id", lg.max_id(logs), order)
    return numbered.select("id", "job_id", "message", "ts")


def publish_ledger(t: Tables, job: str, ledger: DataFrame, lines: DataFrame | None = None, **added: DataFrame) -> DataFrame:
    """Make the next ledger, new log lines and other added rows current; returns the ledger."""
    if lines is not None:
        added["log_lines"] = log_rows(t.log_lines, lines)
    t.publish(job, {"executions": ledger}, added)
    return t.executions


# ---------------------------------------------------------------- steps on the current tables


def open_next_scenes(t: Tables, processor_id: int, worker_id: str, n: int, now: dt.datetime, pattern: str, job: str) -> DataFrame:
    """Open jobs for the next ``n`` new scenes; returns one row per claimed scene."""
    backlog = w.backlog(t.staged_locations, t.executions, pattern)
    batch = write_snapshot(w.next_batch(w.gate_feed(backlog, t.settings), n), "claim_batches")
    # A deleted job leaves its lines in the log, so its id must not come back.
    logged = lg.max_id(t.log_lines, "job_id")
    opened = write_snapshot(lg.new_jobs(t.executions, batch, processor_id, worker_id, now, logged), "opened_jobs")
    t.publish(job, added={"executions": opened})
    opened = opened.select(F.col("id").alias("job_id"), "src_product_id", "processor_id", "worker_id")
    return opened.join(batch.select("src_product_id", "product_uri"), "src_product_id").select(
        "job_id", "src_product_id", "product_uri", "processor_id", "worker_id"
    )


def _retry(
    t: Tables, processor_id: int, worker_id: str, n: int | None, retry_limit: int | None, now: dt.datetime, job: str
) -> DataFrame:
    """Requeue failed jobs, fewest attempts first; returns ``job_id, product_uri, attempts``."""
    if n is None:
        chosen = w.retry_pool(t.executions, t.staged_locations, processor_id, retry_limit)
    else:
        chosen = w.retry_candidates(t.executions, t.staged_locations, processor_id, n, retry_limit)
    chosen = write_snapshot(chosen.select("job_id", "product_uri"), "claims")
    lines = lg.requeue_log_lines(t.executions, chosen, worker_id, now)
    ledger = publish_ledger(t, job, lg.requeue_failed(t.executions, chosen, worker_id, now), lines)
    return chosen.join(ledger.select(F.col("id").alias("job_id"), "attempts"), "job_id")


def _hand_over(
    t: Tables, old_id: int, new_id: int, worker_id: str, n: int | None, now: dt.datetime, deleting: bool, job: str
) -> DataFrame:
    """Hand jobs to another processor; returns ``job_id, product_uri, old_prod_uri``."""
    if n is None:
        chosen = w.reprocess_pool(t.executions, t.staged_locations, old_id, new_id)
    else:
        chosen = w.reprocess_candidates(t.executions, t.staged_locations, old_id, new_id, n)
    chosen = write_snapshot(chosen.select("job_id", "product_uri", "old_prod_uri"), "claims")
    lines = lg.reassign_log_lines(t.executions, chosen, new_id, now)
    publish_ledger(t, job, lg.reassign_processor(t.executions, chosen, new_id, worker_id, now, deleting), lines)
    return chosen


def _apply(t: Tables, job: str) -> DataFrame:
    """Apply the worker reports; the refused ones are kept with their reason."""
    judged = write_snapshot(lg.judge_outcomes(t.executions, t.outcomes), "judged_outcomes")
    applied, refused = judged.where(F.col("reason").isNull()).drop("reason"), judged.where(F.col("reason").isNotNull())
    lines = lg.outcome_log_lines(applied)
    return publish_ledger(t, job, lg.apply_winners(t.executions, applied), lines, rejected_outcomes=refused)


def _release(t: Tables, idle_days: int, now: dt.datetime, job: str) -> DataFrame:
    stale = reports.stale_running_jobs(t.executions, t.log_lines, now, dt.timedelta(days=idle_days))
    stale = write_snapshot(stale.select("job_id"), "stale_jobs")
    failed = stale.select("job_id", F.lit("failed").alias("status"), uri.wall_clock(now).alias("ts"))
    return publish_ledger(t, job, lg.release_stale(t.executions, stale, now), lg.outcome_log_lines(failed))


# ---------------------------------------------------------------- jobs


def open_jobs(
    spark: SparkSession, tables_dir: str, processor_id: int = 1, worker_id: str = CAMPAIGN_WORKER, n: int = BATCH_SIZE,
    now: dt.datetime = CAMPAIGN_NOW, pattern: str = PATTERN, state_dir: str | None = None,
) -> DataFrame:
    """Open running jobs for the next new scenes; returns the next ledger."""
    t = Tables(spark, tables_dir, state_dir)
    open_next_scenes(t, processor_id, worker_id, n, now, pattern, "open_jobs")
    return t.executions


def claim_new_work(
    spark: SparkSession, tables_dir: str, processor_id: int = 1, worker_id: str = CAMPAIGN_WORKER, n: int = BATCH_SIZE,
    now: dt.datetime = CAMPAIGN_NOW, pattern: str = PATTERN, state_dir: str | None = None,
) -> DataFrame:
    """Claim the next new scenes for a processor while the feed is on."""
    t = Tables(spark, tables_dir, state_dir)
    return open_next_scenes(t, processor_id, worker_id, n, now, pattern, "claim_new_work")


def claim_retries(
    spark: SparkSession, tables_dir: str, processor_id: int = 1, worker_id: str = CAMPAIGN_WORKER, n: int = CLAIM_SIZE,
    retry_limit: int | None = None, now: dt.datetime = CAMPAIGN_NOW, state_dir: str | None = None,
) -> DataFrame:
    """Claim a processor's first failed jobs for another attempt and log each retry."""
    return _retry(Tables(spark, tables_dir, state_dir), processor_id, worker_id, n, retry_limit, now, "claim_retries")


def requeue_failed(
    spark: SparkSession, tables_dir: str, processor_id: int = 1, worker_id: str = CAMPAIGN_WORKER,
    retry_limit: int | None = None, now: dt.datetime = CAMPAIGN_NOW, state_dir: str | None = None,
) -> DataFrame:
    """Requeue every retryable failed job of a processor; returns the next ledger."""
    t = Tables(spark, tables_dir, state_dir)
    _retry(t, processor_id, worker_id, None, retry_limit, now, "requeue_failed")
    return t.executions


def requeue_log_lines(
    spark: SparkSession, tables_dir: str, processor_id: int = 1, worker_id: str = CAMPAIGN_WORKER, now: dt.datetime = CAMPAIGN_NOW
) -> DataFrame:
    """The retry lines of every requeued job of a processor."""
    t = Tables(spark, tables_dir)
    return lg.requeue_log_lines(t.executions, w.retry_pool(t.executions, t.staged_locations, processor_id), worker_id, now)


def claim_reprocessing(
    spark: SparkSession, tables_dir: str, old_id: int = 1, new_id: int = 3, worker_id: str = CAMPAIGN_WORKER,
    n: int = CLAIM_SIZE, now: dt.datetime = CAMPAIGN_NOW, state_dir: str | None = None,
) -> DataFrame:
    """Hand the first jobs of one processor to another for update."""
    return _hand_over(Tables(spark, tables_dir, state_dir), old_id, new_id, worker_id, n, now, False, "claim_reprocessing")


def claim_deletions(
    spark: SparkSession, tables_dir: str, old_id: int = 2, new_id: int = 3, worker_id: str = CAMPAIGN_WORKER,
    n: int = CLAIM_SIZE, now: dt.datetime = CAMPAIGN_NOW, state_dir: str | None = None,
) -> DataFrame:
    """Hand the first jobs of one processor to another to delete their outputs."""
    return _hand_over(Tables(spark, tables_dir, state_dir), old_id, new_id, worker_id, n, now, True, "claim_deletions")


def reassign_processor(
    spark: SparkSession, tables_dir: str, old_id: int = 1, new_id: int = 3, worker_id: str = CAMPAIGN_WORKER,
    now: dt.datetime = CAMPAIGN_NOW, state_dir: str | None = None,
) -> DataFrame:
    """Hand every reprocessable job of one processor to another; returns the next ledger."""
    t = Tables(spark, tables_dir, state_dir)
    _hand_over(t, old_id, new_id, worker_id, None, now, False, "reassign_processor")
    return t.executions


def reassign_log_lines(
    spark: SparkSession, tables_dir: str, old_id: int = 1, new_id: int = 3, now: dt.datetime = CAMPAIGN_NOW
) -> DataFrame:
    """The hand-over lines of every job moved from one processor to another."""
    t = Tables(spark, tables_dir)
    return lg.reassign_log_lines(t.executions, w.reprocess_pool(t.executions, t.staged_locations, old_id, new_id), new_id, now)


def drop_deleted(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The ledger without rows whose deletion has finished."""
    t = Tables(spark, tables_dir, state_dir)
    return publish_ledger(t, "drop_deleted", lg.drop_deleted(t.executions))


def apply_outcomes(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Apply the worker reports to the ledger; rejects and final-status lines are stored too."""
    return _apply(Tables(spark, tables_dir, state_dir), "apply_outcomes")


def release_stale_jobs(
    spark: SparkSession, tables_dir: str, idle_days: int = 180, now: dt.datetime = CAMPAIGN_NOW, state_dir: str | None = None
) -> DataFrame:
    """Fail running jobs without any activity for too long; returns the next ledger."""
    return _release(Tables(spark, tables_dir, state_dir), idle_days, now, "release_stale_jobs")


def rejected_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every worker report the guard refuses, with the reason."""
    t = Tables(spark, tables_dir)
    return lg.rejected_outcomes(t.executions, t.outcomes)


def outcome_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final-status line of every applied report."""
    t = Tables(spark, tables_dir)
    return lg.outcome_log_lines(lg.winning_outcomes(t.executions, t.outcomes))


def ledger_audit(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Every ledger row that breaks a rule, with the problem."""
    t = Tables(spark, tables_dir, state_dir)
    return lg.ledger_audit(t.executions, t.scene_locations)


def append_logs(
    spark: SparkSession, tables_dir: str, lines: DataFrame, now: dt.datetime = CAMPAIGN_NOW, state_dir: str | None = None
) -> DataFrame:
    """Append new lines (``job_id, message``) to the current log; returns the whole log.

    Lines without a job or text are refused and kept as table ``rejected_log_lines``.
    """
    t = Tables(spark, tables_dir, state_dir)
    rows, rejected = lg.new_log_rows(t.log_lines, lines, now)
    t.publish("append_logs", added={"log_lines": rows, "rejected_log_lines": rejected})
    return t.log_lines


# ---------------------------------------------------------------- a day of the campaign


def _day_steps(now: dt.datetime) -> list[tuple[str, Callable[[Tables, str], object]]]:
    """The example day: what runs in turn, each on what the one before has left."""
    return [
        ("take in reports", lambda t, job: _apply(t, job)),
        ("free stuck jobs", lambda t, job: _release(t, 180, now, job)),
        ("drop deleted jobs", lambda t, job: publish_ledger(t, job, lg.drop_deleted(t.executions))),
        ("retry", lambda t, job: _retry(t, 1, "night-a", None, 4, now, job)),
        ("hand over", lambda t, job: _hand_over(t, 2, 3, "night-b", 200, now, False, job)),
        ("claim for processor 1", lambda t, job: open_next_scenes(t, 1, "night-c", 150, now, PATTERN, job)),
        ("claim for processor 2", lambda t, job: open_next_scenes(t, 2, "night-d", 150, now, PATTERN, job)),
    ]


def run_day(t: Tables, steps: list[tuple[str, Callable[[Tables, str], object]]], day: str) -> Tables:
    """Run named steps in turn. Steps of ``day`` that the state already holds are not repeated."""
    for name, step in steps:
        job = f"{day}: {name}"
        if job not in t.jobs:
            step(t, job)
    return t


def campaign_day(
    spark: SparkSession, tables_dir: str, now: dt.datetime = CAMPAIGN_NOW, state_dir: str | None = None
) -> DataFrame:
    """Reports, stuck jobs, retries, hand-overs and new scenes of one day; returns the ledger after it."""
    return run_day(Tables(spark, tables_dir, state_dir), _day_steps(now), f"{now:%Y-%m-%d}").executions


def campaign_day_log(
    spark: SparkSession, tables_dir: str, now: dt.datetime = CAMPAIGN_NOW, state_dir: str | None = None
) -> DataFrame:
    """The job log as it stands after one day of the campaign."""
    return run_day(Tables(spark, tables_dir, state_dir), _day_steps(now), f"{now:%Y-%m-%d}").log_lines


# ---------------------------------------------------------------- reference SQL

def _opened_sql(processor_id: int, n: int) -> str:
    return f"""
SELECT greatest((SELECT max(id) FROM executions), (SELECT max(job_id) FROM log_lines)) + row_number() OVER (ORDER BY b.src_product_id) AS id,
  CAST({processor_id} AS INTEGER) AS processor_id, '{CAMPAIGN_WORKER}' AS worker_id, 'process' AS action,
  b.src_product_id, CAST(NULL AS VARCHAR) AS dst_path, 'running' AS status, CAST(1 AS INTEGER) AS attempts,
  {NOW_SQL} AS start_time, CAST(NULL AS TIMESTAMP) AS finished_time, {NOW_SQL} AS updated_at,
  CAST(NULL AS VARCHAR) AS err_msg, b.product_uri
FROM ({next_batch_sql(n)}) b
WHERE NOT EXISTS (SELECT 1 FROM executions e WHERE e.processor_id = {processor_id} AND e.src_product_id = b.src_product_id)
"""

OPEN_JOBS_SQL = f"""
SELECT {LEDGER_SQL_COLUMNS} FROM executions
UNION ALL SELECT {LEDGER_SQL_COLUMNS} FROM ({_opened_sql(1, BATCH_SIZE)}) o
"""

CLAIM_NEW_WORK_SQL = f"""
SELECT id AS job_id, src_product_id, product_uri, processor_id, worker_id FROM ({_opened_sql(1, BATCH_SIZE)}) o
"""

CLAIM_RETRIES_SQL = f"""
SELECT job_id, product_uri, CAST(coalesce(attempts, 0) + 1 AS INTEGER) AS attempts
FROM ({retry_candidates_sql(1)}) r WHERE rank <= {CLAIM_SIZE}
"""


def _retry_ids_sql(processor_id: int) -> str:
    return f"SELECT job_id FROM ({retry_candidates_sql(processor_id)}) r"

REQUEUE_FAILED_SQL = f"""
SELECT id, processor_id,
  CASE WHEN c THEN '{CAMPAIGN_WORKER}' ELSE worker_id END AS worker_id, action, src_product_id, dst_path,
  CASE WHEN c THEN 'running' ELSE status END AS status,
  CAST(CASE WHEN c THEN coalesce(attempts, 0) + 1 ELSE attempts END AS INTEGER) AS attempts,
  start_time, finished_time, CASE WHEN c THEN {NOW_SQL} ELSE updated_at END AS updated_at, err_msg
FROM (SELECT *, id IN ({_retry_ids_sql(1)}) AS c FROM executions) e
"""

REQUEUE_LOG_LINES_SQL = f"""
SELECT id AS job_id, {NOW_SQL} AS ts,
  'Retrying job. Old worker ID: ' || coalesce(worker_id, '') || ', new worker ID: {CAMPAIGN_WORKER}, attempt: '
    || CAST(coalesce(attempts, 0) + 1 AS VARCHAR) AS message
FROM executions WHERE id IN ({_retry_ids_sql(1)})
"""

CLAIM_REPROCESSING_SQL = f"""
SELECT job_id, product_uri, old_prod_uri FROM ({reprocess_candidates_sql(1, 3)}) r WHERE rank <= {CLAIM_SIZE}
"""

CLAIM_DELETIONS_SQL = f"""
SELECT job_id, product_uri, old_prod_uri FROM ({reprocess_candidates_sql(2, 3)}) r WHERE rank <= {CLAIM_SIZE}
"""


def _reprocess_ids_sql(old_id: int, new_id: int) -> str:
    return f"SELECT job_id FROM ({reprocess_candidates_sql(old_id, new_id)}) r"

REASSIGN_PROCESSOR_SQL = f"""
SELECT id, CAST(CASE WHEN c THEN 3 ELSE processor_id END AS INTEGER) AS processor_id,
  CASE WHEN c THEN '{CAMPAIGN_WORKER}' ELSE worker_id END AS worker_id,
  CASE WHEN c THEN 'update' ELSE action END AS action, src_product_id, dst_path,
  CASE WHEN c THEN 'running' ELSE status END AS status,
  CAST(CASE WHEN c THEN 1 ELSE attempts END AS INTEGER) AS attempts,
  start_time, finished_time, CASE WHEN c THEN {NOW_SQL} ELSE updated_at END AS updated_at, err_msg
FROM (SELECT *, id IN ({_reprocess_ids_sql(1, 3)}) AS c FROM executions) e
"""

REASSIGN_LOG_LINES_SQL = f"""
SELECT id AS job_id, {NOW_SQL} AS ts, 'Update started from ' || CAST(processor_id AS VARCHAR) || ' to 3' AS message
FROM executions WHERE id IN ({_reprocess_ids_sql(1, 3)})
"""

DROP_DELETED_SQL = """
SELECT * FROM executions WHERE NOT coalesce(action = 'delete' AND status = 'finished', false)
"""


def winning_outcomes_sql(order: str = "o.ts, o.seq") -> str:
    """Reference SQL of the report applied per job, first valid one by ``order``."""
    return f"""
SELECT * FROM (
  SELECT o.*, row_number() OVER (PARTITION BY o.job_id ORDER BY {order}) AS pick
  FROM (SELECT DISTINCT seq, job_id, processor_id, status, detail, ts FROM outcomes) o
  JOIN executions e ON e.id = o.job_id AND e.processor_id = o.processor_id AND e.status = 'running') v
WHERE pick = 1
"""

WINNING_OUTCOMES_SQL = winning_outcomes_sql()


def apply_outcomes_sql(order: str = "o.ts, o.seq") -> str:
    """Reference SQL of the ledger after applying the reports, first valid one by ``order``."""
    return f"""
SELECT e.id, e.processor_id, e.worker_id, e.action, e.src_product_id,
  CASE WHEN w.seq IS NOT NULL AND w.status = 'finished' THEN w.detail ELSE e.dst_path END AS dst_path,
  coalesce(w.status, e.status) AS status, e.attempts, e.start_time,
  CASE WHEN w.seq IS NOT NULL THEN w.ts ELSE e.finished_time END AS finished_time,
  CASE WHEN w.seq IS NOT NULL THEN w.ts ELSE e.updated_at END AS updated_at,
  CASE WHEN w.seq IS NOT NULL AND w.status <> 'finished' THEN coalesce(w.detail, '') ELSE e.err_msg END AS err_msg
FROM executions e LEFT JOIN ({winning_outcomes_sql(order)}) w ON w.job_id = e.id
"""

APPLY_OUTCOMES_SQL = apply_outcomes_sql()

REJECTED_OUTCOMES_SQL = f"""
SELECT o.seq, o.job_id, o.processor_id, o.status, o.detail, o.ts,
  CASE WHEN e.id IS NULL THEN 'unknown job' WHEN e.processor_id <> o.processor_id THEN 'other processor'
       ELSE 'not running' END AS reason
FROM (SELECT DISTINCT seq, job_id, processor_id, status, detail, ts FROM outcomes) o
LEFT JOIN executions e ON e.id = o.job_id
WHERE o.seq NOT IN (SELECT seq FROM ({WINNING_OUTCOMES_SQL}) w)
"""

OUTCOME_LOG_LINES_SQL = f"""
SELECT job_id, ts, 'Final status set to ' || upper(status) AS message FROM ({WINNING_OUTCOMES_SQL}) w
"""

LEDGER_AUDIT_SQL = """
SELECT id AS job_id, 'bad status' AS problem FROM executions
  WHERE status IS NULL OR status NOT IN ('running', 'canceled', 'failed', 'finished', 'skipped')
UNION ALL SELECT id, 'bad action' FROM executions
  WHERE action IS NOT NULL AND action NOT IN ('process', 'update', 'delete')
UNION ALL SELECT id, 'duplicate product' FROM executions e
  WHERE (SELECT count(*) FROM executions x WHERE x.processor_id = e.processor_id AND x.src_product_id = e.src_product_id) > 1
UNION ALL SELECT id, 'missing location' FROM executions e
  WHERE NOT EXISTS (SELECT 1 FROM scene_locations l WHERE l.id = e.src_product_id)
"""

RELEASE_STALE_JOBS_SQL = f"""
SELECT e.id, e.processor_id, e.worker_id, e.action, e.src_product_id, e.dst_path,
  CASE WHEN s THEN 'failed' ELSE status END AS status, attempts, start_time,
  CASE WHEN s THEN {NOW_SQL} ELSE finished_time END AS finished_time,
  CASE WHEN s THEN {NOW_SQL} ELSE updated_at END AS updated_at,
  CASE WHEN s THEN 'TimeoutError,no activity' ELSE err_msg END AS err_msg
FROM (SELECT x.*, x.status = 'running'
        AND greatest(x.updated_at, coalesce(l.last_log, x.updated_at)) < {NOW_SQL} - INTERVAL 180 DAY AS s
      FROM executions x LEFT JOIN (SELECT job_id, max(ts) AS last_log FROM log_lines GROUP BY job_id) l ON l.job_id = x.id) e
"""
