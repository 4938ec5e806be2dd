"""Ready-made streaming jobs over a table folder.

Each job treats the table's Parquet files in the folder as the stream's arrivals, runs the
stream until everything that has arrived is processed (``availableNow``) and returns the
resulting table. Point the same functions in :mod:`orbitledger.streaming.jobs` at a
landing folder and leave them running for continuous operation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orbitledger import schemas
from orbitledger.operators import clouds, worksets
from orbitledger.plans.clouds import CLOUD_SKIPS_SQL
from orbitledger.plans.common import Tables
from orbitledger.plans.ledger import apply_outcomes_sql
from orbitledger.plans.reports import WORKER_SUMMARY_SQL
from orbitledger.plans.worksets import BACKLOG_SQL
from orbitledger.streaming import jobs
from orbitledger.streaming.workers import LiveReports


def _stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    # As a pattern the path may be a single file as well as a folder of part files.
    return jobs.read_stream(spark, f"{tables_dir.rstrip('/')}/{{{name}.parquet}}", schemas.TABLES[name])


def stream_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged scenes without a ledger row, emitted as they are staged."""
    t = Tables(spark, tables_dir)
    run = jobs.StreamRun.fresh(spark, "backlog")
    jobs.start_backlog(_stream(spark, tables_dir, "staged_locations"), t.executions, run)
    return spark.read.schema(worksets.BACKLOG_SCHEMA).parquet(run.output)


def _apply_stream(spark: SparkSession, tables_dir: str) -> jobs.LedgerStream:
    run = jobs.StreamRun.fresh(spark, "outcomes")
    target = jobs.LedgerStream(Tables(spark, tables_dir).executions, run.output)
    jobs.start_outcomes(_stream(spark, tables_dir, "outcomes"), target, run.checkpoint)
    return target


def stream_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger after applying the arriving reports; per job the valid one with the lowest ``seq``."""
    return _apply_stream(spark, tables_dir).current_ledger()


def stream_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status counts of the ledger as published after the last batch of reports."""
    return _apply_stream(spark, tables_dir).status_counts()


def stream_job_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last log time and line count per job, kept current from the log stream."""
    run = jobs.StreamRun.fresh(spark, "job_activity")
    jobs.start_activity(_stream(spark, tables_dir, "log_lines"), run)
    return jobs.current_activity(spark, run)


def stream_worker_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs by status per worker and when each was last seen, kept current by worker reports and log lines."""
    name = "worker_summary"
    reports_run, lines_run = jobs.StreamRun.fresh(spark, f"{name}/reports"), jobs.StreamRun.fresh(spark, f"{name}/lines")
    ledger = jobs.LedgerStream(Tables(spark, tables_dir).executions, reports_run.output)
    live = LiveReports(ledger, lines_run, jobs.StreamRun.fresh(spark, name).output)
    live.start_reports(_stream(spark, tables_dir, "outcomes"), reports_run.checkpoint)
    live.start_lines(_stream(spark, tables_dir, "log_lines"))
    return live.worker_summary()


def stream_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log table stored from the arriving lines, once per id; invalid lines quarantined."""
    run = jobs.StreamRun.fresh(spark, "log_ingest")
    table, quarantine = f"{run.output}/log_lines", f"{run.output}/quarantine"
    jobs.start_log_ingest(_stream(spark, tables_dir, "log_lines"), table, quarantine, run.checkpoint)
    return spark.read.schema(schemas.LOG_LINES).parquet(table)


def stream_cloud_skips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage rows extracted from the arriving skip lines."""
    t = Tables(spark, tables_dir)
    run = jobs.StreamRun.fresh(spark, "cloud_skips")
    jobs.start_cloud_skips(_stream(spark, tables_dir, "log_lines"), t.executions, t.staged_locations, run)
    columns = clouds.cloud_skips(t.log_lines, t.executions, t.staged_locations).schema
    return spark.read.schema(columns).parquet(run.output)


STREAM_BACKLOG_SQL = BACKLOG_SQL
STREAM_OUTCOMES_SQL = apply_outcomes_sql("o.seq")
STREAM_STATUS_COUNTS_SQL = f"""
SELECT status, CAST(count(*) AS BIGINT) AS count,
  CAST(CASE status WHEN 'running' THEN 1 WHEN 'canceled' THEN 2 WHEN 'failed' THEN 3
       WHEN 'finished' THEN 4 WHEN 'skipped' THEN 5 END AS INTEGER) AS rank
FROM ({STREAM_OUTCOMES_SQL}) l GROUP BY status
"""
STREAM_WORKER_SUMMARY_SQL = WORKER_SUMMARY_SQL.replace("FROM executions e", f"FROM ({STREAM_OUTCOMES_SQL}) e")
STREAM_JOB_ACTIVITY_SQL = """
SELECT job_id, min(ts) AS first_ts, max(ts) AS last_ts,
  CAST(epoch_us(max(ts)) - epoch_us(min(ts)) AS BIGINT) AS elapsed_us, CAST(count(*) AS BIGINT) AS lines
FROM log_lines GROUP BY job_id
"""
STREAM_LOG_INGEST_SQL = """
SELECT DISTINCT id, job_id, message, ts FROM log_lines WHERE job_id IS NOT NULL AND message IS NOT NULL
"""
STREAM_CLOUD_SKIPS_SQL = CLOUD_SKIPS_SQL
