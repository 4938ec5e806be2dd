"""Ready-made report jobs: each reads a table folder and returns one report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitledger.functions import uri
from orbitledger.operators import quicklooks, reports
from orbitledger.plans import sql_parts as q
from orbitledger.plans.common import CAMPAIGN_NOW, Tables

# Worker whose products the products page shows in the example campaign.
EXAMPLE_WORKER = "pod-scene-worker-7f9c2"


def status_counts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Jobs per status in the ledger's status order."""
    return reports.status_counts(Tables(spark, tables_dir, state_dir).executions)


STATUS_COUNTS_SQL = """
SELECT status, CAST(count(*) AS BIGINT) AS count,
  CAST(CASE status WHEN 'running' THEN 1 WHEN 'canceled' THEN 2 WHEN 'failed' THEN 3
       WHEN 'finished' THEN 4 WHEN 'skipped' THEN 5 END AS INTEGER) AS rank
FROM executions GROUP BY status
"""


def job_durations(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """First and last log time of every job in the log."""
    return reports.job_durations(Tables(spark, tables_dir, state_dir).log_lines)


JOB_DURATIONS_SQL = """
SELECT job_id, min(ts) AS first_ts, max(ts) AS last_ts,
  CAST(epoch_us(max(ts)) - epoch_us(min(ts)) AS BIGINT) AS elapsed_us
FROM log_lines GROUP BY job_id
"""


def worker_summary(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Jobs by status per worker and when each was last seen."""
    t = Tables(spark, tables_dir, state_dir)
    return reports.worker_summary(t.executions, t.log_lines)


WORKER_SUMMARY_SQL = """
WITH last_log AS (SELECT job_id, max(ts) AS last_log FROM log_lines GROUP BY job_id)
SELECT e.worker_id,
  CAST(count(*) AS BIGINT) AS total_jobs,
  CAST(count(*) FILTER (WHERE status = 'running') AS BIGINT) AS running_jobs,
  CAST(count(*) FILTER (WHERE status = 'finished') AS BIGINT) AS finished_jobs,
  CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS failed_jobs,
  CAST(count(*) FILTER (WHERE status = 'skipped') AS BIGINT) AS skipped_jobs,
  greatest(max(e.updated_at), max(l.last_log)) AS last_seen
FROM executions e LEFT JOIN last_log l ON l.job_id = e.id
WHERE e.worker_id IS NOT NULL GROUP BY e.worker_id
"""


def _report(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir, state_dir)
    return reports.product_report(t.executions, t.scene_locations, t.log_lines)


def product_report(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Every job with an index location: source, sensing time, tile, run time, status, error."""
    return _report(spark, tables_dir, state_dir)


PRODUCT_REPORT_SQL = f"""
WITH d AS (SELECT job_id, epoch_us(max(ts)) - epoch_us(min(ts)) AS us FROM log_lines GROUP BY job_id),
r AS (
  SELECT e.id AS job_id, e.worker_id, {q.source_path('l.uri_scheme', 'l.uri_body')} AS source_path,
    {q.acquisition('l.uri_body')} AS acquisition_time, {q.tile('l.uri_body')} AS tile_name,
    CAST(floor(d.us / 1000000) AS BIGINT) AS elapsed_seconds, e.status, e.err_msg
  FROM executions e JOIN scene_locations l ON l.id = e.src_product_id
  LEFT JOIN d ON d.job_id = e.id)
SELECT job_id, worker_id, source_path, acquisition_time, tile_name,
  CASE WHEN elapsed_seconds IS NULL THEN 'N/A'
       ELSE printf('%02d:%02d', elapsed_seconds // 60, elapsed_seconds % 60) END AS total_execution_time,
  elapsed_seconds, status, err_msg
FROM r
"""


def filter_products(
    spark: SparkSession, tables_dir: str, worker_id: str = EXAMPLE_WORKER, only_failed: bool = True, state_dir: str | None = None
) -> DataFrame:
    """The products page for one worker, only failed jobs if asked for."""
    return reports.filter_products(_report(spark, tables_dir, state_dir), worker_id, only_failed)


FILTER_PRODUCTS_SQL = f"""
SELECT job_id, worker_id, source_path, acquisition_time, tile_name, total_execution_time,
  elapsed_seconds, status, coalesce(err_msg, '') AS err_msg
FROM ({PRODUCT_REPORT_SQL}) r
WHERE worker_id = '{EXAMPLE_WORKER}' AND status = 'failed'
"""


def duration_histogram(spark: SparkSession, tables_dir: str, bins: int = 50, state_dir: str | None = None) -> DataFrame:
    """Run-time histogram of timed jobs."""
    return reports.duration_histogram(_report(spark, tables_dir, state_dir), bins)


def duration_histogram_sql(bins: int) -> str:
    """Reference SQL of the run-time histogram with ``bins`` bins."""
    return f"""
WITH x AS (SELECT elapsed_seconds AS x FROM ({PRODUCT_REPORT_SQL}) r WHERE elapsed_seconds IS NOT NULL),
s AS (SELECT min(x) AS lo0, max(x) AS hi0 FROM x),
e AS (SELECT lo0, hi0,
        CASE WHEN hi0 = lo0 THEN lo0 - 0.5 ELSE CAST(lo0 AS DOUBLE) END AS a,
        CASE WHEN hi0 = lo0 THEN lo0 + 0.5 ELSE CAST(hi0 AS DOUBLE) END AS b FROM s WHERE lo0 IS NOT NULL),
c AS (SELECT CASE WHEN hi0 = lo0 THEN {bins} // 2
                  ELSE least({bins} - 1, ((x - lo0) * {bins}) // (hi0 - lo0)) END AS bin, count(*) AS n
      FROM x, e GROUP BY 1),
g AS (SELECT CAST(i AS INTEGER) AS bin FROM range({bins}) t(i))
SELECT g.bin, a + g.bin * ((b - a) / {bins}) AS lo, a + (g.bin + 1) * ((b - a) / {bins}) AS hi,
  CAST(floor(floor(a + g.bin * ((b - a) / {bins})) / 60) AS BIGINT) || ':' ||
    printf('%02d', CAST(floor(a + g.bin * ((b - a) / {bins})) AS BIGINT) % 60) AS label,
  CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM g CROSS JOIN e LEFT JOIN c ON c.bin = g.bin
"""


DURATION_HISTOGRAM_SQL = duration_histogram_sql(50)


def step_timings(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Runs and seconds per workflow step and outcome, read back from the log."""
    return reports.step_timings(Tables(spark, tables_dir, state_dir).log_lines)


STEP_TIMINGS_SQL = r"""
WITH s AS (
  SELECT regexp_extract(message, '^Step ''([^'']+)'' (succeeded in|skipped after|failed after) ([0-9]+\.[0-9]{2}) seconds\.', 1) AS step,
         split_part(regexp_extract(message, '^Step ''([^'']+)'' (succeeded in|skipped after|failed after) ([0-9]+\.[0-9]{2}) seconds\.', 2), ' ', 1) AS outcome,
         TRY_CAST(regexp_extract(message, '^Step ''([^'']+)'' (succeeded in|skipped after|failed after) ([0-9]+\.[0-9]{2}) seconds\.', 3) AS DECIMAL(12,2)) AS seconds
  FROM log_lines
  WHERE regexp_matches(message, '^Step ''([^'']+)'' (succeeded in|skipped after|failed after) ([0-9]+\.[0-9]{2}) seconds\.'))
SELECT step, outcome, CAST(count(*) AS BIGINT) AS runs, CAST(sum(seconds) AS DECIMAL(22,2)) AS total_seconds,
  CAST(max(seconds) AS DECIMAL(12,2)) AS max_seconds
FROM s GROUP BY step, outcome
"""


def products_by_worker(
    spark: SparkSession, tables_dir: str, finished_only: bool = False, state_dir: str | None = None
) -> DataFrame:
    """Every worker's jobs with the full source URI, newest update first."""
    t = Tables(spark, tables_dir, state_dir)
    workers = t.executions.select("worker_id").where(F.col("worker_id").isNotNull())
    return reports.products_by_worker(t.executions, t.scene_locations, workers, finished_only)


def products_by_worker_sql(finished_only: bool) -> str:
    """Reference SQL of the per-worker product list."""
    only = "AND e.status = 'finished'" if finished_only else ""
    return f"""
SELECT e.worker_id, e.id AS job_id, {q.full_uri('l.uri_scheme', 'l.uri_body')} AS l1c_source,
  CAST(row_number() OVER (PARTITION BY e.worker_id ORDER BY e.updated_at DESC NULLS LAST, e.id) AS INTEGER) AS rank
FROM executions e JOIN scene_locations l ON l.id = e.src_product_id
WHERE e.worker_id IS NOT NULL {only}
"""


PRODUCTS_BY_WORKER_SQL = products_by_worker_sql(False)


def job_products(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Each job's product name and output path."""
    t = Tables(spark, tables_dir, state_dir)
    return reports.job_products(t.executions, t.scene_locations)


JOB_PRODUCTS_SQL = f"""
SELECT e.id AS job_id, coalesce({q.product_name('l.uri_body')}, 'Unknown Product') AS product_name,
  nullif(e.dst_path, '') AS dst_path
FROM executions e LEFT JOIN scene_locations l ON l.id = e.src_product_id
"""


def job_detail(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The job page for all jobs at once."""
    t = Tables(spark, tables_dir, state_dir)
    return quicklooks.job_detail(t.executions, t.scene_locations, t.log_lines)


def stale_running_jobs(
    spark: SparkSession, tables_dir: str, idle_days: int = 1, now: dt.datetime = CAMPAIGN_NOW, state_dir: str | None = None,
) -> DataFrame:
    """Running jobs idle for too long."""
    t = Tables(spark, tables_dir, state_dir)
    return reports.stale_running_jobs(t.executions, t.log_lines, now, dt.timedelta(days=idle_days))


def stale_running_jobs_sql(idle_days: int) -> str:
    """Reference SQL of the stale-job finder for an idle time in days."""
    return f"""
WITH l AS (SELECT job_id, max(ts) AS last_log FROM log_lines GROUP BY job_id),
a AS (SELECT e.id AS job_id, e.worker_id, e.processor_id, e.attempts,
        greatest(e.updated_at, l.last_log) AS last_activity
      FROM executions e LEFT JOIN l ON l.job_id = e.id WHERE e.status = 'running')
SELECT job_id, worker_id, processor_id, attempts, last_activity,
  CAST(epoch_us(TIMESTAMP '{CAMPAIGN_NOW:%Y-%m-%d %H:%M:%S}') - epoch_us(last_activity) AS BIGINT) AS idle_us
FROM a WHERE last_activity < TIMESTAMP '{CAMPAIGN_NOW:%Y-%m-%d %H:%M:%S}' - INTERVAL {idle_days} DAY
"""


STALE_RUNNING_JOBS_SQL = stale_running_jobs_sql(1)


def failure_reasons(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Failed jobs per processor and error type."""
    return reports.failure_reasons(Tables(spark, tables_dir, state_dir).executions)


FAILURE_REASONS_SQL = """
SELECT processor_id,
  CASE WHEN err_msg IS NULL THEN NULL WHEN strpos(err_msg, ',') > 0 THEN substr(err_msg, 1, strpos(err_msg, ',') - 1) ELSE err_msg END AS error_type,
  CAST(count(*) AS BIGINT) AS jobs, CAST(count(DISTINCT worker_id) AS BIGINT) AS workers, max(attempts) AS max_attempts
FROM executions WHERE status = 'failed' GROUP BY 1, 2
"""


def logs_for_products(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """All log lines of the jobs run on the products of tile 32VNM."""
    t = Tables(spark, tables_dir, state_dir)
    catalog_tiles = t.scene_locations.select(
        uri.product_uri("uri_body").alias("product_uri"), uri.tile_name("uri_body").alias("tile")
    )
    uris = catalog_tiles.where(F.col("tile") == F.lit("32VNM")).select("product_uri")
    return reports.logs_for_products(t.log_lines, t.executions, t.scene_locations, uris)


LOGS_FOR_PRODUCTS_SQL = f"""
WITH loc AS (SELECT id, {q.product_uri('uri_body')} AS product_uri, {q.tile('uri_body')} AS tile FROM scene_locations),
wanted AS (SELECT DISTINCT product_uri FROM loc WHERE tile = '32VNM' AND product_uri IS NOT NULL)
SELECT loc.product_uri, e.id AS job_id, g.id AS log_id, g.ts, g.message
FROM wanted JOIN loc ON loc.product_uri = wanted.product_uri
JOIN executions e ON e.src_product_id = loc.id
JOIN log_lines g ON g.job_id = e.id
"""


def step_failure_reasons(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Failed step lines per step and error type."""
    return reports.step_failure_reasons(Tables(spark, tables_dir, state_dir).log_lines)


STEP_FAILURE_REASONS_SQL = r"""
SELECT regexp_extract(message, '^Step ''([^'']+)'' failed after [0-9]+\.[0-9]{2} seconds\. Reason: ([^,]*)', 1) AS step,
  regexp_extract(message, '^Step ''([^'']+)'' failed after [0-9]+\.[0-9]{2} seconds\. Reason: ([^,]*)', 2) AS error_type,
  CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT job_id) AS BIGINT) AS jobs
FROM log_lines
WHERE regexp_matches(message, '^Step ''([^'']+)'' failed after [0-9]+\.[0-9]{2} seconds\. Reason: ([^,]*)')
GROUP BY 1, 2
"""


def worker_throughput(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Jobs each worker ended per day, by final status."""
    return reports.worker_throughput(Tables(spark, tables_dir, state_dir).executions)


WORKER_THROUGHPUT_SQL = """
SELECT worker_id, CAST(finished_time AS DATE) AS day,
  CAST(count(*) FILTER (WHERE status = 'finished') AS BIGINT) AS finished,
  CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS failed,
  CAST(count(*) FILTER (WHERE status = 'skipped') AS BIGINT) AS skipped
FROM executions
WHERE worker_id IS NOT NULL AND finished_time IS NOT NULL AND status IN ('finished', 'failed', 'skipped')
GROUP BY 1, 2
"""


def tile_turnaround(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Finished jobs per tile and hours from indexing to finishing."""
    t = Tables(spark, tables_dir, state_dir)
    return reports.tile_turnaround(t.executions, t.scene_locations)


TILE_TURNAROUND_SQL = f"""
SELECT {q.tile('l.uri_body')} AS tile_name, CAST(count(*) AS BIGINT) AS finished_jobs,
  avg((epoch_us(e.finished_time) - epoch_us(l.added)) / 3600000000.0) AS mean_hours,
  max((epoch_us(e.finished_time) - epoch_us(l.added)) / 3600000000.0) AS max_hours
FROM executions e JOIN scene_locations l ON l.id = e.src_product_id
WHERE e.status = 'finished' AND e.finished_time IS NOT NULL AND l.added IS NOT NULL
GROUP BY 1
"""
