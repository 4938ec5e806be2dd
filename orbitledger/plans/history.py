"""Ready-made jobs over the job log's history and the two processors of a campaign."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orbitledger.operators import history
from orbitledger.plans.common import Tables


def attempt_history(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Every attempt of every job, rebuilt from its log."""
    return history.attempt_history(Tables(spark, tables_dir, state_dir).log_lines)


ATTEMPT_HISTORY_SQL = """
WITH o AS (
  SELECT *, starts_with(message, 'Retrying job. ') AS retry, starts_with(message, 'Update started from ') AS upd,
    row_number() OVER w AS n
  FROM log_lines WINDOW w AS (PARTITION BY job_id ORDER BY ts ASC NULLS LAST, id)),
a AS (
  SELECT *, CAST(sum(CASE WHEN n = 1 OR retry OR upd THEN 1 ELSE 0 END) OVER (PARTITION BY job_id ORDER BY n) AS INTEGER) AS attempt
  FROM o),
f AS (SELECT job_id, attempt, message, retry, upd FROM a QUALIFY row_number() OVER (PARTITION BY job_id, attempt ORDER BY n) = 1)
SELECT a.job_id, a.attempt,
  any_value(CASE WHEN f.retry THEN 'retry' WHEN f.upd THEN 'update' ELSE 'process' END) AS began,
  any_value(CASE WHEN f.retry AND strpos(f.message, ', new worker ID: ') > 0
      AND strpos(substr(f.message, strpos(f.message, ', new worker ID: ') + 17), ', attempt: ') > 0
    THEN nullif(split_part(substr(f.message, strpos(f.message, ', new worker ID: ') + 17), ', attempt: ', 1), '') END) AS worker_id,
  count(*) AS lines, min(a.ts) AS first_ts, max(a.ts) AS last_ts,
  CAST(epoch_us(max(a.ts)) - epoch_us(min(a.ts)) AS BIGINT) AS elapsed_us,
  arg_max(lower(substr(a.message, 21)), a.n) FILTER (WHERE a.message IN
    ('Final status set to FINISHED', 'Final status set to FAILED', 'Final status set to SKIPPED')) AS final_status
FROM a JOIN f ON f.job_id = a.job_id AND f.attempt = a.attempt GROUP BY a.job_id, a.attempt
"""


def ledger_log_conflicts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Jobs whose status in the ledger differs from what their log last said."""
    t = Tables(spark, tables_dir, state_dir)
    return history.ledger_log_conflicts(t.executions, t.log_lines)


LEDGER_LOG_CONFLICTS_SQL = """
WITH told AS (
  SELECT job_id, ts, id, CASE
      WHEN message IN ('Final status set to FINISHED', 'Final status set to FAILED', 'Final status set to SKIPPED')
        THEN lower(substr(message, 21))
      WHEN starts_with(message, 'Retrying job. ') OR starts_with(message, 'Update started from ') THEN 'running' END AS log_status
  FROM log_lines WHERE ts IS NOT NULL),
last AS (SELECT * FROM told WHERE log_status IS NOT NULL QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY ts DESC, id DESC) = 1)
SELECT e.id AS job_id, e.status, l.log_status, l.ts AS log_ts
FROM executions e JOIN last l ON l.job_id = e.id WHERE e.status IS DISTINCT FROM l.log_status
"""


def processor_comparison(
    spark: SparkSession, tables_dir: str, old_id: int = 1, new_id: int = 2, state_dir: str | None = None
) -> DataFrame:
    """How two processors fared on the scenes both have worked on."""
    return history.processor_comparison(Tables(spark, tables_dir, state_dir).executions, old_id, new_id)


PROCESSOR_COMPARISON_SQL = """
SELECT o.status AS old_status, n.status AS new_status, count(DISTINCT o.src_product_id) AS scenes
FROM executions o JOIN executions n ON n.src_product_id = o.src_product_id AND o.processor_id = 1 AND n.processor_id = 2
GROUP BY o.status, n.status
"""
