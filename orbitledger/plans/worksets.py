"""Ready-made work-set jobs: what to process, retry or reprocess next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orbitledger.operators import dealing
from orbitledger.operators import worksets as w
from orbitledger.plans import sql_parts as q
from orbitledger.plans.common import PROCESSORS, Tables

PATTERN = "MSIL1C"
BATCH_SIZE = 1000
LIST_SIZE = 100
RETRY_PROCESSOR = 1
OLD_PROCESSOR, NEW_PROCESSOR = 1, 3


def _feed(t: Tables) -> DataFrame:
    return w.gate_feed(w.backlog(t.staged_locations, t.executions, PATTERN), t.settings)


def backlog(spark: SparkSession, tables_dir: str, pattern: str = PATTERN, state_dir: str | None = None) -> DataFrame:
    """Staged Level-1C scenes that no processor has touched."""
    t = Tables(spark, tables_dir, state_dir)
    return w.backlog(t.staged_locations, t.executions, pattern)


def _backlog_sql(pattern: str) -> str:
    return f"""
SELECT id AS src_product_id, {q.product_uri('uri_body')} AS product_uri, {q.tile('uri_body')} AS tile_name,
  {q.acquisition('uri_body')} AS acquisition_time
FROM (SELECT DISTINCT id, uri_body FROM staged_locations WHERE uri_body LIKE '%{pattern}%') s
WHERE id NOT IN (SELECT src_product_id FROM executions)
"""


BACKLOG_SQL = _backlog_sql(PATTERN)


def backlog_by_processor(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per processor, the staged scenes it has not touched."""
    t = Tables(spark, tables_dir, state_dir)
    return w.backlog_by_processor(t.staged_locations, t.executions, PROCESSORS, PATTERN)


BACKLOG_BY_PROCESSOR_SQL = f"""
SELECT CAST(p.pid AS INTEGER) AS processor_id, s.id AS src_product_id, {q.product_uri('s.uri_body')} AS product_uri,
  {q.tile('s.uri_body')} AS tile_name, {q.acquisition('s.uri_body')} AS acquisition_time
FROM (SELECT DISTINCT id, uri_body FROM staged_locations WHERE uri_body LIKE '%{PATTERN}%') s
CROSS JOIN (VALUES {', '.join(f'({p})' for p in PROCESSORS)}) p(pid)
WHERE NOT EXISTS (SELECT 1 FROM executions e WHERE e.processor_id = p.pid AND e.src_product_id = s.id)
"""



def balanced_batches(
    spark: SparkSession, tables_dir: str, workers: int = 8, pattern: str = PATTERN, state_dir: str | None = None
) -> DataFrame:
    """The whole backlog dealt out to workers so that all finish at about the same time."""
    t = Tables(spark, tables_dir, state_dir)
    return dealing.balanced_batches(t.staged_locations, t.executions, t.log_lines, workers, pattern)


_POWER_ON_SQL = (
    "EXISTS (SELECT 1 FROM settings WHERE variable_name = 'power' AND CASE WHEN json_valid(value) "
    "THEN json_type(value) = 'VARCHAR' AND json_extract_string(value, '$') = 'on' ELSE false END)"
)


def gate_feed(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The backlog, while the feed switch is on."""
    return _feed(Tables(spark, tables_dir, state_dir))


GATE_FEED_SQL = f"SELECT * FROM ({BACKLOG_SQL}) b WHERE {_POWER_ON_SQL}"


def next_batch(spark: SparkSession, tables_dir: str, n: int = BATCH_SIZE, state_dir: str | None = None) -> DataFrame:
    """The next batch of new scenes, tile by tile, newest first."""
    return w.next_batch(_feed(Tables(spark, tables_dir, state_dir)), n)


def next_batch_sql(n: int) -> str:
    """Reference SQL of the next batch of ``n`` new scenes."""
    return f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY tile_name ASC NULLS LAST, acquisition_time DESC NULLS LAST, src_product_id) AS INTEGER) AS rank,
    src_product_id, product_uri, tile_name, acquisition_time
  FROM ({GATE_FEED_SQL}) g) r WHERE rank <= {n}
"""


NEXT_BATCH_SQL = next_batch_sql(BATCH_SIZE)

# The example priority: newest sensing first, then tile.
PRIORITY = (("acquisition_time", "desc"), ("tile_name", "asc"))


def next_batch_by_priority(
    spark: SparkSession, tables_dir: str, n: int = LIST_SIZE, state_dir: str | None = None,
) -> DataFrame:
    """The next new scenes, newest sensing first across all tiles."""
    return w.next_batch(_feed(Tables(spark, tables_dir, state_dir)), n, w.priority_from(PRIORITY))


NEXT_BATCH_BY_PRIORITY_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY acquisition_time DESC NULLS LAST, tile_name ASC NULLS LAST, src_product_id) AS INTEGER) AS rank,
    src_product_id, product_uri, tile_name, acquisition_time
  FROM ({GATE_FEED_SQL}) g) r WHERE rank <= {LIST_SIZE}
"""


def retry_candidates(
    spark: SparkSession, tables_dir: str, processor_id: int = RETRY_PROCESSOR, n: int | None = None, retry_limit: int | None = None, state_dir: str | None = None,
) -> DataFrame:
    """A processor's failed jobs on staged scenes, fewest attempts first."""
    t = Tables(spark, tables_dir, state_dir)
    return w.retry_candidates(t.executions, t.staged_locations, processor_id, n, retry_limit).select(
        "rank", "job_id", "product_uri", "attempts"
    )


def retry_candidates_sql(processor_id: int, retry_limit: int | None = None) -> str:
    """Reference SQL of the retry candidates of a processor."""
    limit = f"AND coalesce(e.attempts, 0) < {retry_limit}" if retry_limit is not None else ""
    return f"""
SELECT CAST(row_number() OVER (ORDER BY e.attempts ASC NULLS LAST, e.id) AS INTEGER) AS rank,
  e.id AS job_id, {q.product_uri('s.uri_body')} AS product_uri, e.attempts
FROM executions e JOIN (SELECT DISTINCT id, uri_body FROM staged_locations) s ON s.id = e.src_product_id
WHERE e.processor_id = {processor_id} AND e.status = 'failed' {limit}
"""


RETRY_CANDIDATES_SQL = retry_candidates_sql(RETRY_PROCESSOR)


def reprocess_candidates(
    spark: SparkSession, tables_dir: str, old_id: int = OLD_PROCESSOR, new_id: int = NEW_PROCESSOR, n: int | None = None, state_dir: str | None = None,
) -> DataFrame:
    """Jobs of one processor that another should redo."""
    t = Tables(spark, tables_dir, state_dir)
    return w.reprocess_candidates(t.executions, t.staged_locations, old_id, new_id, n).select(
        "rank", "job_id", "product_uri", "old_prod_uri"
    )


def reprocess_candidates_sql(old_id: int, new_id: int) -> str:
    """Reference SQL of the reprocessing candidates from ``old_id`` to ``new_id``."""
    return f"""
SELECT CAST(row_number() OVER (ORDER BY e.id) AS INTEGER) AS rank, e.id AS job_id,
  {q.product_uri('s.uri_body')} AS product_uri, nullif(e.dst_path, '') AS old_prod_uri
FROM executions e JOIN (SELECT DISTINCT id, uri_body FROM staged_locations) s ON s.id = e.src_product_id
WHERE e.processor_id = {old_id}
  AND NOT EXISTS (SELECT 1 FROM executions n WHERE n.processor_id = {new_id} AND n.src_product_id = e.src_product_id)
"""


REPROCESS_CANDIDATES_SQL = reprocess_candidates_sql(OLD_PROCESSOR, NEW_PROCESSOR)


def work_list(
    spark: SparkSession, tables_dir: str, processor_id: int = RETRY_PROCESSOR, old_id: int = OLD_PROCESSOR, new_id: int = NEW_PROCESSOR, n: int = LIST_SIZE, state_dir: str | None = None,
) -> DataFrame:
    """Process, retry and update work in one shape."""
    t = Tables(spark, tables_dir, state_dir)
    return w.work_list(
        ["process", "retry", "update"],
        staged=t.staged_locations, executions=t.executions, settings=t.settings, n=n,
        processor_id=processor_id, old_id=old_id, new_id=new_id, pattern=PATTERN,
    )


def _retry_rows_sql() -> str:
    return f"""
SELECT 'retry' AS action, rank, job_id, src_product_id, product_uri, CAST(NULL AS VARCHAR) AS old_prod_uri FROM (
  SELECT CAST(row_number() OVER (ORDER BY e.attempts ASC NULLS LAST, e.id) AS INTEGER) AS rank,
    e.id AS job_id, e.src_product_id, {q.product_uri('s.uri_body')} AS product_uri
  FROM executions e JOIN (SELECT DISTINCT id, uri_body FROM staged_locations) s ON s.id = e.src_product_id
  WHERE e.processor_id = {RETRY_PROCESSOR} AND e.status = 'failed') r WHERE rank <= {LIST_SIZE}
"""


def _update_rows_sql() -> str:
    return f"""
SELECT 'update' AS action, rank, job_id, src_product_id, product_uri, old_prod_uri FROM (
  SELECT CAST(row_number() OVER (ORDER BY e.id) AS INTEGER) AS rank, e.id AS job_id, e.src_product_id,
    {q.product_uri('s.uri_body')} AS product_uri, nullif(e.dst_path, '') AS old_prod_uri
  FROM executions e JOIN (SELECT DISTINCT id, uri_body FROM staged_locations) s ON s.id = e.src_product_id
  WHERE e.processor_id = {OLD_PROCESSOR}
    AND NOT EXISTS (SELECT 1 FROM executions n WHERE n.processor_id = {NEW_PROCESSOR} AND n.src_product_id = e.src_product_id)
  ) r WHERE rank <= {LIST_SIZE}
"""


WORK_LIST_SQL = f"""
SELECT 'process' AS action, rank, CAST(NULL AS BIGINT) AS job_id, src_product_id, product_uri, CAST(NULL AS VARCHAR) AS old_prod_uri
FROM ({next_batch_sql(LIST_SIZE)}) p
UNION ALL {_retry_rows_sql()}
UNION ALL {_update_rows_sql()}
"""


def backlog_by_tile(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Pending new scenes per tile."""
    t = Tables(spark, tables_dir, state_dir)
    return w.backlog_by_tile(w.backlog(t.staged_locations, t.executions, PATTERN))


BACKLOG_BY_TILE_SQL = f"""
SELECT tile_name, CAST(count(*) AS BIGINT) AS pending, min(acquisition_time) AS first_time, max(acquisition_time) AS last_time
FROM ({BACKLOG_SQL}) b GROUP BY tile_name
"""


def tile_progress(spark: SparkSession, tables_dir: str, processor_id: int = 1, state_dir: str | None = None) -> DataFrame:
    """Per tile progress of a processor."""
    t = Tables(spark, tables_dir, state_dir)
    return w.tile_progress(t.staged_locations, t.executions, processor_id)


def tile_progress_sql(processor_id: int) -> str:
    """Reference SQL of the per-tile progress of a processor."""
    counts = ", ".join(
        f"CAST(count(DISTINCT s.id) FILTER (WHERE e.status = '{s}') AS BIGINT) AS {s}"
        for s in ("running", "canceled", "failed", "finished", "skipped")
    )
    return f"""
SELECT s.tile_name, CAST(count(DISTINCT s.id) AS BIGINT) AS staged,
  CAST(count(DISTINCT s.id) FILTER (WHERE e.id IS NULL) AS BIGINT) AS not_started,
  {counts}
FROM (SELECT DISTINCT id, {q.tile('uri_body')} AS tile_name FROM staged_locations WHERE strpos(uri_body, 'MSIL1C_') > 0) s
LEFT JOIN executions e ON e.src_product_id = s.id AND e.processor_id = {processor_id}
GROUP BY s.tile_name
"""


TILE_PROGRESS_SQL = tile_progress_sql(1)
