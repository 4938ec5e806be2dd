"""Ready-made jobs that find patterns in the job log: run times, message templates, changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitledger.operators import log_templates as templates
from orbitledger.operators import onset, run_times
from orbitledger.plans.common import Tables

FIRST_DAY, LAST_DAY = dt.date(2025, 3, 1), dt.date(2026, 8, 31)
RUN_TIMES = "run_time_summaries"
ONE_IN = 1000
MIN_SCORE = 6.0


def _run_time_summaries(t: Tables) -> DataFrame:
    return t.spark.read.parquet(*t.changed[RUN_TIMES])


def summarise_run_times(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Store one summary of step run times per day and step; returns all of them.

    Run it again on the same ``state_dir`` to add the log lines that came since: it reads those
    with larger ids than any before.
    """
    return _summarise(Tables(spark, tables_dir, state_dir))


def _summarise(t: Tables) -> DataFrame:
    logs = t.log_lines
    if RUN_TIMES in t.changed:
        last = _run_time_summaries(t).agg(F.max("last_id")).first()[0]
        logs = logs if last is None else logs.where(F.col("id") > last)
    t.publish("summarise_run_times", added={RUN_TIMES: run_times.summarise_run_times(logs)})
    return _run_time_summaries(t)


def run_time_quantiles(
    spark: SparkSession, tables_dir: str, first_day: dt.date = FIRST_DAY, last_day: dt.date = LAST_DAY,
    state_dir: str | None = None,
) -> DataFrame:
    """Median and slow tail of each step's run time over a span of days, both ends included.

    Answered from the summaries that ``summarise_run_times`` has stored in ``state_dir``; only
    if there are none yet are they made first.
    """
    t = Tables(spark, tables_dir, state_dir)
    summaries = _run_time_summaries(t) if RUN_TIMES in t.changed else _summarise(t)
    return run_times.run_time_quantiles(summaries, first_day, last_day)


def log_templates(spark: SparkSession, tables_dir: str, one_in: int = ONE_IN, state_dir: str | None = None) -> DataFrame:
    """The recurring message patterns of the job log and how often each occurs."""
    return templates.log_templates(Tables(spark, tables_dir, state_dir).log_lines, one_in)


LOG_TEMPLATES_SQL = f"""
WITH w AS (SELECT id, job_id, ts, list_filter(string_split_regex(message, '[ \\t\\n\\r]+'), lambda x: x <> '') AS words FROM log_lines),
c AS (SELECT list(word) AS common FROM (
  SELECT word FROM (SELECT unnest(list_distinct(words)) AS word FROM w) u
  WHERE NOT regexp_matches(word, '[0-9]') GROUP BY word HAVING count(*) * {ONE_IN} >= (SELECT count(*) FROM log_lines)) f),
m AS (SELECT job_id, ts, array_to_string(list_transform(words, lambda x: CASE WHEN list_contains(common, x) THEN x ELSE chr(1) END), ' ') AS marked
      FROM w, c)
SELECT regexp_replace(marked, chr(1) || '( ' || chr(1) || ')*', '<*>', 'g') AS template, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(DISTINCT job_id) AS BIGINT) AS jobs, min(ts) AS first_ts, max(ts) AS last_ts
FROM m GROUP BY 1
"""


def failure_onset(
    spark: SparkSession, tables_dir: str, min_score: float = MIN_SCORE, state_dir: str | None = None
) -> DataFrame:
    """Days on which a processor's failure rate changed, with the rates before and after."""
    t = Tables(spark, tables_dir, state_dir)
    return onset.failure_onset(onset.daily_reports(t.log_lines, t.executions), min_score)
