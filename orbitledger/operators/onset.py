"""Days on which a processor's failure rate changed.

A series of days is cut in two where that explains its failures best, and each part again,
as long as a cut explains enough. The measure is twice the gain in log likelihood, so steady
series stay whole however long they are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FINAL_STATUS = "Final status set to "
ONSET_SCHEMA = "processor_id int, day date, rate_before double, rate_after double"


def daily_reports(logs: DataFrame, executions: DataFrame) -> DataFrame:
    """``processor_id, day, reports, failed``: final-status lines of each processor and UTC day."""
    final = [FINAL_STATUS + status for status in ("FINISHED", "FAILED", "SKIPPED")]
    lines = logs.where(F.col("ts").isNotNull() & F.col("message").isin(final)).select(
        "job_id", F.to_date("ts").alias("day"), (F.col("message") == final[1]).cast("int").alias("failed")
    )
    # Counting per job first leaves few rows of a job that reports over and over.
    by_job = lines.groupBy("job_id", "day").agg(F.count(F.lit(1)).alias("reports"), F.sum("failed").alias("failed"))
    jobs = executions.select(F.col("id").alias("job_id"), "processor_id")
    return by_job.join(jobs, "job_id").groupBy("processor_id", "day").agg(
        F.sum("reports").alias("reports"), F.sum("failed").alias("failed")
    )


def _fit(reports: np.ndarray, failed: np.ndarray) -> np.ndarray:
    """Log likelihood of failures at their mean rate."""
    passed = reports - failed
    return sum(part * np.log(np.where(part > 0, part, 1) / reports) for part in (failed, passed))


def change_days(reports: np.ndarray, failed: np.ndarray, min_score: float) -> list[int]:
    """Positions of the first day after each change, in order."""
    total, bad = (np.concatenate([[0], np.cumsum(counts)]) for counts in (reports, failed))
    found, parts = [], [(0, len(reports))]
    while parts:
        start, end = parts.pop()
        if end - start < 2:
            continue
        at = np.arange(start + 1, end)
        before = _fit(total[at] - total[start], bad[at] - bad[start])
        after = _fit(total[end] - total[at], bad[end] - bad[at])
        score = 2 * (before + after - _fit(total[end] - total[start], bad[end] - bad[start]))
        if score.max() >= min_score:
            cut = int(at[score >= score.max() - 1e-9][0])
            found.append(cut)
            parts += [(start, cut), (cut, end)]
    return sorted(found)


def failure_onset(daily: DataFrame, min_score: float) -> DataFrame:
    """One row per change of a processor's failure rate, with the rates of the periods around it.

    A processor has one row per day at most, so its series fits one task.
    """

    def run(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("day")
        reports, failed = (series[c].to_numpy(np.float64) for c in ("reports", "failed"))
        cuts = change_days(reports, failed, min_score)
        edges = [0, *cuts, len(series)]
        rates = [failed[a:b].sum() / reports[a:b].sum() for a, b in zip(edges, edges[1:])]
        return pd.DataFrame({
            "processor_id": series["processor_id"].iloc[:1].repeat(len(cuts)).to_numpy(),
            "day": series["day"].iloc[cuts].to_numpy(),
            "rate_before": rates[:-1],
            "rate_after": rates[1:],
        })

    return daily.groupBy("processor_id").applyInPandas(run, ONSET_SCHEMA)
