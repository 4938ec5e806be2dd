"""Run times of steps for any span of days, from one small summary per day and step.

A summary is a sketch of fixed accuracy that Spark can merge, so a span of any length is
answered from its days' summaries and the log is not read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitledger.operators.reports import STEP_LINE

# Ranks are off by about 0.2 % of the runs at this size, also after merging; a sketch takes some 10 KB.
SKETCH_SIZE = 1600
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def summarise_run_times(logs: DataFrame) -> DataFrame:
    """``day, step, runs, sketch`` and ``last_id`` (the largest log id in it) of all dated step lines."""
    msg = F.col("message")
    lines = logs.where(F.col("ts").isNotNull() & msg.rlike(STEP_LINE)).select(
        F.to_date("ts").alias("day"),
        F.regexp_extract(msg, STEP_LINE, 1).alias("step"),
        F.regexp_extract(msg, STEP_LINE, 3).cast("double").alias("seconds"),
        "id",
    )
    return lines.groupBy("day", "step").agg(
        F.count(F.lit(1)).alias("runs"),
        F.kll_sketch_agg_double("seconds", F.lit(SKETCH_SIZE)).alias("sketch"),
        F.max("id").alias("last_id"),
    )


def run_time_quantiles(summaries: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Per step, the number of runs and the run times that half, 90 % and 99 % of them stay within."""
    chosen = summaries.where(F.col("day").between(F.lit(first_day), F.lit(last_day)))
    merged = chosen.groupBy("step").agg(F.sum("runs").alias("runs"), F.kll_merge_agg_double("sketch").alias("sketch"))
    return merged.select(
        "step", "runs", *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(n) for n, q in QUANTILES.items()]
    )
