"""What the job log says about every attempt, and where it disagrees with the ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orbitledger.operators.ledger import FINAL_STATUS_TEXT
from orbitledger.sources.tables import write_snapshot

RETRY_TEXT, UPDATE_TEXT = "Retrying job. ", "Update started from "


def _final_status(message: Column) -> Column:
    """The status of a line that is exactly a final-status line, else null."""
    statuses = ("finished", "failed", "skipped")
    found = None
    for status in statuses:
        is_it = message == F.lit(FINAL_STATUS_TEXT + status.upper())
        found = F.when(is_it, F.lit(status)) if found is None else found.when(is_it, F.lit(status))
    return found


def attempt_history(logs: DataFrame) -> DataFrame:
    """One row per attempt of every job: how it began, its worker, lines, times and final status.

    A job's first line and every retry or update line open an attempt, so a line's attempt is
    the number of opening lines up to it. They are counted within ranges of the sorted log, and
    each range adds what the job's earlier ranges hold; a job with many lines spans many ranges.
    """
    message = F.col("message")
    began = F.when(message.startswith(RETRY_TEXT), F.lit("retry")).when(message.startswith(UPDATE_TEXT), F.lit("update"))
    worker = F.nullif(F.substring_index(F.regexp_extract(message, r"(?s), new worker ID: (.*)", 1), ", attempt: ", 1), F.lit(""))
    complete = F.regexp_extract(message, r"(?s), new worker ID: (.*?), attempt: ", 0) != ""
    lines = logs.select(
        "job_id",
        "ts",
        F.struct(F.col("ts").isNull().alias("late"), "ts", "id").alias("at"),
        began.alias("began"),
        F.when(message.startswith(RETRY_TEXT) & complete, worker).alias("worker_id"),
        _final_status(message).alias("final_status"),
    )
    numbered = _with_attempt(lines.where(F.col("job_id").isNotNull()))
    final = F.when(F.col("final_status").isNotNull(), F.col("at"))
    return numbered.groupBy("job_id", "attempt").agg(
        F.coalesce(F.min_by("began", "at"), F.lit("process")).alias("began"),
        F.min_by("worker_id", "at").alias("worker_id"),
        F.count(F.lit(1)).alias("lines"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.timestamp_diff("MICROSECOND", F.min("ts"), F.max("ts")).alias("elapsed_us"),
        F.max_by("final_status", final).alias("final_status"),
    )


def _with_attempt(lines: DataFrame) -> DataFrame:
    """Number the attempts of each job; lines with ``began`` open one, and so does the first line."""
    ranges = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = lines.repartitionByRange(ranges, "job_id", "at").withColumn("_range", F.spark_partition_id())
    ranged = write_snapshot(ranged, "log_ranges")  # a rerun task must not cut the ranges anew
    keys = ["job_id", "_range"]
    opening = F.when(F.col("began").isNotNull(), F.col("at"))
    held = ranged.groupBy(*keys).agg(F.count(opening).alias("_n"), F.min("at").alias("_at"), F.min(opening).alias("_opening"))
    # One row per job and range here, so a job has no more rows than there are ranges.
    job = Window.partitionBy("job_id")
    opened_by_first = F.coalesce(F.min("_opening").over(job) == F.min("_at").over(job), F.lit(False))
    earlier = F.sum("_n").over(job.orderBy("_range")) - F.col("_n")
    offsets = held.select(*keys, (earlier + F.when(opened_by_first, 0).otherwise(1)).alias("_offset"))
    within = F.count(opening).over(Window.partitionBy(*keys).orderBy("at"))
    counted = ranged.withColumn("_within", within).join(offsets, keys)
    return counted.withColumn("attempt", (F.col("_within") + F.col("_offset")).cast("int"))


def ledger_log_conflicts(executions: DataFrame, logs: DataFrame) -> DataFrame:
    """Jobs whose status in the ledger is not the one their log told last."""
    message = F.col("message")
    running = message.startswith(RETRY_TEXT) | message.startswith(UPDATE_TEXT)
    told = F.coalesce(_final_status(message), F.when(running, F.lit("running")))
    last = (
        logs.select("job_id", "ts", "id", told.alias("told"))
        .where(F.col("told").isNotNull() & F.col("ts").isNotNull())
        .groupBy("job_id")
        .agg(F.max_by(F.struct("told", "ts"), F.struct("ts", "id")).alias("last"))
    )
    jobs = executions.select(F.col("id").alias("job_id"), "status")
    differs = ~F.col("status").eqNullSafe(F.col("last.told"))
    return jobs.join(last, "job_id").where(differs).select(
        "job_id", "status", F.col("last.told").alias("log_status"), F.col("last.ts").alias("log_ts")
    )


def processor_comparison(executions: DataFrame, old_id: int, new_id: int) -> DataFrame:
    """Per pair of statuses, the scenes that two processors have both worked on."""

    def of(processor_id: int, name: str) -> DataFrame:
        own = executions.where(F.col("processor_id") == processor_id)
        return own.select("src_product_id", F.col("status").alias(name)).distinct()

    both = of(old_id, "old_status").join(of(new_id, "new_status"), "src_product_id")
    return both.groupBy("old_status", "new_status").agg(F.count(F.lit(1)).alias("scenes"))
