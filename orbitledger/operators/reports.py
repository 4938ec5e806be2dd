"""Reports over the ledger and the job log: status, run times, workers, products and logs.

Run times come from the log: a job's first and last log time (:func:`job_durations`) are
aggregated once, with partial aggregation before the shuffle, and reused by the product
report, the job page and the worker summary instead of being recomputed per join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitledger import schemas
from orbitledger.functions import uri
from orbitledger.sources.tables import write_snapshot
from orbitledger.operators.ordering import with_rank_within


def status_rank(status: Column) -> Column:
    """Position of a status in the ledger's order (1..5), NULL for any other value."""
    order = F.array(*[F.lit(s) for s in schemas.STATUSES])
    return F.nullif(F.array_position(order, status), F.lit(0)).cast("int")


def status_counts(executions: DataFrame) -> DataFrame:
    """Jobs per status, with the status's rank in the ledger order."""
    return (
        executions.groupBy("status")
        .agg(F.count(F.lit(1)).alias("count"))
        .withColumn("rank", status_rank(F.col("status")))
    )


def job_activity(logs: DataFrame) -> DataFrame:
    """Per job in the log: first and last non-null time, elapsed microseconds, line count."""
    agg = logs.groupBy("job_id").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("lines"),
    )
    return agg.withColumn("elapsed_us", F.timestamp_diff("MICROSECOND", "first_ts", "last_ts"))


def job_durations(logs: DataFrame) -> DataFrame:
    """First and last log time per job and the microseconds between them."""
    return job_activity(logs).select("job_id", "first_ts", "last_ts", "elapsed_us")


def duration_text(seconds: Column) -> Column:
    """Whole seconds as ``MM:SS`` (minutes not capped at 59), or ``N/A`` without a time."""
    text = F.format_string("%02d:%02d", F.floor(seconds / 60), F.pmod(seconds, F.lit(60)))
    return F.when(seconds.isNull(), F.lit("N/A")).otherwise(text)


def with_duration_text(durations: DataFrame) -> DataFrame:
    """Add ``elapsed_seconds`` (rounded down) and its ``total_execution_time`` text."""
    secs = F.expr("elapsed_us div 1000000").cast("long")
    return durations.withColumn("elapsed_seconds", secs).withColumn(
        "total_execution_time", duration_text(F.col("elapsed_seconds"))
    )


PRODUCT_REPORT_COLUMNS = [
    "job_id", "worker_id", "source_path", "acquisition_time", "tile_name",
    "total_execution_time", "elapsed_seconds", "status", "err_msg",
]


def product_report(executions: DataFrame, locations: DataFrame, logs: DataFrame) -> DataFrame:
    """One row per job with an index location: where it came from, how long it ran, how it ended."""
    locs = locations.select(
        F.col("id").alias("loc_id"),
        uri.source_path("uri_scheme", "uri_body").alias("source_path"),
        uri.acquisition_time("uri_body").alias("acquisition_time"),
        uri.tile_name("uri_body").alias("tile_name"),
    )
    jobs = executions.select(
        F.col("id").alias("job_id"), "worker_id", "src_product_id", "status", "err_msg"
    ).join(locs, F.col("src_product_id") == F.col("loc_id"))
    timed = jobs.join(job_durations(logs).select("job_id", "elapsed_us"), "job_id", "left")
    return with_duration_text(timed).select(*PRODUCT_REPORT_COLUMNS)


def filter_products(report: DataFrame, worker_id: str | None = None, only_failed: bool = False) -> DataFrame:
    """The products page filters: one worker (unless empty) and/or failed jobs only."""
    out = report
    if worker_id:
        out = out.where(F.col("worker_id") == F.lit(worker_id))
    if only_failed:
        out = out.where(F.col("status") == F.lit("failed"))
    return out.withColumn("err_msg", F.coalesce(F.col("err_msg"), F.lit(""))).select(
        *PRODUCT_REPORT_COLUMNS
    )


def worker_summary(executions: DataFrame, logs: DataFrame) -> DataFrame:
    """Per worker: jobs by status and when it was last seen (ledger update or log line)."""
    last_log = logs.groupBy("job_id").agg(F.max("ts").alias("last_log"))
    jobs = executions.where(F.col("worker_id").isNotNull()).select(
        F.col("id").alias("job_id"), "worker_id", "status", "updated_at"
    )
    joined = jobs.join(last_log, "job_id", "left")

    def n(status: str) -> Column:
        return F.count_if(F.col("status") == F.lit(status)).alias(f"{status}_jobs")

    agg = joined.groupBy("worker_id").agg(
        F.count(F.lit(1)).alias("total_jobs"),
        n("running"), n("finished"), n("failed"), n("skipped"),
        F.max("updated_at").alias("_upd"),
        F.max("last_log").alias("_log"),
    )
    return agg.select(
        "worker_id", "total_jobs", "running_jobs", "finished_jobs", "failed_jobs", "skipped_jobs",
        F.greatest("_upd", "_log").alias("last_seen"),
    )


def duration_histogram(report: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width bins over the whole seconds of timed jobs, empty bins kept.

    Jobs are first counted per whole second. That small table is stored, so the report is
    worked out once for both the edges and the bins.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")
    spark = report.sparkSession
    seconds = report.where(F.col("elapsed_seconds").isNotNull()).groupBy(F.col("elapsed_seconds").alias("x"))
    x = write_snapshot(seconds.agg(F.count(F.lit(1)).alias("jobs")), "jobs_per_second")
    stats = x.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.sum("jobs").alias("n")).first()
    schema = "bin int, lo double, hi double, label string, count bigint"
    if stats is None or not stats["n"]:
        return spark.createDataFrame([], schema)
    lo0, hi0 = int(stats["lo"]), int(stats["hi"])
    if hi0 == lo0:
        a, b = lo0 - 0.5, lo0 + 0.5
        bin_of = F.lit(bins // 2)
    else:
        a, b = float(lo0), float(hi0)
        exact = F.expr(f"((x - {lo0}) * {bins}) div {hi0 - lo0}")
        bin_of = F.least(F.lit(bins - 1), exact)
    counts = x.groupBy(bin_of.cast("int").alias("bin")).agg(F.sum("jobs").alias("count"))
    width = (b - a) / bins
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    lo = F.lit(a) + F.col("bin") * F.lit(width)
    secs = F.floor(lo)
    label = F.concat(
        F.floor(secs / 60).cast("string"), F.lit(":"), F.lpad(F.pmod(secs, F.lit(60)).cast("string"), 2, "0")
    )
    return (
        frame.join(counts, "bin", "left")
        .select(
            "bin",
            lo.alias("lo"),
            (F.lit(a) + (F.col("bin") + 1) * F.lit(width)).alias("hi"),
            label.alias("label"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        )
    )


# A step timer line: name in quotes, outcome phrase, seconds with two decimals.
STEP_LINE = r"^Step '([^']+)' (succeeded in|skipped after|failed after) ([0-9]+\.[0-9]{2}) seconds\."


def step_timings(logs: DataFrame) -> DataFrame:
    """Runs, total and longest seconds per step and outcome, read back from timer lines."""
    msg = F.col("message")
    lines = logs.where(msg.rlike(STEP_LINE)).select(
        F.regexp_extract(msg, STEP_LINE, 1).alias("step"),
        F.substring_index(F.regexp_extract(msg, STEP_LINE, 2), " ", 1).alias("outcome"),
        F.regexp_extract(msg, STEP_LINE, 3).try_cast("decimal(12,2)").alias("seconds"),
    )
    return lines.groupBy("step", "outcome").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("seconds").cast("decimal(22,2)").alias("total_seconds"),
        F.max("seconds").alias("max_seconds"),
    )


def products_by_worker(
    executions: DataFrame,
    locations: DataFrame,
    worker_ids: DataFrame | None = None,
    finished_only: bool = False,
) -> DataFrame:
    """Each worker's jobs with the full source URI, ranked newest update first.

    ``worker_ids`` (column ``worker_id``) restricts the workers; the rank inside a worker is
    computed without sending a busy worker's jobs to one task.
    """
    jobs = executions.where(F.col("worker_id").isNotNull())
    if worker_ids is not None:
        jobs = jobs.join(worker_ids.select("worker_id").distinct(), "worker_id", "left_semi")
    if finished_only:
        jobs = jobs.where(F.col("status") == F.lit("finished"))
    locs = locations.select(F.col("id").alias("loc_id"), uri.full_uri("uri_scheme", "uri_body").alias("l1c_source"))
    rows = jobs.join(locs, F.col("src_product_id") == F.col("loc_id")).select(
        "worker_id", F.col("id").alias("job_id"), "l1c_source", "updated_at"
    )
    # Only the keys are sorted and stored for the rank; the source paths are joined back by job.
    ranked = with_rank_within(
        rows.select("worker_id", "job_id", "updated_at"), ["worker_id"],
        [F.col("updated_at").desc_nulls_last(), F.col("job_id").asc()],
    )
    return rows.join(ranked.select("job_id", "rank"), "job_id").select("worker_id", "job_id", "l1c_source", "rank")


def job_products(executions: DataFrame, locations: DataFrame) -> DataFrame:
    """Each job's product name (``Unknown Product`` without one) and output path."""
    locs = locations.select(F.col("id").alias("loc_id"), uri.product_name("uri_body").alias("pname"))
    joined = executions.join(locs, F.col("src_product_id") == F.col("loc_id"), "left")
    return joined.select(
        F.col("id").alias("job_id"),
        F.coalesce(F.col("pname"), F.lit("Unknown Product")).alias("product_name"),
        F.nullif(F.col("dst_path"), F.lit("")).alias("dst_path"),
    )


def job_logs(logs: DataFrame, job_ids: DataFrame) -> DataFrame:
    """Log lines of the listed jobs (column ``job_id``) ranked in time order inside each job."""
    wanted = job_ids.select(F.col("job_id").cast("long")).where(F.col("job_id").isNotNull()).distinct()
    lines = logs.join(wanted, "job_id", "left_semi").select(
        "job_id", F.col("id").alias("log_id"), "ts", "message"
    )
    # Only the keys are sorted and stored for the rank; the text is joined back by line id.
    keys = lines.select("job_id", "ts", "log_id")
    ranked = with_rank_within(keys, ["job_id"], [F.col("ts").asc_nulls_last(), F.col("log_id").asc()])
    return lines.join(ranked.select("log_id", "rank"), "log_id").select("job_id", "log_id", "ts", "message", "rank")


def logs_for_products(
    logs: DataFrame, executions: DataFrame, locations: DataFrame, product_uris: DataFrame
) -> DataFrame:
    """Every log line of every job run on the listed product URIs (column ``product_uri``)."""
    wanted = product_uris.select("product_uri").where(F.col("product_uri").isNotNull()).distinct()
    locs = locations.select(F.col("id").alias("loc_id"), uri.product_uri("uri_body").alias("product_uri"))
    chosen = locs.join(wanted, "product_uri", "left_semi")
    jobs = executions.select(F.col("id").alias("job_id"), "src_product_id").join(
        chosen, F.col("src_product_id") == F.col("loc_id")
    )
    lines = logs.select("job_id", F.col("id").alias("log_id"), "ts", "message")
    return lines.join(jobs.select("job_id", "product_uri"), "job_id").select(
        "product_uri", "job_id", "log_id", "ts", "message"
    )


def stale_running_jobs(executions: DataFrame, logs: DataFrame, now: dt.datetime, idle: dt.timedelta) -> DataFrame:
    """Running jobs with no ledger update or log line for longer than ``idle`` before ``now``."""
    running = executions.where(F.col("status") == F.lit("running"))
    last_log = logs.join(running.select(F.col("id").alias("job_id")), "job_id", "left_semi").groupBy(
        "job_id"
    ).agg(F.max("ts").alias("last_log"))
    joined = running.join(last_log, running["id"] == last_log["job_id"], "left")
    activity = F.greatest(F.col("updated_at"), F.col("last_log"))
    now_lit = uri.wall_clock(now)
    cutoff = uri.wall_clock(now - idle)
    return joined.where(activity < cutoff).select(
        F.col("id").alias("job_id"), "worker_id", "processor_id", "attempts",
        activity.alias("last_activity"),
        F.timestamp_diff("MICROSECOND", activity, now_lit).alias("idle_us"),
    )


def failure_reasons(executions: DataFrame) -> DataFrame:
    """Failed jobs per processor and error type (the text before the first comma)."""
    failed = executions.where(F.col("status") == F.lit("failed")).withColumn(
        "error_type", F.substring_index(F.col("err_msg"), ",", 1)
    )
    return failed.groupBy("processor_id", "error_type").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count_distinct("worker_id").alias("workers"),
        F.max("attempts").alias("max_attempts"),
    )


def job_ids_with_status(executions: DataFrame, statuses: Iterable[str]) -> DataFrame:
    return executions.where(F.col("status").isin(list(statuses))).select(F.col("id").alias("job_id"))


# A failed step timer line with its reason: `<Type>,<text>` after `Reason: `.
FAILED_STEP_LINE = r"^Step '([^']+)' failed after [0-9]+\.[0-9]{2} seconds\. Reason: ([^,]*)"


def step_failure_reasons(logs: DataFrame) -> DataFrame:
    """Failed step timer lines per step and error type: lines and distinct jobs."""
    msg = F.col("message")
    failed = logs.where(msg.rlike(FAILED_STEP_LINE)).select(
        "job_id",
        F.regexp_extract(msg, FAILED_STEP_LINE, 1).alias("step"),
        F.regexp_extract(msg, FAILED_STEP_LINE, 2).alias("error_type"),
    )
    return failed.groupBy("step", "error_type").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("job_id").alias("jobs")
    )


def worker_throughput(executions: DataFrame) -> DataFrame:
    """Jobs each worker ended per UTC day, by final status (from the ledger's finish times)."""
    ended = executions.where(
        F.col("worker_id").isNotNull()
        & F.col("finished_time").isNotNull()
        & F.col("status").isin("finished", "failed", "skipped")
    ).select("worker_id", F.to_date("finished_time").alias("day"), "status")

    def n(status: str) -> Column:
        return F.count_if(F.col("status") == F.lit(status)).alias(status)

    return ended.groupBy("worker_id", "day").agg(n("finished"), n("failed"), n("skipped"))


def tile_turnaround(executions: DataFrame, locations: DataFrame) -> DataFrame:
    """Per tile: finished jobs and hours from indexing the scene to finishing its job."""
    locs = locations.select(
        F.col("id").alias("loc_id"), "added", uri.tile_name("uri_body").alias("tile_name")
    )
    done = executions.where(
        (F.col("status") == F.lit("finished")) & F.col("finished_time").isNotNull()
    ).select("src_product_id", "finished_time")
    joined = done.join(locs, F.col("src_product_id") == F.col("loc_id")).where(F.col("added").isNotNull())
    hours = F.timestamp_diff("MICROSECOND", F.col("added"), F.col("finished_time")) / F.lit(3_600_000_000.0)
    return joined.select("tile_name", hours.alias("h")).groupBy("tile_name").agg(
        F.count(F.lit(1)).alias("finished_jobs"),
        F.avg("h").alias("mean_hours"),
        F.max("h").alias("max_hours"),
    )
