"""Ledger changes as snapshot transforms.

Each change takes the current ``executions`` snapshot and returns the next one (plus the
log lines it produces); nothing is updated in place. Guards that the one-row procedures
raised on become rows with a reason, so one bad report never fails a batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitledger import schemas
from orbitledger.functions import uri
from orbitledger.operators.ordering import with_fresh_ids

LEDGER_COLUMNS = [f.name for f in schemas.EXECUTIONS.fields]
OUTCOME_COLUMNS = [f.name for f in schemas.OUTCOMES.fields]


_ts = uri.wall_clock


def max_id(df: DataFrame, column: str = "id") -> int:
    """Largest id in a table (0 when empty); a single-row aggregate."""
    row = df.agg(F.max(column).alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


def new_jobs(
    executions: DataFrame, batch: DataFrame, processor_id: int, worker_id: str, now: dt.datetime, above: int = 0
) -> DataFrame:
    """A running ``process`` row for every batch scene the processor does not hold yet.

    New ids are dense above the current largest id and above ``above``, in scene id order. Running
    it again with the same batch and the new ledger gives nothing, because pairs already in the
    ledger are skipped.
    """
    held = executions.where(F.col("processor_id") == F.lit(processor_id)).select("src_product_id")
    wanted = (
        batch.select(F.col("src_product_id").cast("long"))
        .where(F.col("src_product_id").isNotNull())
        .dropDuplicates(["src_product_id"])
        .join(held, "src_product_id", "left_anti")
    )
    now_c = _ts(now)
    ordered = [F.col("src_product_id").asc()]
    return with_fresh_ids(wanted, "id", max(above, max_id(executions)), ordered).select(
        "id",
        F.lit(processor_id).cast("int").alias("processor_id"),
        F.lit(worker_id).cast("string").alias("worker_id"),
        F.lit("process").alias("action"),
        "src_product_id",
        F.lit(None).cast("string").alias("dst_path"),
        F.lit("running").alias("status"),
        F.lit(1).cast("int").alias("attempts"),
        now_c.alias("start_time"),
        F.lit(None).cast("timestamp_ntz").alias("finished_time"),
        now_c.alias("updated_at"),
        F.lit(None).cast("string").alias("err_msg"),
    )


def open_jobs(
    executions: DataFrame, batch: DataFrame, processor_id: int, worker_id: str, now: dt.datetime, above: int = 0
) -> DataFrame:
    """The ledger with the rows of :func:`new_jobs` added."""
    new_rows = new_jobs(executions, batch, processor_id, worker_id, now, above)
    return executions.select(*LEDGER_COLUMNS).unionByName(new_rows)


NOT_RUNNING = "not running"


def guard_outcomes(executions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Each report with ``reason``: why the ledger's state of its job refuses it, or null if it is valid."""
    jobs = executions.select(
        F.col("id").alias("_job"), F.col("processor_id").alias("_proc"), F.col("status").alias("_status")
    )
    judged = outcomes.select(*OUTCOME_COLUMNS).join(jobs, F.col("job_id") == F.col("_job"), "left")
    same = F.coalesce(F.col("_proc") == F.col("processor_id"), F.lit(False))
    running = F.coalesce(F.col("_status") == F.lit("running"), F.lit(False))
    reason = (
        F.when(F.col("_job").isNull(), F.lit("unknown job"))
        .when(F.col("_proc") != F.col("processor_id"), F.lit("other processor"))
        .when(~(same & running), F.lit(NOT_RUNNING))
    )
    return judged.select(*OUTCOME_COLUMNS, reason.alias("reason"))


def _judged_outcomes(executions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Distinct reports with the guard verdict and the reason if they are refused."""
    # Rows with one seq are copies of one report, so a plain distinct keeps one of each.
    judged = guard_outcomes(executions, outcomes.select(*OUTCOME_COLUMNS).distinct())
    return judged.select(
        *OUTCOME_COLUMNS, F.col("reason").isNull().alias("_valid"),
        F.coalesce("reason", F.lit(NOT_RUNNING)).alias("_reason"),
    )


def judge_outcomes(executions: DataFrame, outcomes: DataFrame, order: tuple[str, ...] = ("ts", "seq")) -> DataFrame:
    """Every distinct report with ``reason``: why the guard refuses it, or null if it is applied.

    Per job the valid report first by ``order`` is applied. Store the result when both the
    applied and the refused reports are needed, so that the guard works once.
    """
    judged = _judged_outcomes(executions, outcomes)
    first = judged.where("_valid").groupBy(F.col("job_id").alias("_job")).agg(F.min(F.struct(*order)).alias("_first"))
    wins = F.col("_valid") & (F.col("_first") == F.struct(*order))
    joined = judged.join(first, F.col("job_id") == F.col("_job"), "left")
    return joined.select(*OUTCOME_COLUMNS, F.when(~F.coalesce(wins, F.lit(False)), F.col("_reason")).alias("reason"))


def winning_outcomes(executions: DataFrame, outcomes: DataFrame, order: tuple[str, ...] = ("ts", "seq")) -> DataFrame:
    """Per job, the valid report first by ``order`` (by default ``ts``, then ``seq``): the one applied.

    A streamed ledger orders by ``seq`` alone, the order in which reports arrive.
    """
    judged = _judged_outcomes(executions, outcomes).where(F.col("_valid"))
    first = judged.groupBy("job_id").agg(
        F.min_by(F.struct(*OUTCOME_COLUMNS), F.struct(*order)).alias("o")
    )
    return first.select(*[F.col(f"o.{c}").alias(c) for c in OUTCOME_COLUMNS])


def apply_winners(executions: DataFrame, winners: DataFrame) -> DataFrame:
    """Apply one chosen report per job to the ledger."""
    w = winners.select(
        F.col("job_id").alias("_wjob"),
        F.col("status").alias("_wstatus"),
        F.col("detail").alias("_wdetail"),
        F.col("ts").alias("_wts"),
    )
    joined = executions.select(*LEDGER_COLUMNS).join(w, F.col("id") == F.col("_wjob"), "left")
    hit = F.col("_wjob").isNotNull()
    finished = F.col("_wstatus") == F.lit("finished")
    updates = {
        "status": F.when(hit, F.col("_wstatus")).otherwise(F.col("status")),
        "updated_at": F.when(hit, F.col("_wts")).otherwise(F.col("updated_at")),
        "finished_time": F.when(hit, F.col("_wts")).otherwise(F.col("finished_time")),
        "dst_path": F.when(hit & finished, F.col("_wdetail")).otherwise(F.col("dst_path")),
        "err_msg": F.when(hit & ~finished, F.coalesce(F.col("_wdetail"), F.lit(""))).otherwise(F.col("err_msg")),
    }
    return joined.select(*[updates.get(c, F.col(c)).alias(c) for c in LEDGER_COLUMNS])


def apply_outcomes(executions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The next ledger after the reports the running-job guard accepts."""
    return apply_winners(executions, winning_outcomes(executions, outcomes))


def rejected_outcomes(executions: DataFrame, outcomes: DataFrame, order: tuple[str, ...] = ("ts", "seq")) -> DataFrame:
    """Every distinct report that is not applied, with the reason the guard gives."""
    return judge_outcomes(executions, outcomes, order).where(F.col("reason").isNotNull())


FINAL_STATUS_TEXT = "Final status set to "


def outcome_log_lines(winners: DataFrame) -> DataFrame:
    """The final-status line each applied report adds to the job log."""
    return winners.select(
        "job_id", "ts", F.concat(F.lit(FINAL_STATUS_TEXT), F.upper(F.col("status"))).alias("message")
    )


def requeue_failed(executions: DataFrame, candidates: DataFrame, worker_id: str, now: dt.datetime) -> DataFrame:
    """Put candidate jobs (column ``job_id``) back to running under ``worker_id``, one more attempt."""
    c = candidates.select(F.col("job_id").alias("_cjob")).distinct()
    joined = executions.select(*LEDGER_COLUMNS).join(c, F.col("id") == F.col("_cjob"), "left")
    hit = F.col("_cjob").isNotNull()
    updates = {
        "status": F.when(hit, F.lit("running")).otherwise(F.col("status")),
        "worker_id": F.when(hit, F.lit(worker_id)).otherwise(F.col("worker_id")),
        "attempts": F.when(hit, F.coalesce(F.col("attempts"), F.lit(0)) + 1).otherwise(F.col("attempts")).cast("int"),
        "updated_at": F.when(hit, _ts(now)).otherwise(F.col("updated_at")),
    }
    return joined.select(*[updates.get(c, F.col(c)).alias(c) for c in LEDGER_COLUMNS])


def retry_text(old_worker: Column, new_worker: Column, attempt: Column) -> Column:
    """The log text of a retry."""
    return F.concat(
        F.lit("Retrying job. Old worker ID: "), F.coalesce(old_worker, F.lit("")),
        F.lit(", new worker ID: "), new_worker, F.lit(", attempt: "), attempt.cast("string"),
    )


def requeue_log_lines(executions: DataFrame, candidates: DataFrame, worker_id: str, now: dt.datetime) -> DataFrame:
    """The retry line written for each requeued job: old worker, new worker, new attempt."""
    c = candidates.select(F.col("job_id")).distinct()
    jobs = executions.select(F.col("id").alias("job_id"), "worker_id", "attempts").join(c, "job_id")
    message = retry_text(F.col("worker_id"), F.lit(worker_id), F.coalesce(F.col("attempts"), F.lit(0)) + 1)
    return jobs.select("job_id", _ts(now).alias("ts"), message.alias("message"))


def reassign_processor(
    executions: DataFrame,
    candidates: DataFrame,
    new_id: int,
    worker_id: str,
    now: dt.datetime,
    deleting: bool = False,
) -> DataFrame:
    """Hand candidate jobs to ``new_id`` for update (or delete), keeping ids and outputs."""
    c = candidates.select(F.col("job_id").alias("_cjob")).distinct()
    joined = executions.select(*LEDGER_COLUMNS).join(c, F.col("id") == F.col("_cjob"), "left")
    hit = F.col("_cjob").isNotNull()
    updates = {
        "processor_id": F.when(hit, F.lit(new_id)).otherwise(F.col("processor_id")).cast("int"),
        "worker_id": F.when(hit, F.lit(worker_id)).otherwise(F.col("worker_id")),
        "status": F.when(hit, F.lit("running")).otherwise(F.col("status")),
        "attempts": F.when(hit, F.lit(1)).otherwise(F.col("attempts")).cast("int"),
        "action": F.when(hit, F.lit("delete" if deleting else "update")).otherwise(F.col("action")),
        "updated_at": F.when(hit, _ts(now)).otherwise(F.col("updated_at")),
    }
    return joined.select(*[updates.get(c, F.col(c)).alias(c) for c in LEDGER_COLUMNS])


def reassign_log_lines(executions: DataFrame, candidates: DataFrame, new_id: int, now: dt.datetime) -> DataFrame:
    """The hand-over line for each reassigned job: old and new processor."""
    c = candidates.select("job_id").distinct()
    jobs = executions.select(F.col("id").alias("job_id"), "processor_id").join(c, "job_id")
    message = F.concat(
        F.lit("Update started from "), F.col("processor_id").cast("string"), F.lit(" to "), F.lit(str(int(new_id)))
    )
    return jobs.select("job_id", _ts(now).alias("ts"), message.alias("message"))


STALE_ERROR = "TimeoutError,no activity"


def release_stale(executions: DataFrame, stale: DataFrame, now: dt.datetime) -> DataFrame:
    """Fail the listed running jobs (column ``job_id``), so that they can be retried."""
    c = stale.select(F.col("job_id").alias("_cjob")).distinct()
    joined = executions.select(*LEDGER_COLUMNS).join(c, F.col("id") == F.col("_cjob"), "left")
    hit = F.col("_cjob").isNotNull()
    updates = {
        "status": F.when(hit, F.lit("failed")).otherwise(F.col("status")),
        "err_msg": F.when(hit, F.lit(STALE_ERROR)).otherwise(F.col("err_msg")),
        "finished_time": F.when(hit, _ts(now)).otherwise(F.col("finished_time")),
        "updated_at": F.when(hit, _ts(now)).otherwise(F.col("updated_at")),
    }
    return joined.select(*[updates.get(c, F.col(c)).alias(c) for c in LEDGER_COLUMNS])


def drop_deleted(executions: DataFrame) -> DataFrame:
    """Remove rows whose ``delete`` action has finished; NULL actions stay."""
    done = (F.col("action") == F.lit("delete")) & (F.col("status") == F.lit("finished"))
    return executions.where(~F.coalesce(done, F.lit(False)))


def new_log_rows(logs: DataFrame, lines: DataFrame, now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Split new lines (``job_id, message``) into rows to append, with fresh ids, and rejects."""
    lines = lines.select(F.col("job_id").cast("long"), F.col("message").cast("string"))
    ok = F.col("job_id").isNotNull() & F.col("message").isNotNull()
    accepted = lines.where(ok)
    rejected = lines.where(~ok).withColumn(
        "reason", F.when(F.col("job_id").isNull(), F.lit("no job")).otherwise(F.lit("no message"))
    )
    ordered = [F.col("job_id").asc(), F.col("message").asc()]
    rows = with_fresh_ids(accepted, "id", max_id(logs), ordered).select(
        "id", "job_id", "message", _ts(now).alias("ts")
    )
    return rows, rejected


def ledger_audit(executions: DataFrame, locations: DataFrame) -> DataFrame:
    """Every ledger row that breaks a rule, once per problem found."""
    known_status = F.col("status").isNotNull() & F.col("status").isin(list(schemas.STATUSES))
    known_action = F.col("action").isNull() | F.col("action").isin(list(schemas.ACTIONS))
    pairs = executions.groupBy("processor_id", "src_product_id").agg(F.count(F.lit(1)).alias("_n"))
    repeated = pairs.where("_n > 1").select("processor_id", "src_product_id", F.lit(True).alias("_repeated"))
    found = locations.select(F.col("id").alias("src_product_id"), F.lit(True).alias("_found"))
    rows = executions.select("id", "processor_id", "src_product_id", "status", "action")
    rows = rows.join(repeated, ["processor_id", "src_product_id"], "left").join(found, "src_product_id", "left")
    problems = F.array_compact(
        F.array(
            F.when(~known_status, F.lit("bad status")),
            F.when(~known_action, F.lit("bad action")),
            F.when(F.col("_repeated"), F.lit("duplicate product")),
            F.when(F.col("_found").isNull(), F.lit("missing location")),
        )
    )
    return rows.select(F.col("id").alias("job_id"), F.explode(problems).alias("problem"))
