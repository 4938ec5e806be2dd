"""Ready-made worker jobs: running steps on claimed scenes, whole worker cycles, previews."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitledger.functions import uri
from orbitledger.operators import ledger as lg
from orbitledger.operators import steps
from orbitledger.operators.quicklooks import counterpart_quicklooks
from orbitledger.plans.common import CAMPAIGN_NOW, CAMPAIGN_WORKER, Tables
from orbitledger.plans.ledger import open_next_scenes, publish_ledger
from orbitledger.plans.worksets import BATCH_SIZE, PATTERN
from orbitledger.sources import previews
from orbitledger.sources.tables import write_snapshot


def run_steps(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Run each processor's steps on its running jobs; returns their reports."""
    t = Tables(spark, tables_dir, state_dir)
    paths = t.scene_locations.select(F.col("id").alias("src_product_id"), uri.source_path("uri_scheme", "uri_body").alias("source_path"))
    running = t.executions.where("status = 'running'").select(F.col("id").alias("job_id"), "processor_id", "src_product_id")
    jobs = running.join(paths, "src_product_id", "left")
    results = steps.run_processor_steps(jobs, steps.steps_from_table(t.processing_steps))
    return steps.step_outcomes(results, lg.max_id(t.outcomes, "seq"))


def worker_cycle(
    spark: SparkSession, tables_dir: str, processor_id: int = 1, worker_id: str = CAMPAIGN_WORKER, n: int = BATCH_SIZE,
    now: dt.datetime = CAMPAIGN_NOW, pattern: str = PATTERN, state_dir: str | None = None,
) -> DataFrame:
    """Claim the next new scenes, run the processor's steps on them and apply the reports.

    Returns the ledger rows of the claimed jobs. The claim is published before the steps run,
    so after a stop the jobs are running ones that a later cycle or a release can pick up.
    """
    t = Tables(spark, tables_dir, state_dir)
    claimed = write_snapshot(open_next_scenes(t, processor_id, worker_id, n, now, pattern, "worker_cycle: claim"), "claims")
    jobs = claimed.select("job_id", "processor_id", F.col("product_uri").alias("source_path"))
    results = steps.run_processor_steps(jobs, steps.steps_from_table(t.processing_steps))
    reports = steps.step_outcomes(results, lg.max_id(t.outcomes, "seq"))
    applied = write_snapshot(lg.winning_outcomes(t.executions, reports), "applied_outcomes")
    lines = steps.step_log_lines(results).unionByName(lg.outcome_log_lines(applied).select("job_id", "ts", "message"))
    ledger = publish_ledger(t, "worker_cycle: reports", lg.apply_winners(t.executions, applied), lines)
    return ledger.join(claimed.select(F.col("job_id").alias("id")), "id", "left_semi")


def attach_previews(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The stored preview of every job output and of its official counterpart, as bytes and base64."""
    t = Tables(spark, tables_dir, state_dir)
    wanted = previews.preview_paths(t.executions, counterpart_quicklooks(t.executions, t.scene_locations))
    images = t.preview_images.select(previews.normalised(F.col("path")).alias("path"), "content")
    return previews.attach_previews(wanted, images)
