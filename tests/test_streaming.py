"""Streams equal their batch jobs, across several batches, a restart and a re-delivered file."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orbitledger import schemas
from orbitledger.operators import clouds, ledger, reports, worksets
from orbitledger.plans import streams
from orbitledger.plans.common import Tables
from orbitledger.streaming import jobs
from orbitledger.streaming.workers import LiveReports
from tests.helpers import rows_of


def _split(table_file: str, key: str, parts: int, landing: str, prefix: str) -> list[str]:
    """Write the table as ``parts`` files ordered by ``key``; returns their paths (not yet landed)."""
    table = pq.read_table(table_file)
    table = table.take(pc.sort_indices(table, sort_keys=[(key, "ascending")]))
    staging = tempfile.mkdtemp(prefix="staging-")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(staging, f"{prefix}-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    os.makedirs(landing, exist_ok=True)
    return paths


def _land(path: str, landing: str, name: str | None = None) -> None:
    shutil.copy(path, os.path.join(landing, name or os.path.basename(path)))


@pytest.fixture()
def landing():
    return tempfile.mkdtemp(prefix="landing-")


def _run(spark, start, landing, schema, **kwargs):
    stream = jobs.read_stream(spark, landing, schema, max_files_per_trigger=1)
    return start(stream, **kwargs)


def test_log_ingest_exactly_once_across_restart_and_redelivery(spark, small_dir, landing):
    parts = _split(f"{small_dir}/log_lines.parquet", "id", 3, landing, "logs")
    run = jobs.StreamRun.fresh(spark, "test-ingest")
    table, quarantine = f"{run.output}/table", f"{run.output}/quarantine"

    def start(stream):
        return jobs.start_log_ingest(stream, table, quarantine, run.checkpoint)

    _land(parts[0], landing)
    _land(parts[1], landing)
    _run(spark, start, landing, schemas.LOG_LINES)
    _land(parts[2], landing)
    _land(parts[1], landing, "logs-1-again.parquet")
    _run(spark, start, landing, schemas.LOG_LINES)
    got = spark.read.schema(schemas.LOG_LINES).parquet(table)
    want = Tables(spark, small_dir).log_lines.where("job_id IS NOT NULL AND message IS NOT NULL")
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_job_activity_equals_batch_after_restart(spark, small_dir, landing):
    parts = _split(f"{small_dir}/log_lines.parquet", "ts", 3, landing, "logs")
    run = jobs.StreamRun.fresh(spark, "test-activity")

    def start(stream):
        return jobs.start_activity(stream, run)

    _land(parts[2], landing)
    _run(spark, start, landing, schemas.LOG_LINES)
    _land(parts[0], landing)
    _land(parts[1], landing)
    _run(spark, start, landing, schemas.LOG_LINES)
    batch = reports.job_activity(Tables(spark, small_dir).log_lines).select(
        "job_id", "first_ts", "last_ts", "elapsed_us", "lines"
    )
    assert rows_of(jobs.current_activity(spark, run).collect()) == rows_of(batch.collect())


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_outcomes_stream_applies_first_valid_report_by_seq(spark, small_dir, landing, order):
    parts = _split(f"{small_dir}/outcomes.parquet", "seq", 3, landing, "outcomes")
    t = Tables(spark, small_dir)
    run = jobs.StreamRun.fresh(spark, "test-outcomes")

    def start(stream):
        target = jobs.LedgerStream(t.executions, run.output)
        jobs.start_outcomes(stream, target, run.checkpoint)
        return target

    first, second, third = (parts[i] for i in order)
    _land(first, landing)
    _run(spark, start, landing, schemas.OUTCOMES)
    _land(first, landing, "outcomes-again.parquet")
    _land(second, landing)
    _land(third, landing)
    target = _run(spark, start, landing, schemas.OUTCOMES)
    winners = ledger.winning_outcomes(t.executions, t.outcomes, order=("seq",))
    want = ledger.apply_winners(t.executions, winners)
    assert rows_of(target.current_ledger().collect()) == rows_of(want.collect())
    assert rows_of(target.status_counts().collect()) == rows_of(reports.status_counts(want).collect())
    refused = ledger.rejected_outcomes(t.executions, t.outcomes, order=("seq",))
    assert rows_of(target.rejected().collect()) == rows_of(refused.collect())


def test_a_late_report_with_a_lower_number_replaces_the_applied_one(spark, landing):
    # Made-up jobs and reports.
    at = dt.datetime(2024, 5, 1)
    executions = spark.createDataFrame(
        [(n, 1, "w", "process", n, None, "running", 1, at, None, at, None) for n in (1, 2)], schemas.EXECUTIONS
    )
    run = jobs.StreamRun.fresh(spark, "test-late-report")
    target = jobs.LedgerStream(executions, run.output)
    batches = [
        [(7, 1, 1, "failed", "late", at), (8, 1, 1, "finished", "a", at), (None, 2, 1, "finished", "b", at)],
        [(3, 1, 1, "finished", "out", at), (7, 1, 1, "failed", "late", at), (9, None, None, "failed", None, at)],
    ]
    for rows in batches:
        columns = ["seq", "job_id", "processor_id", "status", "detail", "ts"]
        named = [tuple(dict(zip(columns, r))[f.name] for f in schemas.OUTCOMES.fields) for r in rows]
        spark.createDataFrame(named, schemas.OUTCOMES).coalesce(1).write.mode("append").parquet(landing)
        jobs.start_outcomes(jobs.read_stream(spark, landing, schemas.OUTCOMES), target, run.checkpoint)
    assert {(r.id, r.status, r.dst_path) for r in target.current_ledger().collect()} == {(1, "finished", "out"), (2, "running", None)}
    assert {(r.status, r["count"]) for r in target.status_counts().collect()} == {("finished", 1), ("running", 1)}
    assert {(r.seq, r.reason) for r in target.rejected().collect()} == {
        (7, "not running"), (8, "not running"), (9, "unknown job"), (None, "no number"),
    }


@pytest.mark.parametrize("lines_first", [True, False])
def test_live_reports_equal_the_batch_reports(spark, small_dir, landing, lines_first):
    t = Tables(spark, small_dir)
    lines_landing = tempfile.mkdtemp(prefix="landing-")
    reports_in = _split(f"{small_dir}/outcomes.parquet", "seq", 2, landing, "outcomes")
    lines_in = _split(f"{small_dir}/log_lines.parquet", "ts", 2, lines_landing, "logs")
    reports_run, lines_run = (jobs.StreamRun.fresh(spark, f"test-live-{n}") for n in ("reports", "lines"))
    pages = jobs.StreamRun.fresh(spark, "test-live-pages").output
    for i in (0, 1):
        # A new object each time, as after a restart.
        live = LiveReports(jobs.LedgerStream(t.executions, reports_run.output), lines_run, pages)
        _land(reports_in[i], landing)
        _land(lines_in[1 - i], lines_landing)
        steps = [
            lambda: live.start_reports(jobs.read_stream(spark, landing, schemas.OUTCOMES), reports_run.checkpoint),
            lambda: live.start_lines(jobs.read_stream(spark, lines_landing, schemas.LOG_LINES)),
        ]
        for step in reversed(steps) if lines_first else steps:
            step()
    after = ledger.apply_winners(t.executions, ledger.winning_outcomes(t.executions, t.outcomes, order=("seq",)))
    want = rows_of(reports.worker_summary(after, t.log_lines).collect())
    assert rows_of(live.worker_summary().collect()) == want
    assert rows_of(live.product_report(t.scene_locations).collect()) == rows_of(
        reports.product_report(after, t.scene_locations, t.log_lines).collect()
    )
    last = "after_reports" if lines_first else "after_lines"
    published = rows_of(spark.read.parquet(f"{pages}/{last}/batch_id=1").collect())
    assert published and set(published) <= set(want)


@pytest.mark.parametrize("name", ["stream_outcomes", "stream_status_counts", "stream_job_activity"])
def test_ready_made_streams_read_folders_of_part_files(spark, small_dir, name):
    folder = tempfile.mkdtemp(prefix="part-files-")
    for table, key in (("executions", "id"), ("outcomes", "seq"), ("log_lines", "id")):
        for path in _split(f"{small_dir}/{table}.parquet", key, 3, f"{folder}/{table}.parquet", "part"):
            _land(path, f"{folder}/{table}.parquet")
    run = getattr(streams, name)
    assert rows_of(run(spark, folder).collect()) == rows_of(run(spark, small_dir).collect())


def test_backlog_stream_emits_each_scene_once(spark, small_dir, landing):
    parts = _split(f"{small_dir}/staged_locations.parquet", "id", 2, landing, "staged")
    t = Tables(spark, small_dir)
    run = jobs.StreamRun.fresh(spark, "test-backlog")

    def start(stream):
        return jobs.start_backlog(stream, t.executions, run)

    _land(parts[0], landing)
    _run(spark, start, landing, schemas.LOCATIONS)
    _land(parts[1], landing)
    _land(parts[0], landing, "staged-0-again.parquet")
    _run(spark, start, landing, schemas.LOCATIONS)
    got = spark.read.parquet(run.output)
    assert rows_of(got.collect()) == rows_of(worksets.backlog(t.staged_locations, t.executions).collect())


def test_cloud_skips_stream_equals_batch(spark, small_dir, landing):
    parts = _split(f"{small_dir}/log_lines.parquet", "id", 2, landing, "logs")
    t = Tables(spark, small_dir)
    run = jobs.StreamRun.fresh(spark, "test-clouds")

    def start(stream):
        return jobs.start_cloud_skips(stream, t.executions, t.staged_locations, run)

    _land(parts[0], landing)
    _run(spark, start, landing, schemas.LOG_LINES)
    _land(parts[1], landing)
    _run(spark, start, landing, schemas.LOG_LINES)
    want = clouds.cloud_skips(t.log_lines, t.executions, t.staged_locations)
    assert rows_of(spark.read.parquet(run.output).collect()) == rows_of(want.collect())


def test_live_backlog_sees_ledger_changes_between_batches(spark, small_dir, landing):
    parts = _split(f"{small_dir}/staged_locations.parquet", "id", 2, landing, "staged")
    t = Tables(spark, small_dir)
    run = jobs.StreamRun.fresh(spark, "test-live-backlog")
    current = {"ledger": t.executions}
    writer = jobs.LiveBacklogWriter(lambda: current["ledger"], run.output)

    def start(stream):
        return jobs.start_live_backlog(stream, writer, run.checkpoint)

    _land(parts[0], landing)
    _run(spark, start, landing, schemas.LOCATIONS)
    first = writer.emitted(spark)
    assert rows_of(first.collect()) == rows_of(
        worksets.backlog(spark.read.parquet(parts[0]), t.executions).collect()
    )
    # Claim everything in the second file before it arrives: nothing of it may be emitted.
    second_ids = spark.read.parquet(parts[1]).select(F.col("id").alias("src_product_id"))
    claimed = second_ids.join(t.executions.select("src_product_id"), "src_product_id", "left_anti")
    current["ledger"] = t.executions.unionByName(
        claimed.select(
            (F.col("src_product_id") + 10_000_000).alias("id"), F.lit(9).cast("int").alias("processor_id"),
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.EXECUTIONS.fields[2:4]],
            "src_product_id",
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.EXECUTIONS.fields[5:]],
        ).withColumn("status", F.lit("running"))
    )
    _land(parts[1], landing)
    _run(spark, start, landing, schemas.LOCATIONS)
    assert rows_of(writer.emitted(spark).collect()) == rows_of(first.collect())
