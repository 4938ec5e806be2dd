"""Structured Streaming versions of the backlog, report application, job activity,
log ingest and cloud coverage jobs.

Every stream keeps its progress in a checkpoint folder, so a stopped job resumes where it
left off. Sinks are either Spark's Parquet file sink (exactly once through its commit log)
or ``foreachBatch`` writers whose outputs are keyed by batch id and overwritten when a
batch is replayed, so a replay never doubles anything. Run them continuously, or with
``trigger(availableNow=True)`` to process what has arrived and stop; either way the final
tables equal the batch jobs' results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StringType, StructField, StructType

from orbitledger import schemas
from orbitledger.operators import clouds, ledger, reports, worksets
from orbitledger.sources.storage import fresh_location
from orbitledger.sources.tables import write_snapshot


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream, with a declared schema."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


@dataclass
class StreamRun:
    """Where a stream keeps its checkpoint and writes its outputs."""

    checkpoint: str
    output: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> StreamRun:
        base = fresh_location(spark, f"streams/{name}")
        return cls(checkpoint=f"{base}/checkpoint", output=f"{base}/output")


def _finish(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"stream {query.name} failed: {query.exception()}")
    return query


def _start_file_sink(df: DataFrame, path: str, checkpoint: str, name: str, once: bool, mode: str = "append") -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    writer = writer.outputMode(mode).queryName(name)
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store a batch's rows in a folder of their own; a replayed batch replaces it."""
    rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _read_batches(spark: SparkSession, path: str, schema: StructType | str, form: str = "parquet") -> DataFrame:
    """The rows of all stored batches; none if no batch has been written."""
    try:
        return spark.read.schema(schema).format(form).load(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


# ---------------------------------------------------------------- backlog


def backlog_stream(staged_stream: DataFrame, executions: DataFrame, pattern: str = "MSIL1C") -> DataFrame:
    """Newly staged scenes with no ledger row, each once (state keeps the ids already seen)."""
    rows = staged_stream.where(F.col("uri_body").like(f"%{pattern}%")).select("id", "uri_body")
    fresh = rows.dropDuplicates(["id"])
    held = executions.select(F.col("src_product_id").alias("id")).distinct()
    new = fresh.join(held, "id", "left_anti")
    return new.select(
        F.col("id").alias("src_product_id"),
        *worksets.scene_columns(F.col("uri_body")),
    )


def start_backlog(staged_stream: DataFrame, executions: DataFrame, run: StreamRun, once: bool = True,
                  pattern: str = "MSIL1C", wait: bool = True) -> StreamingQuery:
    """Write newly staged scenes without a ledger row to ``run.output``.

    The ledger's scene ids are stored once when the stream starts, so its batches read those alone.
    """
    executions = write_snapshot(executions.select("src_product_id").distinct(), "held_scenes")
    q = _start_file_sink(backlog_stream(staged_stream, executions, pattern), run.output, run.checkpoint,
                         "backlog", once)
    return _finish(q, wait and once)


class LiveBacklogWriter:
    """``foreachBatch`` writer of the backlog against a ledger that changes while it runs.

    Each batch of newly staged scenes (already deduplicated by id in the stream's state) is
    checked against the ledger as ``ledger()`` returns it at that moment, for example
    :meth:`LedgerStream.current_ledger` of a running report stream, and written to
    ``batch_id=k`` (overwritten when the batch is replayed).
    """

    def __init__(self, ledger: Callable[[], DataFrame], output: str):
        self.ledger = ledger
        self.output = output

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        held = self.ledger().select(F.col("src_product_id").alias("id")).distinct()
        rows = batch.join(held, "id", "left_anti").select(
            F.col("id").alias("src_product_id"), *worksets.scene_columns(F.col("uri_body"))
        )
        write_batch(rows, self.output, batch_id)

    def emitted(self, spark: SparkSession) -> DataFrame:
        return _read_batches(spark, self.output, worksets.BACKLOG_SCHEMA).drop("batch_id")


def start_live_backlog(staged_stream: DataFrame, writer_: LiveBacklogWriter, checkpoint: str, once: bool = True,
                       pattern: str = "MSIL1C", wait: bool = True) -> StreamingQuery:
    """Emit newly staged scenes that the ledger does not hold at the time they arrive."""
    rows = staged_stream.where(F.col("uri_body").like(f"%{pattern}%")).select("id", "uri_body").dropDuplicates(["id"])
    writer = rows.writeStream.foreachBatch(writer_).option("checkpointLocation", checkpoint).queryName("live_backlog")
    writer = writer.trigger(availableNow=True) if once else writer
    return _finish(writer.start(), wait and once)


# ---------------------------------------------------------------- outcomes


_JUDGED = StructType([*schemas.OUTCOMES.fields, StructField("reason", StringType()), StructField("replaced", StringType())])


def _settle(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Let the valid report with the lowest ``seq`` of all batches win its job; refuse the others.

    The state of a job is the ``seq`` and status of the report applied so far. Only one candidate
    is held back while the job's reports pass, so a job with very many reports needs little memory.
    """
    seq, status = state.get if state.exists else (None, "running")
    best = None
    for frame in frames:
        frame["replaced"] = None
        open_ = frame[frame["reason"].isna()]
        if seq is not None:
            # A report delivered again is already applied.
            frame = frame.drop(index=open_.index[open_["seq"] == seq])
            open_ = open_[open_["seq"] < seq]
        if len(open_):
            first = open_.loc[[open_["seq"].idxmin()]]
            if best is None or first["seq"].iloc[0] < best["seq"].iloc[0]:
                frame = frame.drop(index=first.index)
                if best is not None:
                    yield best.assign(reason=ledger.NOT_RUNNING)
                best = first
        if len(frame):
            yield frame.assign(reason=frame["reason"].fillna(ledger.NOT_RUNNING))
    if best is not None:
        yield best.assign(replaced=status)
        state.update((int(best["seq"].iloc[0]), best["status"].iloc[0]))


def judged_stream(outcome_stream: DataFrame, executions: DataFrame) -> DataFrame:
    """Arriving reports with ``reason`` (null if applied) and ``replaced``, the status the job had before.

    Reports are checked against the fixed ledger ``executions`` and against all earlier reports,
    which Spark's state remembers per job. If a valid report with a lower ``seq`` arrives late, it
    is applied in place of the earlier one.
    """
    guarded = ledger.guard_outcomes(executions, outcome_stream)
    unnumbered = F.when(F.col("seq").isNull(), F.lit("no number"))
    return guarded.withColumn("reason", F.coalesce("reason", unnumbered)).groupBy("job_id").applyInPandasWithState(
        _settle, _JUDGED, "seq long, status string", "append", GroupStateTimeout.NoTimeout
    )


class LedgerStream:
    """A fixed ledger and the reports streamed onto it.

    As ``foreachBatch`` writer it stores, per batch, the judged reports (``reports/batch_id=k``),
    the final-status log lines (``log_lines/batch_id=k``) and the status counts after the batch
    (``status_counts/batch_id=k``). A batch replayed after a stop has the same rows and replaces its
    folders. The ledger is never rewritten: it is ``executions`` with one report per job applied.
    Give the same ``executions`` on every start.
    """

    def __init__(self, executions: DataFrame, output: str):
        self.executions = executions
        self.output = output

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{self.output}/reports", batch_id)
        applied = self.judged_in(batch_id).where("reason IS NULL")
        write_batch(ledger.outcome_log_lines(applied), f"{self.output}/log_lines", batch_id)
        counts = (
            self._counts(batch_id - 1)
            .unionByName(applied.select("status", F.lit(1).cast("long").alias("count")))
            .unionByName(applied.select(F.col("replaced").alias("status"), F.lit(-1).cast("long").alias("count")))
            .groupBy("status").agg(F.sum("count").alias("count")).where("count > 0")
        )
        write_batch(counts, f"{self.output}/status_counts", batch_id)

    def judged_in(self, batch_id: int) -> DataFrame:
        """The judged reports of one stored batch."""
        return self.executions.sparkSession.read.schema(_JUDGED).parquet(f"{self.output}/reports/batch_id={batch_id}")

    def _counts(self, batch_id: int) -> DataFrame:
        if batch_id < 0:
            return reports.status_counts(self.executions).select("status", "count")
        path = f"{self.output}/status_counts/batch_id={batch_id}"
        return self.executions.sparkSession.read.schema("status string, count long").parquet(path)

    def _judged(self) -> DataFrame:
        return _read_batches(self.executions.sparkSession, f"{self.output}/reports", _JUDGED)

    def applied(self) -> DataFrame:
        """The report that decides each job."""
        first = self._judged().where("reason IS NULL").groupBy("job_id").agg(
            F.min_by(F.struct(*ledger.OUTCOME_COLUMNS), "seq").alias("o")
        )
        return first.select("o.*")

    def rejected(self) -> DataFrame:
        """Every report that is not applied, once, with its reason."""
        refused = self._judged().join(self.applied().select("seq"), "seq", "left_anti")
        reason = F.coalesce("reason", F.lit(ledger.NOT_RUNNING)).alias("reason")
        return refused.select(*ledger.OUTCOME_COLUMNS, reason).distinct()

    def current_ledger(self) -> DataFrame:
        """The ledger after all reports so far."""
        return ledger.apply_winners(self.executions, self.applied())

    def status_counts(self) -> DataFrame:
        """The status counts published by the last batch."""
        spark = self.executions.sparkSession
        published = _read_batches(spark, f"{self.output}/status_counts", "status string, count long, batch_id long")
        last = published.agg(F.max("batch_id")).first()[0]
        return self._counts(-1 if last is None else last).withColumn("rank", reports.status_rank(F.col("status")))


def start_outcomes(outcome_stream: DataFrame, target: LedgerStream, checkpoint: str, once: bool = True,
                   wait: bool = True, then: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Apply arriving reports to the ledger of ``target``.

    What the reports are checked against is stored once when the stream starts. ``then`` is called
    with the judged reports and number of each stored batch.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        target(batch, batch_id)
        if then:
            then(target.judged_in(batch_id), batch_id)

    jobs_ = write_snapshot(target.executions.select("id", "processor_id", "status"), "guarded_jobs")
    writer = (
        judged_stream(outcome_stream, jobs_).writeStream.foreachBatch(store)
        .option("checkpointLocation", checkpoint).queryName("outcomes")
    )
    writer = writer.trigger(availableNow=True) if once else writer
    return _finish(writer.start(), wait and once)


# ---------------------------------------------------------------- job activity


def activity_stream(log_stream: DataFrame) -> DataFrame:
    """Per-job first and last log time and line count, kept current as lines arrive.

    No watermark: every late line still counts, so per-job state lives as long as the job
    (use the RocksDB state store when there are many jobs).
    """
    return log_stream.groupBy("job_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("lines")
    )


_ELAPSED = "timestampdiff(MICROSECOND, first_ts, last_ts) AS elapsed_us"
_ACTIVITY = "job_id long, first_ts timestamp_ntz, last_ts timestamp_ntz, lines long"


def start_activity(log_stream: DataFrame, run: StreamRun, once: bool = True, wait: bool = True,
                   then: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Keep every job's activity in the stream's state; each batch's changed jobs go to ``run.output``.

    ``then`` is called with the changed jobs and number of each stored batch.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, run.output, batch_id)
        if then:
            then(batch.sparkSession.read.schema(_ACTIVITY).parquet(f"{run.output}/batch_id={batch_id}"), batch_id)

    writer = (
        activity_stream(log_stream).writeStream.outputMode("update")
        .foreachBatch(store)
        .option("checkpointLocation", run.checkpoint).queryName("job_activity")
    )
    writer = writer.trigger(availableNow=True) if once else writer
    return _finish(writer.start(), wait and once)


def current_activity(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The activity of every job after the last finished batch, read from the stream's state."""
    # Spark notes each finished batch here; before the first one there is no state to read.
    if _read_batches(spark, f"{run.checkpoint}/commits", "value string", "text").isEmpty():
        return spark.createDataFrame([], _ACTIVITY).selectExpr("job_id", "first_ts", "last_ts", _ELAPSED, "lines")
    state = spark.read.format("statestore").load(run.checkpoint)
    rows = state.select("key.job_id", F.col("value.min").alias("first_ts"), F.col("value.max").alias("last_ts"),
                        F.col("value.count").alias("lines"))
    return rows.selectExpr("job_id", "first_ts", "last_ts", _ELAPSED, "lines")


# ---------------------------------------------------------------- log ingest


def valid_log_lines(log_stream: DataFrame) -> DataFrame:
    ok = F.col("job_id").isNotNull() & F.col("message").isNotNull()
    return log_stream.where(ok).dropDuplicates(["id"])


def invalid_log_lines(log_stream: DataFrame) -> DataFrame:
    bad = F.col("job_id").isNull() | F.col("message").isNull()
    reason = F.when(F.col("job_id").isNull(), F.lit("no job")).otherwise(F.lit("no message"))
    return log_stream.where(bad).withColumn("reason", reason)


def start_log_ingest(log_stream: DataFrame, table: str, quarantine: str, checkpoint: str, once: bool = True,
                     wait: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Store valid lines once per id in ``table`` and invalid ones in ``quarantine``."""
    good = _start_file_sink(valid_log_lines(log_stream), table, f"{checkpoint}/valid", "log_ingest", once)
    bad = _start_file_sink(invalid_log_lines(log_stream), quarantine, f"{checkpoint}/invalid", "log_quarantine", once)
    return _finish(good, wait and once), _finish(bad, wait and once)


# ---------------------------------------------------------------- cloud coverage


def cloud_skips_stream(log_stream: DataFrame, executions: DataFrame, staged: DataFrame) -> DataFrame:
    """Coverage rows of arriving skip lines, joined to the fixed ledger and staged scenes."""
    lines = log_stream.where(F.col("message").contains("Skip")).dropDuplicates(["id"])
    return clouds.cloud_skips(lines, executions, staged)


def start_cloud_skips(log_stream: DataFrame, executions: DataFrame, staged: DataFrame, run: StreamRun,
                      once: bool = True, wait: bool = True) -> StreamingQuery:
    """Write the coverage figures of arriving skip lines to ``run.output``.

    What the lines are joined to is stored once when the stream starts, without its other columns.
    """
    executions = write_snapshot(executions.select("id", "src_product_id"), "job_scenes")
    staged = write_snapshot(staged.select("id", "uri_body").distinct(), "staged_scenes")
    q = _start_file_sink(cloud_skips_stream(log_stream, executions, staged), run.output, run.checkpoint,
                         "cloud_skips", once)
    return _finish(q, wait and once)
