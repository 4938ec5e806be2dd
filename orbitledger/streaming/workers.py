"""The workers page and the product report, kept current by two streams.

Worker reports change the ledger (:class:`~orbitledger.streaming.jobs.LedgerStream`) and log lines
change each job's activity, which Spark keeps in the state of its stream. The two streams may run in
any order or side by side: both pages are computed from what each has finished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orbitledger.operators import reports
from orbitledger.streaming import jobs


def outer_lines(activity: DataFrame) -> DataFrame:
    """The times of each job's first and last log line, which is all that the reports need of a log."""
    return activity.select("job_id", F.explode(F.array("first_ts", "last_ts")).alias("ts"))


class LiveReports:
    """Workers page and product report over a streamed ledger and a streamed log.

    After each batch of either stream, the rows of the workers whose jobs it changed are stored in
    ``output`` (``after_reports/batch_id=k`` and ``after_lines/batch_id=k``). A replayed batch
    replaces its rows.
    """

    def __init__(self, ledger: jobs.LedgerStream, activity_run: jobs.StreamRun, output: str):
        self.ledger = ledger
        self.activity_run = activity_run
        self.output = output
        self.spark = ledger.executions.sparkSession

    def worker_summary(self) -> DataFrame:
        """Every worker's jobs by status and when it was last seen."""
        return reports.worker_summary(self.ledger.current_ledger(), self._lines())

    def product_report(self, locations: DataFrame) -> DataFrame:
        """Every job with an index location, with its run time so far."""
        return reports.product_report(self.ledger.current_ledger(), locations, self._lines())

    def start_reports(self, outcome_stream: DataFrame, checkpoint: str, once: bool = True, wait: bool = True) -> StreamingQuery:
        """Apply arriving worker reports."""
        return jobs.start_outcomes(outcome_stream, self.ledger, checkpoint, once, wait, self._after_reports)

    def start_lines(self, log_stream: DataFrame, once: bool = True, wait: bool = True) -> StreamingQuery:
        """Follow arriving log lines."""
        return jobs.start_activity(log_stream, self.activity_run, once, wait, self._after_lines)

    def _lines(self) -> DataFrame:
        return outer_lines(jobs.current_activity(self.spark, self.activity_run))

    def _after_reports(self, judged: DataFrame, batch_id: int) -> None:
        self._publish(judged.where("reason IS NULL"), self._lines(), f"{self.output}/after_reports", batch_id)

    def _after_lines(self, changed: DataFrame, batch_id: int) -> None:
        # The state of the running batch is not readable yet, so its rows are added.
        lines = self._lines().unionByName(outer_lines(changed))
        self._publish(changed, lines, f"{self.output}/after_lines", batch_id)

    def _publish(self, changed: DataFrame, lines: DataFrame, path: str, batch_id: int) -> None:
        ledger = self.ledger.current_ledger()
        workers = ledger.join(changed.select(F.col("job_id").alias("id")), "id", "left_semi").select("worker_id").distinct()
        jobs.write_batch(reports.worker_summary(ledger.join(workers, "worker_id", "left_semi"), lines), path, batch_id)
