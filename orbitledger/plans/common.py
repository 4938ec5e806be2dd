"""Shared settings of the ready-made campaign jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from orbitledger.sources.versions import TableVersions

# The example campaign the ready-made jobs run for: its clock, worker label and processors.
CAMPAIGN_NOW = dt.datetime(2026, 9, 1, 0, 0, 0)
CAMPAIGN_WORKER = "spark-run-1"
PROCESSORS = (1, 2, 3)


class Tables(TableVersions):
    """The current tables as attributes, for example ``Tables(spark, folder).executions``."""

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)
