"""Current versions of a campaign's tables.

A campaign starts from a folder of tables that is never changed. Jobs that change tables
write new files to a state folder and then publish a new version: one small file that lists,
for every changed table, the files that hold it now. That file is written last and in one
piece, so a reader sees all changes of a job or none, and a job that stops halfway leaves the
old version in place. Later jobs on the same state folder start from the latest version. What
a stopped job has left of a version file is never read, and the next version takes a number
of its own.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from orbitledger import schemas
from orbitledger.sources.storage import folder_names, fresh_location
from orbitledger.sources.tables import table_path

VERSION_SCHEMA = "job string, tables map<string, array<string>>"


class TableVersions:
    """The tables of ``tables_dir`` as changed by the jobs run on ``state_dir``.

    Without a ``state_dir`` the changes go to a new private folder, so nothing carries over.
    There is one writer at a time; a second one that publishes the same version fails.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, state_dir: str | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self._state_dir = state_dir.rstrip("/") if state_dir else None
        self.changed, self._jobs, self._next = {}, None if state_dir else [], 1
        if state_dir:
            self._load()

    @property
    def state_dir(self) -> str:
        self._state_dir = self._state_dir or fresh_location(self.spark, "state")
        return self._state_dir

    def _load(self) -> None:
        numbers = sorted(int(n.removeprefix("version=")) for n in folder_names(self.spark, f"{self.state_dir}/versions"))
        self._next = numbers[-1] + 1 if numbers else 1
        # Only what a stopped job has left holds no row, so this reads one version as a rule.
        for number in reversed(numbers):
            row = self.spark.read.schema(VERSION_SCHEMA).parquet(f"{self.state_dir}/versions/version={number}").first()
            if row:
                self.changed = dict(row.tables)
                return

    @property
    def jobs(self) -> list[str]:
        """Names of all jobs that have published here, oldest first."""
        if self._jobs is None:
            found = []
            if self.changed:
                found = self.spark.read.schema("job string, version int").parquet(f"{self.state_dir}/versions").collect()
            self._jobs = [r.job for r in sorted(found, key=lambda r: r.version)]
        return self._jobs

    def paths(self, name: str) -> list[str]:
        return self.changed.get(name) or [table_path(self.tables_dir, name)]

    def read(self, name: str) -> DataFrame:
        """The current rows of a table, with its declared schema."""
        if name not in schemas.TABLES:
            raise KeyError(f"unknown table {name!r}")
        return self.spark.read.schema(schemas.TABLES[name]).parquet(*self.paths(name))

    def publish(
        self, job: str, replaced: dict[str, DataFrame] | None = None, added: dict[str, DataFrame] | None = None
    ) -> None:
        """Write tables that a job replaces and rows that it adds, then make them current together.

        Added rows become new files of their table; its present files stay as they are.
        """
        changed, writes = dict(self.changed), []
        for tables, keep in ((replaced or {}, False), (added or {}, True)):
            for name, df in tables.items():
                path = f"{self.state_dir}/{name}/{uuid.uuid4().hex}"
                writes.append((df, path))
                changed[name] = [*(self.paths(name) if keep and self._known(name) else []), path]
        with ThreadPoolExecutor(max(len(writes), 1)) as pool:  # small tables take Spark longer to plan than to write
            list(pool.map(lambda write: write[0].write.parquet(write[1]), writes))
        done = self.jobs
        version = self.spark.createDataFrame([(job, changed)], VERSION_SCHEMA)
        version.coalesce(1).write.parquet(f"{self.state_dir}/versions/version={self._next}")
        self._next, self.changed, self._jobs = self._next + 1, changed, [*done, job]

    def _known(self, name: str) -> bool:
        """False for a table that neither the campaign nor an earlier job has, such as rejected reports."""
        return name in self.changed or name in schemas.TABLES
