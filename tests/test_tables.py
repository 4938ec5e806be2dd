"""Table folders: declared-schema reads and snapshots."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from orbitledger import schemas
from orbitledger.sources import tables
from tests.helpers import rows_of


def test_read_table_uses_the_declared_schema(spark, small_dir):
    df = tables.read_table(spark, small_dir, "executions")
    assert df.schema == schemas.EXECUTIONS
    with pytest.raises(KeyError):
        tables.read_table(spark, small_dir, "no_such_table")


def test_snapshots_never_overwrite(spark, small_dir):
    df = tables.read_table(spark, small_dir, "settings")
    a = tables.write_snapshot(df, "test_snapshots")
    b = tables.write_snapshot(df, "test_snapshots")
    assert a.inputFiles() != b.inputFiles()
    with pytest.raises(AnalysisException):
        tables.write_table(df, a.inputFiles()[0].rsplit("/", 1)[0])


def test_scene_catalog_is_partitioned_by_year(spark, small_dir):
    import contextlib
    import io

    from orbitledger.operators import catalog
    from orbitledger.plans import catalog as catalog_jobs
    from orbitledger.sources.storage import fresh_location

    location = fresh_location(spark, "test_catalog")
    typed = catalog.scene_catalog(tables.read_table(spark, small_dir, "scene_locations"))
    catalog_jobs.write_scene_catalog(typed, location)
    stored = catalog_jobs.read_scene_catalog(spark, location)
    assert rows_of(stored.select(*catalog_jobs.CATALOG_COLUMNS).collect()) == rows_of(typed.collect())
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        stored.where("acquisition_year = 2023").explain()
    assert "PartitionFilters: [isnotnull(acquisition_year" in buf.getvalue()
