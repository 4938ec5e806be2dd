"""Worker jobs: described steps, reports, previews and per-type caches on the example tables."""

from __future__ import annotations

import base64

import pytest
from orbitledger.plans import purge, workers
from orbitledger.plans.common import Tables

# Made-up steps of one processor: (position, name, skip text, reason, fail text, error).
RULES = [
    (20, "second", "skip-me", "not wanted", "fail-me", "ValueError,bad, very bad"),
    (10, "first", None, None, "broken", "OSError,gone"),
    (30, "third", None, None, None, None),
]


def test_every_running_job_gets_one_report(spark, small_dir):
    reports = workers.run_steps(spark, small_dir)
    running = Tables(spark, small_dir).executions.where("status = 'running'").count()
    assert reports.count() == reports.select("seq").distinct().count() == running


def test_previews_come_from_the_image_store(spark, small_dir):
    stored = {r.path: bytes(r.content) for r in Tables(spark, small_dir).preview_images.collect()}
    rows = workers.attach_previews(spark, small_dir).collect()
    assert {r.kind for r in rows} == {"own", "counterpart"}
    assert any(r.content is not None for r in rows)
    for r in rows:
        assert stored.get(r.uri) == (None if r.content is None else bytes(r.content))
        assert r.content is None or base64.b64decode(r.content_b64) == bytes(r.content)


def test_a_purged_type_leaves_its_caches(spark, small_dir):
    rows = purge.purge_product_side_tables(spark, small_dir).collect()
    assert {r.table_name for r in rows} == {"product_counts", "product_ranges"}
    assert all(r.rows_after < r.rows_before for r in rows)
