"""Jobs that change tables build on each other through published versions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orbitledger.plans import ledger, workers
from orbitledger.plans.common import Tables

NOW = dt.datetime(2026, 9, 1)


def test_claims_in_a_row_take_different_scenes(spark, small_dir, tmp_path):
    state = f"{tmp_path}/state"
    first = ledger.claim_new_work(spark, small_dir, n=5, worker_id="a", state_dir=state).collect()
    second = ledger.claim_new_work(spark, small_dir, n=5, worker_id="b", processor_id=2, state_dir=state).collect()
    assert len(first) == len(second) == 5
    assert not {r.src_product_id for r in first} & {r.src_product_id for r in second}
    assert not {r.job_id for r in first} & {r.job_id for r in second}
    t = Tables(spark, small_dir, state)
    assert t.jobs == ["claim_new_work", "claim_new_work"]
    assert t.executions.where("worker_id = 'a' AND processor_id = 1").count() == 5
    assert t.executions.count() == Tables(spark, small_dir).executions.count() + 10


def test_log_lines_of_every_job_join_one_log_with_distinct_ids(spark, small_dir, tmp_path):
    state = f"{tmp_path}/state"
    before = Tables(spark, small_dir).log_lines
    retried = ledger.claim_retries(spark, small_dir, n=3, state_dir=state).count()
    moved = ledger.claim_reprocessing(spark, small_dir, old_id=2, n=4, state_dir=state).count()
    log = Tables(spark, small_dir, state).log_lines
    new = log.join(before.select("id"), "id", "left_anti")
    assert new.count() == retried + moved == new.select("id").distinct().count()
    assert log.count() == before.count() + retried + moved
    assert new.agg(F.min("id")).first()[0] > before.agg(F.max("id")).first()[0]


def test_a_stop_before_publishing_leaves_the_old_version(spark, small_dir, tmp_path, monkeypatch):
    state = f"{tmp_path}/state"
    ledger.drop_deleted(spark, small_dir, state_dir=state)
    before = sorted(Tables(spark, small_dir, state).executions.collect(), key=repr)

    def stop(self, job, replaced=None, added=None):
        for df in (replaced or {}).values():
            df.write.parquet(f"{state}/executions/half-done")
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(Tables, "publish", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            ledger.claim_new_work(spark, small_dir, n=5, state_dir=state)
    assert sorted(Tables(spark, small_dir, state).executions.collect(), key=repr) == before
    assert ledger.claim_new_work(spark, small_dir, n=5, state_dir=state).count() == 5


def test_a_stop_while_writing_the_version_file_blocks_nobody(spark, small_dir, tmp_path):
    state = tmp_path / "state"
    for _ in range(2):
        done = Tables(spark, small_dir, str(state)).jobs
        # What a job leaves that stops while it writes its version file.
        left = state / "versions" / f"version={len(list(state.glob('versions/*'))) + 1}" / "_temporary" / "0"
        left.mkdir(parents=True)
        ledger.run_day(Tables(spark, small_dir, str(state)), ledger._day_steps(NOW)[: len(done) + 2], f"{NOW:%Y-%m-%d}")
        assert len(Tables(spark, small_dir, str(state)).jobs) == len(done) + 2
    finished = ledger.campaign_day(spark, small_dir, NOW, str(state)).drop("id")
    assert sorted(finished.collect(), key=repr) == sorted(ledger.campaign_day(spark, small_dir, NOW).drop("id").collect(), key=repr)


def test_the_id_of_a_deleted_job_never_comes_back(spark, small_dir, tmp_path):
    state = f"{tmp_path}/state"
    t = Tables(spark, small_dir, state)
    first = ledger.claim_new_work(spark, small_dir, n=3, state_dir=state).agg(F.max("job_id")).first()[0]
    t = Tables(spark, small_dir, state)
    line = spark.createDataFrame([(first, "made up for the test", NOW)], "job_id bigint, message string, ts timestamp_ntz")
    ledger.publish_ledger(t, "delete", t.executions.where(F.col("id") != first), line)
    again = ledger.claim_new_work(spark, small_dir, n=3, state_dir=state)
    assert again.agg(F.min("job_id")).first()[0] > first


def test_new_jobs_are_added_as_files(spark, small_dir, tmp_path):
    state = f"{tmp_path}/state"
    ledger.claim_new_work(spark, small_dir, n=3, state_dir=state)
    before = Tables(spark, small_dir, state).paths("executions")
    ledger.claim_new_work(spark, small_dir, n=3, state_dir=state)
    after = Tables(spark, small_dir, state).paths("executions")
    assert after[:-1] == before and before[0].startswith(small_dir)


def test_two_writers_of_one_version_cannot_both_publish(spark, small_dir, tmp_path):
    one, other = Tables(spark, small_dir, f"{tmp_path}/s"), Tables(spark, small_dir, f"{tmp_path}/s")
    one.publish("one", {"settings": one.settings})
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS|already exists"):
        other.publish("other", {"settings": other.settings})


def test_a_day_can_be_resumed_and_is_done_once(spark, small_dir, tmp_path):
    state = f"{tmp_path}/state"
    t = Tables(spark, small_dir, state)
    steps = ledger._day_steps(NOW)
    ledger.run_day(t, steps[:3], f"{NOW:%Y-%m-%d}")  # the day stops here
    resumed = sorted(ledger.campaign_day(spark, small_dir, NOW, state).collect())
    again = sorted(ledger.campaign_day(spark, small_dir, NOW, state).collect())
    assert resumed == again
    assert len(Tables(spark, small_dir, state).jobs) == len(steps)
    whole = ledger.campaign_day(spark, small_dir, NOW).drop("id")
    assert sorted(whole.collect(), key=repr) == sorted((r for r in spark.createDataFrame(resumed, t.executions.schema).drop("id").collect()), key=repr)
    claimed = [r for r in resumed if r.worker_id in ("night-c", "night-d")]
    assert len({r.src_product_id for r in claimed}) == len(claimed) > 0
    log = ledger.campaign_day_log(spark, small_dir, NOW, state)
    assert log.count() == log.select("id").distinct().count()
    released = [r for r in resumed if r.err_msg == "TimeoutError,no activity"]
    texts = {(r.job_id, r.message) for r in log.where(F.col("ts") == F.lit(NOW).cast("timestamp_ntz")).collect()}
    assert all((r.id, "Final status set to FAILED") in texts for r in released)


def test_a_worker_cycle_ends_every_claimed_job_and_logs_it(spark, small_dir, tmp_path):
    state = f"{tmp_path}/state"
    rows = workers.worker_cycle(spark, small_dir, n=30, state_dir=state).collect()
    assert rows and {r.status for r in rows} <= {"finished", "failed", "skipped"}
    log = Tables(spark, small_dir, state).log_lines
    ended = {r.job_id for r in log.where("message LIKE 'Final status set to %'").select("job_id").collect()}
    assert {r.id for r in rows} <= ended
