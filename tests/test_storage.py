"""Where jobs write: below the session's checkpoint folder, always in a new folder."""

from __future__ import annotations

from orbitledger.sources import storage


def test_work_root_is_the_checkpoint_folder(spark):
    root = storage.work_root(spark)
    assert root == spark.sparkContext.getConf().get("spark.checkpoint.dir").rstrip("/")
    # Spark reports the checkpoint folder as a qualified URI (with a scheme).
    assert root in spark.sparkContext.getCheckpointDir()


def test_fresh_locations_are_new_and_below_the_root(spark):
    a = storage.fresh_location(spark, "ledger")
    b = storage.fresh_location(spark, "ledger")
    assert a != b
    assert a.startswith(storage.work_root(spark) + "/orbitledger/ledger/")
