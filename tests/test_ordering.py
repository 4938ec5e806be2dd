"""Distributed ranks and fresh ids equal plain Python sorting, whatever the partitioning."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from orbitledger.operators import ordering


def _data(spark, n=2000, parts=7):
    rnd = random.Random(7)
    # A third of the rows share one group, the rest spread over many.
    rows = [(i, 0 if i % 3 == 0 else rnd.randint(1, 50), rnd.choice([None, rnd.randint(0, 20)])) for i in range(n)]
    return rows, spark.createDataFrame(rows, "id long, g long, v long").repartition(parts)


def test_global_rank_matches_sorted(spark):
    rows, df = _data(spark)
    ranked = ordering.with_global_rank(df, [F.col("v").asc_nulls_last(), F.col("id").asc()])
    got = sorted((r.rank, r.id) for r in ranked.collect())
    want = sorted(rows, key=lambda r: (r[2] is None, r[2] if r[2] is not None else 0, r[0]))
    assert got == [(i + 1, r[0]) for i, r in enumerate(want)]


def test_rank_within_hot_group(spark):
    rows, df = _data(spark)
    ranked = ordering.with_rank_within(df, ["g"], [F.col("v").desc_nulls_last(), F.col("id").asc()])
    got = {r.id: r.rank for r in ranked.collect()}
    expected = {}
    for g in {r[1] for r in rows}:
        members = sorted((r for r in rows if r[1] == g), key=lambda r: (r[2] is None, -(r[2] or 0), r[0]))
        expected.update({r[0]: i + 1 for i, r in enumerate(members)})
    assert got == expected


def test_fresh_ids_are_dense_and_distinct(spark):
    _, df = _data(spark, 500, 5)
    ids = [r.new for r in ordering.with_fresh_ids(df, "new", 1000).collect()]
    assert sorted(ids) == list(range(1001, 1501))
    ordered = ordering.with_fresh_ids(df, "new", 0, [F.col("id").asc()]).collect()
    assert all(r.new == r.id + 1 for r in ordered)
