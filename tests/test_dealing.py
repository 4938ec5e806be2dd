"""Balanced batches: the longest-first rule by groups, its bound, and the dealt backlog."""

from __future__ import annotations

import random
from itertools import product

import pytest

from orbitledger.operators.dealing import deal
from orbitledger.plans import sql_parts as q
from orbitledger.plans import worksets
from tests.helpers import duck


def _loads(groups, dealt, workers):
    return [sum(size * taken[w] for (size, _), taken in zip(groups, dealt)) for w in range(workers)]


def test_groups_are_dealt_like_single_members():
    draw = random.Random(1)
    for _ in range(200):
        workers = draw.randint(1, 6)
        groups = sorted(((draw.choice((0.5, 1, 2.25, 7, 40)), draw.choice((1, 2, 9, 200))) for _ in range(5)), reverse=True)
        plain = [0.0] * workers
        for size, count in groups:
            for _ in range(count):
                plain[plain.index(min(plain))] += size
        dealt = deal(groups, workers)
        assert [sum(taken) for taken in dealt] == [count for _, count in groups]
        assert sorted(_loads(groups, dealt, workers)) == pytest.approx(sorted(plain))


def test_greatest_load_is_near_the_best_possible():
    draw = random.Random(2)
    for _ in range(60):
        sizes = sorted((draw.randint(1, 12) for _ in range(7)), reverse=True)
        best = min(max(sum(s for s, w in zip(sizes, choice) if w == n) for n in range(3)) for choice in product(range(3), repeat=7))
        groups = [(s, 1) for s in sizes]
        assert max(_loads(groups, deal(groups, 3), 3)) <= 4 / 3 * best


def test_scenes_without_run_times_are_dealt_evenly():
    assert deal([(0.0, 11)], 4) == [[3, 3, 3, 2]]
    assert deal([], 4) == []


def test_the_whole_backlog_is_dealt(spark, mid_dir):
    rows = worksets.balanced_batches(spark, mid_dir, workers=5).collect()
    assert sorted(r.src_product_id for r in rows) == sorted(r.src_product_id for r in worksets.backlog(spark, mid_dir).collect())
    loads = [sum(r.expected_seconds for r in rows if r.worker == n) for n in range(1, 6)]
    longest = max(r.expected_seconds for r in rows)
    assert max(loads) <= sum(loads) / 5 + longest
    tile, staged = q.tile("uri_body"), "SELECT DISTINCT id, uri_body FROM staged_locations"
    expected = duck(mid_dir).execute(f"""
        WITH s AS (SELECT id, {tile} AS tile FROM ({staged}) x),
        j AS (SELECT job_id, epoch_us(max(ts)) - epoch_us(min(ts)) AS us FROM log_lines GROUP BY job_id HAVING max(ts) IS NOT NULL),
        r AS (SELECT s.tile, j.us / 1e6 AS seconds FROM executions e JOIN j ON j.job_id = e.id JOIN s ON s.id = e.src_product_id
              WHERE e.status = 'finished')
        SELECT s.id, coalesce((SELECT avg(seconds) FROM r WHERE r.tile IS NOT DISTINCT FROM s.tile), (SELECT avg(seconds) FROM r)) FROM s
    """).fetchall()
    assert {r.src_product_id: r.expected_seconds for r in rows} == pytest.approx({i: x for i, x in expected if i in {r.src_product_id for r in rows}})
