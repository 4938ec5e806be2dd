"""Nearest neighbours: recall against brute force, ties, copies and unusable vectors."""

from __future__ import annotations

import numpy as np

from orbitledger.llm import nearest

SCHEMA = "vec_id bigint, embedding array<float>, rank int"


def _table(spark, rows):
    return spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA)


def _brute(vectors: dict[int, np.ndarray], query: int, k: int) -> list[int]:
    scores = {i: float(v @ vectors[query]) for i, v in vectors.items() if i != query}
    return sorted(scores, key=lambda i: (-round(scores[i], 9), i))[:k]


def test_recall_and_exact_scores(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, 16))
    vectors = {n: (centres[n % 12] + 0.3 * draw.normal(size=16)).astype(np.float32).astype(float) for n in range(3000)}
    table = _table(spark, [(n, v.tolist()) for n, v in vectors.items()])
    rows = nearest.nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=10, leaf_rows=50, group_rows=300).collect()
    found = {}
    for r in rows:
        found.setdefault(r.query_id, {})[r.rank] = r
    assert len(found) == 150
    hits = 0
    for query, by_rank in found.items():
        assert sorted(by_rank) == list(range(1, 11))
        assert all(by_rank[n].score >= by_rank[n + 1].score for n in range(1, 10))
        assert all(abs(r.score - vectors[r.vec_id] @ vectors[query]) < 1e-12 for r in by_rank.values())
        hits += len({r.vec_id for r in by_rank.values()} & set(_brute(vectors, query, 10)))
    assert hits / 1500 >= 0.9


def test_ties_copies_and_unusable_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(n, [1.0, 0.0]) for n in range(40, 0, -1)] + [(50, [2.0, 1.0]), (60, [0.5, 0.5])]
    rows += [(70, None), (71, [0.0, 0.0]), (72, [nan, 1.0]), (73, [inf, 1.0]), (74, [None, 1.0]), (75, [1.0]), (76, []), (None, [1.0, 0.0])]
    table = _table(spark, rows + [(50, [2.0, 1.0])])
    got = nearest.nearest_neighbours(table, table.where("vec_id IN (20, 50, 60, 70, 71)"), k=5).collect()
    ids = {q: [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == q] for q in {r.query_id for r in got}}
    assert ids == {20: [50, 1, 2, 3, 4], 50: [1, 2, 3, 4, 5], 60: [50, 1, 2, 3, 4]}


def test_equal_scores_of_different_vectors_go_to_the_smaller_id(spark):
    table = _table(spark, [(500 - n, [0.5, float(n)]) for n in range(1, 200)] + [(1000, [1.0, 0.0])])
    got = nearest.nearest_neighbours(table, table.where("vec_id = 1000"), k=5, leaf_rows=10_000).collect()
    assert [(r.rank, r.vec_id) for r in sorted(got, key=lambda r: r.rank)] == [(n, 300 + n) for n in range(1, 6)]


def test_few_or_no_candidates(spark):
    two = _table(spark, [(1, [1.0, 0.0]), (2, [0.0, 1.0])])
    assert [(r.query_id, r.vec_id, r.score) for r in nearest.nearest_neighbours(two, two.where("vec_id = 1")).collect()] == [(1, 2, 0.0)]
    assert nearest.nearest_neighbours(two.limit(0), two).count() == 0
    assert nearest.nearest_neighbours(two, two.limit(0)).count() == 0


def test_vectors_of_each_length_are_searched(spark):
    table = _table(spark, [(1, [1.0, 0.0]), (2, [0.5, 1.0]), (3, [2.0]), (4, [-1.0]), (5, [3.0]), (6, [1.0, 1.0, 1.0])])
    got = nearest.nearest_neighbours(table, table.where("vec_id IN (1, 3, 6)"), k=5).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in got) == [(1, 1, 2, 0.5), (3, 1, 5, 6.0), (3, 2, 4, -2.0)]
