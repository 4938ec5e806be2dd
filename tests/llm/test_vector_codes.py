"""Vector codes: exact products, and codebooks, codes and errors against plain whole numbers."""

from __future__ import annotations

import hashlib
from math import floor

import numpy as np

from orbitledger.llm import vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string, error int"


def _table(spark, rows):
    return spark.createDataFrame([(i, v, label, "x", 0) for i, v, label in rows], SCHEMA)


def _plain(rows: list[tuple[int, list[float]]]) -> tuple[dict, str]:
    """Codes and errors by id, and the digest, with Python's own whole numbers."""
    width = -(-len(rows[0][1]) // 16)
    cut = {}
    for i, v in sorted(rows):
        whole = [floor(256 * x) for x in v] + [0] * (16 * width - len(v))
        cut[i] = [whole[width * p : width * (p + 1)] for p in range(16)]
    books = [[cut[i][p] for i in sorted(cut)[:64]] for p in range(16)]

    def nearest(part, book):
        distances = [sum((a - b) ** 2 for a, b in zip(part, entry)) for entry in book]
        return distances.index(min(distances)), min(distances)

    for _ in range(2):
        for p, book in enumerate(books):
            chosen = [(nearest(v[p], book)[0], v[p]) for v in cut.values()]
            for n in range(len(book)):
                own = [part for m, part in chosen if m == n]
                if own:
                    book[n] = [sum(column) // len(own) for column in zip(*own)]
    found = {i: [nearest(v[p], books[p]) for p in range(16)] for i, v in cut.items()}
    numbers = ",".join(str(x) for book in books for entry in book for x in entry)
    return {i: (bytes(n for n, _ in f), sum(d for _, d in f)) for i, f in found.items()}, hashlib.sha256(numbers.encode()).hexdigest()


def test_products_of_large_numbers_are_exact():
    draw = np.random.default_rng(1)
    for bits in (3, 19, 20, 21, 28):
        a, b = (draw.integers(-(1 << bits), 1 << bits, size, dtype=np.int64) for size in ((7, 50), (50, 9)))
        plain = [[sum(int(x) * int(y) for x, y in zip(row, column)) for column in b.T] for row in a]
        assert vector_codes.exact_products(a, b).tolist() == plain


def test_codes_equal_plain_whole_numbers(spark):
    draw = np.random.default_rng(2)
    rows = [(int(i), draw.normal(size=32).astype(np.float32).tolist()) for i in draw.permutation(300)]
    rows += [(1000 + n, rows[n][1]) for n in range(20)]  # copies
    rows += [(2000 + n, [-60000.5 + n] * 32) for n in range(3)]
    got = vector_codes.compress(_table(spark, [(i, v, i % 3) for i, v in rows]).repartition(5)).collect()
    codes, digest = _plain(rows)
    assert {r.vec_id: (bytes(r.code), r.error) for r in got} == codes
    assert {r.codebooks_sha256 for r in got} == {digest}


def test_odd_vectors_lengths_and_labels(spark):
    short = [(n, [n / 7.0, -0.001, 2.0], None) for n in range(5)]
    long = [(10 + n, [float(n)] * 16, 1) for n in range(70)]
    bad = [(90, None, 1), (91, [None] * 16, 1), (92, [float("nan")] * 16, 1), (93, [float("inf")] + [0.0] * 15, 1)]
    odd = [(None, [9.0] * 16, None), (10, [0.0] * 16, 1)]
    got = vector_codes.with_label_errors(vector_codes.compress(_table(spark, short + long + bad + odd))).collect()
    assert sorted(str(r.vec_id) for r in got) == sorted(str(i) for i, _, _ in short + long + odd)
    codes, digest = _plain([(i, v) for i, v, _ in short])
    assert all((bytes(r.code), r.error, r.codebooks_sha256) == (*codes[r.vec_id], digest) for r in got if (r.vec_id or 99) < 5)
    for label in (None, 1):
        total = sum(r.error for r in got if r.label == label)
        assert {r.label_error for r in got if r.label == label} == {total}
    assert vector_codes.compress(_table(spark, bad)).count() == 0
