"""Similar documents by MinHash: links, classes and set sizes against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orbitledger.llm import groups, minhash
from tests.llm.helpers import ODD_ROWS, documents, sentence


def _plain_set(text: str | None, size: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(b" ".join(words[n : n + size]) for n in range(max(1, len(words) - size + 1))) if words else frozenset()


def _plain_classes(rows: list[tuple], size: int) -> list[int | None]:
    """The smallest id reachable from every row over links of similarity 0.8 or more."""
    sets, label = [_plain_set(t, size) for _, t in rows], list(range(len(rows)))
    for n, own in enumerate(sets):
        for m in range(n):
            if own and 100 * len(own & sets[m]) >= 80 * len(own | sets[m]):
                low, high = sorted((label[n], label[m]))
                label = [low if x == high else x for x in label]
    ids = {}
    for (i, _), x in zip(rows, label):
        ids.setdefault(x, []).append(i)
    return [min((i for i in ids[x] if i is not None), default=None) for x in label]


def _near_copies(draw: random.Random) -> list[tuple]:
    rows = []
    for n in range(25):
        words = [f"{w}{draw.randrange(30)}" for w in sentence(draw, 150).split()]
        for copy in range(draw.choice((1, 2, 6))):
            rows.append((100 + 10 * n + copy, " ".join(words)))
            words[draw.randrange(150)] = "changed"
    return rows


@pytest.mark.parametrize("together", [(200_000, 4_000_000), (3, 300)])
def test_classes_equal_brute_force(spark, together):
    rows = ODD_ROWS + _near_copies(random.Random(1))
    got = minhash.similar_documents(documents(spark, rows), 4, 80, *together).collect()
    expected = [(i, len(_plain_set(t, 4)), c) for (i, t), c in zip(rows, _plain_classes(rows, 4))]
    assert sorted(map(str, expected)) == sorted(str(tuple(r)) for r in got)
    assert len({r.component_id for r in got}) < len({i for i, _ in rows})


def test_a_link_at_exactly_the_threshold_counts(spark):
    # 12 and 13 words give 8 and 9 shingles of five; 8 / 10 are shared in the second pair.
    same = [f"w{n}" for n in range(13)]
    rows = [(1, " ".join(same)), (2, " ".join([*same[:12], "other"])), (3, " ".join(same[:11]))]
    got = {r.doc_id: r.component_id for r in minhash.similar_documents(documents(spark, rows)).collect()}
    assert got == {1: 1, 2: 1, 3: 3}


def test_any_two_signatures_in_reach_share_an_index():
    draw = np.random.default_rng(2)
    import pyarrow as pa

    one = draw.integers(0, 1 << 16, minhash.COMPONENTS).astype(np.uint16)
    for _ in range(200):
        other = one.copy()
        other[draw.choice(minhash.COMPONENTS, minhash.MOST_ERRORS, replace=False)] += 1
        batch = pa.RecordBatch.from_pydict({"node": [1, 2], "signature": [one.tobytes(), other.tobytes()]})
        keys = [b.column("key").to_pylist() for b in minhash._index(iter([batch]))]
        assert any(a == b for a, b in keys)


def test_groups_survive_any_split_into_batches():
    import pyarrow as pa

    key = np.repeat([3, 5, 6, 9], [1, 7, 2, 4])
    batch = pa.RecordBatch.from_pydict({"key": key, "at": np.arange(14)})
    for cuts in ([], [1], [4], [3, 5, 7], [8, 10], list(range(1, 14))):
        edges = [0, *cuts, 14]
        parts = iter([batch.slice(a, b - a) for a, b in zip(edges, edges[1:])])
        seen = []
        for table, starts in groups.whole_groups(parts, ["key"]):
            seen += [table.column("at").to_pylist()[a:b] for a, b in zip(starts, starts[1:])]
        assert seen == [[0], list(range(1, 8)), [8, 9], [10, 11, 12, 13]]


def test_empty_table(spark):
    assert minhash.similar_documents(documents(spark, ODD_ROWS).where(F.lit(False))).count() == 0
