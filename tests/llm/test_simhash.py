"""Near duplicates: exact fingerprints and every link, compared with brute force."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import xxhash
from pyspark.sql import functions as F

from orbitledger.llm import simhash
from orbitledger.llm.components import connected_components
from tests.llm.helpers import ODD_ROWS, documents, sentence


def _plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[n : n + 4]) for n in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _plain_components(values: list[int], bits: int) -> dict[int, int]:
    label = {v: v for v in values}
    pending = set(values)
    while pending:
        start, reach = pending.pop(), []
        reach.append(start)
        for v in reach:
            near = {w for w in pending if (v ^ w).bit_count() <= bits}
            pending -= near
            reach += near
        for v in reach:
            label[v] = min(reach)
    return label


def test_fingerprints_and_groups_equal_brute_force(spark):
    draw, rows = random.Random(1), list(ODD_ROWS[:-1])
    for n in range(40):
        words = sentence(draw, 200).split()
        for copy in range(draw.choice((1, 1, 2, 5))):
            rows.append((100 + 10 * n + copy, " ".join(words)))
            words[draw.randrange(200)] = "changed"
    got = simhash.near_duplicates(documents(spark, rows)).collect()
    prints = [(i, _plain_fingerprint(t)) for i, t in rows]
    assert sorted((str(r.doc_id), r.fingerprint % 2**64) for r in got) == sorted((str(i), v) for i, v in prints)
    label = _plain_components(sorted({v for _, v in prints}), 4)
    least = {}
    for i, v in prints:
        if i is not None:
            least[label[v]] = min(i, least.get(label[v], i))
    assert sorted((str(r.doc_id), str(r.component_id)) for r in got) == sorted((str(i), str(least.get(label[v]))) for i, v in prints)
    assert len(set(least.values())) < len({v for _, v in prints})  # some near copies were linked
    docs = documents(spark, rows)
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    expected = sorted([*map(str, least.values()), "None"])
    assert sorted(str(r.doc_id) for r in kept.collect()) == expected


def test_crowded_anchors_lose_no_link(spark):
    draw = random.Random(2)
    values = {draw.getrandbits(64) for _ in range(60)}
    centre = draw.getrandbits(64)
    for v in [centre, *sorted(values)[:20]]:
        for _ in range(30 if v == centre else 2):
            flips = draw.sample(range(64), draw.randint(1, 5))
            values.add(v ^ sum(1 << b for b in flips))
    values = sorted(values)
    table = spark.createDataFrame([(v - 2**64 if v >> 63 else v,) for v in values], "fingerprint bigint")
    expected = _plain_components(values, 4)
    for crowded, together in ((50_000, 200_000), (1, 200_000), (1, 6)):
        edges = simhash.link_fingerprints(table, crowded=crowded, together=together).collect()
        found = {v: v for v in values}
        for _ in values:
            changed = False
            for e in edges:
                a, b = e.a % 2**64, e.b % 2**64
                least = min(found[a], found[b])
                changed |= found[a] != least or found[b] != least
                found[a] = found[b] = least
            if not changed:
                break
        assert found == expected


def test_large_groups_are_compared_in_parts_where_any_two_meet(spark):
    rows = spark.range(1000).selectExpr("if(id < 900, 1L, 2L) AS anchor", "7L AS second", "id AS fingerprint")
    groups = {}
    for r in simhash._in_parts(rows, 200).collect():
        groups.setdefault((r.anchor, r.second, r.pair), set()).add(r.fingerprint)
    assert groups.pop((2, 7, -1)) == set(range(900, 1000))
    assert max(map(len, groups.values())) < 300
    met = np.zeros((900, 900), dtype=bool)
    for members in map(list, groups.values()):
        met[np.ix_(members, members)] = True
    assert met.all()


def test_memory_for_a_group_of_near_copies_stays_small():
    draw = np.random.default_rng(4)
    flips = np.uint64(1) << draw.integers(0, 64, (3, 40_000), dtype=np.uint64)
    values = np.unique(np.bitwise_xor.reduce(flips, axis=0))
    tracemalloc.start()
    root = simhash._link_group(values, 4)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (root == 0).all()
    assert peak < 60e6


def test_groups_of_several_parts_lose_no_link():
    draw = np.random.default_rng(5)
    chains = draw.integers(0, 1 << 63, 3000, dtype=np.uint64)[:, None] ^ np.array([0, 0xF, 0xFF, 0xFFF], dtype=np.uint64)
    order = draw.permutation(chains.size)
    root = simhash._link_group(chains.ravel()[order], 4)
    first = np.full(3000, chains.size)
    np.minimum.at(first, order // 4, np.arange(chains.size))
    assert (root == first[order // 4]).all()


def test_every_value_has_one_anchor_in_reach_and_partners_meet_there():
    draw = np.random.default_rng(3)
    values = draw.integers(0, 1 << 23, 500)
    owner, anchor, distance = simhash.anchors_within(values, 3)
    assert (np.bincount(owner) == 1).all()
    assert (np.bitwise_count(values[owner] ^ anchor) == distance).all()


def test_components_of_a_long_chain_a_star_and_loops(spark):
    chain = [(n, n + 1) for n in range(10, 60)]
    star = [(100, n) for n in range(101, 200)]
    edges = spark.createDataFrame(chain + star + [(5, 5), (11, 10), (300, 200)], "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{n: 10 for n in range(10, 61)}, **{n: 100 for n in range(100, 200)}, 200: 200, 300: 200}


def test_empty_tables(spark):
    docs = documents(spark, ODD_ROWS).where(F.lit(False))
    assert simhash.near_duplicates(docs).count() == 0
    assert simhash.keep_one_of_each(docs).count() == 0


def test_columns_of_any_name_are_kept(spark):
    rows = [(1, "one text", "a"), (2, "one text", "b"), (3, None, "c"), (3, None, "c")]
    names = "_id string, _content string, _rows string, rows string, content string, document string, component string"
    docs = spark.createDataFrame([(i, t, *[x] * 7) for i, t, x in rows], f"doc_id bigint, text string, {names}")
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(1, "one text", *"a" * 7), (3, None, *"c" * 7)]
