"""Filter orders: masks of single texts, and every order against removing rows one filter at a time."""

from __future__ import annotations

import random
from itertools import permutations

from pyspark.sql import functions as F

from orbitledger.llm import filter_audit
from tests.llm.helpers import ODD_ROWS, documents

LABELS = "doc_id bigint, quality int, toxic int, text string"


def _docs(spark, rows):
    return documents(spark, [(i, t) for i, t, _ in rows]).join(
        spark.createDataFrame([(i, s) for i, _, s in rows], "doc_id bigint, source string"), "doc_id"
    )


def test_masks_at_their_limits(spark):
    words = [f"w{n}" for n in range(100)]
    texts = {
        1: (" ".join(words[:50]), ""),
        2: (" ".join(words[:49]), "A"),
        3: (" ".join(words[:65] + ["w1"] * 35), ""),
        4: (" ".join(words[:64] + ["w1"] * 36), "B"),
        5: ("AB" + " ".join(words)[:38], "A"),  # 2 of 40 characters are exactly 5 %
        6: ("ABC" + " ".join(words)[:37], "AC"),
        7: (" ".join(words) + " a|b", "D"),
        8: (" ".join(words[:50]), "E"),
        9: (None, "A"),
        10: ("", "AE"),
        11: ("Ä" * 60, "A"),
    }
    got = filter_audit.failure_masks(_docs(spark, [(i, t, None) for i, (t, _) in texts.items()])).collect()
    assert {r.doc_id: "".join(f for n, f in enumerate("ABCDE") if r.failures >> n & 1) for r in got} == {
        i: failed for i, (_, failed) in texts.items()
    }
    assert {r.part for r in got} == {""}


def test_every_order_equals_removing_rows_step_by_step(spark):
    draw = random.Random(3)
    rows = [(draw.choice("xy"), draw.choice([0, 1, 2, 5, 8, 19, 31]), n % 3 == 0, n % 5 == 0) for n in range(300)]
    table = spark.createDataFrame(rows, "part string, failures int, good boolean, toxic boolean").groupBy("part", "failures")
    counts = table.agg(F.count("*").alias("docs"), *[F.count_if(c).alias(c) for c in ("good", "toxic")])
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit_orders(counts).collect()}
    assert len(got) == 2 * 120 * 5
    for part in "xy":
        own, expected, total = [r for r in rows if r[0] == part], {}, dict.fromkeys(range(5), 0)
        for order in permutations(range(5)):
            left = own
            for step, used in enumerate(order, 1):
                removed = [r for r in left if r[1] >> used & 1]
                left = [r for r in left if not r[1] >> used & 1]
                total[used] += len(removed)
                failing, alone = sum(r[1] >> used & 1 for r in own), sum(r[1] == 1 << used for r in own)
                lost = (sum(r[2] for r in removed), sum(r[3] for r in removed))
                key = (part, "".join("ABCDE"[f] for f in order), step)
                expected[key] = (used, len(left), len(removed), failing - len(removed), alone, *lost)
        for key, (used, *counted) in expected.items():
            assert got[key] == (*counted, total[used])


def test_single_swaps_visit_every_order():
    for size in range(1, 7):
        order, seen = list(range(size)), set()
        for level in [None, *filter_audit.neighbour_swaps(size)]:
            if level is not None:
                order[level], order[level + 1] = order[level + 1], order[level]
            assert tuple(order) not in seen
            seen.add(tuple(order))
        assert len(seen) == len(list(permutations(range(size))))


def test_odd_rows_labels_and_empty_tables(spark):
    docs = documents(spark, ODD_ROWS).withColumn("source", F.lit("s"))
    labels = spark.createDataFrame([(4, 1, 0, ""), (4, 1, None, ""), (None, 1, 1, ""), (2, None, 1, "")], LABELS)
    counts = filter_audit.failure_counts(filter_audit.failure_masks(docs), labels)
    total = counts.agg(F.sum("docs"), F.sum("good"), F.sum("toxic")).first()
    assert tuple(total) == (len(ODD_ROWS), 2, 1)
    first = filter_audit.audit_orders(counts).where("filter_order = 'EABCD' AND step = 1").first()
    assert (first.kept, first.removed) == (7, 1)  # the empty text copies the null one; the repeated row copies nothing
    none = filter_audit.failure_counts(filter_audit.failure_masks(docs.where(F.lit(False))), labels)
    assert filter_audit.audit_orders(none).count() == 0
