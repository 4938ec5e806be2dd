"""Benchmark matches: the same words found as by sliding every window."""

from __future__ import annotations

import gc
import random
import re
import tracemalloc
import weakref

from pyspark.sql import functions as F

from orbitledger.llm import decontamination
from tests.llm.helpers import ODD_ROWS, documents, sentence

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def _tables(draw: random.Random) -> tuple[list[tuple], list[tuple]]:
    items = [(n, sentence(draw, draw.choice((3, 10, 12, 30)))) for n in range(12)]
    items += [(20, None), (21, ""), (22, "?!"), (3, items[3][1]), (23, items[4][1]), (24, "same same same same same same same same same same same")]
    docs = list(ODD_ROWS) + [(40, "same " * 300), (41, items[2][1].upper().replace(" ", ", "))]
    for n in range(100, 160):
        part = draw.choice(items[:12])[1].split()
        cut = part[draw.randint(0, 3) :]
        docs.append((n, f"{sentence(draw, draw.randint(0, 40))} {' '.join(cut)} {sentence(draw, draw.randint(0, 40))}"))
    return items, docs


def _expected(items: list[tuple], docs: list[tuple]) -> list[tuple]:
    found = []
    for doc_id, text in docs:
        words, hit, names = _words(text), set(), set()
        for item_id, item in items:
            own = _words(item)
            size = min(10, len(own))
            windows = {tuple(own[n : n + size]) for n in range(len(own) - size + 1)} if own else set()
            for n in range(len(words) - size + 1):
                if tuple(words[n : n + size]) in windows:
                    hit |= set(range(n, n + size))
                    names.add(item_id)
        found.append((str(doc_id), len(words), len(hit), sorted(names)))
    return sorted(found)


def test_matches_equal_brute_force(spark):
    items, docs = _tables(random.Random(6))
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = decontamination.find_contamination(documents(spark, docs), benchmark).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, sorted(r.item_ids)) for r in got) == _expected(items, docs)
    texts, own = dict(docs), dict(items)
    for row in got:
        for m in row.matches if row.doc_id else []:
            same = _words(texts[row.doc_id])[m.doc_start : m.doc_start + m.words]
            assert same == _words(own[m.item_id])[m.item_start : m.item_start + m.words]


def test_a_benchmark_in_several_blocks_gives_the_same_words(spark, monkeypatch):
    items, docs = _tables(random.Random(7))
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    blocks = decontamination.benchmark_blocks
    monkeypatch.setattr(decontamination, "benchmark_blocks", lambda b, w: blocks(b, w, block_bytes=300))
    got = decontamination.find_contamination(documents(spark, docs), benchmark).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, sorted(r.item_ids)) for r in got) == _expected(items, docs)
    kept = decontamination.drop_contaminated(documents(spark, docs), benchmark).collect()
    assert sorted(str(r.doc_id) for r in kept) == [i for i, _, hit, _ in _expected(items, docs) if not hit]


def test_one_block_of_the_benchmark_is_in_memory_at_a_time(spark, monkeypatch):
    items, docs = _tables(random.Random(9))
    benchmark, blocks, alive = spark.createDataFrame(items, "item_id bigint, text string"), decontamination.benchmark_blocks, []

    def watched(table, window):
        for index in blocks(table, window, block_bytes=300):
            gc.collect()
            alive.append(weakref.ref(index))
            assert sum(r() is not None for r in alive) <= 3  # this one, the one searched last and the one before it
            yield index

    monkeypatch.setattr(decontamination, "benchmark_blocks", watched)
    assert decontamination.find_contamination(documents(spark, docs), benchmark).count() == len(docs)
    assert len(alive) > 3


def test_only_clean_documents_stay_with_all_columns(spark):
    items, docs = _tables(random.Random(8))
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    table = documents(spark, docs)
    kept = decontamination.drop_contaminated(table, benchmark)
    assert kept.columns == table.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == [i for i, _, hit, _ in _expected(items, docs) if not hit]
    assert decontamination.drop_contaminated(table, benchmark.where(F.lit(False))).count() == len(docs)
    assert decontamination.drop_contaminated(table.limit(0), benchmark).count() == 0


def test_repetitive_texts_take_little_memory():
    index = decontamination.BenchmarkIndex.build([(1, b"same " * 2000), (2, b"same same other")], 10)
    tracemalloc.start()
    (found,) = index.search([b"same " * 30_000])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 500e6
    assert found["n_words"] == 30_000
    assert len(found["matches"]) == 30_000 - 10 + 2000 - 10 + 1  # one for every way to lay one text along the other
    assert max(m["words"] for m in found["matches"]) == 2000
    assert {m["item_id"] for m in found["matches"]} == {1}
