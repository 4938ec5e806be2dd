"""Language model: exact counts, real probabilities and better scores than single words give."""

from __future__ import annotations

import math
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orbitledger.llm import language_model
from tests.llm.helpers import ODD_ROWS, WORDS, documents


def _chained(draw: random.Random) -> str:
    """Made-up text in which a word usually decides the next one."""
    at, words = draw.randrange(len(WORDS)), []
    for _ in range(draw.randint(10, 60)):
        words.append(WORDS[at])
        at = (at * 5 + 1) % len(WORDS) if draw.random() < 0.8 else draw.randrange(len(WORDS))
    return " ".join(words)


@pytest.mark.parametrize("shard_tokens", [500_000, 50])
def test_counts_are_exact_and_pairs_help(spark, monkeypatch, shard_tokens):
    monkeypatch.setattr(language_model, "SHARD_TOKENS", shard_tokens)
    draw = random.Random(4)
    rows = ODD_ROWS + [(n, _chained(draw)) for n in range(100, 500)]
    got = language_model.score_texts(documents(spark, rows)).collect()
    tokens = [(i, i is not None and crc32(str(i).encode()) % 10 == 0, (t or "").encode().lower().split() + [b""]) for i, t in rows]
    count = Counter(w for _, held_out, words in tokens if not held_out for w in words)
    total, kinds = sum(count.values()), len(count)
    expected = sorted(
        (str(i), h, len(w), sum(t in count for t in w), total, round(sum(math.log10((count[t] + 0.1) / (total + 0.1 * (kinds + 1))) for t in w), 4))
        for i, h, w in tokens
    )
    assert sorted((str(r.doc_id), *r[1:5], round(r.base_score, 4)) for r in got) == expected
    held_out = [r for r in got if r.held_out and (r.doc_id or 0) >= 100]
    assert all(r.score < 0 for r in got)
    assert sum(r.score for r in held_out) > 0.7 * sum(r.base_score for r in held_out)


def test_equal_texts_score_equally_and_foreseeable_ones_highly(spark):
    rows = [(n, "stone river stone") for n in range(1, 40)]
    scores = {round(r.score, 9) for r in language_model.score_texts(documents(spark, rows)).collect()}
    assert len(scores) == 1
    assert -3 < scores.pop() < 0


def test_no_documents(spark):
    assert language_model.score_texts(documents(spark, ODD_ROWS).limit(0)).count() == 0


def test_few_shards_are_in_memory_together(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 5)
    stored, store = [], language_model._stored
    monkeypatch.setattr(language_model, "_stored", lambda *args: stored.append(store(*args)) or stored[-1])
    rows = [(n, "stone river stone lake hill") for n in range(200)]
    assert language_model.score_texts(documents(spark, rows).coalesce(1)).count() == 200
    shards = [df for df in stored if "doc_ids" in df.columns]
    most = [df.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] for df in shards]
    assert len(most) == 2 and max(most) <= 16
    assert all(dict(df.dtypes)["tokens"] == "binary" for df in shards)


@pytest.mark.parametrize("numbers", [[], [0], [1, 70_000, 2**40, 3]])
def test_packed_numbers_come_back(numbers):
    assert language_model._unpacked(pa.scalar(language_model._packed(np.array(numbers, dtype=np.int64)))).tolist() == numbers
