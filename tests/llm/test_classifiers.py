"""Quality and toxicity classifiers: accuracy on held-out rows, and odd rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from orbitledger.llm import quality, toxicity
from tests.llm.helpers import ODD_ROWS, WORDS, documents, sentence

CASES = {
    "quality": (quality.fit_quality, quality.score_quality),
    "toxic": (toxicity.fit_toxicity, toxicity.score_toxicity),
}


def _labelled(kind: str) -> tuple[list[tuple], list[tuple]]:
    """Made-up texts: bad ones repeat symbols; toxic ones set a slur-like word beside a group word."""
    draw, docs, labels = random.Random(5), [], []
    for n in range(100, 700):
        label, text = draw.randint(0, 1), sentence(draw, draw.randint(20, 60))
        if kind == "quality" and not label:
            text = " | ".join(w.upper() + "$$$" for w in text.split())
        if kind == "toxic":
            # Either word alone is harmless, so only their pairing tells.
            extra = draw.choice((["blorpish", "groupfolk"],)) if label else draw.choice((["blorpish"], ["groupfolk"], []))
            words = text.split()
            for word in extra:
                words.insert(draw.randint(0, len(words)), word)
            text = " ".join(words)
        docs.append((n, text))
        labels.append((n, label))
    return docs, labels


@pytest.mark.parametrize("kind", CASES)
def test_held_out_documents_are_told_apart(spark, kind):
    fit, score = CASES[kind]
    docs, labels = _labelled(kind)
    table = documents(spark, docs + ODD_ROWS)
    known = spark.createDataFrame(labels + [(None, 1), (1, None), (3, 0), (3, 1)], f"doc_id bigint, {kind} int")
    rows = score(table, fit(table, known)).collect()
    assert len(rows) == len(docs) + len(ODD_ROWS)
    assert all(0 <= r.score <= 1 and r.predicted in (0, 1) for r in rows)
    truth = dict(labels)
    held_out = [r for r in rows if r.held_out and r.doc_id in truth]
    assert len(held_out) > 60
    assert sum(r.predicted == truth[r.doc_id] for r in held_out) / len(held_out) > 0.95
    # Repeated rows get equal scores.
    assert len({r.score for r in rows if r.doc_id == 4}) == 1


@pytest.mark.parametrize("kind", CASES)
@pytest.mark.parametrize("given", ["nothing", "one class"])
def test_without_two_classes_every_text_gets_the_same_score(spark, kind, given):
    fit, score = CASES[kind]
    table = documents(spark, [(n, " ".join(WORDS)) for n in range(30)])
    labels = [] if given == "nothing" else [(n, 1) for n in range(30)]
    model = fit(table, spark.createDataFrame(labels, f"doc_id bigint, {kind} int"))
    assert len({r.score for r in score(table, model).collect()}) == 1
    assert score(table.limit(0), model).count() == 0


def test_terms_of_a_text_do_not_depend_on_its_neighbours():
    texts = [b"", None, "Ünï pathetically x".encode(), b"a b", b"pathetic"]
    rows, buckets = toxicity.text_terms(texts)
    for n, text in enumerate(texts):
        assert sorted(buckets[rows == n]) == sorted(toxicity.text_terms([text])[1])
    assert set(buckets[rows == 4]) & set(buckets[rows == 2])  # the shared first letters


def test_every_letter_of_a_long_word_counts():
    word = "antidisestablishment"
    texts = [w.encode() for w in (word + "ab", word + "ba", word, word[:16], "предпринимательство", "предпринимательница")]
    own = [set(toxicity.text_terms([t])[1]) for t in texts]
    assert all(a != b for n, a in enumerate(own) for b in own[:n])


def test_pairs_of_terms_equal_summing_over_all_pairs():
    draw = np.random.default_rng(4)
    model = toxicity.ToxicityModel(np.arange(9), draw.normal(size=9), draw.normal(size=(9, 3)), 0.25)
    sets = [[], [3], [0, 4, 8], list(range(9))]
    rows, columns = np.repeat(np.arange(4), list(map(len, sets))), np.array(sum(sets, []))
    plain = [
        0.25 + sum(model.weights[i] for i in s) + sum(float(model.vectors[i] @ model.vectors[j]) for i in s for j in s if i < j) for s in sets
    ]
    assert model.raw(rows, columns, 4) == pytest.approx(plain)


def test_quality_scores_equal_compressing_each_text_by_itself(spark):
    docs, labels = _labelled("quality")
    table = documents(spark, docs + ODD_ROWS)
    model = quality.fit_quality(table, spark.createDataFrame(labels, "doc_id bigint, quality int"))

    def size(content: bytes, text: bytes) -> int:
        known = zstandard.ZstdCompressionDict(content)
        return len(zstandard.ZstdCompressor(quality.COMPRESSION_LEVEL, known, write_content_size=False, write_dict_id=False).compress(text))

    rows = table.select("text", model.score(F.col("text")).alias("found")).collect()
    for row in rows[:40] + rows[-len(ODD_ROWS) :]:
        text = (row.text or "").encode()
        good, bad, long = size(model.good, text), size(model.bad, text), math.log(len(text) + 20)
        apart, ratio = (bad - good) / max(good, bad, 1), good / (len(text) + 20)
        signals = [apart, ratio, long, apart * long, ratio * long, apart**2, ratio**2]
        odds = model.weights[-1] + sum(w * (x - m) / s for w, x, m, s in zip(model.weights, signals, model.mean, model.scale))
        assert row.found == pytest.approx(1 / (1 + math.exp(-odds)), abs=1e-9)
