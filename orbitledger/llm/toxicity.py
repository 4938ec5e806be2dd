"""Toxic text found by a factorization machine over hashed terms.

Each word gives a few terms: the word itself and its first letters at several lengths, so
inflected and invented forms of an insult share terms. Terms are hashed to numbered buckets
and a text is the set of its buckets. A factorization machine scores a set by a weight per
bucket plus the product of two short vectors for every pair of buckets. The pairs catch what
single weights miss, such as an everyday insult next to the mention of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitledger.llm.batches import text_parts
from orbitledger.llm.labels import fold_of, labelled_texts

BUCKET_BITS = 20
PREFIX_BYTES = (4, 5, 6, 8)
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
# Bytes that belong to words: letters, digits and everything outside ASCII.
_IN_WORD = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def text_terms(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed terms of every word of every text, as (text number, bucket) pairs with repeats."""
    data = np.frombuffer(b" ".join(t or b"" for t in texts) + bytes(17), dtype=np.uint8)
    inside = _IN_WORD[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[0::2], edges[1::2]
    lengths = np.array([len(t or b"") + 1 for t in texts], dtype=np.int64)
    owner = np.searchsorted(np.cumsum(lengths), starts, side="right")
    lowered = _LOWER[data]
    eight = np.lib.stride_tricks.sliding_window_view(lowered, 8)
    head = np.ascontiguousarray(eight[starts]).view(np.uint64).ravel()
    tail = np.ascontiguousarray(eight[np.minimum(starts + 8, len(lowered) - 8)]).view(np.uint64).ravel()
    size = ends - starts
    owners, buckets = [], []

    def add(rows: np.ndarray | slice, first: np.ndarray, second: np.ndarray | int, kind: int) -> None:
        mixed = (first ^ np.uint64(kind)) * _MIX[0]
        mixed = ((mixed ^ (mixed >> np.uint64(29))) + np.uint64(0) + second) * _MIX[1]
        owners.append(owner[rows])
        buckets.append((mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int32))

    def first_bytes(words: np.ndarray, count: np.ndarray | int) -> np.ndarray:
        keep = np.minimum(count, 8).astype(np.uint64) if isinstance(count, np.ndarray) else np.uint64(count)
        return words & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - np.uint64(8) * keep))

    # The whole word, then its prefixes where the word is longer.
    beyond = np.where(size > 8, first_bytes(tail, np.maximum(size - 8, 1)), np.uint64(0))
    long = np.flatnonzero(size > 16)
    if len(long):
        beyond[long] += _hash_bytes(lowered, starts[long] + 16, size[long] - 16)
    add(slice(None), first_bytes(head, size), beyond, 1)
    for n in PREFIX_BYTES:
        longer = np.flatnonzero(size > n)
        add(longer, first_bytes(head[longer], n), np.uint64(0), 16 + n)
    return np.concatenate(owners), np.concatenate(buckets)


def _hash_bytes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One hash for each stretch of bytes: the value of a polynomial at a fixed point."""
    first = np.cumsum(sizes) - sizes
    within = np.arange(sizes.sum()) - np.repeat(first, sizes)
    powers = np.cumprod(np.full(sizes.max(), _MIX[1]))
    return np.add.reduceat((data[within + np.repeat(starts, sizes)] + np.uint64(1)) * powers[within], first)


@dataclass(frozen=True)
class ToxicityModel:
    """Selected buckets (sorted) with their weights and pair vectors."""

    buckets: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    constant: float

    def score(self, text: Column) -> Column:
        """Probability (0 to 1) that a text is toxic; a null text scores like an empty one."""

        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            column = np.full(1 << BUCKET_BITS, -1, dtype=np.int32)
            column[self.buckets] = np.arange(len(self.buckets))
            for batch in batches:
                parts = [np.zeros(0)]
                for texts in text_parts(batch):
                    rows, columns = _known_terms(texts, column)
                    parts.append(_logistic(self.raw(rows, columns, len(texts))))
                yield pa.array(np.concatenate(parts))

        return F.arrow_udf(run, "double")(text.cast("binary"))

    def raw(self, rows: np.ndarray, columns: np.ndarray, n: int) -> np.ndarray:
        """Log odds of ``n`` texts given as distinct (text, column) pairs."""
        total = self.constant + np.bincount(rows, self.weights[columns], n)
        for factor in self.vectors.T:
            values = factor[columns]
            total += 0.5 * (np.bincount(rows, values, n) ** 2 - np.bincount(rows, values**2, n))
        return total


def _known_terms(texts: list[bytes | None], column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, column) pairs of the terms that have a column."""
    rows, buckets = text_terms(texts)
    columns = column[buckets]
    known = columns >= 0
    pairs = np.unique(rows[known].astype(np.int64) << 32 | columns[known])
    return pairs >> 32, pairs & 0xFFFFFFFF


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _select(rows: np.ndarray, buckets: np.ndarray, y: np.ndarray, terms: int, least_texts: int) -> np.ndarray:
    """The buckets whose presence says most about the label (likelihood ratio of the 2 x 2 table)."""
    size = 1 << BUCKET_BITS
    is_toxic = (y == 1)[rows]
    toxic = np.bincount(buckets[is_toxic], minlength=size).astype(float)
    clean = np.bincount(buckets[~is_toxic], minlength=size).astype(float)
    n1, n0 = float((y == 1).sum()), float((y == 0).sum())
    share = (toxic + clean) / (n1 + n0)

    def part(seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return seen * np.log(np.maximum(seen, 1e-12) / np.maximum(expected, 1e-12))

    gain = part(toxic, n1 * share) + part(clean, n0 * share)
    gain += part(n1 - toxic, n1 * (1 - share)) + part(n0 - clean, n0 * (1 - share))
    gain[toxic + clean < least_texts] = 0
    best = np.argsort(-gain, kind="stable")[:terms]
    return np.sort(best[gain[best] > 4])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    rows_per_class: int = 4000,
    terms: int = 4096,
    factors: int = 4,
    epochs: int = 40,
    held_out_folds: int = 5,
) -> ToxicityModel:
    """Fit on at most ``rows_per_class`` labelled documents of each class, outside fold 0.

    The tasks hash the whole texts; only their distinct bucket numbers (4 bytes each) reach
    the driver. The ``terms`` buckets that tell most about the label are kept. With labels
    of one class only, or none, every text scores the share of toxic labels (0 without any).
    """
    texts = labelled_texts(docs, labels, label_col, rows_per_class, held_out_folds)

    def distinct(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = []
            for part in text_parts(batch):
                rows, buckets = text_terms(part)
                pairs = np.unique(rows.astype(np.int64) << 32 | buckets)
                sets = np.split((pairs & 0xFFFFFFFF).astype("<i4"), np.searchsorted(pairs >> 32, np.arange(1, len(part))))
                found += [s.tobytes() for s in sets]
            yield pa.array(found, pa.binary())

    hashed = texts.select("draw", "label", F.arrow_udf(distinct, "binary")(F.col("text").cast("binary")).alias("terms"))
    sample = sorted(hashed.collect(), key=lambda r: (r.draw, r.terms))
    y = np.array([r.label for r in sample], dtype=float)
    if len(set(y)) < 2:
        share = float(y.mean()) if len(y) else 0.0
        none = np.zeros(0)
        return ToxicityModel(none.astype(np.int32), none, np.zeros((0, factors)), float(np.log((share + 0.01) / (1.01 - share))))
    sets = [np.frombuffer(r.terms, "<i4") for r in sample]
    rows = np.repeat(np.arange(len(sets), dtype=np.int32), [len(s) for s in sets])
    buckets = np.concatenate(sets)
    chosen = _select(rows, buckets, y, terms, least_texts=3)
    column = np.full(1 << BUCKET_BITS, -1, dtype=np.int32)
    column[chosen] = np.arange(len(chosen))
    columns = column[buckets]
    return _train(rows[columns >= 0], columns[columns >= 0], y, chosen, factors, epochs)


def _train(
    rows: np.ndarray, columns: np.ndarray, y: np.ndarray, buckets: np.ndarray, factors: int, epochs: int
) -> ToxicityModel:
    """Adam on the logistic loss over mini-batches of texts, with a light penalty on every weight."""
    draws = np.random.default_rng(7)
    params = [np.zeros(len(buckets)), draws.normal(0, 0.05, (len(buckets), factors)), np.zeros(1)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    bounds = np.searchsorted(rows, np.arange(len(y) + 1))
    class_weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    step = 0
    for _ in range(epochs):
        order = draws.permutation(len(y))
        for batch in np.array_split(order, max(1, len(order) // 128)):
            at = np.concatenate([np.arange(bounds[i], bounds[i + 1]) for i in batch])
            local = np.repeat(np.arange(len(batch)), bounds[batch + 1] - bounds[batch])
            cols, n = columns[at], len(batch)
            model = ToxicityModel(buckets, params[0], params[1], float(params[2][0]))
            error = (_logistic(model.raw(local, cols, n)) - y[batch]) * class_weight[batch] / n
            grads = [np.bincount(cols, error[local], len(buckets)), np.zeros_like(params[1]), np.array([error.sum()])]
            for f in range(factors):
                values = params[1][cols, f]
                others = np.bincount(local, values, n)[local] - values
                grads[1][:, f] = np.bincount(cols, error[local] * others, len(buckets))
            step += 1
            for p, g, (m, v), penalty in zip(params, grads, moments, (1e-5, 1e-4, 0)):
                g = g + penalty * p
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(buckets.astype(np.int32), params[0], params[1], float(params[2][0]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, held_out_folds: int = 5, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every document row.

    Repeated rows are scored each; an empty table gives no rows. A row without an id counts
    as not held out.
    """
    held_out = F.coalesce(fold_of(F.col("doc_id"), held_out_folds) == 0, F.lit(False))
    return docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
