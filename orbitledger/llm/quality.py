"""Text quality from how well a text compresses with dictionaries of good and bad text.

Two Zstandard dictionaries are trained, one on texts labelled good and one on texts labelled
bad. A text that shares more with the good dictionary gets smaller with it. The difference
between the two compressed sizes, divided by the larger one, is the raw signal. A small
logistic model fitted on labelled texts that no dictionary saw turns it into a probability;
it also reads how compressible and how long the text is, because sizes of very short or
endlessly repeating texts differ little under any dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitledger.llm.labels import fold_of, labelled_texts

COMPRESSION_LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the weights of the calibration (scaled inputs, then a constant)."""

    good: bytes
    bad: bytes
    mean: tuple[float, ...]
    scale: tuple[float, ...]
    weights: tuple[float, ...]

    def score(self, text: Column) -> Column:
        """Probability (0 to 1) that a text is good; a null text scores like an empty one."""

        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            measure = _Sizes(self.good, self.bad)
            for batch in batches:
                signals = _signals(measure.of(batch.to_pylist()))
                scaled = (signals - np.array(self.mean)) / np.array(self.scale)
                yield pa.array(_logistic(scaled @ np.array(self.weights[:-1]) + self.weights[-1]))

        return F.arrow_udf(run, "double")(text.cast("binary"))


class _Sizes:
    """Compressed sizes of whole texts under both dictionaries."""

    def __init__(self, good: bytes, bad: bytes):
        self.compressors = []
        for content in (good, bad):
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(level=COMPRESSION_LEVEL)
            self.compressors.append(
                zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_dict_id=False)
            )

    def of(self, texts: list[bytes | None]) -> np.ndarray:
        """One row per text: size under the good dictionary, under the bad one, and as it is."""
        good, bad = self.compressors
        rows = [(len(good.compress(t)), len(bad.compress(t)), len(t)) for t in (t or b"" for t in texts)]
        return np.array(rows, dtype=float).reshape(-1, 3)


def _signals(sizes: np.ndarray) -> np.ndarray:
    good, bad, length = sizes.T
    difference = (bad - good) / np.maximum(np.maximum(good, bad), 1)
    ratio = good / (length + 20)
    log_length = np.log(length + 20)
    return np.stack(
        [difference, ratio, log_length, difference * log_length, ratio * log_length, difference**2, ratio**2], axis=1
    )


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float, steps: int = 200) -> np.ndarray:
    """Newton's method; the last weight is the constant and is hardly penalised.

    A step that would make the fit worse is halved until it does not. Whole steps can run away
    when the classes are nearly separable, and then every text gets the same score.
    """
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float(np.sum(np.logaddexp(0, z) - y * z) + penalty @ w**2 / 2)

    w = np.zeros(x.shape[1])
    now = loss(w)
    for _ in range(steps):
        p = _logistic(x @ w)
        curvature = (x.T * (p * (1 - p))) @ x + np.diag(penalty)
        step = np.linalg.solve(curvature, x.T @ (y - p) - penalty * w)
        while (then := loss(w + step)) > now and np.abs(step).max() >= 1e-8:
            step /= 2
        if np.abs(step).max() < 1e-8:
            break
        w, now = w + step, then
    return w


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """A dictionary trained on whole texts; few texts are shown repeatedly, as training needs a fair amount."""
    total = sum(map(len, samples))
    if not total:
        return b""
    times = max(-(-10 * size // total), -(-50 // len(samples)))
    return zstandard.train_dictionary(size, samples * times).as_bytes()


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    rows_per_class: int = 4000,
    dictionary_bytes: int = 112 * 1024,
    held_out_folds: int = 5,
) -> QualityModel:
    """Fit on at most ``rows_per_class`` labelled documents of each class, outside fold 0.

    Two fifths of them build the dictionaries and the rest calibrate the score, all as whole
    texts. Only the former (at most 3,200 or so texts with the default bound) and three sizes of
    each of the latter reach the driver.
    With labels of one class only, or none, every text scores the share of good labels
    (0.5 without any).
    """
    texts = labelled_texts(docs, labels, label_col, rows_per_class, held_out_folds)
    builds = F.pmod("draw", F.lit(5)) < 2
    content = F.col("text").cast("binary")
    shown = texts.where(builds).select("label", content.alias("content")).collect()
    samples = {v: [bytes(r.content) for r in shown if r.label == v and r.content] for v in (0, 1)}
    good, bad = (_dictionary(samples[v], dictionary_bytes) for v in (1, 0))

    def sizes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        measure = _Sizes(good, bad)
        for batch in batches:
            yield pa.array(measure.of(batch.to_pylist()).tolist(), pa.list_(pa.float64()))

    rows = texts.where(~builds).select("label", F.arrow_udf(sizes, "array<double>")(content).alias("sizes")).collect()
    y = np.array([r.label for r in rows], dtype=float)
    if len(set(y)) < 2:
        share = float(y.mean()) if len(y) else 0.5
        constant = float(np.log((share + 0.01) / (1.01 - share)))
        return QualityModel(good, bad, (0.0,) * 7, (1.0,) * 7, (0.0,) * 7 + (constant,))
    signals = _signals(np.array([r.sizes for r in rows]))
    mean, scale = signals.mean(axis=0), signals.std(axis=0) + 1e-9
    weights = _fit_logistic((signals - mean) / scale, y, ridge=0.01)
    return QualityModel(good, bad, tuple(mean), tuple(scale), tuple(weights))


def score_quality(docs: DataFrame, model: QualityModel, held_out_folds: int = 5, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every document row.

    Repeated rows are scored each; an empty table gives no rows. A row without an id counts
    as not held out.
    """
    held_out = F.coalesce(fold_of(F.col("doc_id"), held_out_folds) == 0, F.lit(False))
    return docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
