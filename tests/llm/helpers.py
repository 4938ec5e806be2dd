"""Small made-up document tables with the odd rows every operator must take."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = "river stone morning letter garden window silver paper winter harbour market small bright slowly under over".split()


def sentence(draw: random.Random, words: int) -> str:
    return " ".join(draw.choices(WORDS, k=words))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Documents with further columns whose names operators also use for their results."""
    own = [(i, t, "score", 0.5, "x") for i, t in rows]
    return spark.createDataFrame(own, "doc_id bigint, text string, fingerprint string, score double, label string")


# Null and empty texts, blanks, a null id, a repeated row, non-ASCII text and one very long text.
ODD_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (None, "one lone row without an id"),
    (4, "the same row twice"),
    (4, "the same row twice"),
    (5, "Ünïcödé – 漢字 \U0001f600 text"),
    (6, "word " * 30_000),
]
