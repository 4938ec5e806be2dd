"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, as they were written, and returns
the ones it keeps with all their columns; the last one returns packed pieces.
``run(spark, tables_dir)`` runs them all on a folder with the tables ``documents``, ``labels``
and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitledger.llm import decontamination, packing, quality, simhash, toxicity
from orbitledger.llm.queries import table, tokenizer_definition
from orbitledger.sources.tables import write_snapshot

LEAST_QUALITY = 0.3
MOST_TOXICITY = 0.5


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that the quality classifier accepts."""
    model = quality.fit_quality(docs, table(spark, tables_dir, "labels"))
    return docs.where(model.score(F.col("text")) >= LEAST_QUALITY)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that the toxicity classifier does not reject."""
    model = toxicity.fit_toxicity(docs, table(spark, tables_dir, "labels"))
    return docs.where(model.score(F.col("text")) < MOST_TOXICITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents without verbatim passages of the benchmark."""
    return decontamination.drop_contaminated(docs, table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every tokenised piece its training sequence and its place there."""
    return packing.pack(packing.token_pieces(docs, tokenizer_definition(), keep_ids=False))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read back."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = write_snapshot(stage(spark, docs, tables_dir), f"corpus/{name.replace(' ', '_')}")
    return docs
