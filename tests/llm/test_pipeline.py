"""The corpus pipeline on odd rows: every stage takes what the one before it kept."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.helpers import ODD_ROWS, documents, sentence


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    folder, draw = str(tmp_path_factory.mktemp("tables")), random.Random(6)
    texts = [(n, " ".join(f"{w}{draw.randrange(9)}" for w in sentence(draw, 60).split())) for n in range(100, 160)]
    texts += [(200, texts[0][1]), (201, "quoted: " + texts[1][1])]
    documents(spark, ODD_ROWS + texts).withColumn("_id", F.lit(1)).write.parquet(f"{folder}/documents.parquet")
    labels = [(n, 1, 0) for n in range(100, 160)] + [(None, 0, 1), (1, None, None)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [(1, " ".join(texts[5][1].split()[10:40])), (2, None), (3, "")]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_on_odd_rows_and_empty_tables(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    packed = corpus_pipeline.run(spark, tables_dir)
    left = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert not left & {105, 200}  # one holds a benchmark passage, the other is a copy
    assert set(range(101, 160)) - {105} <= left
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs.where(F.lit(False)), tables_dir)
        assert kept.columns == docs.columns and kept.count() == 0
