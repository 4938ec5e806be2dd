"""Ready-made jobs of (spark, tables folder) over whole tables of documents, pages, chats and vectors."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitledger.llm import (
    chat,
    decontamination,
    filter_audit,
    language_model,
    main_text,
    minhash,
    nearest,
    packing,
    quality,
    simhash,
    toxicity,
    vector_codes,
    warc,
)
from orbitledger.sources.tables import table_path


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the quality labels."""
    docs = table(spark, tables_dir, "documents")
    return quality.score_quality(docs, quality.fit_quality(docs, table(spark, tables_dir, "labels")))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the toxicity labels."""
    docs = table(spark, tables_dir, "documents")
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, table(spark, tables_dir, "labels")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is verbatim benchmark text, and from how many items."""
    docs, benchmark = table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")
    found = decontamination.find_contamination(docs, benchmark)
    names = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", names).cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def tokenizer_definition(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The JSON text of a tokenizer file; ``folder`` defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training sequence and place of every tokenised piece of every document."""
    docs = table(spark, tables_dir, "documents")
    return packing.pack(packing.token_pieces(docs, tokenizer_definition(), keep_ids=False))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector (ids divisible by 20), among all vectors."""
    vectors = table(spark, tables_dir, "embeddings")
    return nearest.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to web archives and report each record as read back from them."""
    records = warc.read_archives(warc.write_archives(table(spark, tables_dir, "pages")))
    return records.where(F.col("record_type") != "warcinfo").select(
        warc.page_id_of(F.col("record_id")).cast("bigint").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.page_id_of(F.col("refers_to")).cast("bigint").alias("refers_to"),
    )


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format plain-text conversations and describe each as read back from its formatted text."""
    turns = conversations.select("conv_id", "turn", "role", chat.text_part(F.col("text")).alias("content"))
    found = chat.format_conversations(turns).select(
        "conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"), chat.learned_text(F.col("pieces")).alias("learned")
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return found.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.concat_ws("", lines).cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model learned from nine tenths of them."""
    return language_model.score_texts(table(spark, tables_dir, "documents"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    found = main_text.extract_pages(table(spark, tables_dir, "pages"), main_text.fit_main_text())
    return found.withColumn("n_chars", F.length("text").cast("bigint"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of similar documents that each one belongs to, and the one that stands for it."""
    found = minhash.similar_documents(table(spark, tables_dir, "documents"), shingle_words=4)
    return found.select("*", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five document filters remove at each step of all their orders, for every source."""
    masks = filter_audit.failure_masks(table(spark, tables_dir, "documents"))
    return filter_audit.audit_orders(filter_audit.failure_counts(masks, table(spark, tables_dir, "labels")))


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every vector, and the error it makes by itself and over all vectors of its label."""
    found = vector_codes.with_label_errors(vector_codes.compress(table(spark, tables_dir, "embeddings")))
    return found.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", "codebooks_sha256")
