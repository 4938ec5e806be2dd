"""Choosing labelled documents to fit a classifier on.

A fit needs a bounded number of labelled texts however large the corpus is. The sample is
drawn from the label table (ids only), so the corpus is scanned once against a small id
table and no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_of(doc_id: Column, folds: int) -> Column:
    """The fold ``0 .. folds - 1`` of a document: crc32 of its id as text (null id: null)."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, rows_per_class: int, held_out_folds: int
) -> DataFrame:
    """Texts of up to ``rows_per_class`` documents of each class, outside fold 0.

    Returns ``label`` (0 or 1), ``draw`` (a fixed pseudo-random number of the id, for further
    splits) and ``text``. Documents that are labelled both ways, null labels, null ids and
    null texts are left out. Which documents are drawn depends on their ids alone, so reruns
    draw the same ones.
    """
    draw = F.xxhash64("doc_id")
    agreed = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1))
        .where(fold_of(F.col("doc_id"), held_out_folds) != 0)
        .groupBy("doc_id")
        .agg(F.min(label_col).alias("label"), F.max(label_col).alias("_most"))
        .where("label = _most")
        .select("doc_id", F.col("label").cast("int").alias("label"), draw.alias("draw"))
    )
    chosen = None
    for value in (0, 1):
        part = agreed.where(F.col("label") == value).orderBy("draw", "doc_id").limit(rows_per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    # At most 2 * rows_per_class narrow rows: small enough to broadcast at any corpus size.
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull())
    return texts.join(F.broadcast(chosen), "doc_id").select("label", "draw", "text")
