"""Audits of a campaign's tables: references to missing records, and stored preview images."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitledger.functions import uri
from orbitledger.operators.quicklooks import quicklook_path

# Per table with ids: the columns of other tables that refer to them.
REFERENCES = {
    "datasets": [
        ("scene_locations", "dataset_ref"),
        ("dataset_lineage", "dataset_ref"),
        ("dataset_lineage", "source_dataset_ref"),
        ("dataset_spatial", "id"),
    ],
    "dataset_types": [
        ("datasets", "dataset_type_ref"),
        ("dataset_spatial", "dataset_type_ref"),
        ("product_summaries", "id"),
        ("product_summaries", "derived_product_refs"),
        ("product_summaries", "source_product_refs"),
        ("product_counts", "product_ref"),
        ("product_ranges", "product_ref"),
    ],
    "scene_locations": [("staged_locations", "id")],
}

JPEG_START, JPEG_END = "FFD8", "FFD9"


def _referred(table: DataFrame, table_name: str, column: str) -> DataFrame:
    """How many rows of the table hold each value; a value repeated in one list counts once."""
    value = F.col(column)
    if table.schema[column].dataType.typeName() == "array":
        value = F.explode(F.array_distinct(value))
    held = table.select(value.alias("value")).where("value IS NOT NULL")
    counts = held.groupBy(F.col("value").cast("string").alias("missing_id")).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "missing_id", "row_count")


def missing_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Values that refer to a record that does not exist, with the number of rows that hold them.

    Values are counted before they are compared with the ids, so one that very many rows share
    is a single row in the join. Nulls refer to nothing.
    """
    found = []
    for owner, columns in REFERENCES.items():
        ids = tables[owner].select(F.col("id").cast("string").alias("missing_id"))
        held = reduce(DataFrame.unionByName, [_referred(tables[name], name, column) for name, column in columns])
        found.append(held.join(ids, "missing_id", "left_anti"))
    return reduce(DataFrame.unionByName, found).select("table_name", "column_name", "missing_id", "row_count")


def preview_problems(images: DataFrame, executions: DataFrame, locations: DataFrame) -> DataFrame:
    """Preview images to make (``missing``), to delete (``unused``) and to repair (``damaged``).

    Each job output should have an image; the quicklook of any official scene may be kept too. An
    image is damaged if it lacks the first or last bytes of a JPEG file. Only paths, sizes and this
    verdict leave the scan of the images. Of several images stored under one path, the largest
    size is given.
    """
    whole = (F.hex(F.substring("content", 1, 2)) == JPEG_START) & (F.hex(F.substring("content", -2, 2)) == JPEG_END)
    stored = images.where("path IS NOT NULL").select(
        "path", F.length("content").cast("long").alias("size"), F.coalesce(whole, F.lit(False)).alias("whole")
    )
    outputs = executions.where("dst_path <> ''").select(F.concat("dst_path", F.lit("/overview.jpg")).alias("path")).distinct()
    scenes = locations.where(F.instr("uri_body", uri.L2A_MARKER) > 0)
    used = outputs.unionByName(scenes.select(quicklook_path(F.col("uri_body")).alias("path")))
    kinds = {
        "missing": outputs.join(stored, "path", "left_anti").withColumn("size", F.lit(None).cast("long")),
        "unused": stored.join(used, "path", "left_anti"),
        "damaged": stored.where(~F.col("whole")),
    }
    found = [
        rows.groupBy("path").agg(F.max("size").alias("size")).select("path", F.lit(problem).alias("problem"), "size")
        for problem, rows in kinds.items()
    ]
    return reduce(DataFrame.unionByName, found)
