"""Declared schemas of the campaign tables.

Timestamps are ``timestamp_ntz`` holding UTC wall-clock time. Reading with a declared schema
means a file with a drifted column type fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

NTZ = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


LOCATIONS = _struct(
    ("id", T.LongType()),
    ("dataset_ref", T.StringType()),
    ("uri_scheme", T.StringType()),
    ("uri_body", T.StringType()),
    ("added", NTZ),
)

EXECUTIONS = _struct(
    ("id", T.LongType()),
    ("processor_id", T.IntegerType()),
    ("worker_id", T.StringType()),
    ("action", T.StringType()),
    ("src_product_id", T.LongType()),
    ("dst_path", T.StringType()),
    ("status", T.StringType()),
    ("attempts", T.IntegerType()),
    ("start_time", NTZ),
    ("finished_time", NTZ),
    ("updated_at", NTZ),
    ("err_msg", T.StringType()),
)

LOG_LINES = _struct(
    ("id", T.LongType()),
    ("job_id", T.LongType()),
    ("message", T.StringType()),
    ("ts", NTZ),
)

OUTCOMES = _struct(
    ("seq", T.LongType()),
    ("job_id", T.LongType()),
    ("processor_id", T.IntegerType()),
    ("status", T.StringType()),
    ("detail", T.StringType()),
    ("ts", NTZ),
)

SETTINGS = _struct(("variable_name", T.StringType()), ("value", T.StringType()))

DATASETS = _struct(("id", T.StringType()), ("dataset_type_ref", T.IntegerType()), ("added", NTZ))

DATASET_TYPES = _struct(("id", T.IntegerType()), ("name", T.StringType()), ("description", T.StringType()))

DATASET_LINEAGE = _struct(
    ("dataset_ref", T.StringType()),
    ("source_dataset_ref", T.StringType()),
    ("classifier", T.StringType()),
)

DATASET_SPATIAL = _struct(
    ("id", T.StringType()),
    ("dataset_type_ref", T.IntegerType()),
    ("center_time", NTZ),
    ("region_code", T.StringType()),
)

PRODUCT_SUMMARIES = _struct(
    ("id", T.ShortType()),
    ("name", T.StringType()),
    ("dataset_count", T.LongType()),
    ("time_earliest", NTZ),
    ("time_latest", NTZ),
    ("footprint", T.StringType()),
    ("derived_product_refs", T.ArrayType(T.ShortType())),
    ("source_product_refs", T.ArrayType(T.ShortType())),
)

TILE_GRID_DOCS = _struct(("doc_name", T.StringType()), ("body", T.StringType()))

PREVIEW_IMAGES = _struct(("path", T.StringType()), ("content", T.BinaryType()))

PROCESSING_STEPS = _struct(
    ("step_id", T.LongType()),
    ("processor_id", T.IntegerType()),
    ("position", T.IntegerType()),
    ("name", T.StringType()),
    ("skip_text", T.StringType()),
    ("skip_reason", T.StringType()),
    ("fail_text", T.StringType()),
    ("error", T.StringType()),
)

PRODUCT_COUNTS = _struct(
    ("count_id", T.LongType()),
    ("product_ref", T.IntegerType()),
    ("kind", T.StringType()),
    ("region_code", T.StringType()),
    ("start_time", NTZ),
    ("dataset_count", T.LongType()),
)

PRODUCT_RANGES = _struct(
    ("range_id", T.LongType()),
    ("product_ref", T.IntegerType()),
    ("sub_product_id", T.IntegerType()),
    ("lon_min", T.DoubleType()),
    ("lon_max", T.DoubleType()),
    ("lat_min", T.DoubleType()),
    ("lat_max", T.DoubleType()),
)

TABLES: dict[str, T.StructType] = {
    "scene_locations": LOCATIONS,
    "staged_locations": LOCATIONS,
    "executions": EXECUTIONS,
    "log_lines": LOG_LINES,
    "outcomes": OUTCOMES,
    "settings": SETTINGS,
    "datasets": DATASETS,
    "dataset_types": DATASET_TYPES,
    "dataset_lineage": DATASET_LINEAGE,
    "dataset_spatial": DATASET_SPATIAL,
    "product_summaries": PRODUCT_SUMMARIES,
    "tile_grid_docs": TILE_GRID_DOCS,
    "preview_images": PREVIEW_IMAGES,
    "processing_steps": PROCESSING_STEPS,
    "product_counts": PRODUCT_COUNTS,
    "product_ranges": PRODUCT_RANGES,
}

# Ledger value domains, in the order the ledger sorts them.
STATUSES = ("running", "canceled", "failed", "finished", "skipped")
ACTIONS = ("process", "update", "delete")
