"""Official Level-2A counterparts of job outputs, and the job page that shows them.

An output named ``<sat>_MSIL2A_<stamp>_D001_R<orbit>_T<tile>_<generated>.COG`` is matched to
the official index entry of the same sensing stamp and tile. The regex search over the
whole index becomes an equi-join on the parsed ``(stamp, tile)`` pair, after keeping the
lowest-id entry per pair with a partially aggregated ``min_by``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitledger.functions import uri
from orbitledger.operators.reports import job_activity, job_products


def official_l2a(locations: DataFrame) -> DataFrame:
    """Lowest-id official Level-2A entry per sensing stamp and tile."""
    body = F.col("uri_body")
    entries = locations.where(F.instr(body, uri.L2A_MARKER) > 0).select(
        "id",
        "uri_body",
        uri.stamp_after(body, uri.L2A_MARKER).alias("stamp"),
        F.concat(F.lit("T"), uri.tile_name(body)).alias("tile"),
    ).where(F.col("stamp").isNotNull() & F.col("tile").isNotNull())
    return entries.groupBy("stamp", "tile").agg(F.min_by("uri_body", "id").alias("l2a_body"))


def _safe_uri(l2a_body: Column) -> Column:
    """The original product's URI of an official index entry."""
    return F.concat(F.lit("s3:"), F.replace(F.substring_index(l2a_body, ".COG", 1), F.lit("-cog-01"), F.lit("")))


def quicklook_path(l2a_body: Column) -> Column:
    """The quicklook image of an official index entry."""
    safe = _safe_uri(l2a_body)
    return F.concat(safe, F.lit("/"), F.replace(uri.last_segment(safe), F.lit(".SAFE"), F.lit("")), F.lit("-ql.jpg"))


def counterpart_quicklooks(executions: DataFrame, locations: DataFrame) -> DataFrame:
    """Per job output: the counterpart's SAFE URI and its quicklook image path."""
    name = uri.last_segment(F.col("dst_path"))
    outputs = executions.where(F.length(F.coalesce(F.col("dst_path"), F.lit(""))) > 0).select(
        F.col("id").alias("job_id"),
        F.nullif(F.split_part(name, F.lit("_"), F.lit(3)), F.lit("")).alias("stamp"),
        F.nullif(F.split_part(name, F.lit("_"), F.lit(6)), F.lit("")).alias("tile"),
    )
    joined = outputs.join(official_l2a(locations), ["stamp", "tile"], "left")
    body = F.col("l2a_body")
    return joined.select("job_id", _safe_uri(body).alias("l2a_uri"), quicklook_path(body).alias("quicklook_path"))


def job_detail(executions: DataFrame, locations: DataFrame, logs: DataFrame) -> DataFrame:
    """The job page for every job: product, output, log span and size, counterpart quicklook."""
    products = job_products(executions, locations)
    activity = job_activity(logs).select("job_id", "first_ts", "last_ts", "lines")
    quick = counterpart_quicklooks(executions, locations).select("job_id", "quicklook_path")
    joined = products.join(activity, "job_id", "left").join(quick, "job_id", "left")
    return joined.select(
        "job_id", "product_name", "dst_path", "first_ts", "last_ts",
        F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"),
        "quicklook_path",
    )
