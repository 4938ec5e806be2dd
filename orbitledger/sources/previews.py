"""Preview images next to job outputs, loaded with Spark's ``binaryFile`` source.

A job's own preview is ``<dst_path>/overview.jpg``; its official counterpart's quicklook path
comes from :func:`orbitledger.operators.quicklooks.counterpart_quicklooks`. Object-store
URIs are mapped to the file system the session can read through ``prefix_map`` (for
example ``{"s3://": "s3a://"}`` on a cluster, or a local mirror in tests). The images are
joined to the jobs by path, and only images that a job wants are sent to the join; a
missing object gives NULL content. An image store kept as a table (``path``, ``content``) is
joined the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREVIEW_NAME = "overview.jpg"


def map_uri(path: Column, prefix_map: dict[str, str]) -> Column:
    """Rewrite the first matching prefix of ``prefix_map`` (list more specific prefixes first)."""
    out = None
    for src, dst in prefix_map.items():
        rewritten = F.concat(F.lit(dst), F.substring(path, len(src) + 1, 1 << 30))
        out = F.when(path.startswith(src), rewritten) if out is None else out.when(path.startswith(src), rewritten)
    return path if out is None else out.otherwise(path)


def normalised(path: Column) -> Column:
    """Drop ``file:`` and repeated slashes so listed paths and wanted paths compare equal."""
    no_scheme = F.regexp_replace(path, r"^file:", "")
    return F.regexp_replace(no_scheme, r"/{2,}", "/")


def read_images(spark: SparkSession, roots: list[str], pattern: str = "*.jpg") -> DataFrame:
    """All images below ``roots`` as ``path, content`` (recursive listing)."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(roots)
    )
    return files.select(normalised(F.col("path")).alias("path"), "content")


# Path hashes are marked in a bitmap of this many bits, at most 32 MB in pieces of 4 KB.
PATH_BITS = 1 << 28


def likely_wanted(images: DataFrame, wanted: DataFrame) -> DataFrame:
    """The images whose path hash equals that of a wanted path: all wanted ones and few others.

    The bytes of other images are dropped where they are read, before any shuffle. What is broadcast
    has a fixed greatest size, however many paths are wanted.
    """
    slot = F.pmod(F.xxhash64("path"), F.lit(PATH_BITS))
    marks = wanted.where("path IS NOT NULL").groupBy(F.bitmap_bucket_number(slot).alias("piece")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")
    )
    bit = F.bitmap_bit_position(slot).cast("int")
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, bit % 8) == 1
    joined = images.join(F.broadcast(marks), F.bitmap_bucket_number(slot) == F.col("piece"))
    return joined.where(marked).select("path", "content")


def attach_previews(wanted: DataFrame, images: DataFrame, prefix_map: dict[str, str] | None = None) -> DataFrame:
    """Join wanted preview paths (``job_id, kind, uri``) to image bytes and base64 text."""
    mapped = wanted.withColumn("path", normalised(map_uri(F.col("uri"), prefix_map or {})))
    joined = mapped.join(likely_wanted(images, mapped), "path", "left")
    return joined.select(
        "job_id", "kind", "uri", "content",
        F.regexp_replace(F.base64("content"), r"[\r\n]", "").alias("content_b64"),
    )


def preview_paths(executions: DataFrame, quicklooks: DataFrame) -> DataFrame:
    """Own preview of every job output plus the counterpart quicklook, one row per image."""
    own = executions.where(F.length(F.coalesce(F.col("dst_path"), F.lit(""))) > 0).select(
        F.col("id").alias("job_id"),
        F.lit("own").alias("kind"),
        F.concat(F.regexp_replace(F.col("dst_path"), r"/+\z", ""), F.lit("/" + PREVIEW_NAME)).alias("uri"),
    )
    counterpart = quicklooks.where(F.col("quicklook_path").isNotNull()).select(
        "job_id", F.lit("counterpart").alias("kind"), F.col("quicklook_path").alias("uri")
    )
    return own.unionByName(counterpart)
