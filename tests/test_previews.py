"""Preview images: prefix mapping, byte loading, base64 text and missing objects."""

from __future__ import annotations

import base64
import os

from pyspark.sql import functions as F

from orbitledger import schemas
from orbitledger.sources import previews


def test_map_uri_takes_the_first_matching_prefix(spark):
    df = spark.createDataFrame([("s3://t1:b/x.jpg",), ("s3://b/y.jpg",), ("file:/z.jpg",)], "uri string")
    mapped = [r.p for r in df.select(previews.map_uri(F.col("uri"), {"s3://t1:": "/m/t1_", "s3://": "/m/"}).alias("p")).collect()]
    assert mapped == ["/m/t1_b/x.jpg", "/m/b/y.jpg", "file:/z.jpg"]


def test_attach_previews_loads_bytes_and_keeps_missing_as_null(spark, tmp_path):
    root = str(tmp_path)
    # Made-up image files standing in for previews beside two job outputs.
    for name, data in (("out/a.COG/overview.jpg", b"\xff\xd8one\xff\xd9"), ("out/b.COG/overview.jpg", b"\xff\xd8two" * 40)):
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "wb") as fh:
            fh.write(data)
    ex = spark.createDataFrame([
        (1, 1, "w", "process", 1, "s3://out/a.COG", "finished", 1, None, None, None, None),
        (2, 1, "w", "process", 2, "s3://out/b.COG/", "finished", 1, None, None, None, None),
        (3, 1, "w", "process", 3, "s3://out/c.COG", "finished", 1, None, None, None, None),
        (4, 1, "w", "process", 4, "", "failed", 1, None, None, None, None),
    ], schemas.EXECUTIONS)
    no_quicklooks = spark.createDataFrame([], "job_id bigint, l2a_uri string, quicklook_path string")
    wanted = previews.preview_paths(ex, no_quicklooks)
    got = {r.job_id: r for r in previews.attach_previews(wanted, previews.read_images(spark, [root]), {"s3://": root + "/"}).collect()}
    assert set(got) == {1, 2, 3}
    assert bytes(got[1].content) == b"\xff\xd8one\xff\xd9"
    assert base64.b64decode(got[2].content_b64) == b"\xff\xd8two" * 40
    assert "\n" not in got[2].content_b64
    assert got[3].content is None and got[3].content_b64 is None


def test_only_wanted_images_reach_the_join(spark):
    # Made-up paths.
    images = spark.range(5000).selectExpr("concat('/images/', id, '.jpg') AS path", "CAST('x' AS BINARY) AS content")
    wanted = images.where("path LIKE '%7.jpg'").select("path").union(spark.createDataFrame([(None,)], "path string"))
    kept = {r.path for r in previews.likely_wanted(images, wanted).collect()}
    assert {r.path for r in wanted.collect()} - {None} <= kept and len(kept) < 510
