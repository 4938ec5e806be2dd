"""URI parsing equals a plain-Python statement of the same rules on generated bodies."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orbitledger.functions import uri

# Pieces of scene file names, good and bad, that generated bodies are built from.
FRAGMENTS = [
    "//bucket/2023/1/1/", "eo7:b-cog-01-2024/", "S2A", "S2B", "_MSIL1C_", "MSIL1C_", "_MSIL2A_", "msil1c_",
    "20230101T101010", "20231301T000000", "20230229T120000", "20230101T101060", "20240229T235959",
    "_N0511_", "_N0400", "_N05X1_", "_R108", "_T32VNM", "_T3VNM", "_T33wxq", "_T12345_", "_",
    ".stac.json", ".stac_item.json", "/stac_item.json", ".SAFE", ".COG", " ", "\n", "é", "T", "/",
]

bodies = st.lists(st.sampled_from(FRAGMENTS), min_size=1, max_size=9).map("".join)


def _baseline(b):
    m = re.match(r"(?s).*_N([0-9]{4})_", b)
    return int(m.group(1)) if m else None


def _tile(b):
    m = re.match(r"(?s).*_T([0-9A-Z]{5})", b)
    return m.group(1) if m else None


def _time(b, marker="MSIL1C_"):
    i = b.rfind(marker)
    if i < 0:
        return None
    stamp = b[i + len(marker):][:15]
    if not re.fullmatch(r"[0-9]{8}T[0-9]{6}", stamp):
        return None
    try:
        return dt.datetime.strptime(stamp, "%Y%m%dT%H%M%S")
    except ValueError:
        return None


def _strip(b):
    return re.sub(r"\.stac(_item)?\.json\Z", "", b)


def _scene_name(b):
    if b.endswith("/stac_item.json"):
        return b.split("/")[-2]
    return _strip(b.split("/")[-1])


def _display(b):
    return re.sub(r"\.SAFE\Z", "", _strip(b.split("/")[-1])) if "MSIL1C_" in b else b


@settings(max_examples=5, deadline=None, phases=[Phase.generate], suppress_health_check=list(HealthCheck))
@given(st.lists(bodies, min_size=300, max_size=300))
def test_parsing_matches_plain_python(spark, generated):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(generated)], "i int, b string")
    b = F.col("b")
    rows = df.select(
        "i", uri.baseline(b).alias("baseline"), uri.tile_name(b).alias("tile"),
        uri.acquisition_time(b).alias("t"), uri.product_uri(b).alias("product_uri"),
        uri.scene_name(b).alias("scene"), uri.display_name(b).alias("display"),
        uri.stamp_after(b, uri.L2A_MARKER).alias("l2a_stamp"),
    ).collect()
    for r in rows:
        body = generated[r.i]
        assert r.baseline == _baseline(body), body
        assert r.tile == _tile(body), body
        assert r.t == _time(body), body
        assert r.product_uri == "s3:" + _strip(body) + ".SAFE", body
        assert r.scene == _scene_name(body), body
        assert r.display == _display(body), body
        i = body.rfind("MSIL2A_")
        rest = body[i + 7:] if i >= 0 else None
        assert r.l2a_stamp == (rest[:15] if rest is not None and len(rest) >= 15 else None), body
