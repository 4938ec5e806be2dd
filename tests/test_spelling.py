"""Mistyped scene names: every indexed name within two edits, as by comparing all pairs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from orbitledger.operators import spelling
from orbitledger.operators.spelling import misspelt_scene_names

LOCATIONS = "id bigint, dataset_ref string, uri_scheme string, uri_body string, added timestamp_ntz"


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for n, x in enumerate(a, 1):
        last, row[0] = row[0], n
        for m, y in enumerate(b, 1):
            last, row[m] = row[m], min(row[m] + 1, row[m - 1] + 1, last + (x != y))
    return row[-1]


def test_pairs_equal_comparing_all(spark):
    draw = random.Random(3)
    names = {"".join(draw.choices("ab1é", k=draw.choice((0, 1, 2, 3, 7, 8, 20, 21)))) for _ in range(120)}
    asked = set(draw.sample(sorted(names), 30))
    for name in sorted(names):
        text = list(name)
        for _ in range(draw.randint(1, 3)):
            at = draw.randint(0, len(text))
            text[at : at + draw.randint(0, 1)] = draw.choice(["", "a", "é"])
        asked.add("".join(text))
    rows = [(n, "d", "s3", f"//bucket/{name}.stac.json", None) for n, name in enumerate(sorted(names) * 2)]
    table = spark.createDataFrame([*rows, (999, "d", "s3", None, None)], LOCATIONS)
    wanted = spark.createDataFrame([(a,) for a in [*sorted(asked), *sorted(asked)[:5], None]], "name string")
    got = sorted(map(tuple, misspelt_scene_names(table, wanted).collect()))
    first = {name: n for n, name in enumerate(sorted(names))}
    assert got == sorted((a, n, _edits(a, n), first[n]) for a in asked for n in names if _edits(a, n) <= 2)


def test_names_of_usual_length_need_few_keys_and_miss_nothing(spark):
    draw = random.Random(8)
    names = ["".join(draw.choices("0123456789ABT_", k=size)) for size in (15, 16, 17, 24, 55, 56, 57, 60, 60, 60, 63, 64, 65)]
    asked = set()
    for name in names * 25:  # made-up typing errors anywhere in the name
        text = list(name)
        for _ in range(2):
            at = draw.randint(0, len(text))
            text[at : at + draw.randint(0, 1)] = draw.choice(["", "7", "x"])
        asked.add("".join(text))
    table = spark.createDataFrame([(n, "d", "s3", f"//bucket/{name}.stac.json", None) for n, name in enumerate(names)], LOCATIONS)
    wanted = spark.createDataFrame([(a,) for a in asked], "name string")
    got = sorted(map(tuple, misspelt_scene_names(table, wanted).collect()))
    assert got == sorted((a, name, _edits(a, name), n) for a in asked for n, name in enumerate(names) if _edits(a, name) <= 2)

    usual = spark.createDataFrame([("S2A_MSIL1C_20990101T000000_N0511_R001_T00AAA_20990101T000000",)], "name string")
    keys = usual.select(F.size(spelling._fixed_keys(F.col("name"))), F.size(spelling._possible_keys(F.col("name")))).first()
    assert tuple(keys) == (6, 12)
