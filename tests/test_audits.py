"""References to missing records and problems of stored preview images, on small made-up tables."""

from __future__ import annotations

from orbitledger import schemas
from orbitledger.operators import audits
from tests.helpers import rows_of


def _table(spark, name, *rows):
    columns = schemas.TABLES[name]
    return spark.createDataFrame([tuple(row.get(f.name) for f in columns) for row in rows], columns)


def test_missing_references_count_rows_and_skip_nulls(spark):
    names = {*audits.REFERENCES, *(t for columns in audits.REFERENCES.values() for t, _ in columns)}
    tables = {name: _table(spark, name) for name in names}
    assert audits.missing_references(tables).collect() == []
    tables["dataset_types"] = _table(spark, "dataset_types", {"id": 1})
    tables["datasets"] = _table(spark, "datasets", {"id": "a", "dataset_type_ref": 1}, {"id": "b", "dataset_type_ref": 7}, {"id": "c"})
    tables["dataset_lineage"] = _table(
        spark, "dataset_lineage", {"dataset_ref": "a", "source_dataset_ref": "gone"},
        {"dataset_ref": "a", "source_dataset_ref": "gone"}, {"dataset_ref": "A", "source_dataset_ref": None},
    )
    tables["product_summaries"] = _table(
        spark, "product_summaries", {"id": 1, "derived_product_refs": [9, 9, 1, None]}, {"id": 1, "derived_product_refs": [9]}
    )
    tables["staged_locations"] = _table(spark, "staged_locations", {"id": 5})
    assert rows_of(audits.missing_references(tables).collect()) == rows_of([
        ("datasets", "dataset_type_ref", "7", 1),
        ("dataset_lineage", "source_dataset_ref", "gone", 2),
        ("dataset_lineage", "dataset_ref", "A", 1),
        ("product_summaries", "derived_product_refs", "9", 2),
        ("staged_locations", "id", "5", 1),
    ])


def test_preview_problems(spark):
    whole = b"\xff\xd8image\xff\xd9"
    images = _table(
        spark, "preview_images",
        {"path": "s3://out/a/overview.jpg", "content": whole},
        {"path": "s3://out/b/overview.jpg", "content": b"\xff\xd8cut"},
        {"path": "s3://out/old/overview.jpg", "content": b""},
        {"path": "s3://x/S2A_MSIL2A_1.SAFE/S2A_MSIL2A_1-ql.jpg", "content": whole},
        {"path": None, "content": whole},
    )
    jobs = _table(spark, "executions", *[{"id": n, "dst_path": d} for n, d in enumerate(
        ["s3://out/a", "s3://out/b", "s3://out/c", "s3://out/c", "", None])])
    scenes = _table(spark, "scene_locations", {"id": 1, "uri_body": "//x-cog-01/S2A_MSIL2A_1.SAFE.COG/meta.json"}, {"id": 2})
    assert rows_of(audits.preview_problems(images, jobs, scenes).collect()) == rows_of([
        ("s3://out/b/overview.jpg", "damaged", 5),
        ("s3://out/c/overview.jpg", "missing", None),
        ("s3://out/old/overview.jpg", "unused", 0),
        ("s3://out/old/overview.jpg", "damaged", 0),
    ])
