"""Comparing Spark results with DuckDB reference SQL and with plain Python."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
from pyspark.sql import DataFrame


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of the folder registered as a view."""
    con = duckdb.connect()
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{tables_dir}/{f}'")
    return con


def assert_same_rows(df: DataFrame, expected: list[tuple]) -> None:
    got = rows_of(df.collect())
    want = rows_of(expected)
    if got != want:
        g, w = set(map(repr, got)), set(map(repr, want))
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; only in result: {sorted(g - w)[:3]}; "
            f"missing: {sorted(w - g)[:3]}"
        )
