"""DuckDB expressions for the scene attributes, used by the reference SQL of the jobs.

The reference SQL states independently, over the same tables registered as views, what a
job returns; tests compare each Spark job with it.
"""

from __future__ import annotations

SUFFIX = r"'\.stac(_item)?\.json$'"


def tile(b: str) -> str:
    return f"nullif(regexp_extract({b}, '^(?s).*_T([0-9A-Z]{{5}})', 1), '')"


def baseline(b: str) -> str:
    return f"CAST(nullif(regexp_extract({b}, '^(?s).*_N([0-9]{{4}})_', 1), '') AS INTEGER)"


def stamp_after(b: str, marker: str) -> str:
    rest = f"regexp_extract({b}, '^(?s).*{marker}(.*)$', 1)"
    return f"(CASE WHEN strpos({b}, '{marker}') > 0 AND length({rest}) >= 15 THEN substr({rest}, 1, 15) END)"


def acquisition(b: str) -> str:
    s = stamp_after(b, "MSIL1C_")
    return (
        f"(CASE WHEN regexp_full_match({s}, '[0-9]{{8}}T[0-9]{{6}}') "
        f"THEN try_strptime({s}, '%Y%m%dT%H%M%S') END)"
    )


def product_uri(b: str) -> str:
    return f"('s3:' || regexp_replace({b}, {SUFFIX}, '') || '.SAFE')"


def full_uri(s: str, b: str) -> str:
    return f"({s} || ':' || {b})"


def source_path(s: str, b: str) -> str:
    return f"regexp_replace({full_uri(s, b)}, {SUFFIX}, '.SAFE')"


def last_segment(b: str) -> str:
    return f"string_split({b}, '/')[-1]"


def product_name(b: str) -> str:
    return f"regexp_replace({last_segment(b)}, {SUFFIX}, '')"


def scene_name(b: str) -> str:
    return (
        f"(CASE WHEN suffix({b}, '/stac_item.json') THEN string_split({b}, '/')[-2] "
        f"ELSE {product_name(b)} END)"
    )
