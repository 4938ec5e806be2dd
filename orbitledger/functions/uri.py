"""Column expressions that read scene attributes out of location URIs.

Scene metadata files are named
``<sat>_MSIL1C_<yyyymmddThhmmss>_N<baseline>_R<orbit>_T<tile>_<processing stamp>`` followed
by a metadata suffix. All expressions are built-in Spark functions, so they run inside
whole-stage code generation. Input that does not match gives NULL, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One trailing metadata-file suffix: `.stac.json` or `.stac_item.json`. `\z` is the very end
# of the text (Java's `$` would also match before a final line break).
STAC_SUFFIX = r"\.stac(_item)?\.json\z"
# Level-1C product marker and the sensing-stamp layout that follows it.
L1C_MARKER = "MSIL1C_"
L2A_MARKER = "MSIL2A_"
STAMP_SHAPE = r"^[0-9]{8}T[0-9]{6}\z"
DIRECTORY_ITEM = "/stac_item.json"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _blank_to_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def after_last(body: Column | str, marker: str) -> Column:
    """Text after the last occurrence of ``marker``; NULL when it does not occur."""
    body = _col(body)
    return F.when(F.instr(body, marker) > 0, F.substring_index(body, marker, -1))


def stamp_after(body: Column | str, marker: str) -> Column:
    """The 15 characters right after the last ``marker``, when present."""
    rest = after_last(body, marker)
    return F.when(F.length(rest) >= 15, F.substring(rest, 1, 15))


def wall_clock(value) -> Column:
    """A ``timestamp_ntz`` literal holding the wall-clock time of a naive ``datetime``.

    Cast from text, so neither the machine's nor the session's time zone shifts it.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _part(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).try_cast("int")


def parse_stamp(stamp: Column) -> Column:
    """``yyyyMMddTHHmmss`` text as a ``timestamp_ntz``; NULL unless it is a real time.

    Built from its fields without any time zone, so the session's zone (and its daylight
    saving gaps) never shifts a stamp; second 60 is not a real time.
    """
    valid = stamp.rlike(STAMP_SHAPE) & (_part(stamp, 14, 2) < 60)
    parsed = F.try_make_timestamp_ntz(
        _part(stamp, 1, 4), _part(stamp, 5, 2), _part(stamp, 7, 2),
        _part(stamp, 10, 2), _part(stamp, 12, 2), _part(stamp, 14, 2),
    )
    return F.when(valid, parsed)


def parse_day(digits: Column) -> Column:
    """``yyyyMMdd`` text as a date; NULL unless it is a real day."""
    midnight = F.try_make_timestamp_ntz(
        _part(digits, 1, 4), _part(digits, 5, 2), _part(digits, 7, 2), F.lit(0), F.lit(0), F.lit(0)
    )
    return F.when(digits.rlike(r"^[0-9]{8}\z"), midnight.cast("date"))


def baseline(body: Column | str) -> Column:
    """Processing baseline: the four digits of the last ``_Ndddd_`` group, as an int."""
    digits = F.regexp_extract(_col(body), r"^(?s).*_N([0-9]{4})_", 1)
    return _blank_to_null(digits).cast("int")


def acquisition_time(body: Column | str) -> Column:
    """Sensing time from the stamp right after the last ``MSIL1C_``."""
    return parse_stamp(stamp_after(body, L1C_MARKER))


def tile_name(body: Column | str) -> Column:
    """Five capitals or digits after the last ``_T`` that is followed by five of them."""
    return _blank_to_null(F.regexp_extract(_col(body), r"^(?s).*_T([0-9A-Z]{5})", 1))


def strip_stac_suffix(c: Column | str) -> Column:
    return F.regexp_replace(_col(c), STAC_SUFFIX, "")


def product_uri(body: Column | str) -> Column:
    """``s3:`` + body without its metadata suffix + ``.SAFE``; the SAFE product a file describes."""
    return F.concat(F.lit("s3:"), strip_stac_suffix(body), F.lit(".SAFE"))


def full_uri(scheme: Column | str, body: Column | str) -> Column:
    return F.concat(_col(scheme), F.lit(":"), _col(body))


def source_path(scheme: Column | str, body: Column | str) -> Column:
    """Full URI with the metadata suffix swapped for ``.SAFE``."""
    return F.regexp_replace(full_uri(scheme, body), STAC_SUFFIX, ".SAFE")


def last_segment(c: Column | str) -> Column:
    return F.substring_index(_col(c), "/", -1)


def product_name(body: Column | str) -> Column:
    """Last path segment without the metadata suffix."""
    return strip_stac_suffix(last_segment(body))


def display_name(body: Column | str) -> Column:
    """Product name without ``.SAFE`` for Level-1C rows; any other body is shown whole."""
    body = _col(body)
    return F.when(
        F.instr(body, L1C_MARKER) > 0, F.regexp_replace(product_name(body), r"\.SAFE\z", "")
    ).otherwise(body)


def bucket(uri: Column | str) -> Column:
    """Bucket of an ``s3://`` URI (it may be ``tenant:bucket``); NULL for other schemes."""
    uri = _col(uri)
    rest = F.substring(uri, 6, 1 << 30)
    return F.when(uri.startswith("s3://"), F.substring_index(rest, "/", 1))


def object_key(uri: Column | str) -> Column:
    """Key after the bucket of an ``s3://`` URI, empty when there is none."""
    uri = _col(uri)
    rest = F.substring(uri, 6, 1 << 30)
    return F.when(uri.startswith("s3://"), F.regexp_extract(rest, r"^[^/]*/(?s)(.*)", 1))


def scene_name(body: Column | str) -> Column:
    """Scene a metadata file belongs to: its file name without suffix, or its folder name."""
    body = _col(body)
    folder = F.substring_index(F.substring_index(body, "/", -2), "/", 1)
    return F.when(body.endswith(DIRECTORY_ITEM), folder).otherwise(product_name(body))
