"""Web archives: pages survive the trip, copies are stored once, damage is noticed."""

from __future__ import annotations

import gzip
import hashlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orbitledger.llm import warc

BIG = "<p>" + "made-up text \r\n\r\n WARC/1.1 é " * 60 + "</p>"
PAGES = [
    (1, "http://a/1", BIG),
    (2, "http://a/2 x\r\nX: y", BIG),
    (3, None, BIG),
    (4, "http://a/4", "small"),
    (5, "http://a/5", "small"),
    (6, "http://a/6", None),
    (7, "http://a/7", ""),
    (8, "http://a/8", BIG * 2000),
    (None, "http://a/n", BIG),
    (4, "http://a/4", "small"),
]


@pytest.fixture(scope="module")
def archives(spark):
    pages = spark.createDataFrame(PAGES, "page_id bigint, url string, html string").withColumn("digest", F.lit("x"))
    return warc.write_archives(pages)


def test_records_read_back_whole(archives):
    records = [r for r in warc.read_archives(archives).collect() if r.record_type != "warcinfo"]
    got = sorted((r.record_id, r.record_type, r.refers_to or "", r.payload_bytes, r.payload_digest) for r in records)
    expected = []
    for page_id, _, html in PAGES:
        body = (html or "").encode()
        copy = html == BIG and page_id != 3
        expected.append((f"<urn:page:{'' if page_id is None else page_id}>", "revisit" if copy else "response",
                         "<urn:page:3>" if copy else "", len(body), hashlib.sha1(body).hexdigest()))
    assert got == sorted(expected)
    assert {bytes(r.payload) for r in records if r.payload is not None} == {(h or "").encode() for _, _, h in PAGES}
    assert sum(r.target_uri is None for r in records) == 1


def test_each_record_is_a_gzip_member_of_its_own(archives):
    for row in archives.collect():
        with open(row.archive.removeprefix("file://"), "rb") as file:
            data = file.read()
        assert gzip.decompress(data).count(b"WARC-Record-ID: ") == row.records + 1


def test_damaged_archives_are_refused():
    page = {"payload": b"hello", "refers_to": None, "digest": hashlib.sha1(b"hello").hexdigest(), "page_id": 1, "url": None}
    good = warc._page_record(page, "2026-01-01T00:00:00Z", 6)
    wrong = warc._page_record({**page, "payload": b"hullo"}, "2026-01-01T00:00:00Z", 6)
    assert len(list(warc.read_records(pa.BufferReader(good + good)))) == 2
    with pytest.raises(ValueError, match="digest"):
        list(warc.read_records(pa.BufferReader(good + wrong)))
    with pytest.raises(ValueError, match="ends inside"):
        list(warc.read_records(pa.BufferReader(good[:-12])))


def test_no_pages_give_no_records(spark):
    empty = spark.createDataFrame([], "page_id bigint, url string, html string")
    records = warc.read_archives(warc.write_archives(empty))
    assert records.where("record_type != 'warcinfo'").count() == 0
