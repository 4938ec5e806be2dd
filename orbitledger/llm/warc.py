"""Web archives (WARC 1.1) written from pages and read back record by record.

Each record is a gzip member of its own, so an archive can be read from any record on and
tools that know the format can open it. Pages with equal payloads are stored once; the other
copies become revisit records that point at the stored one.

Archives are written by the tasks straight to the shared folder, each under a new name. The
table of finished archives lists only what completed tasks wrote, so a file that a lost
executor left half-written is never read.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitledger.sources.storage import fresh_location
from orbitledger.sources.tables import write_snapshot

LEAST_REVISIT_BYTES = 1000
READ_BYTES = 1 << 20
BATCH_BYTES = 16 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = (
    "archive string, record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes bigint, payload binary"
)


def with_revisits(pages: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Decide which pages are stored in full: ``page_id``, ``url``, ``payload``, ``digest``, ``refers_to``.

    Of pages with equal payloads of at least ``least_bytes``, the one with the largest
    page_id is stored (every row with that id, if it is repeated); the others name it in
    ``refers_to``. Smaller payloads are always stored. A null html is an empty payload.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    own = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    stored = (
        own.where(F.length("payload") >= least_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("stored_id"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .select("digest", "stored_id")
    )
    is_copy = F.col("stored_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("stored_id"))
    return own.join(stored, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(is_copy, F.col("stored_id")).alias("refers_to")
    )


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _record_id(page_id: object) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _member(headers: list[tuple[str, str]], block: bytes, level: int) -> bytes:
    """One record as one gzip member."""
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers), f"Content-Length: {len(block)}", "", ""]
    packer = zlib.compressobj(level, wbits=31)
    return packer.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n") + packer.flush()


def _page_record(page: dict, date: str, level: int) -> bytes:
    payload, copy = page["payload"], page["refers_to"] is not None
    digest = base64.b32encode(bytes.fromhex(page["digest"])).decode()
    headers = [("WARC-Type", "revisit" if copy else "response"), ("WARC-Record-ID", _record_id(page["page_id"])), ("WARC-Date", date)]
    if page["url"] is not None:
        # White space and control characters would break the header line.
        headers.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"])))
    headers += [("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http;msgtype=response")]
    if copy:
        headers += [("WARC-Refers-To", _record_id(page["refers_to"])), ("WARC-Profile", REVISIT_PROFILE)]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    return _member(headers, http if copy else http + payload, level)


def write_archives(
    pages: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES, level: int = 6, written_at: dt.datetime | None = None
) -> DataFrame:
    """Write one record per page and return the finished archives: ``archive`` (its URI), ``records``.

    Each task writes one archive. An empty table gives no archives with pages.
    """
    folder = fresh_location(pages.sparkSession, "archives")
    date = (written_at or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, records = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
        store, path = _open(name)
        store.create_dir(path.rsplit("/", 1)[0], recursive=True)
        with store.open_output_stream(path, compression=None) as out:
            software = b"software: orbitledger\r\nformat: WARC File Format 1.1\r\n"
            info = [("WARC-Type", "warcinfo"), ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>"), ("WARC-Date", date)]
            out.write(_member([*info, ("Content-Type", "application/warc-fields")], software, level))
            for batch in batches:
                for page in batch.to_pylist():
                    out.write(_page_record(page, date, level))
                    records += 1
        yield pa.RecordBatch.from_pydict({"archive": [name], "records": [records]})

    written = with_revisits(pages, least_bytes).mapInArrow(write, "archive string, records bigint")
    return write_snapshot(written, "archive_list")


class _Member:
    """Reads the records of an archive in order, holding one chunk of it at a time."""

    def __init__(self, stream: pa.NativeFile):
        self.stream, self.compressed, self.unpack, self.plain = stream, b"", None, bytearray()

    def next_record(self) -> bool:
        """Move to the next gzip member; False at the end of the archive."""
        self.compressed = self.compressed or self.stream.read(READ_BYTES)
        self.unpack, self.plain = zlib.decompressobj(wbits=31), bytearray()
        return bool(self.compressed)

    def _more(self) -> None:
        self.compressed = self.compressed or self.stream.read(READ_BYTES)
        if not self.compressed or self.unpack.eof:
            raise ValueError("the archive ends inside a record")
        self.plain += self.unpack.decompress(self.compressed, READ_BYTES)
        self.compressed = self.unpack.unused_data if self.unpack.eof else self.unpack.unconsumed_tail

    def until(self, mark: bytes) -> bytes:
        at = 0
        while (found := self.plain.find(mark, at)) < 0:
            at = max(0, len(self.plain) - len(mark) + 1)
            self._more()
        return self.take(found + len(mark))

    def take(self, size: int) -> bytes:
        while len(self.plain) < size:
            self._more()
        part = bytes(self.plain[:size])
        del self.plain[:size]
        return part

    def finish(self) -> None:
        while not self.unpack.eof:
            self._more()


def _headers(text: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in text.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines if name}


def read_records(stream: pa.NativeFile) -> Iterator[dict]:
    """Records of one archive in order.

    A record's block is framed by its content length. The payload of a full record must have
    the digest its header states; if not, or if the archive is cut off, a ValueError is raised.
    """
    reader = _Member(stream)
    while reader.next_record():
        headers = _headers(reader.until(b"\r\n\r\n"))
        block = reader.take(int(headers["content-length"]))
        reader.finish()
        kind, payload, size = headers["warc-type"], block, len(block)
        if headers.get("content-type", "").startswith("application/http"):
            http, _, payload = block.partition(b"\r\n\r\n")
            size = int(_headers(http).get("content-length", len(payload)))
        digest = None
        if stated := headers.get("warc-payload-digest"):
            digest = base64.b32decode(stated.removeprefix("sha1:")).hex()
            if kind != "revisit" and hashlib.sha1(payload).hexdigest() != digest:
                raise ValueError(f"record {headers.get('warc-record-id')}: the payload does not match its digest")
        yield {
            "record_id": headers.get("warc-record-id"),
            "record_type": kind,
            "target_uri": headers.get("warc-target-uri"),
            "refers_to": headers.get("warc-refers-to"),
            "payload_digest": digest,
            "payload_bytes": size,
            "payload": None if kind == "revisit" else payload,
        }


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the archives named in column ``archive``.

    One row per record, warcinfo included. ``payload_bytes`` and ``payload_digest`` (hex
    SHA-1) always describe the full payload; ``payload`` itself is null for revisits.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column("archive").to_pylist():
                store, path = _open(name)
                rows, held = [], 0
                with store.open_input_stream(path, compression=None) as stream:
                    for record in read_records(stream):
                        rows.append({"archive": name, **record})
                        held += len(record["payload"] or b"")
                        if held > BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = {"bigint": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (f.split() for f in RECORD_SCHEMA.split(", "))])
    # An archive is one unit of work: give each a task of its own.
    files = archives.select("archive").repartition(max(1, archives.count()), "archive")
    return files.mapInArrow(read, RECORD_SCHEMA)


def page_id_of(record_id: Column) -> Column:
    """The page id inside a record id that :func:`write_archives` gave (null for any other)."""
    return F.nullif(F.regexp_extract(record_id, "^<urn:page:(.+)>$", 1), F.lit(""))
