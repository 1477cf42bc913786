"""Writes pages as web archives (WARC) and reads them back.

A page's HTTP response is sent in chunks and cut into segments: a ``response`` record and
``continuation`` records that name it as their origin. A page whose payload another one has
already is a ``revisit`` of that. Reading groups segments by their origin, orders them by number,
verifies the total length, and takes the chunks apart.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of a record's block at most (unless told otherwise), bytes of an HTTP chunk, and records in a file at most.
SEGMENT, CHUNK, RECORDS = 64 << 10, 16 << 10, 1_000
RESULT = "page_id bigint, payload binary, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def chunked(payload: bytes) -> bytes:
    """The payload in HTTP's chunked transfer framing."""
    parts = [payload[i : i + CHUNK] for i in range(0, len(payload), CHUNK)]
    return b"".join(b"%X\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(framed: bytes) -> bytes:
    """The payload of chunked framing; chunk extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        end = framed.index(b"\r\n", at)
        size = int(framed[at:end].partition(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(framed[end + 2 : end + 2 + size])
        if len(parts[-1]) != size:
            raise ValueError("a chunk is shorter than its size says")
        at = end + size + 4


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(kind: str, name: str, fields: dict[str, object], block: bytes) -> bytes:
    """A record without the two line breaks that end it."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:{name}>", "WARC-Date: 1970-01-01T00:00:00Z", *(f"{k}: {v}" for k, v in fields.items()), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block


def records(page: int, url: str | None, payload: bytes, first: int, segment: int = SEGMENT) -> Iterator[bytes]:
    """The records of one page; ``first`` is the page that has its payload first."""
    fields = {"WARC-Payload-Digest": f"sha1:{digest(payload)}"}
    if url:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url)
    if first != page:
        # The payload stays with the other page; its length remains in the HTTP header.
        yield _record("revisit", f"page:{page}", fields | {"WARC-Refers-To": f"<urn:page:{first}>"}, b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload))
        return
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    parts = [block[i : i + segment] for i in range(0, len(block), segment)]
    for n, part in enumerate(parts, 1):
        own = {"WARC-Segment-Number": n} if len(parts) > 1 else {}
        if n > 1:
            own["WARC-Segment-Origin-ID"] = f"<urn:page:{page}>"
            if n == len(parts):
                own["WARC-Segment-Total-Length"] = len(block)
        yield _record("continuation", f"page:{page}:{n}", own, part) if n > 1 else _record("response", f"page:{page}", fields | own, part)


def write(pages: DataFrame, folder: str, least: int = 0, segment: int = SEGMENT) -> None:
    """Write ``page_id, url, payload`` to compressed archives in ``folder``, in records of ``segment`` bytes at most.

    Of pages with equal payloads of ``least`` bytes or more, that with the smallest id holds the payload and the others
    refer to it. Rows that repeat an id are one page, with the least of their payloads. Null payloads are empty, rows without an id are left out, and so are other columns.
    """
    pages = pages.where("page_id is not null").select("page_id", "url", F.coalesce("payload", F.lit(b"")).alias("payload"))
    repeated = pages.groupBy("page_id").count().where("count > 1").select("page_id")
    if not repeated.isEmpty():
        one = pages.join(repeated, "page_id", "left_semi").groupBy("page_id").agg(F.min(F.struct("payload", "url")).alias("least"))
        pages = pages.join(repeated, "page_id", "left_anti").unionByName(one.select("page_id", "least.url", "least.payload"))
    own = pages.select("page_id", F.sha1("payload").alias("sha"), F.length("payload").alias("n")).where(F.col("n") >= least)
    first = own.groupBy("sha").agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    copies = own.join(first, "sha").where("page_id != first").select("page_id", "first").distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 200):
                rows = zip(*(c.to_pylist() for c in whole.slice(start, 200).columns), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array([r for row in rows for r in records(*row, segment)], pa.binary())], ["record"])

    rows = pages.join(copies, "page_id", "left").select("page_id", "url", "payload", F.coalesce("first", "page_id"))
    written = rows.mapInArrow(run, "record binary").select(F.col("record").cast("string"))
    written.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", RECORDS).text(folder)


def parse(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record."""
    at = 0
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in archive[at:end].decode().split("\r\n")[1:])
        stop = end + 4 + int(fields["Content-Length"])
        yield fields, archive[end + 4 : stop]
        at = stop + 4


def read(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each page: ``page_id, payload, payload_bytes, payload_digest, record_type, refers_to``.

    Revisits have no payload of their own, but its length and digest. A page with a missing segment, a wrong total
    length or another digest than its record says fails the job.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = [(f.get("WARC-Segment-Origin-ID", f["WARC-Record-ID"]), int(f.get("WARC-Segment-Number", 1)), f, block) for f, block in parse(gzip.decompress(content.as_py()))]
                columns = [[r[i] for r in rows] for i in range(4)]
                kinds = (pa.string(), pa.int32(), pa.map_(pa.string(), pa.string()), pa.binary())
                columns[2] = [list(f.items()) for f in columns[2]]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["origin", "number", "fields", "block"])

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 100):
                pages = [_page([(s["number"], dict(s["fields"]), s["block"]) for s in x]) for x in batch.column(0).slice(start, 100).to_pylist()]
                kinds = (pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*pages, strict=True), kinds, strict=True)], ["page_id", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    found = files.mapInArrow(segments, "origin string, number int, fields map<string, string>, block binary")
    return found.groupBy("origin").agg(F.collect_list(F.struct("number", "fields", "block")).alias("segments")).select("segments").mapInArrow(whole, RESULT)


def _page(parts: list[tuple[int, dict[str, str], bytes]]) -> tuple[int, bytes | None, int, str, str, int | None]:
    """A page from its segments in any order."""
    parts.sort(key=lambda p: p[0])
    fields, block = parts[0][1], b"".join(p[2] for p in parts)
    if [p[0] for p in parts] != list(range(1, len(parts) + 1)) or int(parts[-1][1].get("WARC-Segment-Total-Length", len(block))) != len(block) or ("WARC-Segment-Number" in fields and len(parts) == 1):
        raise ValueError(f"{fields['WARC-Record-ID']} lacks a segment")
    number = lambda name: int(name.strip("<>").rpartition(":")[2])
    page, sha = number(fields["WARC-Record-ID"]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
    header, _, body = block.partition(b"\r\n\r\n")
    if fields["WARC-Type"] == "revisit":
        return page, None, int(re.search(rb"Content-Length: (\d+)", header)[1]), sha, "revisit", number(fields["WARC-Refers-To"])
    payload = unchunked(body)
    if digest(payload) != sha:
        raise ValueError(f"{fields['WARC-Record-ID']} has another digest than its record says")
    return page, payload, len(payload), sha, "response", None
