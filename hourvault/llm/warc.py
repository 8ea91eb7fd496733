"""Write pages as WARC 1.1 archives and read archives back, with segmented and chunked records made whole.

Archives are gzip-compressed and go through Spark's own writers and readers,
so any file system works and a task never holds more than a few records.
Payloads longer than a segment are written as a first record and continuation
records.  Reading groups these by the record they continue, orders them by segment
number, verifies the total length, and takes off the framing of the HTTP body.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourvault.llm.words import in_batches, rows, utf8

VERSION = b"WARC/1.1\r\n"
#: Two line ends close a record, and the next begins with the version.
_BETWEEN = "\r\n\r\n"
_REVISIT_PROFILE = b"http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bytes of a record's block and of a chunk of its HTTP body.
SEGMENT, CHUNK = 16_384, 4_096
_MADE_WHOLE = [("type", pa.string()), ("record_id", pa.string()), ("refers_to", pa.string()), ("digest", pa.string()),
               ("whole", pa.bool_()), ("block", pa.binary())]
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n")


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32, as WARC headers state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(kind: bytes, record_id: str, date: bytes, block: bytes, **more: bytes | str | int) -> bytes:
    """A record up to the end of its block."""
    lines = [b"WARC-Type: " + kind, b"WARC-Record-ID: <" + record_id.encode() + b">", b"WARC-Date: " + date]
    for name, value in more.items():
        text = value if isinstance(value, bytes) else str(value).encode()
        lines.append(b"WARC-" + name.replace("_", "-").encode() + b": " + text)
    lines.append(b"Content-Length: " + str(len(block)).encode())
    return VERSION + b"\r\n".join(lines) + b"\r\n\r\n" + block


def chunked(payload: bytes, size: int = CHUNK) -> bytes:
    """The payload in chunked transfer framing."""
    parts = [payload[i:i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%X\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """The payload of a chunked body, or None if the framing is broken or cut off."""
    parts, at = [], 0
    while size := _CHUNK_SIZE.match(body, at):
        length, start = int(size[1], 16), size.end()
        if not length:
            return b"".join(parts)
        if body[start + length:start + length + 2] != b"\r\n":
            return None
        parts.append(body[start:start + length])
        at = start + length + 2
    return None


def page_records(page_id: int, payload: bytes, refers_to: int | None, date: bytes, segment: int) -> Iterator[bytes]:
    """The records of one page: a response in one or more segments, or a revisit of another page's response."""
    name = f"urn:page:{page_id}"
    about = {"Payload_Digest": b"sha1:" + payload_digest(payload).encode()}
    if refers_to is not None:
        http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
        yield _record(b"revisit", name, date, http, Refers_To=f"<urn:page:{refers_to}>", Profile=_REVISIT_PROFILE,
                      **about)
        return
    block = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
             + chunked(payload))
    parts = [block[i:i + segment] for i in range(0, len(block), segment)]
    if len(parts) == 1:
        yield _record(b"response", name, date, block, **about)
        return
    yield _record(b"response", name, date, parts[0], Segment_Number=1, **about)
    for number, part in enumerate(parts[1:], 2):
        total = {"Segment_Total_Length": len(block)} if number == len(parts) else {}
        yield _record(b"continuation", f"{name}:{number}", date, part, Segment_Origin_ID=f"<{name}>",
                      Segment_Number=number, **total)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, segment: int = SEGMENT, key: str = "page_id",
                   html: str = "html") -> None:
    """Write one response or revisit per page to new gzip archives in ``folder``.

    Of pages with equal payloads of at least ``least_bytes``, the one with the smallest id is the response
    and the others revisit it.  A NULL payload is empty.  Records are named by page, so a row without an id is
    left out, and of rows that repeat an id one is written.
    """
    payloads = pages.select(F.col(key).cast("long").alias("page_id"), utf8(html).alias("payload")).where("page_id IS NOT NULL")
    digests = payloads.select("page_id", F.sha2("payload", 256).alias("digest"), F.length("payload").alias("bytes"))
    # one row per digest leaves each task, so a payload that many pages share is no hot group
    first = (digests.where(F.col("bytes") >= least_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("refers_to"), F.count("*").alias("pages")).where("pages > 1"))
    revisits = (digests.where(F.col("bytes") >= least_bytes).join(first, "digest").where("page_id <> refers_to")
                .select("page_id", "refers_to"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ").encode()
    schema = pa.schema([("record", pa.binary())])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_batches(((record,) for i, payload, refers_to in rows(batches)
                           for record in page_records(i, payload, refers_to, date, segment)), schema)

    (payloads.join(revisits, "page_id", "left").dropDuplicates(["page_id"]).mapInArrow(records, "record binary")
     .select(F.col("record").cast("string")).write.option("lineSep", _BETWEEN).option("compression", "gzip")
     .text(folder))


_HEADER = re.compile(rb"^([^:\r\n]+):[ \t]*([^\r\n]*)", re.MULTILINE)


def _headers(lines: bytes) -> dict[bytes, bytes]:
    return {name.lower(): value for name, value in _HEADER.findall(lines)}


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in ``folder`` with their headers and blocks.

    Files are read as text cut at record ends.  Where a block itself holds such a sequence, Content-Length
    tells that it goes on, and the pieces are joined again.  ``whole`` is false for a record that its file cuts off.
    """
    between = _BETWEEN.encode() + VERSION
    schema = pa.schema([*_MADE_WHOLE, ("origin_id", pa.string()), ("segment", pa.int64()),
                        ("total_length", pa.int64())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def number(value: bytes | None) -> int | None:
            return int(value) if value and value.isdigit() else None

        def split() -> Iterator[tuple]:
            held, held_file, missing = [], None, 0

            def record(pieces: list[bytes], short: int) -> tuple:
                data = between.join(pieces)
                head, _, block = data.partition(b"\r\n\r\n")
                h = _headers(head)
                length = number(h.get(b"content-length")) or 0
                ids = [v.decode("utf-8", "replace").strip("<>") if (v := h.get(name)) else None for name in
                       (b"warc-record-id", b"warc-refers-to", b"warc-payload-digest", b"warc-segment-origin-id")]
                return (h.get(b"warc-type", b"").decode("utf-8", "replace"), *ids[:3], short <= 0, block[:length], ids[3],
                        number(h.get(b"warc-segment-number")), number(h.get(b"warc-segment-total-length")))

            for file, piece in rows(batches):
                if held and (file != held_file or missing <= 0):
                    yield record(held, missing)
                    held = []
                if held:
                    held.append(piece)
                    missing -= len(between) + len(piece)
                else:
                    piece = piece.removeprefix(VERSION)
                    head, _, block = piece.partition(b"\r\n\r\n")
                    held, held_file = [piece], file
                    missing = (number(_headers(head).get(b"content-length")) or 0) - len(block)
            if held:
                yield record(held, missing)

        return in_batches(split(), schema)

    return (spark.read.option("lineSep", between.decode()).text(folder)
            .select(F.col("_metadata.file_path"), F.col("value").cast("binary"))
            .mapInArrow(parse, "type string, record_id string, refers_to string, digest string, whole boolean, "
                               "block binary, origin_id string, segment long, total_length long"))


def _join_segments(record_id: str, parts: list[dict]) -> tuple:
    run = [p for i, p in enumerate(parts, 1) if p["segment"] == i]
    first, block = (run or parts)[0], b"".join(p["block"] for p in run)
    whole = len(run) == len(parts) and all(p["whole"] for p in parts) and parts[-1]["total_length"] == len(block)
    return first["type"], record_id, first["refers_to"], first["digest"], whole, block


def reassemble(records: DataFrame) -> DataFrame:
    """Join continuation records to the record they continue: type, record_id, refers_to, digest, whole, block.

    Only segmented records are shuffled.  A record is ``whole`` if its segments are numbered from 1 without a gap
    and add up to the total length that the last one states; otherwise its block ends before the first gap.
    """
    part = F.struct("segment", "whole", "total_length", "type", "refers_to", "digest", "block")
    schema = pa.schema(_MADE_WHOLE)
    joined = (records.where("segment IS NOT NULL").groupBy(F.coalesce("origin_id", "record_id").alias("record_id"))
              .agg(F.sort_array(F.collect_list(part)).alias("parts"))
              .mapInArrow(lambda batches: in_batches((_join_segments(*row) for row in rows(batches)), schema),
                          "type string, record_id string, refers_to string, digest string, whole boolean, block binary"))
    return records.where("segment IS NULL").select(*joined.columns).unionByName(joined)


def http_payloads(records: DataFrame) -> DataFrame:
    """The HTTP payload of each whole record: type, record_id, refers_to, whole, payload, payload_bytes, payload_digest.

    A revisit has no payload of its own; its size and digest are those its headers state for the page as it was met.
    ``whole`` turns false where the body's framing is broken; such a payload is NULL.
    """
    schema = pa.schema([("type", pa.string()), ("record_id", pa.string()), ("refers_to", pa.string()),
                        ("whole", pa.bool_()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def payloads() -> Iterator[tuple]:
            for kind, record_id, refers_to, digest, whole, block in rows(batches):
                head, _, body = block.partition(b"\r\n\r\n")
                http = _headers(head)
                if kind == "revisit":
                    length = http.get(b"content-length", b"")
                    yield (kind, record_id, refers_to, whole, None, int(length) if length.isdigit() else None,
                           digest and digest.removeprefix("sha1:"))
                    continue
                if b"chunked" in http.get(b"transfer-encoding", b"").lower():
                    body = unchunked(body)
                yield (kind, record_id, refers_to, whole and body is not None, body,
                       None if body is None else len(body), None if body is None else payload_digest(body))

        return in_batches(payloads(), schema)

    return records.select("type", "record_id", "refers_to", "digest", "whole", "block").mapInArrow(
        decode, "type string, record_id string, refers_to string, whole boolean, payload binary, payload_bytes long, "
                "payload_digest string")
