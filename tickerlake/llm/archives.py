"""Write web pages to WARC archives and read archives back.

Pages are stored as chunked HTTP responses; a page whose payload another page
already has becomes a revisit record without the payload.  Large records are
cut into a first segment and continuation records, which the reader groups by
the identifier of their origin, orders by segment number, checks against the
total length and decodes.

Archives are plain text files to Spark: a record ends with an empty line, and
the next one starts with the version line.  Chunks are cut so that no payload
contains that line, which lets the reader split archives between records.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.texts import emit, rows, utf8
from tickerlake.session import new_work_dir

VERSION = b"WARC/1.1"
LINE = b"\r\n"
RECORD_END = "\r\n\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# A cut inside the version keeps it from appearing in a chunk.
_VERSION_INSIDE = re.compile(rb"WARC(?=/1\.1)")
_CONTROL = re.compile(r"[\x00-\x20\x7f]")

RECORD_SCHEMA = pa.schema(
    [
        ("record_id", pa.string()),
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_digest", pa.string()),
        ("origin_id", pa.string()),
        ("segment", pa.int64()),
        ("total_length", pa.int64()),
        ("block", pa.binary()),
    ]
)
RECORD_DDL = (
    "record_id string, page_id long, url string, record_type string, refers_to long, payload_digest string, "
    "origin_id string, segment long, total_length long, block binary"
)
PAGE_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
        ("complete", pa.bool_()),
    ]
)
PAGE_DDL = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "payload binary, complete boolean"
)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int) -> bytes:
    """The payload in chunked transfer framing."""
    cuts = sorted({*range(0, len(payload), size), *(m.end() for m in _VERSION_INSIDE.finditer(payload)), len(payload)})
    chunks = [b"%x\r\n%s\r\n" % (end - start, payload[start:end]) for start, end in zip(cuts, cuts[1:])]
    return b"".join(chunks) + b"0\r\n\r\n"


def dechunked(body: bytes) -> bytes | None:
    """The payload of chunked transfer framing; None if the framing is broken."""
    chunks, at = [], 0
    while True:
        end = body.find(LINE, at)
        try:
            size = int(body[at:end].partition(b";")[0], 16) if end >= 0 else -1
        except ValueError:
            return None
        at = end + len(LINE)
        if size == 0:
            return b"".join(chunks)
        if size < 0 or body[at + size : at + size + len(LINE)] != LINE:
            return None
        chunks.append(body[at : at + size])
        at += size + len(LINE)


def _record(headers: dict[str, object], block: bytes) -> bytes:
    fields = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return b"%s\r\n%sContent-Length: %d\r\n\r\n%s" % (VERSION, utf8(fields), len(block), block)


def page_records(
    key: str, page_id: int | None, url: str | None, payload: bytes, first: int | None, segment_bytes: int, chunk_bytes: int
) -> Iterator[bytes]:
    """The archive records of one page; ``first`` is the page that holds its payload."""
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}:{key}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": None if url is None else _CONTROL.sub(lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
    }
    status = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if first is not None and first != page_id:
        headers |= {"WARC-Type": "revisit", "WARC-Profile": IDENTICAL, "WARC-Refers-To": f"<urn:page:{first}>"}
        yield _record(headers, b"%sContent-Length: %d\r\n\r\n" % (status, len(payload)))
        return
    block = status + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload, chunk_bytes)
    if len(block) <= segment_bytes:
        yield _record(headers, block)
        return
    for number, at in enumerate(range(0, len(block), segment_bytes), 1):
        part = headers if number == 1 else {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}:{key}:{number}>",
            "WARC-Date": headers["WARC-Date"],
            "WARC-Segment-Origin-ID": headers["WARC-Record-ID"],
        }
        last = at + segment_bytes >= len(block)
        total = {"WARC-Segment-Total-Length": len(block)} if last else {}
        yield _record(part | {"WARC-Segment-Number": number} | total, block[at : at + segment_bytes])


def write_archives(
    pages: DataFrame,
    path: str,
    least_bytes: int = 0,
    segment_bytes: int = 32 << 10,
    chunk_bytes: int = 8 << 10,
) -> None:
    """Write ``pages`` (page_id, url, html) as compressed archives to the new folder ``path``.

    Of pages with equal payloads of at least ``least_bytes``, that with the
    smallest page_id is stored and the others refer to it.  A null html is an
    empty payload.  Pages without an id are stored unless a page with one has
    their payload; repeated rows each get a record.  Other columns are not read.
    """
    stored = pages.select(
        F.col("page_id").cast("long"), "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload")
    ).withColumn("digest", F.unhex(F.sha1("payload")))
    repeated = (
        stored.where(F.octet_length("payload") >= least_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("pages"))
        .where("pages > 1")
        .select("digest", "first")
    )

    def render(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        records = (
            (record,)
            for number, (page_id, url, payload, first) in enumerate(rows(batches))
            for record in page_records(f"{task}-{number}", page_id, url, payload, first, segment_bytes, chunk_bytes)
        )
        yield from emit(pa.schema([("value", pa.binary())]), records, 1024)

    joined = stored.join(repeated, "digest", "left").select("page_id", "url", "payload", "first")
    records = joined.mapInArrow(render, "value binary").select(F.col("value").cast("string"))
    records.write.text(path, compression="gzip", lineSep=RECORD_END)


def _headers(data: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = data.partition(LINE + LINE)
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n"))
    return {name.strip().lower(): value.strip() for name, _, value in lines}, rest


def _page_of(record_id: str | None) -> int | None:
    found = re.match(r"<urn:page:(-?\d+)", record_id or "")
    return int(found[1]) if found else None


def parse_record(data: bytes) -> tuple:
    """One record, with or without its version line, as a row of ``RECORD_SCHEMA``."""
    headers, rest = _headers(data)
    record_id = headers.get("warc-record-id")
    number = lambda name: int(headers[name]) if headers.get(name, "").isdigit() else None
    return (
        record_id,
        _page_of(record_id),
        headers.get("warc-target-uri"),
        headers.get("warc-type"),
        _page_of(headers.get("warc-refers-to")),
        (headers.get("warc-payload-digest") or "").removeprefix("sha1:") or None,
        headers.get("warc-segment-origin-id", record_id),
        number("warc-segment-number"),
        number("warc-segment-total-length"),
        rest[: number("content-length")],
    )


def decode_page(
    page_id: int | None, url: str | None, kind: str, refers_to: int | None, stated: str | None, total: int | None, blocks: list
) -> tuple:
    """A page from its record's segments, in any order."""
    ordered = sorted(blocks, key=lambda part: part["segment"] or 1)
    block = b"".join(part["block"] for part in ordered)
    headers, body = _headers(block)
    if kind == "revisit":
        size = headers.get("content-length", "")
        return page_id, url, kind, refers_to, int(size) if size.isdigit() else None, stated, None, stated is not None
    numbers = [part["segment"] or 1 for part in ordered]
    payload = None
    if numbers == list(range(1, len(numbers) + 1)) and (total or len(block)) == len(block):
        payload = dechunked(body) if headers.get("transfer-encoding") == "chunked" else body
    if payload is None:
        return page_id, url, kind, refers_to, None, None, None, False
    found = digest(payload)
    return page_id, url, kind, refers_to, len(payload), found, payload, stated in (None, found)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Pages of the archives in ``path``, with payload, its size and digest, and whether they are complete.

    A page is incomplete, without payload, when a segment is missing, the
    total length differs or the framing is broken.  Revisits have the size and
    digest of the payload they refer to.  Only segmented records are shuffled.
    An empty folder gives no pages.
    """
    separator = f"{RECORD_END}{VERSION.decode()}\r\n"
    records = spark.read.schema("value string").text(path, lineSep=separator)
    segmented = F.col("value").contains("\r\nWARC-Segment-Number: ")

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from emit(RECORD_SCHEMA, (parse_record(data) for (data,) in rows(batches)), 1024)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from emit(PAGE_SCHEMA, (decode_page(*row) for row in rows(batches)), 1024)

    parsed = lambda part: part.select(F.col("value").cast("binary")).mapInArrow(parse, RECORD_DDL)
    facts = ["page_id", "url", "record_type", "refers_to", "payload_digest"]
    part = F.struct("segment", "block")
    whole = parsed(records.where(~segmented)).select(*facts, "total_length", F.array(part).alias("blocks"))
    origin = F.col("record_id") == F.col("origin_id")
    grouped = (
        parsed(records.where(segmented))
        .groupBy("origin_id")
        .agg(
            *(F.max(F.when(origin, F.col(name))).alias(name) for name in facts),
            F.max("total_length").alias("total_length"),
            F.collect_list(part).alias("blocks"),
        )
        .drop("origin_id")
    )
    return whole.unionByName(grouped).mapInArrow(decode, PAGE_DDL)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page below the shared folder, and list what the archives hold."""
    path = new_work_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{base_dir}/pages.parquet"), path)
    return read_archives(spark, path).drop("payload")
