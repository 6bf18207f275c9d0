"""Archives give back the pages written to them."""

import pytest

from tickerlake.llm import archives
from tickerlake.session import new_work_dir

HTML = [
    "", None, "é" * 50_000, "x\r\n\r\nWARC/1.1\r\nWARC-Segment-Number: 3\r\n\r\n", "\r\nWARC/1.1", "WARC/1.1" * 9_000,
    "copy", "copy", "copy", "\r\n\r\n", "a" * 32_768, "one more",
]


def test_round_trip(spark):
    rows = [(number + 5, f"http://x.example/{number}\r\n", html) for number, html in enumerate(HTML)]
    rows += [(5, None, "q" * 40_000), (5, None, "q" * 40_000), (None, "u", "z"), (None, "u", "copy")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "url as first").repartition(3)
    path = new_work_dir(spark, "archives-test")
    archives.write_archives(pages, path)
    found = archives.read_archives(spark, path).collect()
    assert all(row.complete for row in found)
    facts = sorted((r.page_id or 0, r.payload_bytes, r.payload_digest) for r in found)
    payloads = [(key or 0, (html or "").encode()) for key, _, html in rows]
    assert facts == sorted((key, len(payload), archives.digest(payload)) for key, payload in payloads)
    assert {(r.page_id, r.refers_to) for r in found if r.record_type == "revisit"} == {(6, 5), (12, 11), (13, 11), (None, 11)}
    stored = {r.payload_digest: r.payload for r in found if r.record_type == "response"}
    assert all(stored[archives.digest(payload)] == payload for _, payload in payloads)


def test_small_payloads_are_all_stored(spark):
    pages = spark.createDataFrame([(1, None, "copy"), (2, None, "copy")], "page_id long, url string, html string")
    path = new_work_dir(spark, "archives-test")
    archives.write_archives(pages, path, least_bytes=5)
    assert archives.read_archives(spark, path).where("record_type = 'response'").count() == 2


def test_no_pages(spark):
    path = new_work_dir(spark, "archives-test")
    archives.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert archives.read_archives(spark, path).count() == 0


def test_missing_segment_is_reported():
    records = [archives.parse_record(r) for r in archives.page_records("0", 1, None, b"a" * 100, None, 60, 16)]
    blocks = [dict(zip(archives.RECORD_SCHEMA.names, record)) for record in records]
    total = blocks[-1]["total_length"]
    facts = (1, None, "response", None, blocks[0]["payload_digest"], total)
    assert archives.decode_page(*facts, blocks[::-1])[6:] == (b"a" * 100, True)
    assert archives.decode_page(*facts, blocks[:1] + blocks[2:])[6:] == (None, False)


@pytest.mark.parametrize("body", [b"", b"zz\r\n", b"5\r\nabc", b"3\r\nabcd\r\n0\r\n\r\n"])
def test_broken_framing(body):
    assert archives.dechunked(body) is None
