"""Web archives: a round trip of pages, and archives with faults."""

from __future__ import annotations

import hashlib
import os

import pytest
import zstandard

from courierlake.llm import warc
from courierlake.llm.queries import archived_pages


def expected_index(rows):
    """Per page: size, digest, type and what it refers to, by a plain look-up of equal payloads."""
    last = {}
    for page, html in rows:
        last[html] = max(last.get(html, page), page)
    out = []
    for page, html in rows:
        payload = (html or "").encode()
        stored = last[html] if len(payload) >= 1000 else page
        kind, refers = ("response", None) if stored == page else ("revisit", stored)
        out.append((page, len(payload), hashlib.sha1(payload).hexdigest(), kind, refers, None))
    return sorted(out)


def test_index_of_the_pages(spark, folder):
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "html").collect()]
    assert sorted(map(tuple, archived_pages(spark, folder).collect())) == expected_index(rows)


def test_round_trip_of_odd_rows(spark, scratch):
    # Made-up pages: nulls, repeats, a long one, and a url that would break a header line.
    long, url = "<p>word</p>" * 300_000, "http://x.test/a b\r\nWARC-Type: metadata"
    rows = [(1, url, long, 0), (2, None, long, 0), (2, None, long, 0), (3, "http://x.test/ü", None, 0), (4, "u", "", 0), (None, "u", long, 0), (5, "u", "short", 0), (6, "v", "short", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, stored int")
    path = os.path.join(scratch, "archive")
    warc.write(pages.coalesce(1), path, date="2025-01-01T00:00:00Z")
    got = {(r.record_id, r.url, r.record_type, r.refers_to, r.payload_bytes, r.date, r.error) for r in warc.read(spark, path).collect()}
    at = "2025-01-01T00:00:00Z"
    assert got == {
        ("urn:page:1", "http://x.test/a%20b%0D%0AWARC-Type:%20metadata", "revisit", "urn:page:2", len(long), at, None),
        ("urn:page:2", None, "response", None, len(long), at, None),
        ("urn:page:3", "http://x.test/ü", "response", None, 0, at, None),
        ("urn:page:4", "u", "response", None, 0, at, None),
        ("urn:page:", "u", "response", None, len(long), at, None),
        ("urn:page:5", "u", "response", None, 5, at, None),
        ("urn:page:6", "v", "response", None, 5, at, None),
    }
    payloads = {r.record_id: r.payload for r in warc.read(spark, path).collect()}
    assert payloads["urn:page:2"] == long.encode() and payloads["urn:page:1"] is None and payloads["urn:page:4"] == b""


def test_no_pages(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write(pages, os.path.join(scratch, "archive"))
    assert warc.read(spark, os.path.join(scratch, "archive")).count() == 0


HEAD = b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Date: 2025-01-01T00:00:00Z\r\n"


@pytest.mark.parametrize(
    ("record", "error"),
    [
        (HEAD + b"Content-Length: 4\r\n\r\nbody\r\n\r\n", None),
        (HEAD + b"Content-Length:\r\n 4\r\n\r\nbody\r\n\r\n", None),
        (HEAD + b"Content-Length: 5\r\n\r\nbody\r\n\r\n", "length"),
        (HEAD + b"Content-Length: 4\r\n\r\nbody", "length"),
        (HEAD + b"Content-Length: four\r\n\r\nbody\r\n\r\n", "length"),
        (HEAD + b"\r\nbody\r\n\r\n", "no content-length"),
        (HEAD.replace(b"1.1", b"9") + b"Content-Length: 4\r\n\r\nbody\r\n\r\n", "version"),
        (HEAD + b"WARC-Payload-Digest: sha1:02083F4579E08A612425C0C1A17EE47ADD783B94\r\nContent-Length: 4\r\n\r\nbody\r\n\r\n", None),
        (HEAD + b"WARC-Payload-Digest: sha1:AAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAA\r\nContent-Length: 4\r\n\r\nbody\r\n\r\n", "digest"),
    ],
)
def test_validation(record, error):
    assert warc.parse(record).get("error") == error


def test_foreign_archives():
    """Dictionaries may be compressed themselves; frames need not tell their size; a cut file gives what it still holds."""
    record = HEAD + b"Content-Length: 4\r\n\r\nbody\r\n\r\n"
    words = b"".join(b"%d WARC-Type Content-Length " % i for i in range(500))
    dictionary = zstandard.ZstdCompressionDict(words, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packed = zstandard.compress(words)
    stream = zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False).compressobj()
    frame = stream.compress(record) + stream.flush()
    data = b"\x5d\x2a\x4d\x18" + len(packed).to_bytes(4, "little") + packed + frame + b"\x50\x2a\x4d\x18\x02\0\0\0ab" + frame
    assert [r.get("payload") for r in warc.records(memoryview(data))] == [b"body", b"body"]
    assert [r.get("error") for r in warc.records(memoryview(data[:-3]))] == [None, "frame"]
    assert [r.get("error") for r in warc.records(memoryview(b"<html>"))] == ["frame"]
    assert not list(warc.records(memoryview(b"")))
