"""Web archives: records that are split, chunked, repeated or damaged."""

from __future__ import annotations

import base64
import hashlib

import pytest

from starloom.llm import warc

PAGES = "page_id bigint, url string, html string, original bigint"


def test_pages_survive_archives(spark):
    html = ["<p>é</p>" * 9000, None, "", "<p>same</p>", "<p>same</p>", "\r\n\r\nWARC/1.1\r\n", "<p>same</p>", "0\r\n\r\n", "x" * 100]
    pages = spark.createDataFrame([(i, f"http://a/{i}\r\nX: y", h, 5) for i, h in enumerate(html)] + [(None, "u", "no id", 1)], PAGES)
    rows = {r.page_id: r for r in warc.archived_pages(pages, segment_bytes=1000).collect()}
    payloads = [(h or "").encode() for h in html]
    assert len(rows) == len(html)
    for i, payload in enumerate(payloads):
        first = payloads.index(payload)
        assert rows[i].payload_bytes == len(payload)
        assert rows[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (rows[i].record_type, rows[i].refers_to) == (("response", None) if first == i else ("revisit", first))


def test_small_payloads_are_never_revisits(spark):
    pages = spark.createDataFrame([(1, None, "ab", 0), (2, None, "ab", 0)], PAGES)
    assert {r.record_type for r in warc.archived_pages(pages, least_revisit=3).collect()} == {"response"}
    assert warc.archived_pages(pages.where("page_id > 5")).count() == 0


def test_read_archives_returns_payloads_and_addresses(spark):
    pages = spark.createDataFrame([(1, "http://a/", "long " * 3000, 0), (2, "http://b/", "short", 0)], PAGES)
    found = warc.read_archives(spark, warc.write_archives(pages, segment_bytes=700)).collect()
    assert {(r.url, bytes(r.payload)) for r in found} == {("http://a/", b"long " * 3000), ("http://b/", b"short")}


def test_chunks():
    assert warc.dechunked(warc.chunked(b"abc" * 9, 4)) == b"abc" * 9
    assert warc.dechunked(b"3;name=value\r\nabc\r\n0\r\nTrailer: x\r\n\r\n") == b"abc"
    with pytest.raises(ValueError):
        warc.dechunked(b"5\r\nabc\r\n0\r\n\r\n.....")


def test_missing_segments_are_an_error():
    parts = [{"segment": 1, "block": b"ab"}, {"segment": 2, "block": b"c"}]
    assert warc.joined_segments(parts, 3) == b"abc"
    for wrong, total in ((parts[:1], 3), ([parts[0], parts[0]], 4), (parts[1:], 1)):
        with pytest.raises(ValueError):
            warc.joined_segments(wrong, total)
    damaged = warc.record({"WARC-Type": "response"}, b"abc")[:-1] + b"\r\n\r\n"
    with pytest.raises(ValueError):
        list(warc.records(damaged))
