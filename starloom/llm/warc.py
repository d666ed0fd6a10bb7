"""Web archives: write pages as WARC 1.1 records, and read archives back.

A response that is longer than a record may be is continued in further records, which may lie in
other archives.  Reading takes archives apart into records, puts continued ones together by the id of
their first segment, checks the total length, and undoes the chunked transfer coding.
"""

from __future__ import annotations

import base64
import gzip
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.prefix import materialize
from ..session import job_dir

SEGMENT_BYTES = 16 << 10
CHUNK_BYTES = 8 << 10
ARCHIVE_BYTES = 16 << 20
PAGES_AT_ONCE = 500
DATE = "2024-01-01T00:00:00Z"
RECORD_END = "\r\n\r\n"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """A payload in the chunked transfer coding."""
    parts = [payload[i : i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def dechunked(body: bytes) -> bytes:
    """The payload of a body in the chunked transfer coding; extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        line_end = body.index(b"\r\n", at)
        size = int(body[at:line_end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = line_end + 2
        if body[at + size : at + size + 2] != b"\r\n":
            raise ValueError("a chunk does not have the length that it states")
        parts.append(body[at : at + size])
        at += size + 2


def payload(block: bytes) -> bytes:
    """The payload of an HTTP response, with its transfer coding undone."""
    head, _, body = block.partition(b"\r\n\r\n")
    return dechunked(body) if b"transfer-encoding: chunked" in head.lower() else body


def record(headers: dict[str, object], block: bytes) -> bytes:
    """One WARC record, without the two line ends that follow it."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block


def records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers (names in lower case) and the block of each record of an archive."""
    at = 0
    while at < len(archive):
        head_end = archive.index(b"\r\n\r\n", at)
        version, *lines = archive[at:head_end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no record where one should start: {version[:20]!r}")
        headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        end = head_end + 4 + int(headers["content-length"])
        if archive[end : end + 4] != b"\r\n\r\n":
            raise ValueError("a record does not have the length that it states")
        yield headers, archive[head_end + 4 : end]
        at = end + 4


def record_id(page_id: int, segment: int = 1) -> str:
    return f"<urn:page:{page_id}{f':{segment}' if segment > 1 else ''}>"


def page_records(page: dict, segment_bytes: int) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response in as many segments as it needs."""
    page_id, original = page["page_id"], page["original"]
    common = {
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": DATE,
        # A line end in an address would start a new header.
        "WARC-Target-URI": "".join((page["url"] or "").split()) or None,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(page["sha1"])).decode(),
    }
    if page_id != original:
        yield record({"WARC-Type": "revisit", **common, "WARC-Refers-To": record_id(original), "WARC-Profile": SAME_PAYLOAD}, b"")
        return
    block = HTTP_HEAD + chunked((page["html"] or "").encode())
    if len(block) <= segment_bytes:
        yield record({"WARC-Type": "response", **common}, block)
        return
    for number, start in enumerate(range(0, len(block), segment_bytes), 1):
        headers = {"WARC-Type": "response", **common}
        if number > 1:
            headers = {"WARC-Type": "continuation", "WARC-Record-ID": record_id(page_id, number), "WARC-Date": DATE}
            headers["WARC-Segment-Origin-ID"] = record_id(page_id)
        headers["WARC-Segment-Number"] = number
        if start + segment_bytes >= len(block):
            headers["WARC-Segment-Total-Length"] = len(block)
        yield record(headers, block[start : start + segment_bytes])


def write_archives(pages: DataFrame, least_revisit: int = 0, segment_bytes: int = SEGMENT_BYTES) -> str:
    """Write each page as a record of a gzipped archive in a new shared folder; return the folder.

    ``pages`` has ``page_id``, ``url`` and ``html``; a null html is an empty payload.  Of pages with
    equal payloads of ``least_revisit`` bytes or more, the one with the smallest id is a response
    and the others are revisits of it.  Rows without a page id are left out, since records need an
    id; of rows that share an id, one is written.  Other columns are ignored.
    """
    folder = job_dir(pages.sparkSession, "archives", uuid.uuid4().hex)
    html = F.coalesce("html", F.lit("")).cast("binary")
    known = pages.where("page_id is not null").select(F.col("page_id").cast("bigint"), "url", "html")
    payloads = materialize(known.select("page_id", F.sha1(html).alias("sha1"), F.octet_length(html).alias("size")), "payloads")
    repeated = (
        payloads.where(F.col("size") >= least_revisit)
        .groupBy("sha1")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .select("sha1", "original")
    )
    roles = payloads.join(repeated, "sha1", "left").select("page_id", "sha1", F.coalesce("original", "page_id").alias("original"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PAGES_AT_ONCE):
                found = [r for page in batch.slice(start, PAGES_AT_ONCE).to_pylist() for r in page_records(page, segment_bytes)]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["record"])

    (
        known.join(roles, "page_id")
        .dropDuplicates(["page_id"])
        .mapInArrow(write, "record binary")
        .select(F.col("record").cast("string").alias("value"))
        .write.option("lineSep", RECORD_END)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", max(1, ARCHIVE_BYTES // segment_bytes))
        .text(folder)
    )
    return folder


RECORDS = "record_id string, record_type string, url string, refers_to string, payload binary"
SEGMENTS = "origin string, segment int, total_length bigint, url string, block binary"


def _whole_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Archives to the records that are in one piece, with their payloads."""
    schema = pa.schema([(n, pa.string()) for n in ("record_id", "record_type", "url", "refers_to")] + [("payload", pa.binary())])
    for batch in batches:
        for content in batch["content"]:
            rows = [
                {"record_id": h["warc-record-id"], "record_type": h["warc-type"], "url": h.get("warc-target-uri"), "refers_to": h.get("warc-refers-to"), "payload": payload(block) if h["warc-type"] == "response" else None}
                for h, block in records(gzip.decompress(content.as_py()))
                if "warc-segment-number" not in h
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Archives to the segments of records that were split."""
    schema = pa.schema([("origin", pa.string()), ("segment", pa.int32()), ("total_length", pa.int64()), ("url", pa.string()), ("block", pa.binary())])
    for batch in batches:
        for content in batch["content"]:
            rows = [
                {"origin": h.get("warc-segment-origin-id", h["warc-record-id"]), "segment": int(h["warc-segment-number"]), "total_length": int(h.get("warc-segment-total-length", 0)), "url": h.get("warc-target-uri"), "block": block}
                for h, block in records(gzip.decompress(content.as_py()))
                if "warc-segment-number" in h
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)


def joined_segments(segments: list[dict], total_length: int) -> bytes:
    """The block of a split record, from its segments in order."""
    block = b"".join(s["block"] for s in segments)
    if [s["segment"] for s in segments] != list(range(1, len(segments) + 1)) or len(block) != total_length:
        raise ValueError(f"segments are missing or repeated: {len(block)} of {total_length} bytes")
    return block


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):  # one at a time, as split records are the long ones
            one = batch.slice(row, 1)
            block = joined_segments(one["segments"][0].as_py(), one["total_length"][0].as_py())
            columns = [one["origin"], pa.array(["response"]), one["url"], pa.nulls(1, pa.string()), pa.array([payload(block)], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["record_id", "record_type", "url", "refers_to", "payload"])


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The responses and revisits in a folder of gzipped archives.

    Columns: ``record_id``, ``record_type``, ``url``, ``refers_to`` (a record id, for revisits) and
    ``payload`` (null for revisits).  Split records are put together from all archives.  A missing or
    repeated segment, or a length that does not hold, is an error.  Empty archives give no rows.
    """
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    split = (
        archives.mapInArrow(_segments, SEGMENTS)
        .groupBy("origin")
        .agg(
            F.max("total_length").alias("total_length"),
            F.max("url").alias("url"),
            F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("segments"),
        )
    )
    return archives.mapInArrow(_whole_records, RECORDS).unionByName(split.mapInArrow(_joined, RECORDS))


def base32(hexadecimal: pa.Array) -> pa.Array:
    """Hexadecimal text in base32, as archives name payloads."""
    return pa.array([base64.b32encode(bytes.fromhex(h)).decode() for h in hexadecimal.to_pylist()], pa.string())


def archived_pages(pages: DataFrame, least_revisit: int = 0, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Write pages to archives, read those back, and describe what they hold for each page.

    Columns: ``page_id``, ``payload_bytes`` and ``payload_digest`` (SHA-1 in base32) of the full
    payload, ``record_type``, and ``refers_to``, the page that a revisit repeats.  See
    :func:`write_archives` for nulls and repeated rows; an empty table gives no rows.
    """
    folder = write_archives(pages, least_revisit, segment_bytes)
    page = lambda column: F.regexp_extract(column, r"page:(\d+)", 1).cast("bigint")
    read = materialize(
        read_archives(pages.sparkSession, folder).select(
            page("record_id").alias("page_id"),
            F.octet_length("payload").cast("bigint").alias("payload_bytes"),
            F.sha1("payload").alias("sha1"),
            "record_type",
            F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"),
        ),
        "archived",
    )
    responses = read.where("record_type = 'response'").drop("refers_to")
    originals = responses.select(F.col("page_id").alias("refers_to"), "payload_bytes", "sha1")
    revisits = read.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to").join(originals, "refers_to")
    return responses.withColumn("refers_to", F.lit(None).cast("bigint")).unionByName(revisits).select(
        "page_id", "payload_bytes", F.arrow_udf(base32, "string")("sha1").alias("payload_digest"), "record_type", "refers_to"
    )
