"""Web archives (WARC): writing pages as records and reading them back."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrewatch.llm.common import join_groups
from centrewatch.session import materialize

SEGMENT_BYTES = 32 * 1024  # longest block of one record; the rest goes on in continuation records
CHUNK_BYTES = 8 * 1024  # of the chunked transfer framing
RECORDS_PER_FILE = 10_000
_END = b"\r\n\r\n"
_ID = "urn:x-page:"
_BATCH_BYTES = 8 << 20
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """Payload in chunked transfer framing."""
    parts = [b"%x\r\n%b\r\n" % (len(part), part) for part in (payload[i:i + size] for i in range(0, len(payload), size))]
    return b"".join([*parts, b"0", _END])


def unchunked(body: bytes) -> bytes:
    """The payload inside chunked transfer framing; raises ValueError if a chunk is cut short."""
    parts, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        if line < 0:
            raise ValueError("chunked body ends without its last chunk")
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        part = body[line + 2:line + 2 + size]
        if len(part) < size:
            raise ValueError("chunk is cut short")
        parts.append(part)
        at = line + 4 + size


def _record(kind: str, name: str, block: bytes, **headers: object) -> bytes:
    """A record without the empty lines that end it."""
    lines = [f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{name}>"]
    lines += [f"WARC-{k.replace('_', '-')}: {v}" for k, v in headers.items() if v is not None]
    lines.append(f"Content-Length: {len(block)}")
    return "\r\n".join(lines).encode() + _END + block


def page_records(page_id: int, url: str | None, html: str | None, response: int | None, date: str) -> Iterator[bytes]:
    """The records of one page: a response in as many segments as it needs, or a revisit."""
    payload = (html or "").encode("utf-8", "surrogatepass")
    name, digest = f"{_ID}{page_id}", "sha1:" + base32_sha1(payload)
    uri = None if url is None else "".join(url.split())
    if response is not None:
        yield _record("revisit", name, _HTTP + b"\r\n", Date=date, Target_URI=uri, Payload_Digest=digest,
                      Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                      Refers_To=f"<{_ID}{response}>")
        return
    block = _HTTP + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    parts = [block[i:i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    several = len(parts) > 1
    yield _record("response", name, parts[0], Date=date, Target_URI=uri, Payload_Digest=digest,
                  Segment_Number=1 if several else None)
    for number, part in enumerate(parts[1:], 2):
        yield _record("continuation", f"{name}:{number}", part, Date=date, Segment_Origin_ID=f"<{name}>",
                      Segment_Number=number, Segment_Total_Length=len(block) if number == len(parts) else None)


def write_pages(pages: DataFrame, path: str, date: str = "2025-01-01T00:00:00Z") -> None:
    """Archive pages (page_id, url, html) as WARC files below ``path``.

    Of pages with equal payloads the one with the largest page_id is stored as
    a response, the others as revisits that refer to it. A null html is an
    empty payload, a null url leaves out the target. Payload digests are
    counted before they are joined, so one payload may fill a third of the
    table. Spark's text writer ends each row, a record, with the empty lines
    that end a record.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digests = materialize(pages.select("page_id", F.unhex(F.sha1(payload)).alias("digest")), "warc")
    stored = materialize(digests.groupBy("digest").agg(F.max("page_id").alias("response"), F.count("*").alias("n"))
                         .where("n > 1"), "warc")
    revisits = materialize(join_groups(digests, stored, ["digest"], "n").where("page_id != response").select("page_id", "response"), "warc")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, size = [], 0
            for row in zip(*[column.to_pylist() for column in batch.columns]):
                for record in page_records(*row, date):
                    out.append(record)
                    size += len(record)
                if size > _BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])
                    out, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])

    (pages.select("page_id", "url", "html").join(revisits, "page_id", "left").mapInArrow(records, "record binary")
     .select(F.col("record").cast("string")).write.option("lineSep", "\r\n\r\n")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of a WARC file."""
    at = 0
    while content.startswith(b"WARC/", at):
        end = content.index(_END, at)
        lines = content[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        start = end + len(_END)
        at = start + int(headers["content-length"])
        yield headers, content[start:at]
        at += len(_END)


_SCHEMA = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                     ("payload_digest", pa.string()), ("payload", pa.binary()), ("error", pa.string())])
_PART = pa.schema([("origin", pa.string()), ("number", pa.int64()), ("total", pa.int64()), ("digest", pa.string()), ("block", pa.binary())])


def decoded(name: str, kind: str, refers: str | None, digest: str | None, block: bytes) -> dict:
    """A whole record as a row, its payload free of HTTP headers and framing and checked by its digest."""
    row = {"record_id": name, "record_type": kind, "refers_to": refers, "payload_digest": digest, "payload": None, "error": None}
    if kind != "response":
        return row
    head, _, body = block.partition(_END)
    try:
        row["payload"] = unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body
        if digest and base32_sha1(row["payload"]) != digest:
            row["error"] = "payload does not match its digest"
    except ValueError as problem:
        row["error"] = str(problem)
    return row


def _in_batches(rows: Iterator[dict], schema: pa.Schema, heavy: str) -> Iterator[pa.RecordBatch]:
    out, size = [], 0
    for row in rows:
        out.append(row)
        size += len(row[heavy] or b"")
        if size > _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(out, schema)
            out, size = [], 0
    if out:
        yield pa.RecordBatch.from_pylist(out, schema)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every response and revisit of the WARC files below ``path``.

    Columns: record_id, record_type, refers_to, payload_digest, payload, error.
    A segmented record is put together from its first record and the
    continuations that name it as their origin, wherever they lie: ordered by
    segment number and checked against the total length of the last segment.
    Missing segments, cut chunks or a wrong digest are told in ``error``. Only
    segments are shuffled; whole records are decoded where they are read.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    bare = lambda value: None if value is None else value.strip("<>")
    digest_of = lambda headers: (headers.get("warc-payload-digest") or "").removeprefix("sha1:") or None

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict[str, str], bytes]]:
        for batch in batches:
            for content in batch.column(0):
                yield from parse_records(content.as_py())

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (decoded(bare(h["warc-record-id"]), h["warc-type"], bare(h.get("warc-refers-to")), digest_of(h), block)
                for h, block in contents(batches)
                if h["warc-type"] in ("response", "revisit") and "warc-segment-number" not in h)
        yield from _in_batches(rows, _SCHEMA, "payload")

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ({"origin": bare(h.get("warc-segment-origin-id", h["warc-record-id"])), "number": int(h["warc-segment-number"]),
                 "total": int(h["warc-segment-total-length"]) if "warc-segment-total-length" in h else None,
                 "digest": digest_of(h), "block": block}
                for h, block in contents(batches) if "warc-segment-number" in h)
        yield from _in_batches(rows, _PART, "block")

    def reassembled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            for batch in batches:
                for row in batch.to_pylist():
                    segments = row["segments"]
                    block = b"".join(s["block"] for s in segments)
                    if [s["number"] for s in segments] == list(range(1, len(segments) + 1)) and len(block) == row["total"]:
                        yield decoded(row["origin"], "response", None, row["digest"], block)
                    else:
                        yield decoded(row["origin"], "segments", None, row["digest"], b"") | {"error": "segments are missing"}
        yield from _in_batches(rows(), _SCHEMA, "payload")

    columns = "record_id string, record_type string, refers_to string, payload_digest string, payload binary, error string"
    # A group is one record: no more than a page is gathered.
    groups = (files.mapInArrow(parts, "origin string, number long, total long, digest string, block binary")
              .groupBy("origin").agg(F.max("total").alias("total"), F.max("digest").alias("digest"),
                                     F.sort_array(F.collect_list(F.struct("number", "block"))).alias("segments")))
    return files.mapInArrow(whole, columns).union(groups.mapInArrow(reassembled, columns))


def page_number(record_id: str) -> F.Column:
    """The page_id in a record name written by `write_pages`."""
    return F.substring_index(record_id, ":", -1).cast("long")
