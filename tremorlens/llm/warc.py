"""Web archives (WARC 1.1): writing pages with segments and revisits, and reading them back.

A long record is cut into segments: the first keeps the record's headers, and each
continuation names the record it belongs to and its number.  When archives are read,
segments are grouped by that name and ordered by number, the length of the whole is
checked, and the chunked framing of the HTTP response is decoded.  A page whose payload
an earlier page has is written as a revisit of that page, without its payload.

Archives are gzip files, which Spark reads one per task and in order.  Records are found
by their stated lengths, so a payload may hold anything, even text that looks like a record.
"""

from __future__ import annotations

import datetime as dt
from base64 import b32encode
from collections.abc import Iterator
from functools import partial
from hashlib import sha1
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlens.llm.frames import split_by_matches, stored, values

# Content of one record at most, so that no single row grows with a page; longer records are segmented.
SEGMENT_BYTES = 1 << 15
CHUNK_BYTES = 1 << 13
# Pages or records are handed on together until they are so many or so long.
BATCH_ROWS, BATCH_BYTES = 1_000, 1 << 20

BLANK = b"\r\n\r\n"
HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_SCHEMA = "record_id string, origin string, number bigint, total bigint, kind string, refers_to string, url string, digest string, content binary, payload_bytes bigint, payload_digest string, intact boolean"
_RECORD_COLUMNS = [f.split()[0] for f in _RECORD_SCHEMA.split(", ")]
_PAGE_SCHEMA = "record_id string, page string, url string, record_type string, refers_to_record string, payload binary, payload_bytes bigint, payload_digest string, intact boolean"


def payload_digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """The payload in HTTP chunks, each behind its length, and an empty last one."""
    parts = [payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in [*parts, b""])


def dechunked(body: bytes) -> bytes:
    """What HTTP chunks hold; extensions and trailing headers are passed over."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = end + 2 + size
        if body[at : at + 2] != b"\r\n":
            raise ValueError("chunk is shorter than stated")
        parts.append(body[end + 2 : at])
        at += 2


def record_name(page, digest: str) -> str:
    """A record id that holds the page's id (nothing if null) and its payload digest."""
    return f"<urn:page:{'' if page is None else quote(str(page), safe='')}:{digest}>"


def _record(headers: dict[str, object], content: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in (headers | {"Content-Length": len(content)}).items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines]).encode() + BLANK + content


def page_records(page, url: str | None, payload: bytes, revisits, date: str, segment: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """The records of one page, without the blank lines after each; ``revisits`` is the page that has its payload."""
    digest = payload_digest(payload)
    name = record_name(page, digest)
    content = HTTP_HEADERS + BLANK + (b"" if revisits is not None else chunked(payload))
    parts = [content[i : i + segment] for i in range(0, len(content), segment)]
    shared = {"WARC-Date": date, "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]")}
    first = {"WARC-Type": "response" if revisits is None else "revisit", "WARC-Record-ID": name, **shared, "WARC-Payload-Digest": f"sha1:{digest}"}
    if revisits is not None:
        first |= {"WARC-Profile": IDENTICAL, "WARC-Refers-To": record_name(revisits, digest)}
    if len(parts) > 1:
        first["WARC-Segment-Number"] = 1
    yield _record(first | {"Content-Type": "application/http;msgtype=response"}, parts[0])
    for number, part in enumerate(parts[1:], start=2):
        total = len(content) if number == len(parts) else None
        yield _record({"WARC-Type": "continuation", "WARC-Record-ID": f"{name[:-1]}:{number}>", **shared, "WARC-Segment-Origin-ID": name, "WARC-Segment-Number": number, "WARC-Segment-Total-Length": total}, part)


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", html: str = "html", url: str = "url", date: dt.datetime | None = None, segment: int = SEGMENT_BYTES) -> None:
    """Write each page as a record of gzip archives in ``folder``, which must not exist.

    Of pages with equal payloads the one with the smallest key holds the payload,
    and the others refer to it.  Null html is an empty payload.  Pages without a
    key hold their own payload.  Rows that repeat both key and payload become one page when read.
    Records of more than ``segment`` bytes are segmented.
    """
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(html), F.lit(""))
    names = pages.select(F.col(key).alias("page"), F.sha1(payload.cast("binary")).alias("payload"))
    repeated = names.groupBy("payload").agg(F.min("page").alias("first"), F.count(F.lit(1)).alias("pages")).where("pages > 1")
    revisits = names.join(repeated, "payload").where("page <> first").select("page", F.col("payload").alias("same"), "first").distinct()
    revisits = stored(revisits.withColumnRenamed("page", "other"), "revisits")
    rows = pages.select(F.col(key).alias("page"), F.col(url).alias("url"), payload.cast("binary").alias("html"), F.sha1(payload.cast("binary")).alias("payload"))
    # Most pages revisit none and are written where they were read, without a shuffle of their html.
    possible, others = split_by_matches(rows, "page", revisits, "other")
    possible = possible.join(revisits, (F.col("page") == F.col("other")) & (F.col("payload") == F.col("same")), "left")
    columns = ["page", "url", "html", "first"]
    rows = possible.select(*columns).unionByName(others.withColumn("first", F.lit(None).cast(revisits.schema["first"].dataType)).select(*columns))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made: list[bytes] = []
            held = 0
            for page, address, text, first in zip(*(values(batch, c) for c in columns)):
                made += page_records(page, address, text, first, stamp, segment)
                held += len(text)
                if len(made) >= BATCH_ROWS or held >= BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["record"])
                    made, held = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["record"])

    records = rows.mapInArrow(write, "record binary")
    # The two blank lines that end a record are this writer's line separator.
    records.select(F.col("record").cast("string")).write.option("lineSep", BLANK.decode()).option("compression", "gzip").text(folder)


def _records(batches: Iterator[pa.RecordBatch], payloads: bool = True) -> Iterator[pa.RecordBatch]:
    """Records out of the text between blank lines, in file order: headers, then content of the stated length.

    Without ``payloads``, a page that is one record is measured here and its content left out.
    """
    headers: dict[str, str] | None = None
    parts: list[bytes] = []
    missing = 0
    for batch in batches:
        out = []
        for text in values(batch, "value"):
            if headers is not None:
                parts.append(text[:missing])
                if missing > len(text) + len(BLANK):
                    missing -= len(text) + len(BLANK)
                    continue
                content = BLANK.join(parts)
                if missing < len(text) + len(BLANK):
                    # The content ends in a line break, so the blank lines were found too early and the record ends within this text.
                    content, end = content[: -len(BLANK)], content[-len(BLANK) :]
                    if end != BLANK or len(content) != int(headers["content-length"]):
                        raise ValueError(f"record {headers['warc-record-id']} is longer than stated")
                out.append(_row(headers, content, payloads))
                headers, text = None, text[missing:]
                if not text:
                    continue
            version, *lines = text.decode().split("\r\n")
            if not version.startswith("WARC/"):
                raise ValueError(f"no record where one should start: {version[:40]!r}")
            headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
            parts, missing = [], int(headers["content-length"]) + len(BLANK)
        if out:
            types = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], _RECORD_COLUMNS)
    if headers is not None:
        raise ValueError(f"archive ends within record {headers['warc-record-id']}")


def _row(headers: dict[str, str], content: bytes, payloads: bool) -> tuple:
    """One record's values of ``_RECORD_SCHEMA``."""
    name, number, segmented = headers["warc-record-id"], int(headers.get("warc-segment-number", 1)), "warc-segment-number" in headers
    total = headers.get("warc-segment-total-length", None if segmented else headers["content-length"])
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    known = (headers["warc-type"], headers.get("warc-refers-to"), headers.get("warc-target-uri"), digest)
    row = (name, headers.get("warc-segment-origin-id", name), number, total and int(total), *known, content, None, None, None)
    if payloads or segmented:
        return row
    measured = _page(dict(zip(_RECORD_COLUMNS, row)), [content], [number], row[3])[-3:]
    return *row[:8], None, *measured


def _page(first: dict, parts: list[bytes], numbers: list[int], total: int | None) -> tuple:
    """One page of its segments; ``intact`` is false if any is missing or lengths or digests disagree."""
    name, page = first["origin"], None
    if name.startswith("<urn:page:"):
        page = unquote(name[10:].split(":")[0]) or None
    known = name, page, first["url"], first["kind"], first["refers_to"]
    if first["content"] is None:
        return *known, None, first["payload_bytes"], first["payload_digest"], first["intact"]
    content = b"".join(parts)
    whole = total == len(content) and numbers == list(range(1, len(numbers) + 1))
    headers, _, body = content.partition(BLANK)
    if first["kind"] == "revisit":
        return *known, None, None, first["digest"], whole
    if whole and b"transfer-encoding: chunked" in headers.lower():
        try:
            body = dechunked(body)
        except ValueError:
            whole = False
    digest = payload_digest(body)
    return *known, body, len(body), digest, whole and first["digest"] in ("", digest)


def _pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages out of records that are sorted by origin and number."""
    first: dict | None = None
    parts: list[bytes] = []
    numbers: list[int] = []
    total = None
    made: list[tuple] = []
    held = 0

    def flushed() -> pa.RecordBatch:
        types = [pa.string()] * 5 + [pa.binary(), pa.int64(), pa.string(), pa.bool_()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made), types)], [f.split()[0] for f in _PAGE_SCHEMA.split(", ")])

    for batch in batches:
        for row in zip(*(values(batch, c) for c in _RECORD_COLUMNS)):
            origin, number, length, content = row[1], row[2], row[3], row[8]
            if first is None or origin != first["origin"]:
                if first is not None:
                    made.append(_page(first, parts, numbers, total))
                    held += len(made[-1][5] or b"")
                if len(made) >= BATCH_ROWS or held >= BATCH_BYTES:
                    yield flushed()
                    made, held = [], 0
                first, parts, numbers, total = dict(zip(_RECORD_COLUMNS, row)), [], [], None
            if not numbers or number != numbers[-1]:
                parts.append(content)
                numbers.append(number)
            total = length if length is not None else total
    if first is not None:
        made.append(_page(first, parts, numbers, total))
        yield flushed()


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """``record_id, page, url, record_type, refers_to_record, payload, payload_bytes, payload_digest, intact``.

    One row per page of the gzip archives in ``folder``.  ``page`` is the page's key as text.  Revisits
    have no payload of their own, so their length is null here; see ``with_referred``.
    Without ``payloads`` that column is left out, and only segmented pages are shuffled with their content.
    """
    text = spark.read.option("lineSep", BLANK.decode()).text(folder).select(F.col("value").cast("binary").alias("value"))
    records = text.mapInArrow(partial(_records, payloads=payloads), _RECORD_SCHEMA)
    pages = records.repartition("origin").sortWithinPartitions("origin", "number").mapInArrow(_pages, _PAGE_SCHEMA)
    return pages if payloads else pages.drop("payload")


def with_referred(pages: DataFrame) -> DataFrame:
    """Pages with the payload length of the page that a revisit refers to, and that page's key as ``refers_to``."""
    full = pages.where("record_type = 'response'").select(F.col("record_id").alias("target"), F.col("page").alias("refers_to"), F.col("payload_bytes").alias("referred_bytes"))
    joined = pages.join(full, F.col("refers_to_record") == F.col("target"), "left")
    return joined.withColumn("payload_bytes", F.coalesce("payload_bytes", "referred_bytes")).drop("target", "referred_bytes")
