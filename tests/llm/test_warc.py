"""Web archives: what is written comes back, and damage is noticed."""

from __future__ import annotations

import gzip
from base64 import b32encode
from hashlib import sha1
from pathlib import Path

import pytest

from tremorlens.llm import warc

# Payloads that look like archive syntax, made up for the test.
TRICKY = ["\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", "0\r\n\r\n", "\r\n\r\n" * 5, "\r\n\r\r\n\r\n\r", "x\r\n", "\n\n", "<p>é中😀</p>\x00"]


@pytest.fixture(scope="module")
def pages() -> list[tuple]:
    long = "".join(f"<p>{i}é</p>\r\n" for i in range(9_000))
    rows = [(i, f"https://example.org/{i}", t) for i, t in enumerate(TRICKY)]
    rows += [(20, None, long), (21, "https://example.org/ü\r\nx", long), (22, "u", long + "."), (30, "u", None), (31, "u", ""), (32, "u", "a"), (33, "u", "a"), (34, "u", "A")]
    return rows + [(-5, "u", "minus"), (35, "u", "minus"), (None, "u", "a"), (40, "u", "same id"), (40, "u", "two texts"), (41, "u", "twice"), (41, "u", "twice")]


def read_back(spark, rows, folder, segment=warc.SEGMENT_BYTES) -> list[dict]:
    warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(3), folder, segment=segment)
    return [r.asDict() for r in warc.with_referred(warc.read_archives(spark, folder)).collect()]


@pytest.mark.parametrize("segment", [64, 1 << 15])
def test_pages_come_back(spark, pages, tmp_path, segment):
    if segment == 64:
        pages = [p for p in pages if len(p[2] or "") < 1_000]
    found = read_back(spark, pages, str(tmp_path / "archives"), segment)
    first: dict = {}
    for page, _, text in pages:
        if page is not None:
            first[text or ""] = min(page, first.get(text or "", page))
    wanted = set()
    for page, _, text in pages:
        payload = (text or "").encode()
        refers = None if page is None or first[text or ""] == page else str(first[text or ""])
        wanted.add((None if page is None else str(page), len(payload), b32encode(sha1(payload).digest()).decode(), "revisit" if refers else "response", refers))
    assert {(r["page"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in found} == wanted
    assert len(found) == len(wanted)
    assert all(r["intact"] for r in found)
    payloads = {r["page"]: bytes(r["payload"]).decode() for r in found if r["payload"] is not None and r["page"] != "40"}
    assert payloads == {None: "a"} | {str(p): t for t, p in first.items() if p != 40}


def test_segments_may_end_in_line_breaks(spark, tmp_path):
    # Of so many lengths, some segments and the last record of a file end in one or more line breaks.
    rows = [(n, "u", "a" * n + "\r\n" * (n % 7)) for n in range(150)]
    found = read_back(spark, rows, str(tmp_path / "archives"), segment=64)
    assert {r["page"]: bytes(r["payload"]).decode() for r in found} == {str(n): text for n, _, text in rows}
    assert all(r["intact"] for r in found)


@pytest.mark.parametrize("segment", [64, 1 << 15])
def test_pages_without_payloads_are_the_same(spark, pages, tmp_path, segment):
    rows = [p for p in pages if len(p[2] or "") < 1_000]
    folder = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), folder, segment=segment)
    whole, brief = (warc.read_archives(spark, folder, payloads=p).drop("payload") for p in (True, False))
    assert brief.columns == whole.columns
    assert sorted(map(str, brief.collect())) == sorted(map(str, whole.collect()))


def test_missing_segments_are_noticed(spark, tmp_path):
    text = "some text " * 20_000
    parts = list(warc.page_records(1, "u", text.encode(), None, "2024-01-01T00:00:00Z"))
    assert len(parts) > 5
    for name, kept in {"whole": parts, "hole": parts[:2] + parts[3:], "end": parts[:-1], "shuffled": parts[::-1]}.items():
        folder = tmp_path / name
        folder.mkdir()
        # Members of their own, as crawlers write them.
        (folder / "a.warc.gz").write_bytes(b"".join(gzip.compress(p + warc.BLANK) for p in kept))
        (row,) = warc.read_archives(spark, str(folder)).collect()
        assert row["intact"] == (name in ("whole", "shuffled"))
        if row["intact"]:
            assert bytes(row["payload"]).decode() == text


def test_plain_responses_of_other_writers(spark, tmp_path):
    content = b"HTTP/1.0 200 OK\r\nContent-Type: text/plain\r\n\r\nplain\r\n\r\nbody"
    info = b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Length: 0\r\n\r\n" + warc.BLANK
    record = b"WARC/1.0\r\nWARC-Type:response\r\nwarc-record-id: <urn:uuid:2>\r\ncontent-length: %d\r\n\r\n" % len(content) + content + warc.BLANK
    (tmp_path / "in").mkdir()
    Path(tmp_path / "in" / "b.warc.gz").write_bytes(gzip.compress(info + record))
    found = {r["record_id"]: r for r in warc.read_archives(spark, str(tmp_path / "in")).collect()}
    assert bytes(found["<urn:uuid:2>"]["payload"]) == b"plain\r\n\r\nbody"
    assert found["<urn:uuid:2>"]["page"] is None and found["<urn:uuid:2>"]["intact"]


def test_empty_table(spark, tmp_path):
    assert read_back(spark, [], str(tmp_path / "none")) == []
