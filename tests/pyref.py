"""Straightforward Python statements of the loaders' parsing rules.

They run row by row on small tables and serve only to check the Spark
expressions, which must give the same rows.
"""

from __future__ import annotations

import datetime as dt
import json
import re

NAME = re.compile(r"^pageviews-([0-9]{8})-([0-9]{2})0000\.gz")
INT = re.compile(r"^[+-]?[0-9]+$")


def name_parts(name):
    m = NAME.match(name or "")
    if not m:
        return None, None, False
    try:
        day = dt.datetime.strptime(m.group(1), "%Y%m%d").date()
    except ValueError:
        return None, None, False
    hour = int(m.group(2))
    if hour > 23:
        return None, None, False
    return day, hour, True


def parse_line(raw: bytes):
    text = bytes(raw).decode("utf-8", "replace")
    toks = text.strip(" \t\r\n").split(" ")
    if len(toks) < 3 or not INT.match(toks[2]):
        return None
    views = int(toks[2])
    if not -(2**63) <= views < 2**63:
        return None
    return toks[0], toks[1], views


def dump_parse_rows(lines):
    out = []
    for name, raw in lines:
        parsed = parse_line(raw)
        if parsed is None:
            continue
        day, hour, _ = name_parts(name)
        out.append((name, *parsed, day, hour))
    return out


def _hour(stamp):
    if not isinstance(stamp, str) or not re.fullmatch(r"[0-9]{10}", stamp):
        return None
    try:
        return dt.datetime.strptime(stamp, "%Y%m%d%H")
    except ValueError:
        return None


def api_rows(bodies):
    """(request_id, item_index, ...) rows the API flattening must produce."""
    out = []
    for b in bodies:
        if b["http_status"] != 200:
            continue
        try:
            doc = json.loads(b["body"])
        except ValueError:
            continue
        items = doc.get("items") if isinstance(doc, dict) else None
        items = items or []
        hours = [_hour(it.get("timestamp")) for it in items]
        if any(h is None for h in hours):
            continue
        params = {"start": b["start_stamp"], "end": b["end_stamp"], "article": b["article"]}
        for i, (it, h) in enumerate(zip(items, hours)):
            views = it.get("views")
            out.append(
                (b["request_id"], i, b["project"], b["article"], h, views, b["agent"], b["access"], b["fetched_at"],
                 json.dumps(params, sort_keys=True), True, json.dumps(it, sort_keys=True))
            )
    return out


def _ms(v):
    if v is None or v == 0:
        return None
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=v)


def feed_rows(docs):
    out = []
    for d in docs:
        if d["http_status"] != 200:
            continue
        try:
            doc = json.loads(d["body"])
        except ValueError:
            continue
        feats = (doc.get("features") if isinstance(doc, dict) else None) or []
        for i, f in enumerate(feats):
            props = f.get("properties") or {}
            coords = (f.get("geometry") or {}).get("coordinates") or []

            def c(k):
                return float(coords[k]) if len(coords) > k and coords[k] is not None else None

            mag = props.get("mag")
            out.append(
                (d["doc_id"], i, f.get("id"), _ms(props.get("time")), _ms(props.get("updated")), d["fetched_at"],
                 c(1), c(0), c(2), None if mag is None else float(mag), props.get("magType"), props.get("place"),
                 props.get("status"), json.dumps(f, sort_keys=True))
            )
    return out
