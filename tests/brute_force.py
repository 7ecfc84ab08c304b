"""Brute-force versions of the ingest, decoding and rollup rules, in plain Python.

Python's decoder has exactly the rules the jobs promise: standard JSON plus NaN and
Infinity, white space around the value, the last of repeated keys wins, and any other
text after the value rejects it.
"""

from __future__ import annotations

import collections
import datetime as dt
import json

import pyarrow.parquet as pq

UTC = dt.timezone.utc
NEEDLE = "openpedia.example"


def load(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def one_object(text):
    if text is None:
        return None
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def typed(obj: dict, key: str, kind: type):
    value = obj.get(key)
    if kind is int:
        ok = isinstance(value, int) and not isinstance(value, bool) and -(2**63) <= value < 2**63
        return value if ok else None
    return value if isinstance(value, kind) else None


def is_article_edit(obj: dict) -> bool:
    site = obj.get("server_name")
    kind = obj.get("type")
    space = obj.get("namespace")
    zero = isinstance(space, (int, float)) and not isinstance(space, str) and space == 0
    return isinstance(site, str) and site != "" and NEEDLE in site and kind == "edit" and zero


def edit_fields(obj: dict | None) -> dict:
    obj = obj or {}
    return {
        "server_name": typed(obj, "server_name", str),
        "type": typed(obj, "type", str),
        "title": typed(obj, "title", str),
        "user": typed(obj, "user", str),
        "bot": typed(obj, "bot", bool),
        "timestamp": typed(obj, "timestamp", int),
    }


def payloads(tables_dir: str) -> list[tuple]:
    return [
        (row["line_no"], row["value"][6:])
        for row in load(tables_dir, "feed_lines")
        if row["value"].startswith("data: ")
    ]


def valid_payloads(tables_dir: str) -> list[tuple]:
    return [(n, p) for n, p in payloads(tables_dir) if one_object(p) is not None]


def article_edits(tables_dir: str) -> list[dict]:
    out = []
    for line_no, payload in valid_payloads(tables_dir):
        obj = one_object(payload)
        if is_article_edit(obj):
            out.append({"line_no": line_no, "payload": payload, "fields": sorted(set(obj)), **edit_fields(obj)})
    return out


def message_edits(tables_dir: str) -> list[dict]:
    out = []
    for row in load(tables_dir, "edit_messages"):
        obj = None
        if row["value"] is not None:
            try:
                obj = one_object(row["value"].decode("utf-8"))
            except UnicodeDecodeError:
                obj = None
        out.append({"partition": row["partition"], "offset": row["offset"],
                    "arrival": row["timestamp"], **edit_fields(obj)})
    return out


def to_time(seconds: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(seconds, UTC).replace(tzinfo=None)


def site_rollup(edits: list[dict]) -> list[tuple]:
    groups = collections.defaultdict(lambda: [0, 0, 0])
    for e in edits:
        if e["timestamp"] is None:
            continue
        start = e["timestamp"] - e["timestamp"] % 60
        counts = groups[(start, e["server_name"])]
        counts[0] += 1
        counts[1] += e["bot"] is True
        counts[2] += e["bot"] is False
    return [(to_time(s), to_time(s + 60), site, *c) for (s, site), c in groups.items()]


def page_rollup(edits: list[dict], minimum: int = 2) -> list[tuple]:
    groups = collections.Counter()
    for e in edits:
        if e["timestamp"] is not None:
            groups[(e["timestamp"] - e["timestamp"] % 60, e["server_name"], e["title"])] += 1
    return [(to_time(s), to_time(s + 60), site, title, n)
            for (s, site, title), n in groups.items() if n >= minimum]


def closed(rows: list[tuple], edits: list[dict]) -> list[tuple]:
    latest = max(e["timestamp"] for e in edits if e["timestamp"] is not None)
    return [r for r in rows if r[1] <= to_time(latest - 60)]


def on_time_by_arrival_minute(edits: list[dict]) -> list[dict]:
    """Edits a stream fed one micro-batch per arrival minute keeps."""
    batches = collections.defaultdict(list)
    for e in edits:
        batches[int(e["arrival"].timestamp()) // 60].append(e)
    watermark, latest, kept = None, None, []
    for minute in sorted(batches):
        for e in batches[minute]:
            if e["timestamp"] is None:
                continue
            if watermark is not None and e["timestamp"] - e["timestamp"] % 60 + 60 <= watermark:
                continue
            kept.append(e)
        seen = [e["timestamp"] for e in batches[minute] if e["timestamp"] is not None]
        if seen:
            latest = max(seen) if latest is None else max(latest, max(seen))
            watermark = latest - 60
    return kept
