"""Comparison helpers shared by the tests."""

from __future__ import annotations

import collections
import datetime as dt
import math

import duckdb

TABLES = ("feed_lines", "edit_messages", "recent_changes", "domain_minutes", "page_minutes")


def normalize(value):
    """Comparable form: UTC-naive timestamps, rounded floats, tuples for lists."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def as_bag(rows) -> collections.Counter:
    return collections.Counter(repr(tuple(normalize(v) for v in row)) for row in rows)


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()


def assert_same_rows(expected, actual) -> None:
    want, got = as_bag(expected), as_bag(actual)
    missing = list((want - got).elements())[:5]
    extra = list((got - want).elements())[:5]
    assert want == got, f"missing {missing}\nextra {extra}"
