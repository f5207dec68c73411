"""Comparing Spark rows with DuckDB rows as multisets of plain values."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = ("page_creations", "feed_frames", "lookup_requests", "known_pages", "stored_reports",
          "feed_captures")


def _plain(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(value.timestamp() * 1_000_000))
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, (list, tuple)):
        return tuple(_plain(v) for v in value)
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(_plain(v) for v in row) for row in df.collect()]


def duck_rows(root: str, sql: str, files: str = "") -> list[tuple]:
    """``files`` is a pattern for the files of a table that is a folder."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        if not files or os.path.exists(f"{root}/{name}.parquet"):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet{files}')")
    return [tuple(_plain(v) for v in row) for row in con.execute(sql).fetchall()]


def assert_same_rows(df, root: str, sql: str, ordered: bool = False) -> None:
    got = rows_of(df)
    want = duck_rows(root, sql)
    if ordered:
        assert got == want
        return
    missing = Counter(want) - Counter(got)
    extra = Counter(got) - Counter(want)
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(want)}; missing {list(missing.items())[:3]}; "
        f"extra {list(extra.items())[:3]}")
