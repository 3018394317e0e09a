"""Helpers to compare a Spark result with a DuckDB statement of it, as bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

RAW = ("user_snapshot", "user_changes", "order_snapshot", "order_changes", "order_items",
       "products", "click_events")


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in RAW:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(root, name)}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        return ("f", None)
    if isinstance(v, decimal.Decimal):
        return ("n", str(v.normalize()) if v == v else "nan")
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", str(decimal.Decimal(v).normalize()))
    return ("v", v)


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df):
    # Collected with Spark's session zone UTC: naive datetimes are UTC.
    return [tuple(r) for r in df.collect()]


def _floats(row) -> tuple:
    return tuple(v for v in row if isinstance(v, float))


def _close(a: tuple, b: tuple) -> bool:
    return len(a) == len(b) and all(
        math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) or (x != x and y != y)
        for x, y in zip(a, b))


def assert_same_bag(got_rows, want_rows, limit: int = 5):
    """Equal bags of rows; doubles compare with a relative tolerance of 1e-9."""
    got, want = bag(got_rows), bag(want_rows)
    if got == want:
        groups: dict = {}
        for side, rows in ((0, got_rows), (1, want_rows)):
            for row in rows:
                groups.setdefault(tuple(_norm(v) for v in row), ([], []))[side].append(
                    _floats(row))
        for key, (a, b) in groups.items():
            a, b = sorted(a, key=repr), sorted(b, key=repr)
            if not all(_close(x, y) for x, y in zip(a, b)):
                raise AssertionError(f"values differ for {key}: {a[:3]} vs {b[:3]}")
        return
    if got != want:
        extra = list((got - want).items())[:limit]
        missing = list((want - got).items())[:limit]
        raise AssertionError(
            f"rows differ: {sum(got.values())} got, {sum(want.values())} wanted\n"
            f"  unexpected: {extra}\n  missing: {missing}")
