"""Comparison of a Spark result with rows computed another way."""

from __future__ import annotations

import datetime
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__ if not isinstance(v, (int, float)) else "n"),
                  round(v, 6) if isinstance(v, float) else (v if not isinstance(v, tuple) else str(v)))
                 for v in row)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
        return False
    return a == b


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(actual, expected, label=""):
    """Order-insensitive equality of two lists of row tuples."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(a) == len(e), f"{label}: {len(a)} rows, expected {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"{label}: row width {len(x)} vs {len(y)}"
        for j, (u, v) in enumerate(zip(x, y)):
            assert _same(u, v), f"{label}: row {i} col {j}: {u!r} != {v!r}\n{x}\n{y}"


def assert_matches_sql(df, con, sql, label=""):
    """The Spark result equals the reference SQL run by DuckDB."""
    expected = con.execute(sql).fetchall()
    actual = spark_rows(df)
    assert_same_rows(actual, expected, label)
    return actual
