"""Order-insensitive comparison of result rows with a tolerance for doubles."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return value
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, bytearray):
        return bytes(value)
    return value


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def _coarse(value):
    if isinstance(value, float):
        return float(f"{value:.5g}")
    if isinstance(value, tuple):
        return tuple(_coarse(v) for v in value)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), _coarse(v) if v is not None else 0) for v in row)


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def assert_same_rows(actual, expected, context: str = "") -> None:
    a, e = normalise(actual), normalise(expected)
    if a == e:
        return
    left = sorted(a.elements(), key=_sort_key)
    right = sorted(e.elements(), key=_sort_key)
    if len(left) == len(right) and all(_close(x, y) for x, y in zip(left, right)):
        return
    missing = list((e - a).elements())[:5]
    extra = list((a - e).elements())[:5]
    raise AssertionError(f"{context}: {sum(a.values())} rows vs {sum(e.values())} expected;\n"
                         f"missing {missing}\nunexpected {extra}")


def duckdb_rows(data_dir: str, sql: str, columns: list[str]):
    import duckdb
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for table in ("broker_records", "capture_files", "api_responses"):
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    quoted = ", ".join(f'"{c}"' for c in columns)
    return con.sql(f"SELECT {quoted} FROM ({sql})").fetchall()
