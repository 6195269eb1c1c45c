"""Multiset comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def rows_of(records) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in records)


def spark_rows(df) -> Counter:
    return rows_of(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return rows_of(con.execute(sql).fetchall())


def assert_same(actual: Counter, expected: Counter, limit: int = 5):
    if actual == expected:
        return
    missing = expected - actual
    extra = actual - expected
    raise AssertionError(
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:limit]}; extra e.g. {list(extra)[:limit]}"
    )
