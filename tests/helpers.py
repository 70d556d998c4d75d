"""Comparison helpers: results compared as multisets, NULL-safe, floats rounded."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits)
    if isinstance(value, Decimal):
        return round(float(value), digits)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(df, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in df.collect())


def duck_rows(con, sql: str, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in con.execute(sql).fetchall())


def assert_same(actual: Counter, expected: Counter, label: str = "") -> None:
    if actual != expected:
        missing = list((expected - actual).items())[:5]
        extra = list((actual - expected).items())[:5]
        raise AssertionError(
            f"{label}: {sum(actual.values())} rows vs {sum(expected.values())} expected;"
            f" missing {missing}; unexpected {extra}")
