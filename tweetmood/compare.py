"""Comparing a Spark result with rows from another engine, as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def normalize(value, digits: int = 9):
    """A hashable, engine-neutral form of one value (floats rounded)."""
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, digits)
    if isinstance(value, Decimal):
        return round(float(value), digits)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v, digits)) for k, v in value.items()))
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, bool):
        return bool(value)
    if isinstance(value, int):
        return int(value)
    return value


def multiset(rows, digits: int = 9) -> Counter:
    return Counter(tuple(normalize(v, digits) for v in row) for row in rows)


def differences(left_rows, right_rows, digits: int = 9, limit: int = 5) -> list[str]:
    """Up to ``limit`` rows found on one side only; empty when the multisets agree."""
    left, right = multiset(left_rows, digits), multiset(right_rows, digits)
    out = []
    for row, n in (left - right).items():
        out.append(f"only in spark ({n}x): {row}")
        if len(out) >= limit:
            break
    for row, n in (right - left).items():
        out.append(f"only in reference ({n}x): {row}")
        if len(out) >= 2 * limit:
            break
    return out
