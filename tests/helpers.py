"""Comparison helpers for query results."""

from __future__ import annotations

import decimal
import math


def _norm(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return str(value)
    if isinstance(value, list):
        return tuple(value)
    return value


def canonical(rows) -> list[tuple]:
    """Rows as sorted tuples with floats rounded to 6 places (multiset comparison)."""
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def ordered(rows) -> list[tuple]:
    """Rows as tuples in their given order, floats rounded to 6 places."""
    return [tuple(_norm(v) for v in row) for row in rows]
