"""Calendar features of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of_week(date: Column | str) -> Column:
    """Monday 0 through Sunday 6 (``weekday``; ``dayofweek`` would start at Sunday 1)."""
    return F.weekday(date).cast("int")


def day_of_month(date: Column | str) -> Column:
    """Day number within the month, 1 to 31."""
    return F.dayofmonth(date).cast("int")


def is_weekend(date: Column | str) -> Column:
    """1 on Saturday and Sunday, else 0."""
    return (F.weekday(date) >= 5).cast("int")


# Turkish public holidays with a fixed date, as (month, day).
FIXED_HOLIDAYS = [(1, 1), (4, 23), (5, 1), (5, 19), (7, 15), (8, 30), (10, 29)]


def is_fixed_holiday(date: Column | str) -> Column:
    """1 on a public holiday with a fixed date, else 0."""
    return (F.month(date) * 100 + F.dayofmonth(date)).isin([m * 100 + d for m, d in FIXED_HOLIDAYS]).cast("int")
