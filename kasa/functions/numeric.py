"""Money and forecast arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kasa.schema import MONEY


def money(amount: Column | str) -> Column:
    """An amount as decimal(18,2) at the nearest cent.

    Decimal sums do not depend on how rows are partitioned, unlike double sums.
    """
    return F.col(amount).cast(MONEY) if isinstance(amount, str) else amount.cast(MONEY)


def floor_at_zero(value: Column | str) -> Column:
    """max(value, 0); a null stays null (``greatest`` alone would turn it into 0)."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(value.isNull(), F.lit(None).cast("double")).otherwise(
        F.greatest(value.cast("double"), F.lit(0.0))
    )


def cents_half_even(value: Column | str) -> Column:
    """Round to cents as rint(x * 100) / 100 in double arithmetic, ties to even.

    This is the forecast's rounding: 0.125 gives 0.12, and 1.015 gives 1.01
    because 1.015 * 100 is just below 101.5 as a double.
    """
    value = F.col(value) if isinstance(value, str) else value
    return F.rint(value.cast("double") * F.lit(100.0)) / F.lit(100.0)
