"""Units that each store will sell of each product in the coming week."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEEK = 7
# Days after which a sale counts half; the forecast picks the one that did best a week earlier.
HALF_LIVES = (14, 42, 126, 378)
# Dates before this are the spreadsheet's zero date: such sales have no known day.
FIRST_DATE = datetime.date(1900, 1, 1)


def _weekly_rate(half_life: int, start: datetime.date, cutoff: datetime.date) -> Column:
    """Units a week up to ``cutoff``, recent days counting more; days without sales count as zero."""
    fade = 0.5 ** (1 / half_life)
    days = max(1, (cutoff - start).days + 1)
    age = F.date_diff(F.lit(cutoff), "Date")
    faded = F.sum(F.when(age >= 0, F.col("Quantity") * F.pow(F.lit(fade), age)).otherwise(0.0))
    return faded * (WEEK * (1 - fade) / (1 - fade**days))


def _sold(after: datetime.date) -> Column:
    week = F.date_diff("Date", F.lit(after)).between(1, WEEK)
    return F.sum(F.when(week, F.col("Quantity")).otherwise(0)).cast("bigint")


def product_rates(sales: DataFrame) -> tuple[DataFrame, datetime.date]:
    """Per store and product: candidate forecasts at the last three weekly cutoffs and units sold after them.

    ``sales`` are cleaned receipt lines; those without store or product are left out.
    All sums are made in one pass and combine before the shuffle.  Returns the last date too.
    """
    lines = sales.where(F.col("magaza").isNotNull() & F.col("stok_kodu").isNotNull()).select(
        "magaza", "stok_kodu", F.to_date("InvoiceDate").alias("Date"), "Quantity"
    )
    last, start = lines.agg(F.max("Date"), F.min(F.when(F.col("Date") >= F.lit(FIRST_DATE), F.col("Date")))).first()
    last = last or FIRST_DATE
    sums = [F.min("Date").alias("first")]
    for back in range(3):
        cutoff = last - datetime.timedelta(WEEK * back)
        sums += [_weekly_rate(h, start or last, cutoff).alias(f"rate_{back}_{h}") for h in HALF_LIVES]
        sums.append(_sold(cutoff).alias(f"sold_{back}"))
    return lines.groupBy("magaza", "stok_kodu").agg(*sums), last


def stock_plan(rates: DataFrame, last: datetime.date) -> DataFrame:
    """Expected units of the seven days after ``last``, and of the seven before it beside those sold.

    Each forecast uses the half-life with the least squared error one week before
    it, so it sees no later sale.  ``rates`` is read twice: pass a stored table.
    """
    before = {back: F.col("first") <= F.lit(last - datetime.timedelta(WEEK * back)) for back in range(3)}
    misses = [
        F.sum(F.when(before[back], F.pow(F.col(f"rate_{back}_{h}") - F.col(f"sold_{back}"), 2))).alias(f"{back}_{h}")
        for back in (1, 2) for h in HALF_LIVES
    ]
    missed = rates.agg(*misses).first()

    def plan(back: int) -> DataFrame:
        best = min(HALF_LIVES, key=lambda h: missed[f"{back + 1}_{h}"] or 0.0)
        sold = F.col(f"sold_{back}") if back else F.lit(None).cast("bigint")
        return rates.where(before[back]).select(
            F.lit(last - datetime.timedelta(WEEK * back)).alias("As_Of"), "magaza", "stok_kodu",
            F.col(f"rate_{back}_{best}").alias("Expected_Units"), sold.alias("Sold_Units"),
        )

    return plan(1).unionByName(plan(0))
