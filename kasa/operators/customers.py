"""Groups of customers: scores of how recently, how often and for how much they bought, and retention.

Lines are summed per account (and month) before anything else, so the busy
cash-sale account is combined map-side like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kasa.schema import MONEY_SUM

SCORES = 5
# Value ranges that are ranked in parallel; their cuts are the only figures of the measure that reach the driver.
RANGES = 64


def customer_activity(sales: DataFrame) -> DataFrame:
    """Per account: last purchase date, distinct receipts and revenue."""
    return sales.groupBy("CustomerID").agg(
        F.max(F.to_date("InvoiceDate")).alias("Last_Date"),
        F.count_distinct("InvoiceNo").cast("bigint").alias("InvoiceCount"),
        F.sum("Revenue").cast(MONEY_SUM).alias("TotalRevenue"),
    )


def values_at(rows: DataFrame, measure: Column, positions: Sequence[int]) -> list:
    """The exact values at ``positions`` (from 1) of ``measure`` in ascending order.

    The rows are never sorted in one task: approximate quantiles cut the values
    into ranges, equal values are counted first, and each range ranks its own.
    """
    shares = [i / RANGES for i in range(1, RANGES)]
    values = rows.select(measure.alias("value"))
    cuts = sorted(set(values.agg(F.percentile_approx("value", shares)).first()[0]))
    below = sum(((F.col("value") > F.lit(cut)).cast("int") for cut in cuts), F.lit(0))
    counted = values.groupBy("value").agg(F.count(F.lit(1)).alias("n")).withColumn("range", below)
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    # At most RANGES rows: the window over them and their broadcast stay small.
    starts = counted.groupBy("range").agg(F.sum("n").alias("size")).select(
        "range", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start")
    )
    upto = F.col("start") + F.sum("n").over(Window.partitionBy("range").orderBy("value"))
    ranked = counted.join(F.broadcast(starts), "range").select("value", upto.alias("upto"))
    found = [F.min(F.when(F.col("upto") >= position, F.col("value"))).alias(f"at_{i}") for i, position in enumerate(positions)]
    return list(ranked.agg(*found).first())


def customer_segments(activity: DataFrame) -> DataFrame:
    """Score each account of :func:`customer_activity` from 1 (worst) to 5 (best) on three measures.

    A score is 1 + floor(5 * share of accounts that are strictly worse), so equal
    accounts score alike.  An account passes score k when it is better than the
    account at k fifths of the order, so four values per measure are enough to score
    every account without a join.  ``activity`` is read several times: pass a stored table.
    """
    whole = activity.agg(F.count(F.lit(1)).alias("accounts"), F.max("Last_Date").alias("last")).first()
    positions = [-(-k * whole["accounts"] // SCORES) for k in range(1, SCORES)]

    def score(measure: Column) -> Column:
        values = values_at(activity, measure, positions) if whole["accounts"] else []
        return sum(((measure > F.lit(value)).cast("int") for value in values), F.lit(1))

    return activity.select(
        "CustomerID",
        F.date_diff(F.lit(whole["last"]).cast("date"), "Last_Date").alias("Recency_Days"),
        "InvoiceCount",
        "TotalRevenue",
        score(F.unix_date("Last_Date")).alias("Recency_Score"),
        score(F.col("InvoiceCount")).alias("Frequency_Score"),
        score(F.col("TotalRevenue")).alias("Monetary_Score"),
    )


def customer_retention(sales: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: accounts that bought, their share and revenue.

    The lines become one row per account and month first; an account's first
    month is then found among its own few rows.
    """
    month = F.trunc(F.to_date("InvoiceDate"), "month")
    monthly = sales.groupBy("CustomerID", month.alias("Month")).agg(F.sum("Revenue").alias("Revenue"))
    cohort = F.min("Month").over(Window.partitionBy("CustomerID"))
    since = (F.year("Month") - F.year("Cohort_Month")) * 12 + F.month("Month") - F.month("Cohort_Month")
    active = (
        monthly.withColumn("Cohort_Month", cohort)
        .groupBy("Cohort_Month", since.cast("int").alias("Months_Since"))
        .agg(F.count(F.lit(1)).alias("Active_Customers"), F.sum("Revenue").cast(MONEY_SUM).alias("Revenue"))
    )
    # Every account buys in its first month, so that month's count is the cohort's size.
    size = F.max(F.when(F.col("Months_Since") == 0, F.col("Active_Customers"))).over(Window.partitionBy("Cohort_Month"))
    return active.withColumn("Cohort_Size", size).select(
        "Cohort_Month",
        "Months_Since",
        "Cohort_Size",
        "Active_Customers",
        (F.col("Active_Customers") / F.col("Cohort_Size")).alias("Retention"),
        "Revenue",
    )
