"""When each account will buy again: survival curves of the time between purchases.

Accounts are compared with waits that began alike: after as many purchases, at a
like average distance.  A wait that has not ended yet still counts as one that
lasted at least so long.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WITHIN_DAYS = 30
# Days of waiting that a group's average adds to each of its days, which steadies days that few waits reach.
STEADY = 20.0


def purchase_days(sales: DataFrame) -> DataFrame:
    """One row per account and day with a purchase."""
    return sales.select("CustomerID", F.to_date("InvoiceDate").alias("Date")).distinct()


def waits(days: DataFrame, as_of: datetime.date) -> DataFrame:
    """The time from each purchase day to the next one, or to ``as_of`` where none has come yet.

    ``Kind`` tells what was known when the wait began: whether it is the account's
    first, an early or a later one, and the average wait before it in steps of
    half a doubling.  An account has at most one row per calendar day.
    """
    account = Window.partitionBy("CustomerID").orderBy("Date")
    before = F.row_number().over(account) - 1
    average = F.date_diff("Date", F.first("Date").over(account)) / F.col("before")
    kind = (
        F.when(F.col("before") == 0, -1)
        .otherwise(F.floor(2 * F.log2(average)) + F.when(F.col("before") < 4, 0).otherwise(1000))
        .cast("int")
    )
    known = days.where(F.col("Date") <= F.lit(as_of))
    return (
        known.withColumns({"before": before, "next": F.lead("Date").over(account)})
        .withColumn("Kind", kind)
        .select(
            "CustomerID", "Kind", F.date_diff(F.coalesce("next", F.lit(as_of)), "Date").alias("Days"), F.col("next").isNotNull().alias("Ended")
        )
    )


def outlooks(waited: DataFrame) -> DataFrame:
    """Per kind and days waited so far: the probability of a purchase within 30 days, and the median time to it.

    The curves are Kaplan-Meier estimates.  Their rows are bounded by the calendar:
    one per kind and day.
    """
    counts = waited.groupBy("Kind", "Days").agg(F.count(F.lit(1)).alias("left"), F.count_if("Ended").alias("ended"))
    kind = Window.partitionBy("Kind")
    longest = F.max("Days").over(Window.partitionBy()) + WITHIN_DAYS
    ends = counts.groupBy("Kind").agg(F.max("Days").alias("Days")).select("Kind", longest.alias("longest"))
    blank = ends.select("Kind", F.explode(F.sequence(F.lit(0), "longest")).alias("Days"), F.lit(0).alias("left"), F.lit(0).alias("ended"))
    daily = counts.unionByName(blank).groupBy("Kind", "Days").agg(F.sum("left").alias("left"), F.sum("ended").alias("ended"))
    at_risk = F.sum("left").over(kind.orderBy(F.desc("Days")))
    waited_days = F.sum(F.when(F.col("Days") > 0, F.col("at_risk"))).over(kind)
    # The share of days without a purchase; 1 for a kind whose waits have all just begun.
    average = F.coalesce(F.try_divide(waited_days - F.sum("ended").over(kind), waited_days), F.lit(1.0))
    stays = (F.col("at_risk") - F.col("ended") + STEADY * F.col("average")) / (F.col("at_risk") + STEADY)
    # Logarithms, since the curve of accounts that buy every day soon falls below the smallest double.
    # Nobody buys again on the day of the purchase itself.
    fall = F.when(F.col("Days") == 0, 0.0).when(stays > 0, F.log(stays)).otherwise(float("-inf"))
    curves = (
        daily.withColumn("at_risk", at_risk).withColumn("average", average)
        .withColumn("survival", F.sum(fall).over(kind.orderBy("Days")))
        .groupBy("Kind").agg(F.array_sort(F.collect_list(F.struct("Days", "survival")))["survival"].alias("curve"))
    )
    # No wait is still open where the curve has reached zero.
    waited_so_far = curves.select("Kind", "curve", F.posexplode("curve").alias("Days", "now")).where(F.col("now") > float("-inf"))
    # The curve only falls, so the days still above one half are those before the median.
    above = F.size(F.filter("curve", lambda later: F.exp(later - F.col("now")) > 0.5))
    soon = F.exp(F.try_element_at("curve", F.col("Days") + WITHIN_DAYS + 1) - F.col("now"))
    return waited_so_far.where(F.col("Days") < F.size("curve") - WITHIN_DAYS).select(
        "Kind", "Days", (1 - soon).alias("Buys_Within_30d"),
        F.when(above < F.size("curve"), above - F.col("Days")).cast("double").alias("Median_Days"),
    )


def next_purchases(days: DataFrame, as_of: datetime.date, known: bool) -> DataFrame:
    """The outlook of every account that bought by ``as_of``, from :func:`purchase_days` up to then.

    ``Bought`` tells whether it did buy within 30 days, where that is ``known``.
    Median_Days is null if the account's kind has no such day in all its history.
    """
    waited = waits(days, as_of)
    open_waits = waited.where(~F.col("Ended"))
    after = days.where(F.col("Date").between(F.lit(as_of + datetime.timedelta(1)), F.lit(as_of + datetime.timedelta(WITHIN_DAYS))))
    found: Column = F.col("buyer").isNotNull() if known else F.lit(None).cast("boolean")
    buyers = after.select(F.col("CustomerID").alias("buyer")).distinct()
    joined = open_waits.join(outlooks(waited), ["Kind", "Days"])
    if known:
        joined = joined.join(buyers, F.col("CustomerID") == F.col("buyer"), "left")
    return joined.select(F.lit(as_of).alias("As_Of"), "CustomerID", "Buys_Within_30d", "Median_Days", found.alias("Bought"))
