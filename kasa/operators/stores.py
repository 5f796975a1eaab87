"""Stores: spells of uninterrupted selling, and what changed their revenue between two years."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kasa.schema import MONEY_SUM


# Sales lines that one task puts in order, about.
LINES_PER_TASK = 500_000


def busy_spells(sales: DataFrame, minutes: int = 10, lines_per_task: int = LINES_PER_TASK) -> DataFrame:
    """Runs of a store's sales in which each comes at most ``minutes`` after the one before.

    Lines are put in order within each store and day, so a large store is spread
    over tasks; what crosses midnight is settled on one row per store and day.
    There are more tasks for more lines, so none holds more of them in memory.
    Lines without a store are left out.
    """
    day = ["magaza", "day"]
    lines = sales.where(F.col("magaza").isNotNull()).select(
        "magaza", F.to_date("InvoiceDate").alias("day"), F.col("InvoiceDate").alias("at"), "InvoiceNo", "Revenue"
    )
    tasks = max(1, math.ceil(lines.count() / lines_per_task))
    by_day, in_day = Window.partitionBy("magaza").orderBy("day"), Window.partitionBy(*day).orderBy("at")
    pause = F.expr(f"INTERVAL '{minutes}' MINUTE")
    previous = F.lag("at").over(in_day)
    # Since starts only rise, the latest start so far is the start of a line's own part of the day.
    parts = (
        lines.repartition(tasks, *day)
        .withColumn("begin", F.when(previous.isNull() | (F.col("at") > previous + pause), F.col("at")))
        .withColumn("begin", F.max("begin").over(in_day))
    )
    days = parts.groupBy(*day).agg(F.min("at").alias("first"), F.max("begin").alias("latest"), F.max("at").alias("end"))
    days = days.withColumn("continues", F.coalesce(F.col("first") <= F.lag("end").over(by_day) + pause, F.lit(False)))
    # The last spell that began by the end of each day; a day of one part that continues begins none.
    began = F.when(~F.col("continues") | (F.col("latest") > F.col("first")), F.col("latest"))
    days = days.withColumn("began", began).select(
        *day, "first", "latest", "continues", F.lead("continues", 1, False).over(by_day).alias("goes_on"),
        F.max("began").over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("running"),
    )
    continued = F.coalesce(F.col("continues") & (F.col("begin") == F.col("first")), F.lit(False))
    crosses = continued | F.coalesce(F.col("goes_on") & (F.col("begin") == F.col("latest")), F.lit(False))
    receipts = parts.groupBy(*day, "begin", "InvoiceNo").agg(
        F.max("at").alias("end"), F.count(F.lit(1)).alias("lines"), F.sum("Revenue").cast(MONEY_SUM).alias("revenue")
    )
    # Within a day each receipt of a spell is one row; only those of spells that cross midnight can come again.
    return (
        receipts.join(days.where("continues OR goes_on"), day, "left")
        .groupBy(*day, F.when(continued, F.col("running")).otherwise(F.col("begin")).alias("Spell_Start"), F.when(crosses, F.col("InvoiceNo")).alias("shared"))
        .agg(
            F.max("end").alias("end"), F.sum("lines").alias("lines"), F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
            F.count(F.when(~crosses, F.col("InvoiceNo"))).alias("receipts"),
        )
        .groupBy("magaza", "Spell_Start")
        .agg(
            F.max("end").alias("Spell_End"), F.sum("lines").alias("LineCount"),
            (F.sum("receipts") + F.count_distinct("shared")).alias("InvoiceCount"), F.sum("revenue").cast(MONEY_SUM).alias("TotalRevenue"),
        )
    )


def revenue_bridge(sales: DataFrame, first: int, second: int) -> DataFrame:
    """Each store's revenue change between two years, by units, prices, new and dropped products.

    Units count at the first year's average price, rounded per product; prices
    take the rest, so the parts add up exactly.
    """
    def of(column: str, year: int):
        return F.coalesce(F.sum(F.when(F.col("year") == year, F.col(column))), F.lit(0))

    products = (
        sales.withColumn("year", F.year("InvoiceDate")).where(F.col("year").isin(first, second)).groupBy("magaza", "stok_kodu")
        .agg(
            of("Quantity", first).alias("q1"), of("Quantity", second).alias("q2"),
            of("Revenue", first).cast(MONEY_SUM).alias("r1"), of("Revenue", second).cast(MONEY_SUM).alias("r2"),
        )
    )
    both = (F.col("q1") > 0) & (F.col("q2") > 0)
    more = ((F.col("q2") - F.col("q1")).cast("decimal(12,0)") * F.col("r1").cast("decimal(20,2)") / F.col("q1").cast("decimal(12,0)"))
    parts = products.select(
        "magaza", "r1", "r2",
        F.when(both, F.round(more, 2)).otherwise(0).cast(MONEY_SUM).alias("units"),
        F.when(~both & (F.col("q1") == 0), F.col("r2")).otherwise(0).cast(MONEY_SUM).alias("new"),
        F.when(~both & (F.col("q2") == 0), -F.col("r1")).otherwise(0).cast(MONEY_SUM).alias("dropped"),
    )
    price = F.col("r2") - F.col("r1") - F.col("units") - F.col("new") - F.col("dropped")
    names = {f"Revenue_{first}": "r1", "Quantity_Effect": "units", "Price_Effect": price, "New_Products": "new", "Dropped_Products": "dropped", f"Revenue_{second}": "r2"}
    return parts.groupBy("magaza").agg(*(F.sum(value).cast(MONEY_SUM).alias(name) for name, value in names.items()))
