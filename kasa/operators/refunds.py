"""Refunds against what was paid: the going price of a product before each return."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SALE = "struct<at:timestamp_ntz,price:double>"


def unit_prices(sales: DataFrame) -> DataFrame:
    """Highest price per unit (``price``) of each product (``stok_kodu``) at each time it sold (``at``).

    Takes cleaned sales lines that still have their stock code; lines without one are left out.
    """
    price = F.col("Revenue").cast("double") / F.col("Quantity")
    sold = sales.where(F.col("stok_kodu").isNotNull())
    return sold.groupBy("stok_kodu", F.col("InvoiceDate").alias("at")).agg(F.max(price).alias("price"))


def refund_prices(prices: DataFrame, slips: DataFrame) -> DataFrame:
    """Each return slip with the last sale of its product before it, and both prices per unit.

    An as-of join in two steps, so that a product that sells all the time is
    spread over tasks: within each day the last sale comes from a window over
    that product and day, and only where the day has none before the slip does
    it come from the last earlier day with a sale, of which there is one row a day.
    Sales at the very time of the return don't count.
    """
    slips = slips.withColumn("day", F.to_date("iade_tarih"))
    sale = F.struct("at", "price")
    sales = prices.select("stok_kodu", F.to_date("at").alias("day"), "at", F.lit(1).alias("kind"), sale.alias("sale"), F.lit(None).cast("bigint").alias("iade_no"))
    asked = slips.where(F.col("stok_kodu").isNotNull() & F.col("iade_tarih").isNotNull()).select(
        "stok_kodu", "day", F.col("iade_tarih").alias("at"), F.lit(0).alias("kind"), F.lit(None).cast(SALE).alias("sale"), "iade_no"
    )
    # At equal times slips come first and so don't see the sale.
    in_day = Window.partitionBy("stok_kodu", "day").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    same_day = (
        sales.unionByName(asked).withColumn("sale", F.last("sale", ignorenulls=True).over(in_day))
        .where("kind = 0").select("iade_no", "stok_kodu", "day", "sale")
    )
    days = (
        sales.select("stok_kodu", "day", "sale").unionByName(asked.select("stok_kodu", "day", "sale"))
        .groupBy("stok_kodu", "day").agg(F.max("sale").alias("of_day"))
    )
    before = Window.partitionBy("stok_kodu").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = days.select("stok_kodu", "day", F.last("of_day", ignorenulls=True).over(before).alias("earlier"))
    found = same_day.join(earlier, ["stok_kodu", "day"]).select("iade_no", F.coalesce("sale", "earlier").alias("sale"))
    refund = F.when(F.col("iade_adet") > 0, F.col("iade_tl").cast("double") / F.col("iade_adet"))
    return slips.join(found, "iade_no", "left").select(
        "iade_no", F.col("sale.at").alias("Last_Sale"), F.col("sale.price").alias("Last_Unit_Price"), refund.alias("Refund_Unit_Price")
    )
