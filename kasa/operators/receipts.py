"""Whole receipts: which categories are bought together, and revenue after returns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kasa.schema import MONEY_SUM


def category_affinity(sales: DataFrame) -> DataFrame:
    """Pairs of categories on one receipt, with the lift over chance; every pair, however rare.

    Receipts with the same categories are counted together before pairs are
    formed, so the pairs follow the distinct combinations, not the receipts.
    Lines without a receipt number or category count nowhere.
    """
    present = sales.where(F.col("InvoiceNo").isNotNull() & F.col("Category").isNotNull())
    combinations = (
        present.groupBy("InvoiceNo")
        .agg(F.sort_array(F.collect_set("Category")).alias("Categories"))
        .groupBy("Categories")
        .agg(F.count(F.lit(1)).alias("Receipts"))
    )
    # A category paired with itself stands for the receipts that hold it at all.
    together = (
        combinations.select("Categories", "Receipts", F.explode("Categories").alias("Category_A"))
        .select("Receipts", "Category_A", F.explode(F.filter("Categories", lambda c: c >= F.col("Category_A"))).alias("Category_B"))
        .groupBy("Category_A", "Category_B")
        .agg(F.sum("Receipts").alias("Receipts_Together"))
    )
    single = together.where(F.col("Category_A") == F.col("Category_B"))
    of_a = single.select("Category_A", F.col("Receipts_Together").alias("Receipts_A"))
    of_b = single.select("Category_B", F.col("Receipts_Together").alias("Receipts_B"))
    receipts = combinations.agg(F.sum("Receipts").cast("double")).scalar()
    by_chance = F.col("Receipts_A").cast("double") * F.col("Receipts_B")
    return (
        together.where(F.col("Category_A") < F.col("Category_B"))
        .join(of_a, "Category_A")
        .join(of_b, "Category_B")
        .select(
            "Category_A",
            "Category_B",
            "Receipts_Together",
            "Receipts_A",
            "Receipts_B",
            (F.col("Receipts_Together") * receipts / by_chance).alias("Lift"),
        )
    )


def receipt_revenue(sales: DataFrame) -> DataFrame:
    """Gross revenue of each numbered receipt of the cleaned sales lines."""
    numbered = sales.where(F.col("InvoiceNo").isNotNull())
    return numbered.groupBy("InvoiceNo").agg(F.sum("Revenue").cast(MONEY_SUM).alias("GrossRevenue"))


def net_of_returns(receipts: DataFrame, slips: DataFrame) -> DataFrame:
    """Each receipt of :func:`receipt_revenue` less the return slips that reverse it.

    Slips are summed per receipt before the join.  The net is negative if more
    was refunded than sold.
    """
    returned = (
        slips.where(F.col("asil_document_no").isNotNull() & (F.col("iade_tl") > 0))
        .groupBy(F.col("asil_document_no").alias("InvoiceNo"))
        .agg(F.count(F.lit(1)).alias("slips"), F.sum("iade_tl").alias("refunds"))
    )
    refunds = F.coalesce("refunds", F.lit(0)).cast(MONEY_SUM)
    return receipts.join(returned, "InvoiceNo", "left").select(
        "InvoiceNo",
        "GrossRevenue",
        F.coalesce("slips", F.lit(0)).cast("bigint").alias("ReturnCount"),
        refunds.alias("ReturnedRevenue"),
        (F.col("GrossRevenue") - refunds).cast(MONEY_SUM).alias("NetRevenue"),
    )


def unmatched_returns(receipts: DataFrame, slips: DataFrame) -> DataFrame:
    """Slips that change no receipt: none named, not sold here, or nothing refunded."""
    reverses = (F.col("asil_document_no") == F.col("InvoiceNo")) & (F.col("iade_tl") > 0)
    return slips.join(receipts.select("InvoiceNo"), reverses, "left_anti")
