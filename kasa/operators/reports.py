"""Revenue reports over the cleaned sales lines.

Every report is a grouped aggregate: Spark sums map-side (partial aggregate),
shuffles one row per group and partition, and merges.  Exact distinct receipt
counts shuffle on (group, InvoiceNo) first, which spreads even a very hot group
(the cash-sale account) over many tasks.  Top-k reports plan as
``TakeOrderedAndProject``: each task keeps its k best rows, never a full sort.

Ties are broken by the group value ascending with nulls last, so the k-th
place is always determined.  Text groups compare by code point (binary) unless
a ``_ci`` variant is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kasa.functions.text import case_accent_insensitive
from kasa.schema import MONEY_SUM, MONEY_SUM_OF_SUMS

# log2 of the register count of the HLL sketches in the approximate reports.
# Small groups stay in the sketch's exact list/set modes; large ones get a
# relative standard error of about 1.04 / 2**8 = 0.4%, far inside 5%.
SKETCH_LG_K = 16

def _revenue() -> Column:
    return F.sum("Revenue").cast(MONEY_SUM).alias("TotalRevenue")


def _quantity() -> Column:
    return F.sum("Quantity").cast("bigint").alias("TotalQuantity")


def _invoices(approximate: bool = False) -> Column:
    if approximate:
        count = F.coalesce(
            F.hll_sketch_estimate(F.hll_sketch_agg("InvoiceNo", SKETCH_LG_K)), F.lit(0)
        )
    else:
        count = F.count_distinct("InvoiceNo")
    return count.cast("bigint").alias("InvoiceCount")


def report_order(key: str) -> list[Column]:
    """Highest revenue first, ties by the group value ascending, null last."""
    return [F.col("TotalRevenue").desc(), F.col(key).asc_nulls_last()]


def top_k(report: DataFrame, key: str, k: int = 5) -> DataFrame:
    """The k highest-revenue rows of a report, in report order."""
    if k < 1:
        raise ValueError("k must be at least 1")
    return report.orderBy(*report_order(key)).limit(k)


def category_totals(sales: DataFrame) -> DataFrame:
    """Revenue and units for every Category value exactly as stored (null is a group)."""
    return sales.groupBy("Category").agg(_revenue(), _quantity())


def top_categories(sales: DataFrame, k: int = 5) -> DataFrame:
    """The k categories that earn the most, with revenue and units."""
    return top_k(category_totals(sales), "Category", k)


def gender_totals(sales: DataFrame, approximate: bool = False) -> DataFrame:
    """Revenue and distinct receipts per Gender value exactly as stored (unordered)."""
    return sales.groupBy("Gender").agg(_revenue(), _invoices(approximate))


def revenue_by_gender(sales: DataFrame) -> DataFrame:
    """Revenue and distinct receipts per gender group, highest revenue first.

    A receipt with lines in two groups counts in both, so counts need not add up.
    """
    return gender_totals(sales).orderBy(*report_order("Gender"))


def approx_revenue_by_gender(sales: DataFrame) -> DataFrame:
    """As :func:`revenue_by_gender`, with receipt counts estimated by HLL sketches.

    Sketches merge map-side, so no (group, receipt) shuffle is needed: one
    sketch per group and partition crosses the network.
    """
    return gender_totals(sales, approximate=True).orderBy(*report_order("Gender"))


def customer_totals(sales: DataFrame, approximate: bool = False) -> DataFrame:
    """Revenue and distinct receipts for every customer account."""
    return sales.groupBy("CustomerID").agg(_revenue(), _invoices(approximate))


def top_customers(sales: DataFrame, k: int = 5) -> DataFrame:
    """The k accounts with the highest revenue; the cash-sale account is not excluded.

    Accounts are ranked by revenue first, so receipts are counted for k accounts
    only; those k rows are broadcast.
    """
    best = top_k(sales.groupBy("CustomerID").agg(_revenue()), "CustomerID", k).withColumnRenamed("CustomerID", "best_id")
    theirs = sales.join(F.broadcast(best), F.col("CustomerID").eqNullSafe(F.col("best_id")))
    counted = theirs.groupBy("CustomerID", "TotalRevenue").agg(_invoices())
    return counted.orderBy(*report_order("CustomerID")).limit(k)


def _insensitive(exact: DataFrame, key: str, *aggs: Column) -> DataFrame:
    """Regroup exact-value partial results under the case- and accent-insensitive collation.

    The group shows its smallest member in code-point order.
    """
    return (
        exact.groupBy(case_accent_insensitive(key).alias("_group"))
        .agg(F.min(key).alias(key), *aggs)
        .drop("_group")
    )


def top_categories_ci(sales: DataFrame, k: int = 5) -> DataFrame:
    """Top categories when names differing only in case or accents count as one.

    Lines are first summed per exact name (plain binary hashing); only the
    distinct names then get collation keys, so the costly comparison runs on
    a handful of rows, not on every line.
    """
    exact = sales.groupBy("Category").agg(F.sum("Revenue").alias("_revenue"), F.sum("Quantity").alias("_units"))
    merged = _insensitive(
        exact,
        "Category",
        F.sum("_revenue").cast(MONEY_SUM).alias("TotalRevenue"),
        F.sum("_units").cast("bigint").alias("TotalQuantity"),
    )
    return top_k(merged, "Category", k)


def revenue_by_gender_ci(sales: DataFrame) -> DataFrame:
    """Gender report when values differing only in case or accents count as one.

    Receipt numbers are still compared exactly: lines are first summed per
    exact (gender, receipt) pair, and the merged groups count distinct
    receipts over those pairs.
    """
    exact = sales.groupBy("Gender", "InvoiceNo").agg(F.sum("Revenue").alias("_revenue"))
    merged = _insensitive(
        exact,
        "Gender",
        F.sum("_revenue").cast(MONEY_SUM).alias("TotalRevenue"),
        _invoices(),
    )
    return merged.orderBy(*report_order("Gender"))


def run_sales_sql(spark: SparkSession, sales: DataFrame, sql: str, view: str = "sales") -> DataFrame:
    """Run report SQL text against the sales lines, made visible under ``view``."""
    sales.createOrReplaceTempView(view)
    return spark.sql(sql)


# The gender report as SQL text, as reports are sent to a database.
GENDER_REPORT_SQL = (
    "SELECT Gender, ROUND(SUM(Revenue), 2) AS TotalRevenue, "
    "COUNT(DISTINCT InvoiceNo) AS InvoiceCount FROM sales GROUP BY Gender "
    "ORDER BY TotalRevenue DESC"
)


def _ranked(report: DataFrame, name: str, key: str, group_value: Column) -> DataFrame:
    # The window runs over one report's groups (five rows, or one per gender).
    rank = F.row_number().over(Window.orderBy(*report_order(key))).cast("int")
    return report.select(
        F.lit(name).alias("report"),
        rank.alias("rank"),
        group_value.alias("group_value"),
        F.col("TotalRevenue"),
        (F.col("TotalQuantity") if "TotalQuantity" in report.columns else F.lit(None))
        .cast("bigint")
        .alias("TotalQuantity"),
        (F.col("InvoiceCount") if "InvoiceCount" in report.columns else F.lit(None))
        .cast("bigint")
        .alias("InvoiceCount"),
    )


def sales_reports(sales: DataFrame, k: int = 5) -> DataFrame:
    """The loading command's three reports as one table.

    Columns: report, rank (from 1), group_value (the group's text; the account
    as decimal digits), TotalRevenue, TotalQuantity (categories only) and
    InvoiceCount (gender and customers only).
    """
    categories = _ranked(top_categories(sales, k), "top_categories", "Category", F.col("Category"))
    genders = _ranked(gender_totals(sales), "revenue_by_gender", "Gender", F.col("Gender"))
    customers = _ranked(
        top_customers(sales, k), "top_customers", "CustomerID", F.col("CustomerID").cast("string")
    )
    return categories.unionByName(genders).unionByName(customers)


def revenue_reconciliation(sales: DataFrame) -> DataFrame:
    """Check that the table, gender, category and daily totals all agree.

    One scan: lines are summed per gender, category and day first; grouping sets
    then roll those few sums up, and a one-row aggregate sums each grouping.
    """
    by_set = (
        sales.groupBy("Gender", "Category", F.to_date("InvoiceDate").alias("Date"))
        .agg(F.sum("Revenue").alias("part"), F.count(F.lit(1)).alias("lines"))
        .groupingSets([["Gender"], ["Category"], ["Date"], []], "Gender", "Category", "Date")
        .agg(
            F.sum("part").alias("total"),
            F.sum("lines").alias("rows"),
            F.grouping_id().alias("gid"),
        )
    )

    def total_of(gid: int, out_type) -> Column:
        return F.sum(F.when(F.col("gid") == gid, F.col("total"))).cast(out_type)

    totals = by_set.agg(
        F.coalesce(F.sum(F.when(F.col("gid") == 7, F.col("rows"))), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(total_of(7, MONEY_SUM), F.lit(0).cast(MONEY_SUM)).alias("table_total"),
        F.coalesce(total_of(3, MONEY_SUM_OF_SUMS), F.lit(0).cast(MONEY_SUM_OF_SUMS)).alias("gender_total"),
        F.coalesce(total_of(5, MONEY_SUM_OF_SUMS), F.lit(0).cast(MONEY_SUM_OF_SUMS)).alias("category_total"),
        F.coalesce(total_of(6, MONEY_SUM_OF_SUMS), F.lit(0).cast(MONEY_SUM_OF_SUMS)).alias("daily_total"),
    )
    return totals.withColumn(
        "balanced",
        (F.col("table_total") == F.col("gender_total"))
        & (F.col("table_total") == F.col("category_total"))
        & (F.col("table_total") == F.col("daily_total")),
    )
