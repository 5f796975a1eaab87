"""Reports over the stored sales table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kasa.operators import customers, quality, receipts, reports
from kasa.operators.cleaning import clean_receipt_lines
from kasa.schema import MONEY_SUM
from kasa.session import new_location
from kasa.sources.storage import read_stored, replace_table
from kasa.sources.tables import read_receipt_lines, read_sales_archive, read_table

log = logging.getLogger(__name__)


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_sales_archive(spark, folder)


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The five categories that earn the most, with revenue and units."""
    return reports.top_categories(_sales(spark, folder))


def revenue_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and distinct receipts per gender group, highest revenue first."""
    return reports.revenue_by_gender(_sales(spark, folder))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The five accounts with the highest revenue and their receipt counts."""
    return reports.top_customers(_sales(spark, folder))


def category_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and units for every category, not only the top five."""
    return reports.category_totals(_sales(spark, folder))


def customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and distinct receipts for every customer account."""
    return reports.customer_totals(_sales(spark, folder))


def top_categories_ci(spark: SparkSession, folder: str) -> DataFrame:
    """Top five categories with names differing only in case or accents merged."""
    return reports.top_categories_ci(_sales(spark, folder))


def revenue_by_gender_ci(spark: SparkSession, folder: str) -> DataFrame:
    """Gender report with values differing only in case or accents merged."""
    return reports.revenue_by_gender_ci(_sales(spark, folder))


def approx_revenue_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Gender report with receipt counts estimated by sketches, for very large tables."""
    return reports.approx_revenue_by_gender(_sales(spark, folder))


def approx_customer_invoice_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Customer totals with receipt counts estimated by sketches, for very large tables."""
    return reports.customer_totals(_sales(spark, folder), approximate=True)


def gender_report_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The gender report sent as SQL text to the stored table (visible as ``sales``).

    Spark types ROUND(SUM(decimal(18,2)), 2) as decimal(29,2); the total is
    cast back to the money-sum type every report uses.
    """
    result = reports.run_sales_sql(spark, _sales(spark, folder), reports.GENDER_REPORT_SQL)
    return result.withColumn("TotalRevenue", F.col("TotalRevenue").cast(MONEY_SUM))


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the table, gender, category and daily totals all agree."""
    return reports.revenue_reconciliation(_sales(spark, folder))


def sales_table_check(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the stored table that break each rule the cleaning guarantees."""
    return quality.sales_table_check(_sales(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and revenue scores of every account, for addressing groups of customers."""
    location = new_location(spark, "customer_activity")
    replace_table(customers.customer_activity(_sales(spark, folder)), location)
    return customers.customer_segments(read_stored(spark, location))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers keep buying in the months after their first purchase."""
    return customers.customer_retention(_sales(spark, folder))


def category_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Which categories are bought together more often than chance."""
    return receipts.category_affinity(_sales(spark, folder))


def receipt_return_netting(spark: SparkSession, folder: str) -> DataFrame:
    """Each receipt's revenue after returns; slips that change no receipt go to a table of their own."""
    slips = read_table(spark, folder, "return_slips")
    location = new_location(spark, "receipt_revenue")
    replace_table(receipts.receipt_revenue(clean_receipt_lines(read_receipt_lines(spark, folder))), location)
    sold = read_stored(spark, location)
    unmatched = new_location(spark, "unmatched_returns")
    replace_table(receipts.unmatched_returns(sold, slips), unmatched)
    log.info("return slips that change no receipt are in %s", unmatched)
    return receipts.net_of_returns(sold, slips)


# The same results as DuckDB SQL (tables as views under their names), for the tests.

TOP_CATEGORIES_SQL = """
SELECT Category, CAST(SUM(Revenue) AS DECIMAL(28,2)) AS TotalRevenue,
       CAST(SUM(Quantity) AS BIGINT) AS TotalQuantity
FROM sales_archive GROUP BY Category
ORDER BY TotalRevenue DESC, Category ASC NULLS LAST LIMIT 5
"""

CATEGORY_TOTALS_SQL = """
SELECT Category, CAST(SUM(Revenue) AS DECIMAL(28,2)) AS TotalRevenue,
       CAST(SUM(Quantity) AS BIGINT) AS TotalQuantity
FROM sales_archive GROUP BY Category
"""

REVENUE_BY_GENDER_SQL = """
SELECT Gender, CAST(SUM(Revenue) AS DECIMAL(28,2)) AS TotalRevenue,
       CAST(COUNT(DISTINCT InvoiceNo) AS BIGINT) AS InvoiceCount
FROM sales_archive GROUP BY Gender
ORDER BY TotalRevenue DESC, Gender ASC NULLS LAST
"""

CUSTOMER_TOTALS_SQL = """
SELECT CustomerID, CAST(SUM(Revenue) AS DECIMAL(28,2)) AS TotalRevenue,
       CAST(COUNT(DISTINCT InvoiceNo) AS BIGINT) AS InvoiceCount
FROM sales_archive GROUP BY CustomerID
"""

TOP_CUSTOMERS_SQL = CUSTOMER_TOTALS_SQL + "ORDER BY TotalRevenue DESC, CustomerID ASC LIMIT 5\n"

REVENUE_RECONCILIATION_SQL = """
SELECT CAST((SELECT COUNT(*) FROM sales_archive) AS BIGINT) AS rows,
       CAST((SELECT COALESCE(SUM(Revenue), 0) FROM sales_archive) AS DECIMAL(28,2)) AS table_total,
       CAST((SELECT COALESCE(SUM(t), 0) FROM (SELECT SUM(Revenue) t FROM sales_archive GROUP BY Gender)) AS DECIMAL(38,2)) AS gender_total,
       CAST((SELECT COALESCE(SUM(t), 0) FROM (SELECT SUM(Revenue) t FROM sales_archive GROUP BY Category)) AS DECIMAL(38,2)) AS category_total,
       CAST((SELECT COALESCE(SUM(t), 0) FROM (SELECT SUM(Revenue) t FROM sales_archive GROUP BY CAST(InvoiceDate AS DATE))) AS DECIMAL(38,2)) AS daily_total,
       true AS balanced
"""

SALES_TABLE_CHECK_SQL = """
SELECT 'customer_present' AS rule, CAST(COUNT(*) FILTER (WHERE CustomerID IS NULL) AS BIGINT) AS violations FROM sales_archive
UNION ALL SELECT 'date_present', CAST(COUNT(*) FILTER (WHERE InvoiceDate IS NULL) AS BIGINT) FROM sales_archive
UNION ALL SELECT 'quantity_present', CAST(COUNT(*) FILTER (WHERE Quantity IS NULL) AS BIGINT) FROM sales_archive
UNION ALL SELECT 'revenue_present', CAST(COUNT(*) FILTER (WHERE Revenue IS NULL) AS BIGINT) FROM sales_archive
UNION ALL SELECT 'quantity_positive', CAST(COUNT(*) FILTER (WHERE Quantity <= 0) AS BIGINT) FROM sales_archive
UNION ALL SELECT 'revenue_positive', CAST(COUNT(*) FILTER (WHERE Revenue <= 0) AS BIGINT) FROM sales_archive
"""

CUSTOMER_SEGMENTS_SQL = """
WITH a AS (
  SELECT CustomerID, CAST((SELECT MAX(CAST(InvoiceDate AS DATE)) FROM sales_archive) - MAX(CAST(InvoiceDate AS DATE)) AS INTEGER) AS Recency_Days,
         COUNT(DISTINCT InvoiceNo) AS InvoiceCount, CAST(SUM(Revenue) AS DECIMAL(28,2)) AS TotalRevenue
  FROM sales_archive GROUP BY CustomerID)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY Recency_Days DESC) - 1) // (SELECT COUNT(*) FROM a) AS INTEGER) AS Recency_Score,
       CAST(1 + 5 * (rank() OVER (ORDER BY InvoiceCount) - 1) // (SELECT COUNT(*) FROM a) AS INTEGER) AS Frequency_Score,
       CAST(1 + 5 * (rank() OVER (ORDER BY TotalRevenue) - 1) // (SELECT COUNT(*) FROM a) AS INTEGER) AS Monetary_Score
FROM a
"""

CUSTOMER_RETENTION_SQL = """
WITH lines AS (
  SELECT CustomerID, Revenue, CAST(date_trunc('month', InvoiceDate) AS DATE) AS m FROM sales_archive),
firsts AS (SELECT CustomerID, MIN(m) AS c FROM lines GROUP BY CustomerID),
sizes AS (SELECT c, COUNT(*) AS n FROM firsts GROUP BY c)
SELECT c AS Cohort_Month, CAST(date_diff('month', c, m) AS INTEGER) AS Months_Since, n AS Cohort_Size,
       COUNT(DISTINCT CustomerID) AS Active_Customers, COUNT(DISTINCT CustomerID) / n AS Retention,
       CAST(SUM(Revenue) AS DECIMAL(28,2)) AS Revenue
FROM lines JOIN firsts USING (CustomerID) JOIN sizes USING (c) GROUP BY c, m, n
"""

CATEGORY_AFFINITY_SQL = """
WITH held AS (
  SELECT DISTINCT InvoiceNo, Category FROM sales_archive WHERE InvoiceNo IS NOT NULL AND Category IS NOT NULL),
single AS (SELECT Category, COUNT(*) AS n FROM held GROUP BY Category),
pairs AS (
  SELECT a.Category AS A, b.Category AS B, COUNT(*) AS n
  FROM held a JOIN held b ON a.InvoiceNo = b.InvoiceNo AND a.Category < b.Category GROUP BY ALL)
SELECT A AS Category_A, B AS Category_B, p.n AS Receipts_Together, sa.n AS Receipts_A, sb.n AS Receipts_B,
       CAST(p.n AS DOUBLE) * (SELECT COUNT(DISTINCT InvoiceNo) FROM held) / (CAST(sa.n AS DOUBLE) * sb.n) AS Lift
FROM pairs p JOIN single sa ON sa.Category = A JOIN single sb ON sb.Category = B
"""

RECEIPT_RETURN_NETTING_SQL = """
WITH sold AS (
  SELECT document_no AS InvoiceNo, CAST(SUM(CAST(net_tl AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS GrossRevenue
  FROM receipt_lines
  WHERE cari_kod IS NOT NULL AND tarih IS NOT NULL AND net_adet > 0 AND net_tl > 0 AND NOT isnan(net_tl)
    AND document_no IS NOT NULL GROUP BY 1),
refunds AS (
  SELECT asil_document_no AS InvoiceNo, COUNT(*) AS n, SUM(iade_tl) AS tl FROM return_slips WHERE iade_tl > 0 GROUP BY 1)
SELECT InvoiceNo, GrossRevenue, COALESCE(n, 0) AS ReturnCount, CAST(COALESCE(tl, 0) AS DECIMAL(28,2)) AS ReturnedRevenue,
       CAST(GrossRevenue - COALESCE(tl, 0) AS DECIMAL(28,2)) AS NetRevenue
FROM sold LEFT JOIN refunds USING (InvoiceNo)
"""
