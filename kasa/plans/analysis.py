"""Analyses beyond the standard reports: refunds, stores, categories, and a dashboard kept by delivery."""

from __future__ import annotations

import datetime
import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kasa.operators import categories, purchases, refunds, sharing, stock, stores
from kasa.operators.cleaning import clean_receipt_lines
from kasa.operators.dashboard import SalesDashboard
from kasa.schema import SALES_COLUMNS
from kasa.session import new_location
from kasa.sources.storage import read_stored, replace_table
from kasa.sources.tables import read_receipt_lines, read_sales_archive, read_table


def _receipt_sales(spark: SparkSession, folder: str) -> DataFrame:
    return clean_receipt_lines(read_receipt_lines(spark, folder))


def refund_price_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every refund beside the price last paid for the product, to find refunds above the going price."""
    return refunds.refund_prices(refunds.unit_prices(_receipt_sales(spark, folder)), read_table(spark, folder, "return_slips"))


def sales_dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The sales dashboard after the stored sales and then the raw receipt lines have been delivered."""
    dashboard = SalesDashboard(spark, new_location(spark, "sales_dashboard"))
    dashboard.take_in(read_sales_archive(spark, folder), "archive")
    dashboard.take_in(_receipt_sales(spark, folder), "receipts")
    return dashboard.table()


def store_busy_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's spells of uninterrupted selling, to plan staff at the tills."""
    return stores.busy_spells(_receipt_sales(spark, folder))


def revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Why each store's revenue changed from 2023 to 2024."""
    return stores.revenue_bridge(_receipt_sales(spark, folder), 2023, 2024)


def category_name_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The spellings of each category, typing errors included, with the one that reports should use."""
    stored = read_sales_archive(spark, folder).select(F.col("Category").alias("Name"))
    return categories.name_groups(stored.unionByName(read_receipt_lines(spark, folder).select(F.col("alt_sinif1").alias("Name"))))


def category_revenue_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """The weeks in which a category's revenue moved to a new level."""
    return categories.revenue_breaks(read_sales_archive(spark, folder))


def next_purchase_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """When each account will buy again, as of the last day and, to compare with what came, 30 days earlier."""
    location = new_location(spark, "purchase_days")
    replace_table(purchases.purchase_days(read_sales_archive(spark, folder)), location)
    days = read_stored(spark, location)
    last = days.agg(F.max("Date")).first()[0] or datetime.date(1970, 1, 1)
    earlier = purchases.next_purchases(days, last - datetime.timedelta(purchases.WITHIN_DAYS), known=True)
    return earlier.unionByName(purchases.next_purchases(days, last, known=False))


def store_stock_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Units each store will sell of each product in the next seven days, and how the last such forecast did."""
    rates, last = stock.product_rates(_receipt_sales(spark, folder))
    location = new_location(spark, "product_rates")
    replace_table(rates, location)
    return stock.stock_plan(read_stored(spark, location), last)


# The environment variable with the secret key of shared pseudonyms, in hexadecimal digits.
SHARING_KEY = "KASA_SHARING_KEY"


def shareable_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The whole sales history without customers, receipts or stores.

    The key comes from the environment of the driver.  Without one, a new key is
    drawn and forgotten, so that these pseudonyms never appear again.
    """
    key = bytes.fromhex(os.environ[SHARING_KEY]) if SHARING_KEY in os.environ else secrets.token_bytes(32)
    receipts = _receipt_sales(spark, folder).select(*SALES_COLUMNS)
    return sharing.shareable_sales(read_sales_archive(spark, folder).select(*SALES_COLUMNS).unionByName(receipts), key)


# The same results as DuckDB SQL (tables as views under their names), for the tests.

SALES = """
SELECT *, CAST(net_tl AS DECIMAL(18,2)) AS tl FROM receipt_lines
WHERE cari_kod IS NOT NULL AND tarih IS NOT NULL AND net_adet > 0 AND net_tl > 0 AND NOT isnan(net_tl)
"""

REFUND_PRICE_CHECK_SQL = f"""
WITH prices AS (
  SELECT stok_kodu, tarih, MAX(CAST(tl AS DOUBLE) / net_adet) AS price FROM ({SALES}) WHERE stok_kodu IS NOT NULL GROUP BY ALL)
SELECT iade_no, p.tarih AS Last_Sale, p.price AS Last_Unit_Price,
       CASE WHEN iade_adet > 0 THEN CAST(iade_tl AS DOUBLE) / iade_adet END AS Refund_Unit_Price
FROM return_slips s ASOF LEFT JOIN prices p ON s.stok_kodu = p.stok_kodu AND s.iade_tarih > p.tarih
"""

SALES_DASHBOARD_SQL = f"""
WITH lines AS (
  SELECT InvoiceNo, InvoiceDate, Gender, Category, Quantity, Revenue FROM sales_archive
  UNION ALL SELECT document_no, tarih, gender_group, alt_sinif1, net_adet, tl FROM ({SALES})),
monthly AS (SELECT *, CAST(date_trunc('month', InvoiceDate) AS DATE) AS Month FROM lines)
SELECT GROUPING(Month) = 1 AS All_Months, GROUPING(Gender) = 1 AS All_Genders, GROUPING(Category) = 1 AS All_Categories,
       Month, Gender, Category, CAST(SUM(Revenue) AS DECIMAL(28,2)) AS TotalRevenue,
       CAST(SUM(Quantity) AS BIGINT) AS TotalQuantity, COUNT(DISTINCT InvoiceNo) AS InvoiceCount
FROM monthly GROUP BY CUBE (Month, Gender, Category)
"""

STORE_BUSY_SPELLS_SQL = f"""
WITH gaps AS (
  SELECT *, CASE WHEN tarih <= LAG(tarih) OVER (PARTITION BY magaza ORDER BY tarih) + INTERVAL 10 MINUTE THEN 0 ELSE 1 END AS begins
  FROM ({SALES}) WHERE magaza IS NOT NULL),
numbered AS (
  SELECT *, SUM(begins) OVER (PARTITION BY magaza ORDER BY tarih) AS spell FROM gaps)
SELECT magaza, MIN(tarih) AS Spell_Start, MAX(tarih) AS Spell_End, COUNT(*) AS LineCount,
       COUNT(DISTINCT document_no) AS InvoiceCount, CAST(SUM(tl) AS DECIMAL(28,2)) AS TotalRevenue
FROM numbered GROUP BY magaza, spell
"""

REVENUE_BRIDGE_SQL = f"""
WITH products AS (
  SELECT magaza, stok_kodu, COALESCE(SUM(net_adet) FILTER (year(tarih) = 2023), 0) AS q1, COALESCE(SUM(net_adet) FILTER (year(tarih) = 2024), 0) AS q2,
         COALESCE(SUM(tl) FILTER (year(tarih) = 2023), 0) AS r1, COALESCE(SUM(tl) FILTER (year(tarih) = 2024), 0) AS r2
  FROM ({SALES}) WHERE year(tarih) IN (2023, 2024) GROUP BY magaza, stok_kodu),
whole AS (SELECT *, q1 > 0 AND q2 > 0 AS stays, CAST((q2 - q1) * CAST(r1 * 100 AS HUGEINT) AS HUGEINT) AS top FROM products),
parts AS (
  SELECT *, CASE WHEN stays THEN CAST(sign(top) * ((2 * abs(top) + q1) // (2 * q1)) AS DECIMAL(28,0)) / 100 ELSE 0 END AS units FROM whole)
SELECT magaza, CAST(SUM(r1) AS DECIMAL(28,2)) AS Revenue_2023, CAST(SUM(units) AS DECIMAL(28,2)) AS Quantity_Effect,
       CAST(SUM(CASE WHEN stays THEN r2 - r1 ELSE 0 END) - CAST(SUM(units) AS DECIMAL(28,2)) AS DECIMAL(28,2)) AS Price_Effect,
       CAST(SUM(CASE WHEN q1 = 0 THEN r2 ELSE 0 END) AS DECIMAL(28,2)) AS New_Products,
       CAST(SUM(CASE WHEN q2 = 0 THEN -r1 ELSE 0 END) AS DECIMAL(28,2)) AS Dropped_Products, CAST(SUM(r2) AS DECIMAL(28,2)) AS Revenue_2024
FROM parts GROUP BY magaza
"""
