"""Loading: raw receipt lines -> cleaned, stored ``sales`` table, with counts and rejects."""

from __future__ import annotations

import logging
import threading
import time
import uuid
from dataclasses import dataclass

from pyspark import InheritableThread
from pyspark.sql import DataFrame, SparkSession

from kasa.operators.cleaning import (
    clean_receipt_lines,
    clean_sales,
    keep_line,
    normalize_columns,
    receipt_rejects,
    require_columns,
)
from kasa.operators.quality import stage_counts
from kasa.operators.reports import sales_reports, top_categories
from kasa.operators.series import daily_revenue
from kasa.schema import REQUIRED_RAW_COLUMNS
from kasa.session import new_location
from kasa.sources.storage import observe_counts, read_stored, replace_table
from kasa.sources.tables import read_receipt_lines, read_sales_archive

log = logging.getLogger(__name__)

STOPPED_LOAD_TASKS = 256


@dataclass(frozen=True)
class LoadReport:
    """Shapes of a load, as (rows, columns) before and after cleaning."""

    raw_rows: int
    raw_columns: int
    clean_rows: int
    clean_columns: int

    def log(self, what: str = "raw receipt lines") -> None:
        """Report the shapes, as the loading command prints them."""
        log.info(
            "%s: %d rows x %d columns; cleaned: %d rows x %d columns",
            what,
            self.raw_rows,
            self.raw_columns,
            self.clean_rows,
            self.clean_columns,
        )


def load_sales(raw: DataFrame, table: str, date_format: str | None = None) -> LoadReport:
    """Clean raw receipt lines and replace the sales table at ``table`` with them.

    Fails before writing when a required source column is absent.  The raw
    and cleaned row counts are observed during the write itself.
    """
    require_columns(raw, REQUIRED_RAW_COLUMNS, "receipt lines")
    named = normalize_columns(raw)
    observed, observation = observe_counts(named, "sales_load", kept=keep_line(named))
    cleaned = clean_sales(observed, date_format)
    replace_table(cleaned, table)
    metrics = observation.get
    report = LoadReport(int(metrics["rows"]), len(raw.columns), int(metrics["kept"]), len(cleaned.columns))
    report.log()
    return report


def cleaned_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned sales lines from the raw receipt lines."""
    return clean_receipt_lines(read_receipt_lines(spark, folder))


def normalized_receipt_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw receipt lines under the sales table's English names, nothing else changed."""
    return normalize_columns(read_receipt_lines(spark, folder))


def receipt_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns at the raw, cleaned, extracted and daily stages."""
    return stage_counts(read_receipt_lines(spark, folder))


def quarantine_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the lines cleaning drops, with their reason, to a quarantine table and read it back."""
    location = new_location(spark, "receipt_rejects")
    replace_table(receipt_rejects(read_receipt_lines(spark, folder)), location)
    return read_stored(spark, location)


def load_sales_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw receipt lines into a fresh sales table and return its rows."""
    location = new_location(spark, "sales")
    load_sales(read_receipt_lines(spark, folder), location)
    return read_stored(spark, location)


def overwrite_sales_twice(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned lines as the sales table twice in replace mode; read back two columns."""
    location = new_location(spark, "sales")
    raw = read_receipt_lines(spark, folder)
    load_sales(raw, location)
    load_sales(raw, location)
    return read_stored(spark, location, ["InvoiceDate", "Revenue"])


def stop_first_load(spark: SparkSession, raw: DataFrame, table: str) -> bool:
    """Start a sales load and cancel it once its first task has completed; whether it was stopped."""
    context = spark.sparkContext
    group = f"sales-load-{uuid.uuid4().hex}"
    stopped = threading.Event()

    def first_attempt() -> None:
        context.setJobGroup(group, "sales load that gets stopped", interruptOnCancel=True)
        try:
            load_sales(raw, table)
        except Exception as exc:
            stopped.set()
            log.info("first load attempt stopped: %s", type(exc).__name__)

    worker = InheritableThread(target=first_attempt, daemon=True)
    worker.start()
    tracker = context.statusTracker()
    while worker.is_alive():
        jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup(group)]
        stages = [tracker.getStageInfo(stage) for job in jobs if job for stage in job.stageIds]
        if any(stage and stage.numCompletedTasks and stage.numActiveTasks for stage in stages):
            context.cancelJobGroup(group)
        time.sleep(0.005)
    worker.join()
    return stopped.is_set()


def reload_sales_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a sales load partway, start it again without clean-up, and return the table.

    The first attempt is cancelled when one of its tasks has completed.  The
    second replaces whatever the first left, so the table ends exactly as after
    one uninterrupted load.
    """
    location = new_location(spark, "sales")
    raw = read_receipt_lines(spark, folder)
    # Only lines that one task would read are dealt out first; others stop partway as they are.
    first = raw if raw.rdd.getNumPartitions() > 1 else raw.repartition(STOPPED_LOAD_TASKS)
    if not stop_first_load(spark, first, location):
        log.warning("the first load attempt ended before it could be stopped")
    load_sales(raw, location)
    return read_stored(spark, location)


def show_all(report: DataFrame) -> None:
    """Print every row of a report."""
    report.show(n=max(1, report.count()), truncate=False)


def build_sales_database(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """The loading command: receipt lines -> table sales -> category, gender and customer reports.

    ``table`` is replaced by each load (default: a new table in the shared
    folder).  The reports are stored once, shown and returned.
    """
    table = table or new_location(spark, "sales")
    load_sales(read_receipt_lines(spark, folder), table)
    location = new_location(spark, "sales_reports")
    replace_table(sales_reports(read_stored(spark, table)), location)
    reports = read_stored(spark, location)
    show_all(reports.orderBy("report", "rank"))
    return reports


def _history_lines(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """The stored table's lines together with the newly cleaned raw lines."""
    archive = read_sales_archive(spark, folder).select(*columns)
    fresh = cleaned_sales_lines(spark, folder).select(*columns)
    return archive.unionByName(fresh)


def full_history_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue over the stored table plus the newly cleaned raw lines."""
    return daily_revenue(_history_lines(spark, folder, ["InvoiceDate", "Revenue"]))


def full_history_top_categories(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Top categories over the stored table plus the newly cleaned raw lines."""
    return top_categories(_history_lines(spark, folder, ["Category", "Quantity", "Revenue"]), k)



# The same results as DuckDB SQL (tables as views under their names), for the tests.

CLEAN_LINES_SQL = """
SELECT cari_kod AS CustomerID, document_no AS InvoiceNo, tarih AS InvoiceDate,
       gender_group AS Gender, alt_sinif1 AS Category, net_adet AS Quantity,
       CAST(net_tl AS DECIMAL(18,2)) AS Revenue, magaza, stok_kodu, aciklama
FROM receipt_lines
WHERE cari_kod IS NOT NULL AND tarih IS NOT NULL AND net_adet IS NOT NULL
  AND net_tl IS NOT NULL AND NOT isnan(net_tl) AND net_adet > 0 AND net_tl > 0
"""

NORMALIZED_LINES_SQL = """
SELECT cari_kod AS CustomerID, document_no AS InvoiceNo, tarih AS InvoiceDate,
       gender_group AS Gender, alt_sinif1 AS Category, net_adet AS Quantity,
       net_tl AS Revenue, magaza, stok_kodu, aciklama
FROM receipt_lines
"""

REJECTED_LINES_SQL = """
SELECT * FROM (
  SELECT CASE WHEN cari_kod IS NULL THEN 'missing_customer'
              WHEN tarih IS NULL THEN 'missing_date'
              WHEN net_adet IS NULL THEN 'missing_quantity'
              WHEN net_tl IS NULL OR isnan(net_tl) THEN 'missing_revenue'
              WHEN net_adet <= 0 THEN 'nonpositive_quantity'
              WHEN net_tl <= 0 THEN 'nonpositive_revenue' END AS reason,
         cari_kod, document_no, tarih, gender_group, alt_sinif1, net_adet, net_tl,
         magaza, stok_kodu, aciklama
  FROM receipt_lines) r
WHERE reason IS NOT NULL
"""

STAGE_COUNTS_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL})
SELECT 'raw' AS stage, CAST(COUNT(*) AS BIGINT) AS row_count, 10 AS column_count FROM receipt_lines
UNION ALL SELECT 'cleaned', CAST(COUNT(*) AS BIGINT), 10 FROM clean
UNION ALL SELECT 'extracted', CAST(COUNT(*) AS BIGINT), 2 FROM clean
UNION ALL SELECT 'daily', CAST(COUNT(DISTINCT CAST(InvoiceDate AS DATE)) AS BIGINT), 2 FROM clean
"""

EXTRACTED_LINES_SQL = f"SELECT InvoiceDate, Revenue FROM ({CLEAN_LINES_SQL}) clean"

SALES_REPORTS_SQL = f"""
WITH s AS ({CLEAN_LINES_SQL}),
cat AS (
  SELECT Category, CAST(SUM(Revenue) AS DECIMAL(28,2)) AS TotalRevenue,
         CAST(SUM(Quantity) AS BIGINT) AS TotalQuantity
  FROM s GROUP BY Category),
gen AS (
  SELECT Gender, CAST(SUM(Revenue) AS DECIMAL(28,2)) AS TotalRevenue,
         CAST(COUNT(DISTINCT InvoiceNo) AS BIGINT) AS InvoiceCount
  FROM s GROUP BY Gender),
cus AS (
  SELECT CustomerID, CAST(SUM(Revenue) AS DECIMAL(28,2)) AS TotalRevenue,
         CAST(COUNT(DISTINCT InvoiceNo) AS BIGINT) AS InvoiceCount
  FROM s GROUP BY CustomerID)
SELECT * FROM (
  SELECT 'top_categories' AS report,
         CAST(row_number() OVER (ORDER BY TotalRevenue DESC, Category ASC NULLS LAST) AS INTEGER) AS rank,
         Category AS group_value, TotalRevenue, TotalQuantity, CAST(NULL AS BIGINT) AS InvoiceCount
  FROM cat) WHERE rank <= 5
UNION ALL
SELECT 'revenue_by_gender',
       CAST(row_number() OVER (ORDER BY TotalRevenue DESC, Gender ASC NULLS LAST) AS INTEGER),
       Gender, TotalRevenue, CAST(NULL AS BIGINT), InvoiceCount
FROM gen
UNION ALL
SELECT * FROM (
  SELECT 'top_customers',
         CAST(row_number() OVER (ORDER BY TotalRevenue DESC, CustomerID ASC NULLS LAST) AS INTEGER) AS rank,
         CAST(CustomerID AS VARCHAR), TotalRevenue, CAST(NULL AS BIGINT), InvoiceCount
  FROM cus) WHERE rank <= 5
"""

FULL_HISTORY_DAILY_REVENUE_SQL = f"""
WITH lines AS (
  SELECT InvoiceDate, Revenue FROM sales_archive
  UNION ALL SELECT InvoiceDate, Revenue FROM ({CLEAN_LINES_SQL}) clean)
SELECT CAST(InvoiceDate AS DATE) AS Date, CAST(SUM(Revenue) AS DECIMAL(28,2)) AS Revenue
FROM lines GROUP BY 1
"""

FULL_HISTORY_TOP_CATEGORIES_SQL = f"""
WITH lines AS (
  SELECT Category, Quantity, Revenue FROM sales_archive
  UNION ALL SELECT Category, Quantity, Revenue FROM ({CLEAN_LINES_SQL}) clean)
SELECT Category, CAST(SUM(Revenue) AS DECIMAL(28,2)) AS TotalRevenue,
       CAST(SUM(Quantity) AS BIGINT) AS TotalQuantity
FROM lines GROUP BY Category
ORDER BY TotalRevenue DESC, Category ASC NULLS LAST LIMIT 5
"""
