"""Streaming jobs over a data folder, run until the arrived input is consumed.

Each job reads its table's files as a stream, keeps progress and state in a fresh checkpoint
under ``spark.checkpoint.dir``, and returns the sink table's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kasa.plans.analysis import SALES
from kasa.plans.loading import CLEAN_LINES_SQL
from kasa.session import new_location
from kasa.sources.storage import read_stored
from kasa.sources.tables import table_path
from kasa.sources.workbooks import DECODED_SCHEMA, LINE_COLUMNS
from kasa.streaming import receipts, refunds
from kasa.streaming.forecast import FORECAST_SCHEMA, refresh_forecasts
from kasa.streaming.workbooks import ingest_workbook_stream, landing_file_stream

# Bytes of files that a refund check takes in of each table at a time.
PORTION = 64 << 20


def _arriving(spark: SparkSession, folder: str, table: str) -> tuple[str, str]:
    """Folder and file name pattern under which a stream finds a table's files.

    A table is a single file in ``folder`` or a folder of part files.
    """
    path = table_path(folder, table)
    files = spark.read.parquet(path).inputFiles()
    alone = len(files) == 1 and files[0].endswith(f"/{table}.parquet")
    return (folder, f"{table}.parquet") if alone else (path, "*.parquet")


def _lines(spark: SparkSession, folder: str, max_bytes: int | None = None) -> DataFrame:
    return receipts.receipt_line_stream(spark, *_arriving(spark, folder, "receipt_lines"), max_bytes_per_trigger=max_bytes)


def stream_clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned lines appended to a sales table as they arrive."""
    run = new_location(spark, "streaming_sales")
    table = f"{run}/sales"
    receipts.run_to_end(
        lambda: receipts.append_clean_sales(_lines(spark, folder), table, f"{run}/checkpoint")
    )
    return read_stored(spark, table)


def _maintained(spark: SparkSession, name: str, result: DataFrame) -> DataFrame:
    run = new_location(spark, name)
    table = f"{run}/result"
    receipts.run_to_end(lambda: receipts.maintain_result(result, table, f"{run}/checkpoint"))
    return read_stored(spark, table)


def stream_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue kept up to date as cleaned lines stream in, late lines included."""
    return _maintained(spark, "streaming_daily_revenue", receipts.daily_revenue_totals(_lines(spark, folder)))


def stream_category_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running revenue and units per category."""
    return _maintained(spark, "streaming_category_totals", receipts.category_totals(_lines(spark, folder)))


def stream_gender_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Running revenue and exact distinct receipt counts per gender group.

    Two stateful queries over the same stream (revenue per group; deduplicated
    receipts per group); their small results are joined by group.
    """
    revenue = _maintained(spark, "streaming_gender_revenue", receipts.gender_revenue(_lines(spark, folder)))
    receipts_ = _maintained(spark, "streaming_gender_receipts", receipts.gender_receipts(_lines(spark, folder)))
    joined = revenue.join(receipts_, revenue["Gender"].eqNullSafe(receipts_["Gender"]), "left")
    return joined.select(
        revenue["Gender"],
        revenue["TotalRevenue"],
        F.coalesce(receipts_["InvoiceCount"], F.lit(0)).cast("bigint").alias("InvoiceCount"),
    )


def stream_refund_check(spark: SparkSession, folder: str) -> DataFrame:
    """Refunds that exceed what their receipt sold of the product, from both tables as streams.

    Files are taken in by the portion, so that the memory of a task does not grow with what has arrived.
    """
    run = new_location(spark, "streaming_refunds")
    path, names = _arriving(spark, folder, "return_slips")
    reader = spark.readStream.schema(refunds.SLIP_SCHEMA).option("pathGlobFilter", names)
    slips = reader.option("maxBytesPerTrigger", str(PORTION)).parquet(path)
    totals = refunds.refund_totals(_lines(spark, folder, PORTION), slips)
    receipts.run_to_end(lambda: refunds.check_refunds(totals, f"{run}/refunds", f"{run}/checkpoint"))
    return refunds.checked_refunds(spark, f"{run}/refunds")


def stream_workbook_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Workbooks decoded once each as they land; unreadable files go to a quarantine table."""
    run = new_location(spark, "streaming_workbooks")
    lines, quarantine = f"{run}/lines", f"{run}/quarantine"
    files = landing_file_stream(spark, *_arriving(spark, folder, "workbooks"))
    receipts.run_to_end(lambda: ingest_workbook_stream(files, lines, quarantine, f"{run}/checkpoint"))
    # The schema is given, since without any workbook there is no file to take it from.
    return spark.read.schema(StructType([DECODED_SCHEMA[name] for name in LINE_COLUMNS])).parquet(lines)


def stream_forecast_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-day forecasts, refreshed each time a day of cleaned lines completes."""
    run = new_location(spark, "streaming_forecast")
    forecasts = f"{run}/forecasts"
    receipts.run_to_end(
        lambda: refresh_forecasts(_lines(spark, folder), f"{run}/daily", forecasts, f"{run}/checkpoint")
    )
    return spark.read.schema(FORECAST_SCHEMA).parquet(forecasts).drop("batch_id")


# DuckDB SQL (tables as views under their names) for the tests: the final state
# of each streaming job equals a batch query over all arrived lines.

STREAMED_DAILY_REVENUE_SQL = f"""
SELECT CAST(InvoiceDate AS DATE) AS Date, CAST(SUM(Revenue) AS DECIMAL(28,2)) AS Revenue
FROM ({CLEAN_LINES_SQL}) clean GROUP BY 1
"""

STREAMED_CATEGORY_TOTALS_SQL = f"""
SELECT Category, CAST(SUM(Revenue) AS DECIMAL(28,2)) AS TotalRevenue,
       CAST(SUM(Quantity) AS BIGINT) AS TotalQuantity
FROM ({CLEAN_LINES_SQL}) clean GROUP BY Category
"""

STREAMED_GENDER_INVOICES_SQL = f"""
SELECT Gender, CAST(SUM(Revenue) AS DECIMAL(28,2)) AS TotalRevenue,
       CAST(COUNT(DISTINCT InvoiceNo) AS BIGINT) AS InvoiceCount
FROM ({CLEAN_LINES_SQL}) clean GROUP BY Gender
"""

STREAMED_REFUND_CHECK_SQL = f"""
WITH sold AS (SELECT document_no AS d, stok_kodu AS p, SUM(net_adet) AS q, SUM(tl) AS r FROM ({SALES}) GROUP BY ALL),
slips AS (
  SELECT asil_document_no, stok_kodu, SUM(GREATEST(COALESCE(iade_adet, 0), 0)) AS q, SUM(GREATEST(COALESCE(iade_tl, 0), 0)) AS r
  FROM return_slips WHERE asil_document_no IS NOT NULL AND stok_kodu IS NOT NULL GROUP BY ALL)
SELECT asil_document_no, stok_kodu, CAST(COALESCE(sold.q, 0) AS BIGINT) AS Sold_Quantity, CAST(COALESCE(sold.r, 0) AS DECIMAL(28,2)) AS Sold_Revenue,
       CAST(slips.q AS BIGINT) AS Returned_Quantity, CAST(slips.r AS DECIMAL(28,2)) AS Refunded_Revenue,
       slips.q > sold.q OR slips.r > sold.r AS Excessive
FROM slips LEFT JOIN sold ON d = asil_document_no AND p = stok_kodu
"""
