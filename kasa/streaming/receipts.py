"""Streaming cleaning and running totals over arriving receipt lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kasa.operators.cleaning import clean_receipt_lines
from kasa.schema import MONEY_SUM, RAW_SCHEMA
from kasa.sources.storage import replace_table


def receipt_line_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Raw receipt lines from Parquet files arriving in ``folder`` (optionally only names matching ``file_glob``).

    At most so many files, or bytes of files, are taken in at a time; the rest follow in later micro-batches.
    """
    reader = spark.readStream.schema(RAW_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(folder)


def _finish(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def append_clean_sales(
    raw: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Clean arriving lines and append them to the sales table at ``table``.

    The file sink commits each micro-batch in its metadata log, so after a
    restart no line is lost or written twice, and readers see only committed
    files.  Late lines are kept like any other (no watermark).
    """
    writer = clean_receipt_lines(raw).writeStream.format("parquet").option("path", table).outputMode("append")
    return _finish(writer, checkpoint, available_now)


def maintain_result(
    result: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep a streaming aggregate's full result in ``table``.

    The aggregate runs in complete mode, so each micro-batch carries the whole
    (small, per-group) result and replaces the table; replaying a batch after
    a restart writes the same rows again.  State lives in ``checkpoint``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, table)

    writer = result.writeStream.outputMode("complete").foreachBatch(write)
    return _finish(writer, checkpoint, available_now)


def _revenue() -> Column:
    return F.sum("Revenue").cast(MONEY_SUM).alias("TotalRevenue")


def daily_revenue_totals(raw: DataFrame) -> DataFrame:
    """Streaming daily revenue of the cleaned lines; late lines reach their day's total."""
    clean = clean_receipt_lines(raw)
    return clean.groupBy(F.to_date("InvoiceDate").alias("Date")).agg(
        F.sum("Revenue").cast(MONEY_SUM).alias("Revenue")
    )


def category_totals(raw: DataFrame) -> DataFrame:
    """Streaming revenue and units per category of the cleaned lines."""
    clean = clean_receipt_lines(raw)
    return clean.groupBy("Category").agg(_revenue(), F.sum("Quantity").cast("bigint").alias("TotalQuantity"))


def gender_revenue(raw: DataFrame) -> DataFrame:
    """Streaming revenue per gender group of the cleaned lines."""
    return clean_receipt_lines(raw).groupBy("Gender").agg(_revenue())


def gender_receipts(raw: DataFrame) -> DataFrame:
    """Streaming exact distinct receipt counts per gender group.

    Streaming aggregates cannot count distinct values, so each (group,
    receipt) pair is deduplicated first (its state is spread by the pair's
    hash) and the surviving pairs are counted per group.
    """
    pairs = clean_receipt_lines(raw).where(F.col("InvoiceNo").isNotNull()).select("Gender", "InvoiceNo")
    return pairs.dropDuplicates(["Gender", "InvoiceNo"]).groupBy("Gender").agg(
        F.count(F.lit(1)).cast("bigint").alias("InvoiceCount")
    )


def run_to_end(start: Callable[[], StreamingQuery]) -> None:
    """Start a query with an available-now trigger and wait until it has consumed its input."""
    query = start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
