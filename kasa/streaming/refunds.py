"""Refunds checked against their receipts while sales and return slips are still arriving."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kasa.operators.cleaning import clean_receipt_lines
from kasa.schema import MONEY, MONEY_SUM
from kasa.sources.storage import append_batch

# Running sums are kept on the workers' disks; counting them would cost a lookup for each change.
ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

PAIR = ["asil_document_no", "stok_kodu"]
SLIP_SCHEMA = (
    "iade_no bigint, iade_tarih timestamp_ntz, document_no string, asil_document_no string,"
    " stok_kodu string, iade_adet bigint, iade_tl decimal(18,2)"
)
CHECK_SCHEMA = (
    "asil_document_no string, stok_kodu string, Sold_Quantity bigint, Sold_Revenue decimal(28,2),"
    " Returned_Quantity bigint, Refunded_Revenue decimal(28,2), Excessive boolean"
)


def _sum(column: str, kind: object) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast(kind).alias(column)


def refund_totals(raw: DataFrame, slips: DataFrame) -> DataFrame:
    """What was sold and what was returned of each product on each receipt, from streams or tables alike.

    Both sides feed one running sum per receipt and product, so it does not
    matter which of them comes first or how late a row is.  The sums never
    expire, since a return may come at any time; they are spread by key.
    """
    none = F.lit(None)
    sold = clean_receipt_lines(raw).select(
        F.col("InvoiceNo").alias("asil_document_no"), "stok_kodu",
        F.col("Quantity").alias("Sold_Quantity"), F.col("Revenue").alias("Sold_Revenue"),
        none.cast("bigint").alias("Returned_Quantity"), none.cast(MONEY).alias("Refunded_Revenue"), F.lit(0).alias("slip"),
    )
    returned = slips.select(
        *PAIR, none.cast("bigint").alias("Sold_Quantity"), none.cast(MONEY).alias("Sold_Revenue"),
        F.greatest("iade_adet", F.lit(0)).alias("Returned_Quantity"),
        F.greatest("iade_tl", F.lit(0)).cast(MONEY).alias("Refunded_Revenue"), F.lit(1).alias("slip"),
    )
    present = F.col("asil_document_no").isNotNull() & F.col("stok_kodu").isNotNull()
    totals = sold.unionByName(returned).where(present).groupBy(*PAIR).agg(
        _sum("Sold_Quantity", "bigint"), _sum("Sold_Revenue", MONEY_SUM),
        _sum("Returned_Quantity", "bigint"), _sum("Refunded_Revenue", MONEY_SUM), F.max("slip").alias("slip"),
    )
    excessive = (F.col("Returned_Quantity") > F.col("Sold_Quantity")) | (F.col("Refunded_Revenue") > F.col("Sold_Revenue"))
    return totals.where("slip = 1").drop("slip").withColumn("Excessive", F.when(F.col("Sold_Quantity") > 0, excessive))


def check_refunds(totals: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Write the pairs that each micro-batch changes to ``table``; read them with :func:`checked_refunds`.

    A batch that is repeated after a stop replaces its own rows.  The sums of all
    sales stay on disk, since they outgrow the workers' memory.
    """
    writer = totals.writeStream.outputMode("update").foreachBatch(lambda batch, number: append_batch(batch, table, number))
    conf = totals.sparkSession.conf
    before = {name: conf.get(name, None) for name in ON_DISK}
    # A query keeps the settings it starts with.
    try:
        for name, value in ON_DISK.items():
            conf.set(name, value)
        return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)


def checked_refunds(spark: SparkSession, table: str) -> DataFrame:
    """The latest state of every pair."""
    changes = spark.read.schema(f"{CHECK_SCHEMA}, batch_id bigint").parquet(table)
    values = [c for c in changes.columns if c not in (*PAIR, "batch_id")]
    latest = changes.groupBy(*PAIR).agg(F.max_by(F.struct(*values), "batch_id").alias("latest"))
    return latest.select(*PAIR, "latest.*")
