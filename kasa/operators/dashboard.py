"""A dashboard of revenue, units and exact receipt counts that is kept current delivery by delivery.

Receipts get a number of their own once and for all.  Each cell of the dashboard
then keeps the receipts it has seen as bitmaps over these numbers.  Bitmaps can be
merged, so exact counts of any total come from them and no sales line is read twice.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kasa.schema import MONEY_SUM

GROUPS = ["Month", "Gender", "Category"]
# Spark's bitmaps hold so many numbers; blocks are filled to about half, so that none overflows.
BLOCK = 1 << 15
# Sales lines that one task puts in order, about.
LINES_PER_TASK = 500_000
# Bitmaps that one task merges into totals, about.
CELLS_PER_TASK = 4_000
NUMBERS = "InvoiceNo string, block bigint, position bigint"
CELLS = "Month date, Gender string, Category string, block bigint, receipts binary, units bigint, revenue decimal(28,2), delivery string"


class SalesDashboard:
    """The dashboard's tables under one folder of the shared storage."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._receipts, self._cells = f"{folder}/receipts", f"{folder}/cells"

    def take_in(self, sales: DataFrame, delivery: str) -> None:
        """Add the sales lines of one delivery.

        What a delivery adds to the cells is one partition that is swapped in as a
        whole, so taking it in again, after a stop or by mistake, counts it once.
        """
        month = F.trunc(F.to_date("InvoiceDate"), "month").alias("Month")
        lines = sales.select(month, "Gender", "Category", "InvoiceNo", "Quantity", "Revenue")
        self._number_receipts(lines)
        numbers = self._spark.read.schema(NUMBERS).parquet(self._receipts)
        tasks = max(math.ceil(lines.count() / LINES_PER_TASK), int(self._spark.conf.get("spark.sql.shuffle.partitions")))
        sums = [F.sum("Quantity").alias("units"), F.sum("Revenue").cast(MONEY_SUM).alias("revenue")]
        # Lines move to the cell they belong to before bitmaps are made: those are far larger than the lines of a thin cell.
        named = (
            lines.where(F.col("InvoiceNo").isNotNull()).repartition(tasks, "InvoiceNo").join(numbers, "InvoiceNo")
            .select(*GROUPS, "block", "position", "Quantity", "Revenue").repartition(tasks, *GROUPS, "block")
            .groupBy(*GROUPS, "block").agg(F.bitmap_construct_agg("position").alias("receipts"), *sums)
        )
        unnamed = lines.where(F.col("InvoiceNo").isNull()).groupBy(*GROUPS).agg(*sums)
        cells = named.unionByName(unnamed, allowMissingColumns=True).withColumn("delivery", F.lit(delivery))
        cells.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("delivery").parquet(self._cells)

    def _number_receipts(self, lines: DataFrame) -> None:
        """Number the receipts not seen before; numbers given are never changed, so a stop here does no harm."""
        self._spark.createDataFrame([], NUMBERS).write.mode("append").parquet(self._receipts)
        known = self._spark.read.schema(NUMBERS).parquet(self._receipts)
        new = (
            lines.where(F.col("InvoiceNo").isNotNull()).groupBy("InvoiceNo").agg(F.min("Month").alias("Month"))
            .join(known, "InvoiceNo", "left_anti")
        )
        # Receipts of one month share blocks, which keeps the bitmaps of a month few.
        sizes = new.groupBy("Month").count().withColumn("blocks", F.ceil(F.col("count") / (BLOCK // 2)))
        taken = known.agg(F.coalesce(F.max("block") + 1, F.lit(0))).first()[0]
        before = Window.orderBy("Month").rowsBetween(Window.unboundedPreceding, -1)
        # One row per month.
        starts = sizes.select("Month", "blocks", (F.coalesce(F.sum("blocks").over(before), F.lit(0)) + taken).alias("start"))
        dealt = new.join(F.broadcast(starts), "Month").select("InvoiceNo", (F.col("start") + F.pmod(F.xxhash64("InvoiceNo"), "blocks")).alias("block"))
        position = F.row_number().over(Window.partitionBy("block").orderBy("InvoiceNo")).cast("bigint") - 1
        fits = F.when(F.col("position") < BLOCK, F.col("position")).otherwise(F.raise_error(F.lit("a block of receipt numbers is full")).cast("bigint"))
        dealt.withColumn("position", position).withColumn("position", fits).write.mode("append").parquet(self._receipts)

    def table(self) -> DataFrame:
        """Every combination of month, gender and category, and every total over any of them."""
        cells = self._spark.read.schema(CELLS).parquet(self._cells)
        # Each total of a block is then complete in one task, which holds few enough bitmaps to sort them in memory.
        cells = cells.repartition(max(1, math.ceil(cells.count() / CELLS_PER_TASK)), "block")
        flags = ["All_Months", "All_Genders", "All_Categories"]
        # Unlike a cube, this leaves the cells where they are; only counts move on.
        every = F.explode(F.array(*(F.array(*map(F.lit, total)) for total in itertools.product((False, True), repeat=len(GROUPS)))))
        totals = cells.withColumn("total", every).select(
            *(F.col("total")[i].alias(flag) for i, flag in enumerate(flags)),
            *(F.when(~F.col("total")[i], F.col(group)).alias(group) for i, group in enumerate(GROUPS)),
            "block", "receipts", "units", "revenue",
        )
        merged = totals.groupBy(*flags, *GROUPS, "block").agg(
            F.bitmap_count(F.bitmap_or_agg("receipts")).alias("receipts"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue")
        )
        keys = [*flags, *GROUPS]
        return merged.groupBy(*keys).agg(
            F.sum("revenue").cast(MONEY_SUM).alias("TotalRevenue"),
            F.sum("units").cast("bigint").alias("TotalQuantity"),
            F.sum("receipts").cast("bigint").alias("InvoiceCount"),
        )
