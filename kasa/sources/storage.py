"""The stored ``sales`` table and other written tables.

A replace writes beside the table and swaps the new files in only when the whole
job has succeeded, so a failed or stopped load leaves the stored table as it was.
For that the table's files lie in one partition, which Spark's commit protocol
replaces as a whole; :func:`read_stored` hides that partition's column.  Running
a load twice leaves the same table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


# The partition that holds a replaceable table's files.
CONTENT, CURRENT = "content", "current"


def replace_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the whole table at ``path`` with ``df``; if that fails, the old table stays."""
    observed, observation = observe_counts(df, f"replace-{uuid.uuid4().hex}")
    (
        observed.withColumn(CONTENT, F.lit(CURRENT))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(CONTENT).format(fmt).save(path)
    )
    if observation.get["rows"] == 0:
        # Without rows there was no partition to swap in: store an empty table.
        empty = df.sparkSession.createDataFrame([], df.schema)
        empty.write.mode("overwrite").format(fmt).save(f"{path}/{CONTENT}={CURRENT}")


def append_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch as partition ``batch_id`` of the table at ``path``.

    Only that partition is replaced, so replaying a batch after a restart
    leaves exactly one copy of its rows.
    """
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .format(fmt)
        .save(path)
    )


def read_stored(spark: SparkSession, path: str, columns: Sequence[str] = (), fmt: str = "parquet") -> DataFrame:
    """Read a written table, optionally only ``columns`` (pruned at the scan)."""
    df = spark.read.format(fmt).load(path).drop(CONTENT)
    return df.select(*columns) if columns else df


def observe_counts(df: DataFrame, name: str, **conditions: Column) -> tuple[DataFrame, Observation]:
    """Attach row counts (all rows, and rows meeting each condition) to ``df``'s next action.

    The counts are gathered while the action runs, so reporting them costs no
    extra pass over the data.
    """
    observation = Observation(name)
    metrics = [F.count(F.lit(1)).alias("rows")]
    metrics += [F.count_if(cond).alias(key) for key, cond in conditions.items()]
    return df.observe(observation, *metrics), observation


# The partition column of a sales table stored by calendar month of InvoiceDate.
MONTH = "Month"


def merge_months(sales: DataFrame, path: str) -> None:
    """Bring sales lines into the monthly table at ``path``: their months are replaced, others stay.

    Only the delivered months are written.  They are swapped in when the whole
    job has succeeded, so a failed merge leaves the table as it was, and merging
    the same lines again changes nothing.  The first merge creates the table.
    """
    month = F.trunc(F.to_date("InvoiceDate"), "month")
    # Rebalancing gives small months one file and splits large ones over several tasks.
    laid_out = sales.withColumn(MONTH, month).hint("rebalance", F.col(MONTH))
    laid_out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(path)


def read_months(spark: SparkSession, path: str) -> DataFrame:
    """Read a monthly table without its partition column."""
    return spark.read.parquet(path).drop(MONTH)
