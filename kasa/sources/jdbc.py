"""The sales table in a relational database, over JDBC.

Writes replace the table; reads are split over a numeric or time column into
ranges that neither overlap nor leave gaps (Spark's partitioned JDBC read: the
first range also takes nulls and values below the lower bound, the last one
everything above the upper bound).  Times are read as timestamp_ntz, so no
time-zone shift happens on the way back.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def write_sales_jdbc(
    sales: DataFrame,
    url: str,
    table: str = "sales",
    properties: Mapping[str, str] | None = None,
    batch_size: int = 10_000,
    writers: int | None = None,
) -> None:
    """Replace database table ``table`` with the cleaned sales lines.

    ``writers`` caps concurrent connections by coalescing partitions (no shuffle).
    The replace drops and recreates the table; it is not atomic on most databases.
    """
    df = sales.coalesce(writers) if writers else sales
    (
        df.write.format("jdbc")
        .mode("overwrite")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .options(**dict(properties or {}))
        .save()
    )


def read_sales_jdbc(
    spark: SparkSession,
    url: str,
    table: str = "sales",
    columns: Sequence[str] = ("InvoiceDate", "Revenue"),
    partition_column: str | None = None,
    lower_bound: str | None = None,
    upper_bound: str | None = None,
    num_partitions: int = 8,
    properties: Mapping[str, str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``columns`` of the database table, in parallel when a partition column is given.

    Without explicit bounds they are first asked of the database (one small
    MIN/MAX query), so the split adapts to the data.
    """
    options = {
        "url": url,
        "fetchsize": str(fetch_size),
        "preferTimestampNTZ": "true",
        **dict(properties or {}),
    }
    projection = ", ".join(columns)
    source = f"(SELECT {projection} FROM {table}) sales_columns"
    reader = spark.read.format("jdbc").options(**options).option("dbtable", source)
    if partition_column:
        if lower_bound is None or upper_bound is None:
            bounds = (
                spark.read.format("jdbc")
                .options(**options)
                .option(
                    "dbtable",
                    f"(SELECT MIN({partition_column}) lo, MAX({partition_column}) hi FROM {table}) bounds",
                )
                .load()
                .first()
            )
            if bounds is None or bounds[0] is None:
                return reader.load()
            lower_bound, upper_bound = str(bounds[0]), str(bounds[1])
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()
