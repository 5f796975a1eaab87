"""Row counts and rule checks that tell whether a load can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kasa.operators.cleaning import keep_line, normalize_columns, require_columns
from kasa.schema import REQUIRED_RAW_COLUMNS


def stage_counts(raw: DataFrame) -> DataFrame:
    """Row and column counts of the raw, cleaned, extracted and daily stages.

    All four row counts come from one aggregate over the raw lines: the
    cleaning rule becomes a conditional count, and the daily stage a distinct
    count of the kept lines' dates.
    """
    require_columns(raw, REQUIRED_RAW_COLUMNS, "receipt lines")
    named = normalize_columns(raw)
    keep = keep_line(named)
    counts = named.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(keep).alias("cleaned"),
        F.count_distinct(F.when(keep, F.to_date("InvoiceDate"))).alias("daily"),
    )
    columns = len(raw.columns)

    def stage(name: str, rows: str, width: int):
        return F.struct(
            F.lit(name).alias("stage"),
            F.col(rows).cast("bigint").alias("row_count"),
            F.lit(width).cast("int").alias("column_count"),
        )

    return counts.select(
        F.inline(
            F.array(
                stage("raw", "raw", columns),
                stage("cleaned", "cleaned", columns),
                stage("extracted", "cleaned", 2),
                stage("daily", "daily", 2),
            )
        )
    )


def sales_table_check(sales: DataFrame) -> DataFrame:
    """Rows of a stored sales table that break each rule its cleaning guarantees.

    A null value counts only under its presence rule; all six counts come from
    one scan.
    """
    revenue = F.col("Revenue")
    revenue_missing = revenue.isNull()
    if isinstance(sales.schema["Revenue"].dataType, (T.DoubleType, T.FloatType)):
        revenue_missing = revenue_missing | F.isnan(revenue)
    counts = sales.agg(
        F.count_if(F.col("CustomerID").isNull()).alias("customer_present"),
        F.count_if(F.col("InvoiceDate").isNull()).alias("date_present"),
        F.count_if(F.col("Quantity").isNull()).alias("quantity_present"),
        F.count_if(revenue_missing).alias("revenue_present"),
        F.count_if(F.col("Quantity") <= 0).alias("quantity_positive"),
        F.count_if(~revenue_missing & (revenue <= 0)).alias("revenue_positive"),
    )
    return counts.unpivot(
        ids=[], values=counts.columns, variableColumnName="rule", valueColumnName="violations"
    ).select("rule", F.col("violations").cast("bigint"))


def require_clean_sales(sales: DataFrame) -> DataFrame:
    """Fail, naming the broken rules, when a stored sales table breaks its cleaning rules.

    One aggregate over the table; the table itself is returned unchanged.
    """
    broken = [
        f"{row['rule']} ({row['violations']} rows)"
        for row in sales_table_check(sales).collect()
        if row["violations"] > 0
    ]
    if broken:
        raise ValueError("the sales table breaks its cleaning rules: " + ", ".join(broken))
    return sales
