from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from kasa.operators.comparison import forecaster_comparison
from kasa.operators.customers import customer_activity, customer_segments, values_at
from kasa.operators.forecast import ForestSettings
from kasa.operators.receipts import receipt_revenue, unmatched_returns
from kasa.schema import SALES_SCHEMA
from kasa.sources.storage import merge_months, read_months
from kasa.sources.tables import read_sales_archive


def test_exact_values_at_positions_with_many_ties(spark):
    values = [random.Random(3).choice([0, 0, 0, n]) for n in range(3000)]
    rows = spark.createDataFrame([(v,) for v in values], "v bigint")
    positions = [1, 600, 2250, 2400, 3000]
    assert values_at(rows, F.col("v"), positions) == [sorted(values)[p - 1] for p in positions]


def test_no_sales_give_no_segments(spark):
    assert customer_segments(customer_activity(spark.createDataFrame([], SALES_SCHEMA))).collect() == []


def test_every_slip_is_counted_or_set_aside(spark):
    sold = receipt_revenue(spark.createDataFrame([("A", 5), ("A", 5), (None, 9)], "InvoiceNo string, Revenue int"))
    slips = spark.createDataFrame(
        [(1, "A", 2), (2, "A", None), (3, "a", 2), (4, None, 2), (5, "A", 0)], "iade_no long, asil_document_no string, iade_tl int"
    )
    assert sorted(row.iade_no for row in unmatched_returns(sold, slips).collect()) == [2, 3, 4, 5]


def test_failed_or_repeated_merge_changes_nothing(spark, sf001, scratch):
    table, sales = str(scratch / "sales"), read_sales_archive(spark, sf001)
    merge_months(sales, table)
    resent = sales.where(F.year("InvoiceDate") == 2022).limit(50)
    failing = resent.withColumn("Quantity", F.when(F.col("Quantity") > 0, F.raise_error(F.lit("bad delivery"))).cast("bigint"))
    with pytest.raises(Exception, match="bad delivery"):
        merge_months(failing, table)
    stored = read_months(spark, table)
    assert stored.count() == sales.count() and stored.exceptAll(sales).isEmpty()
    december = sales.where("InvoiceDate >= '2022-12-01'").limit(5).cache()
    for _ in range(2):
        merge_months(december, table)
        merged = read_months(spark, table)
        assert merged.where("InvoiceDate >= '2022-12-01'").count() == december.count()
        assert merged.where("InvoiceDate < '2022-12-01'").count() == sales.where("InvoiceDate < '2022-12-01'").count()


def test_comparison_marks_one_best_and_needs_history(spark):
    days = spark.range(60).select(F.date_add(F.lit("2024-01-01").cast("date"), F.col("id").cast("int")).alias("Date"), (100 + F.col("id") % 7 * 10).cast("decimal(28,2)").alias("Revenue"))
    small = ForestSettings(num_trees=5, max_depth=3)
    rows = forecaster_comparison(days, small).collect()
    assert len(rows) == 4 and sum(row.Best for row in rows) == 1
    assert {row.Last_Week_MAE for row in rows} == {0.0}
    with pytest.raises(ValueError, match="training days"):
        forecaster_comparison(days.limit(15), small)
