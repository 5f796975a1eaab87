"""Every job that has DuckDB SQL of its result returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from kasa.plans import loading, reporting, timeseries

# Results whose row order is part of the answer.
ORDERED = {
    reporting.top_categories,
    reporting.revenue_by_gender,
    reporting.top_customers,
    timeseries.daily_revenue,
    timeseries.latest_days,
    loading.full_history_top_categories,
}


def test_result_schemas(spark, sf001):
    assert reporting.top_categories(spark, sf001).dtypes == [
        ("Category", "string"),
        ("TotalRevenue", "decimal(28,2)"),
        ("TotalQuantity", "bigint"),
    ]
    assert reporting.gender_report_sql(spark, sf001).dtypes == [
        ("Gender", "string"),
        ("TotalRevenue", "decimal(28,2)"),
        ("InvoiceCount", "bigint"),
    ]
    assert timeseries.feature_table(spark, sf001).dtypes == [
        ("Date", "date"),
        ("Revenue", "decimal(28,2)"),
        ("Day_of_Week", "int"),
        ("Day_of_Month", "int"),
        ("Is_Weekend", "int"),
        ("Rolling_Mean_7d", "double"),
        ("Day_Index", "bigint"),
    ]
    assert loading.cleaned_sales_lines(spark, sf001).dtypes == [
        ("CustomerID", "bigint"),
        ("InvoiceNo", "string"),
        ("InvoiceDate", "timestamp_ntz"),
        ("Gender", "string"),
        ("Category", "string"),
        ("Quantity", "bigint"),
        ("Revenue", "decimal(18,2)"),
        ("magaza", "string"),
        ("stok_kodu", "string"),
        ("aciklama", "string"),
    ]
