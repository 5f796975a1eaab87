from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kasa.operators.cleaning import (
    clean_receipt_lines,
    clean_sales,
    normalize_columns,
    receipt_rejects,
)
from kasa.schema import SALES_SCHEMA
from kasa.sources.tables import read_receipt_lines
from tests.dirty import ROWS, SCHEMA, dirty_lines


def test_first_eight_dirty_lines_survive(spark):
    cleaned = clean_sales(dirty_lines(spark))
    kept = cleaned.select("InvoiceNo", "Revenue").collect()
    assert len(kept) == 8
    assert sorted(str(r["Revenue"]) for r in kept) == sorted(
        ["1000.00", "300.00", "700.00", "700.00", "150.00", "200.00", "400.00", "150.00"]
    )
    assert cleaned.schema["InvoiceDate"].dataType.typeName() == "timestamp_ntz"
    first = cleaned.where(F.col("InvoiceNo") == "R3").first()
    assert first["InvoiceDate"] == dt.datetime(2023, 8, 2, 0, 0, 0)


def test_bad_date_on_a_kept_line_fails(spark):
    bad = [(1, "R16", "not-a-date", "Erkek", "Denim", 1, 100.0)]
    with pytest.raises(Exception, match="unparsable sale time"):
        clean_sales(dirty_lines(spark, bad)).collect()


def test_missing_required_column_fails_before_running(spark):
    with pytest.raises(ValueError, match="Revenue"):
        clean_sales(dirty_lines(spark).drop("Revenue"))


def test_extra_columns_pass_through(spark):
    cleaned = clean_sales(dirty_lines(spark).withColumn("magaza", F.lit("MGZ-1")))
    assert cleaned.columns[-1] == "magaza"
    assert {r["magaza"] for r in cleaned.collect()} == {"MGZ-1"}


def test_cleaning_is_idempotent(spark, odd):
    once = clean_receipt_lines(read_receipt_lines(spark, odd))
    twice = clean_sales(once)
    assert once.exceptAll(twice).count() == 0
    assert twice.exceptAll(once).count() == 0


def test_rejects_and_clean_lines_partition_the_input(spark, odd):
    raw = read_receipt_lines(spark, odd)
    rejects = receipt_rejects(raw)
    assert rejects.count() + clean_receipt_lines(raw).count() == raw.count()
    reasons = {r["reason"] for r in rejects.select("reason").distinct().collect()}
    assert reasons <= {
        "missing_customer",
        "missing_date",
        "missing_quantity",
        "missing_revenue",
        "nonpositive_quantity",
        "nonpositive_revenue",
    }
    assert "missing_revenue" in reasons


def test_reject_reasons_follow_rule_order(spark):
    raw = dirty_lines(spark).withColumnsRenamed(
        {
            "CustomerID": "cari_kod",
            "InvoiceNo": "document_no",
            "InvoiceDate": "tarih",
            "Gender": "gender_group",
            "Category": "alt_sinif1",
            "Quantity": "net_adet",
            "Revenue": "net_tl",
        }
    )
    got = {r["document_no"]: r["reason"] for r in receipt_rejects(raw).collect()}
    assert got == {
        "R7": "nonpositive_quantity",
        "R8": "nonpositive_quantity",
        "R9": "nonpositive_revenue",
        "R10": "missing_customer",
        "R11": "missing_date",
        "R12": "missing_quantity",
        "R13": "missing_revenue",
        "R14": "nonpositive_quantity",
        "R15": "missing_revenue",
    }


def test_normalize_changes_only_names(spark, sf001):
    raw = read_receipt_lines(spark, sf001)
    named = normalize_columns(raw)
    assert named.columns[:7] == ["CustomerID", "InvoiceNo", "InvoiceDate", "Gender", "Category", "Quantity", "Revenue"]
    assert [t for _, t in named.dtypes] == [t for _, t in raw.dtypes]
    assert named.count() == raw.count()


def test_cleaned_lines_have_the_sales_table_types(spark, sf001):
    cleaned = clean_receipt_lines(read_receipt_lines(spark, sf001))
    assert [(f.name, f.dataType) for f in cleaned.schema.fields[:7]] == [
        (f.name, f.dataType) for f in SALES_SCHEMA.fields
    ]
