from __future__ import annotations

import datetime as dt
import unicodedata
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kasa.operators import quality, reports
from kasa.operators.cleaning import clean_sales
from kasa.operators.series import daily_revenue
from kasa.sources.tables import read_sales_archive
from tests.dirty import dirty_lines


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_dirty_goldens(spark):
    sales = clean_sales(dirty_lines(spark))
    assert _rows(reports.top_categories(sales)) == [
        ("Denim", Decimal("2400.00"), 4),
        (None, Decimal("400.00"), 1),
        ("Penye", Decimal("300.00"), 1),
        ("Gömlek", Decimal("200.00"), 1),
        ("Aksesuar", Decimal("150.00"), 3),
    ]
    assert _rows(reports.revenue_by_gender(sales)) == [
        ("Kadın", Decimal("1700.00"), 2),
        ("Erkek", Decimal("1150.00"), 2),
        (None, Decimal("400.00"), 1),
        ("Kız Çocuk", Decimal("200.00"), 0),
        ("Erkek Çocuk", Decimal("150.00"), 1),
    ]
    assert _rows(reports.top_customers(sales)) == [
        (2, Decimal("1400.00"), 1),
        (1, Decimal("1300.00"), 1),
        (5, Decimal("400.00"), 1),
        (4, Decimal("200.00"), 0),
        (3, Decimal("150.00"), 1),
    ]
    assert _rows(daily_revenue(sales).orderBy("Date")) == [
        (dt.date(2023, 8, 1), Decimal("2700.00")),
        (dt.date(2023, 8, 2), Decimal("150.00")),
        (dt.date(2023, 8, 5), Decimal("200.00")),
        (dt.date(2023, 8, 6), Decimal("400.00")),
        (dt.date(2023, 8, 7), Decimal("150.00")),
    ]


def test_report_table_ranks(spark):
    table = reports.sales_reports(clean_sales(dirty_lines(spark)))
    rows = {(r["report"], r["rank"]): r for r in table.collect()}
    assert rows[("top_categories", 5)]["group_value"] == "Aksesuar"
    assert rows[("revenue_by_gender", 3)]["group_value"] is None
    assert rows[("top_customers", 1)]["group_value"] == "2"
    assert rows[("top_customers", 1)]["TotalQuantity"] is None
    assert len(rows) == 15


def test_case_insensitive_grouping_merges_only_case_and_accents(spark):
    extra = [
        (7, "R20", "2023-08-03 12:00:00", "KADIN", "DENIM", 1, 50.0),
        (7, "R21", "2023-08-03 12:00:00", "erkek çocuk", "Gomlek", 1, 10.0),
    ]
    sales = clean_sales(dirty_lines(spark, extra))
    cats = {r["Category"]: r for r in reports.top_categories_ci(sales).collect()}
    assert cats["DENIM"]["TotalRevenue"] == Decimal("2450.00")
    assert cats["Gomlek"]["TotalRevenue"] == Decimal("210.00")
    genders = {r["Gender"]: r for r in reports.revenue_by_gender_ci(sales).collect()}
    # Dotless ı is its own letter, so KADIN and Kadın stay apart.
    assert genders["KADIN"]["TotalRevenue"] == Decimal("50.00")
    assert genders["Kadın"]["TotalRevenue"] == Decimal("1700.00")
    assert genders["Erkek Çocuk"]["TotalRevenue"] == Decimal("160.00")
    assert genders["Erkek Çocuk"]["InvoiceCount"] == 2


def _primary_key(text):
    # Brute force for the test data's letters: drop accents and case; dotless ı stays ı.
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(c for c in decomposed if not unicodedata.combining(c)).casefold()


def test_case_insensitive_totals_match_brute_force(spark, odd):
    sales = read_sales_archive(spark, odd)
    rows = sales.select("Category", "Revenue").collect()
    expected: dict = {}
    for r in rows:
        key = _primary_key(r["Category"])
        shown, total = expected.get(key, (r["Category"], Decimal(0)))
        if r["Category"] is not None and (shown is None or r["Category"] < shown):
            shown = r["Category"]
        expected[key] = (shown, total + r["Revenue"])
    got = reports.top_categories_ci(sales, k=1000).collect()
    assert {(r["Category"], r["TotalRevenue"]) for r in got} == set(expected.values())


def test_approximate_counts_within_five_percent(spark, odd):
    sales = read_sales_archive(spark, odd)
    exact = {r["CustomerID"]: r for r in reports.customer_totals(sales).collect()}
    approx = {r["CustomerID"]: r for r in reports.customer_totals(sales, approximate=True).collect()}
    assert exact.keys() == approx.keys()
    for key, row in exact.items():
        assert approx[key]["TotalRevenue"] == row["TotalRevenue"]
        if row["InvoiceCount"] == 0:
            assert approx[key]["InvoiceCount"] == 0
        else:
            assert abs(approx[key]["InvoiceCount"] - row["InvoiceCount"]) <= 0.05 * row["InvoiceCount"]
    genders = {r["Gender"]: r["InvoiceCount"] for r in reports.gender_totals(sales).collect()}
    for r in reports.approx_revenue_by_gender(sales).collect():
        assert abs(r["InvoiceCount"] - genders[r["Gender"]]) <= 0.05 * genders[r["Gender"]]


def test_reconciliation_balances(spark, odd):
    row = reports.revenue_reconciliation(read_sales_archive(spark, odd)).first()
    assert row["balanced"] is True
    assert row["rows"] == read_sales_archive(spark, odd).count()


def test_results_do_not_depend_on_partitioning(spark, sf01):
    sales = read_sales_archive(spark, sf01)
    one = _rows(reports.revenue_by_gender(sales.repartition(1)))
    many = _rows(reports.revenue_by_gender(sales.repartition(13, F.col("InvoiceNo"))))
    assert one == many


def test_case_insensitive_gender_report_matches_brute_force(spark, odd):
    sales = read_sales_archive(spark, odd)
    rows = sales.select("Gender", "InvoiceNo", "Revenue").collect()
    groups: dict = {}
    for r in rows:
        key = _primary_key(r["Gender"])
        shown, total, receipts = groups.get(key, (r["Gender"], Decimal(0), set()))
        if r["Gender"] is not None and (shown is None or r["Gender"] < shown):
            shown = r["Gender"]
        if r["InvoiceNo"] is not None:
            receipts = receipts | {r["InvoiceNo"]}
        groups[key] = (shown, total + r["Revenue"], receipts)
    expected = {(shown, total, len(receipts)) for shown, total, receipts in groups.values()}
    got = {(r["Gender"], r["TotalRevenue"], r["InvoiceCount"]) for r in reports.revenue_by_gender_ci(sales).collect()}
    assert got == expected


def test_a_table_breaking_the_cleaning_rules_is_refused(spark, odd):
    sales = read_sales_archive(spark, odd)
    assert quality.require_clean_sales(sales) is sales
    broken = sales.withColumn("Quantity", F.when(F.col("InvoiceNo").isNull(), F.lit(0)).otherwise(F.col("Quantity")))
    with pytest.raises(ValueError, match="quantity_positive"):
        quality.require_clean_sales(broken)
