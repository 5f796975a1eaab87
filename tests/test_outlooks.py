from __future__ import annotations

import datetime
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kasa.operators import horizon, purchases, sharing, stock
from kasa.operators.cleaning import clean_receipt_lines
from kasa.operators.forecast import ForestSettings
from kasa.operators.series import daily_revenue
from kasa.sources.tables import read_receipt_lines, read_sales_archive

FEW_TREES = ForestSettings(num_trees=5)
START = datetime.date(2024, 1, 1)


def test_ranges_hold_the_forecast_and_see_nothing_of_the_last_week(spark, sf001):
    daily = daily_revenue(read_sales_archive(spark, sf001)).where("Date >= '2022-06-01'").cache()
    last = daily.agg(F.max("Date")).first()[0]
    rows = {row.Date: row for row in horizon.forecast_ranges(daily, FEW_TREES).collect()}
    days = daily.count()
    assert sum(row.Part == "holdout" for row in rows.values()) == -(-days // 5) and len(rows) == -(-days // 5) + 7
    assert all(0 <= row.Lower <= row.Predicted_Revenue_TL <= row.Upper for row in rows.values())
    changed = daily.withColumn("Revenue", F.when(F.date_diff(F.lit(last), "Date") < 7, F.col("Revenue") * 9).otherwise(F.col("Revenue")).cast("decimal(28,2)"))
    for row in horizon.forecast_ranges(changed, FEW_TREES).where("Part = 'holdout'").collect():
        assert row[3:] == rows[row.Date][3:]


def test_a_short_series_has_no_ranges(spark):
    days = spark.range(20).select(F.date_add(F.lit(START), F.col("id").cast("int")).alias("Date"), F.lit(5).cast("decimal(28,2)").alias("Revenue"))
    with pytest.raises(ValueError, match="longer series"):
        horizon.forecast_ranges(days, FEW_TREES)


def test_reconciled_parts_add_up_and_keep_their_proportions(spark):
    rows = [("total", None, 1, 80.0), ("category", None, 1, 30.0), ("category", "A", 1, 90.0), ("category", "B", 1, 0.0)]
    rows += [("total", None, 2, 500.0), ("category", "A", 2, 400.0), ("total", None, 3, 7.0), ("category", "A", 3, 0.0)]
    predicted = spark.createDataFrame(rows, "Level string, Category string, day int, Predicted double").withColumn("Date", F.date_add(F.lit(START), F.col("day")))
    found = {(r.day, r.Level, r.Category): float(r.Adjusted) for r in horizon.reconcile(predicted, 300.0).collect()}
    assert found[1, "total", None] == 96 and found[1, "category", None] == 24 and found[1, "category", "A"] == 72
    assert found[2, "total", None] == found[2, "category", "A"] == 300 and found[3, "total", None] == 0


def test_days_without_sales_are_zero_for_every_category(spark):
    rows = [("A", START, 5), (None, START + datetime.timedelta(2), 3)]
    daily = spark.createDataFrame(rows, "Category string, Date date, Revenue int").withColumn("Revenue", F.col("Revenue").cast("decimal(28,2)"))
    found = defaultdict(list)
    for row in horizon.every_day(daily, horizon=1).orderBy("Date").collect():
        found[row.Level, row.Category].append(row.Revenue)
    assert found == {("total", None): [5, 0, 3, None], ("category", "A"): [5, 0, 0, None], ("category", None): [0, 0, 3, None]}


def plain_outlooks(accounts, as_of):
    """Probability within 30 days and median of each account, by going through all days of all waits."""
    waits, current = defaultdict(list), {}
    for account, dates in accounts.items():
        dates = sorted(d for d in set(dates) if d <= as_of)
        for i, date in enumerate(dates):
            kind = -1
            if i:
                kind = math.floor(2 * math.log2((date - dates[0]).days / i)) + (1000 if i >= 4 else 0)
            end = dates[i + 1] if i + 1 < len(dates) else None
            waits[kind].append((((end or as_of) - date).days, end is not None))
            if end is None:
                current[account] = kind, (as_of - date).days
    longest = max(days for group in waits.values() for days, _ in group) + 30
    for account, (kind, waited) in current.items():
        group = waits[kind]
        average = sum(ended for _, ended in group) / max(1, sum(days for days, _ in group))
        curve = [1.0]
        for day in range(1, longest + 1):
            at_risk = sum(days >= day for days, _ in group)
            ended = sum(days == day and over for days, over in group)
            curve.append(curve[-1] * (1 - (ended + 20 * average) / (at_risk + 20)))
        median = next((t - waited for t in range(waited, longest + 1) if curve[t] <= curve[waited] / 2), None)
        yield account, 1 - curve[waited + 30] / curve[waited], median


def test_purchase_outlooks_equal_plain_survival_curves(spark):
    draw = random.Random(5)
    accounts = {a: [START + datetime.timedelta(draw.randrange(0, 200, 1 + a % 7)) for _ in range(1 + a % 12)] for a in range(60)}
    rows = [(a, date) for a, dates in accounts.items() for date in dates]
    days = purchases.purchase_days(spark.createDataFrame(rows, "CustomerID long, InvoiceDate date"))
    as_of = START + datetime.timedelta(150)
    found = {row.CustomerID: row for row in purchases.next_purchases(days, as_of, known=True).collect()}
    expected = list(plain_outlooks(accounts, as_of))
    assert len(found) == len(expected)
    for account, probability, median in expected:
        row = found[account]
        assert row.Buys_Within_30d == pytest.approx(probability) and row.Median_Days == median
        assert row.Bought == any(0 < (date - as_of).days <= 30 for date in accounts[account])


def test_outlooks_of_accounts_that_buy_daily_or_have_just_bought(spark):
    as_of = START + datetime.timedelta(700)
    back = {1: range(3, 300), 2: [700], 3: [0, 64], 4: range(0, 40)}
    accounts = {a: [as_of - datetime.timedelta(n) for n in ago] for a, ago in back.items()}
    rows = [(a, date) for a, dates in accounts.items() for date in dates]
    days = purchases.purchase_days(spark.createDataFrame(rows, "CustomerID long, InvoiceDate date"))
    found = {row.CustomerID: row for row in purchases.next_purchases(days, as_of, known=False).collect()}
    expected = list(plain_outlooks(accounts, as_of))
    assert len(found) == len(expected) == len(accounts)
    for account, probability, median in expected:
        assert found[account].Buys_Within_30d == pytest.approx(probability) and found[account].Median_Days == median


def test_stock_plan_beats_repeating_last_week(spark, sf01):
    sales = clean_receipt_lines(read_receipt_lines(spark, sf01)).cache()
    rates, last = stock.product_rates(sales)
    plan = stock.stock_plan(rates.cache(), last).cache()
    as_of = last - datetime.timedelta(7)
    week = F.date_diff(F.lit(as_of), F.to_date("InvoiceDate"))
    before = sales.groupBy("magaza", "stok_kodu").agg(
        F.sum(F.when(week.between(0, 6), F.col("Quantity")).otherwise(0)).alias("week"),
        F.sum(F.when(week.between(-7, -1), F.col("Quantity")).otherwise(0)).alias("sold"),
    )
    scored = plan.where(F.col("As_Of") == as_of).join(before, ["magaza", "stok_kodu"])
    ours, repeated, wrong = scored.agg(
        F.avg(F.pow(F.col("Expected_Units") - F.col("Sold_Units"), 2)), F.avg(F.pow(F.col("week") - F.col("Sold_Units"), 2)),
        F.count_if(F.col("sold") != F.col("Sold_Units")),
    ).first()
    assert ours < repeated and wrong == 0
    assert plan.where("Expected_Units < 0").isEmpty()
    assert plan.where(F.col("Sold_Units").isNull() != (F.col("As_Of") == F.lit(last))).isEmpty()


def test_pseudonyms_keep_counts_and_hide_the_key(spark, sf001):
    sales = read_sales_archive(spark, sf001)
    key, other = b"made up for the test", b"another one for the test"
    shared = sharing.shareable_sales(sales, key)
    counts = [F.count(F.lit(1)), F.count("*"), F.sum("Revenue")]
    assert sales.agg(*counts, F.count_distinct("CustomerID"), F.count_distinct("InvoiceNo"), F.count("InvoiceNo")).first()[0:] == shared.agg(
        *counts, F.count_distinct("Customer"), F.count_distinct("Receipt"), F.count("Receipt")
    ).first()[0:]
    names = {row[0] for row in shared.select("Customer").collect()}
    assert names == {row[0] for row in sharing.shareable_sales(sales, key).select("Customer").collect()}
    assert not names & {row[0] for row in sharing.shareable_sales(sales, other).select("Customer").collect()}
    plan = shared._jdf.queryExecution().toString()
    assert key.decode() not in plan and key.hex() not in plan.lower()
    with pytest.raises(ValueError, match="bytes"):
        sharing.shareable_sales(sales, b"short")
