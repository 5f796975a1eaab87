from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kasa.operators import forecast as fc
from kasa.operators.series import chronological_split, daily_revenue, feature_table
from kasa.sources.tables import read_sales_archive

AUGUST = [dt.date(2023, 8, 1) + dt.timedelta(days=i) for i in range(31)]


def _daily(spark, values):
    schema = T.StructType([T.StructField("Date", T.DateType()), T.StructField("Revenue", T.DecimalType(28, 2))])
    return spark.createDataFrame([(d, Decimal(v)) for d, v in zip(AUGUST, values)], schema)


def test_constant_series_forecasts_the_constant(spark):
    run = fc.run_forecast_from_daily(_daily(spark, [1000] * 31))
    forecast = run.forecast.orderBy("Date").collect()
    assert [r["Date"] for r in forecast] == [dt.date(2023, 9, d) for d in range(1, 8)]
    assert {r["Predicted_Revenue_TL"] for r in forecast} == {1000.0}
    metrics = run.metrics.first()
    assert metrics["MAE"] == 0.0 and metrics["R2"] == 1.0
    timeline = run.timeline.collect()
    assert len(timeline) == 38
    assert {r["Forecast_Start"] for r in timeline} == {dt.date(2023, 8, 31)}


def test_weekly_pattern_beats_the_training_mean(spark):
    values = [3000 if d.weekday() >= 5 else 1000 for d in AUGUST]
    run = fc.run_forecast_from_daily(_daily(spark, values))
    holdout = run.holdout.collect()
    assert len(holdout) == 7
    train_mean = sum(values[:24]) / 24
    model_mae = run.metrics.first()["MAE"]
    baseline_mae = sum(abs(r["Revenue"] - train_mean) for r in holdout) / len(holdout)
    assert model_mae < baseline_mae
    forecast = {r["Date"]: r["Predicted_Revenue_TL"] for r in run.forecast.collect()}
    top_two = sorted(forecast, key=forecast.get, reverse=True)[:2]
    assert set(top_two) == {dt.date(2023, 9, 2), dt.date(2023, 9, 3)}
    assert all(1000.0 <= v <= 3000.0 for v in forecast.values())


def test_holdout_predictions_stay_in_training_range_and_repeat(spark):
    values = [1000 + 37 * i + (500 if d.weekday() == 4 else 0) for i, d in enumerate(AUGUST)]
    features = feature_table(_daily(spark, values))
    first = fc.forest_holdout(features).orderBy("Date").collect()
    second = fc.forest_holdout(features).orderBy("Date").collect()
    assert [r["Prediction"] for r in first] == [r["Prediction"] for r in second]
    low, high = min(values[:24]), max(values[:24])
    assert all(low <= r["Prediction"] <= high for r in first)


def test_category_forecast_has_seven_days_per_category(spark):
    sales = spark.createDataFrame(
        [
            (cat, dt.datetime.combine(d, dt.time(12)), Decimal(100 + 10 * i))
            for cat in ("Denim", "Penye", None)
            for i, d in enumerate(AUGUST)
        ],
        "Category string, InvoiceDate timestamp_ntz, Revenue decimal(18,2)",
    )
    result = fc.category_forecast(fc.category_features(sales).cache())
    counts = {r["Category"]: r["count"] for r in result.groupBy("Category").count().collect()}
    assert counts == {"Denim": 7, "Penye": 7, None: 7}
    assert result.where(F.col("Predicted_Revenue_TL") < 0).count() == 0


def test_pooled_category_forest_beats_each_categorys_training_mean(spark):
    # Two made-up categories at different levels, both with a weekend peak.
    levels = {"Denim": 1000, "Penye": 200}
    sales = spark.createDataFrame(
        [
            (cat, dt.datetime.combine(d, dt.time(12)), Decimal(base * (3 if d.weekday() >= 5 else 1)))
            for cat, base in levels.items()
            for d in AUGUST
        ],
        "Category string, InvoiceDate timestamp_ntz, Revenue decimal(18,2)",
    )
    features = fc.category_features(sales).cache()
    holdout = fc.category_holdout(features).collect()
    assert {r["Category"] for r in holdout} == set(levels)
    assert len(holdout) == 14
    for cat, base in levels.items():
        train = [base * (3 if d.weekday() >= 5 else 1) for d in AUGUST[:24]]
        mean = sum(train) / len(train)
        rows = [r for r in holdout if r["Category"] == cat]
        model_mae = sum(abs(r["Revenue"] - r["Prediction"]) for r in rows) / len(rows)
        baseline_mae = sum(abs(r["Revenue"] - mean) for r in rows) / len(rows)
        assert model_mae < baseline_mae


def test_forecast_needs_two_days(spark):
    one_day = _daily(spark, [1000])
    with pytest.raises(Exception, match="at least two days"):
        fc.run_forecast_from_daily(one_day.limit(1))


def test_leak_free_forecast_drops_the_first_day_before_the_split(spark):
    values = [3000 if d.weekday() >= 5 else 1000 for d in AUGUST]
    run = fc.run_forecast_from_daily(_daily(spark, values), leak_free=True)
    holdout = run.holdout.orderBy("Date").collect()
    # 30 usable days: the latest 6 are held out.
    assert [r["Date"] for r in holdout] == AUGUST[25:]
    forecast = {r["Date"]: r["Predicted_Revenue_TL"] for r in run.forecast.collect()}
    top_two = sorted(forecast, key=forecast.get, reverse=True)[:2]
    assert set(top_two) == {dt.date(2023, 9, 2), dt.date(2023, 9, 3)}


def test_category_forecast_is_repeatable_and_covers_single_days(spark):
    start = dt.date(2023, 1, 1)
    rows = [(c, start + dt.timedelta(days=d), Decimal(100 * n + d % 7)) for n, c in enumerate("abc", 1) for d in range(120)]
    rows += [(c, start, Decimal(5)) for c in (None, "only")]
    daily = spark.createDataFrame(rows, "Category string, Date date, Revenue decimal(28,2)")
    features = feature_table(daily, keys=["Category"]).cache()
    settings = fc.ForestSettings(num_trees=10)
    first, second = (sorted(map(repr, fc.category_forecast(features, settings).collect())) for _ in range(2))
    assert first == second and len(first) == 5 * 7


@pytest.mark.parametrize("days", [0, 1])
def test_too_short_series_fail_alike(spark, days):
    rows = [(dt.date(2023, 1, 1), Decimal(5))][:days]
    features = feature_table(spark.createDataFrame(rows, "Date date, Revenue decimal(28,2)"))
    for job in (chronological_split, fc.forest_holdout):
        with pytest.raises(Exception, match="needs at least two days"):
            job(features).collect()


def test_forecast_reads_two_columns_once(spark, sf001):
    sales = read_sales_archive(spark, sf001).select("InvoiceDate", "Revenue")
    plan = feature_table(daily_revenue(sales))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "ReadSchema: struct<InvoiceDate:timestamp_ntz,Revenue:decimal(18,2)>" in plan
