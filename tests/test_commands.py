from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kasa.__main__ import main
from kasa.operators.forecast import _megabytes, node_stats_budget_mb
from kasa.operators.series import daily_revenue
from kasa.plans import forecasting
from kasa.plans.loading import cleaned_sales_lines
from kasa.sources.storage import read_stored
from kasa.sources.tables import read_sales_archive


def test_forecast_command_properties(spark, sf01):
    forecast = forecasting.forecast_revenue(spark, sf01).orderBy("Date").collect()
    daily = daily_revenue(read_sales_archive(spark, sf01))
    bounds = daily.agg(F.max("Date"), F.min("Revenue"), F.max("Revenue")).first()
    last, low, high = bounds[0], float(bounds[1]), float(bounds[2])
    assert [r["Date"] for r in forecast] == [last + dt.timedelta(days=h) for h in range(1, 8)]
    assert all(low <= r["Predicted_Revenue_TL"] <= high for r in forecast)
    assert all(round(r["Predicted_Revenue_TL"], 2) == r["Predicted_Revenue_TL"] for r in forecast)


def test_holdout_metrics_are_reported(spark, sf001):
    row = forecasting.forest_holdout_metrics(spark, sf001).first()
    assert row["MAE"] >= 0 and row["R2"] <= 1


def test_backtest_scores_every_origin(spark, sf001):
    summary = forecasting.forecast_backtest_summary(spark, sf001).collect()
    days = daily_revenue(read_sales_archive(spark, sf001)).count()
    assert len(summary) == len(range(days - 7, 1, -28)) > 10
    assert all(r["scored_days"] <= 7 for r in summary)


def test_memory_sizes():
    assert _megabytes("1g") == 1024
    assert _megabytes("512m") == 512
    assert _megabytes("2048k") == 2
    assert _megabytes("1073741824") == 1024


def test_node_stats_budget_fits_the_heap(spark):
    budget = node_stats_budget_mb(spark)
    heap = _megabytes(spark.sparkContext.getConf().get("spark.driver.memory", "1g"))
    assert 32 <= budget <= max(32, heap / 4)


def test_forecast_follows_the_loaded_table(spark, sf001, scratch, capsys):
    table = str(scratch / "sales")
    main(["load", sf001, "--sales", table])
    main(["load", sf001, "--sales", table])
    out = capsys.readouterr().out
    assert "top_categories" in out and "revenue_by_gender" in out and "top_customers" in out
    loaded = read_stored(spark, table)
    assert loaded.count() == cleaned_sales_lines(spark, sf001).count()
    main(["forecast", sf001, "--sales", table])
    out = capsys.readouterr().out
    last = loaded.agg(F.max(F.to_date("InvoiceDate"))).first()[0]
    assert "Rolling_Mean_7d" in out and str(last + dt.timedelta(days=1)) in out


def test_command_line_refresh(spark, sf001, capsys):
    main(["refresh", sf001])
    out = capsys.readouterr().out
    assert "Predicted_Revenue_TL" in out and "revenue_by_gender" in out


def test_forecast_after_load_starts_after_the_last_cleaned_day(spark, sf001):
    last = cleaned_sales_lines(spark, sf001).agg(F.max(F.to_date("InvoiceDate"))).first()[0]
    days = [r["Date"] for r in forecasting.forecast_after_load(spark, sf001).orderBy("Date").collect()]
    assert days == [last + dt.timedelta(days=h) for h in range(1, 8)]


def test_load_then_forecast_reports_counts(spark, sf001):
    rows = forecasting.load_then_forecast(spark, sf001).collect()
    assert sorted(r["Part"] for r in rows) == ["forecast"] * 7 + ["latest"] * 5
    assert {r["Extracted_Lines"] for r in rows} == {cleaned_sales_lines(spark, sf001).count()}
