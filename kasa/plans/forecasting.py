"""The forecasting command and its variants."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kasa.operators import comparison, horizon
from kasa.operators import forecast as fc
from kasa.operators.evaluation import regression_metrics
from kasa.operators.series import daily_revenue, feature_table, latest_days
from kasa.plans.loading import cleaned_sales_lines, load_sales
from kasa.schema import MONEY_SUM
from kasa.session import new_location
from kasa.sources.storage import read_stored, replace_table
from kasa.sources.tables import read_receipt_lines, read_sales_archive

log = logging.getLogger(__name__)


def publish_forecast(spark: SparkSession, run: fc.ForecastRun, name: str = "forecast") -> str:
    """Write the run's holdout metrics, forecast and timeline as tables; return their folder.

    The cached feature table and holdout are released afterwards.
    """
    location = new_location(spark, name)
    try:
        replace_table(run.metrics, f"{location}/holdout_metrics")
        replace_table(run.forecast, f"{location}/forecast")
        replace_table(run.timeline, f"{location}/timeline")
    finally:
        run.holdout.unpersist()
        run.features.unpersist()
    row = read_stored(spark, f"{location}/holdout_metrics").first()
    if row is not None:
        log.info("holdout MAE %.2f, R2 %.4f", row["MAE"], row["R2"])
    return location


def _sales_features(spark: SparkSession, folder: str) -> DataFrame:
    sales = read_sales_archive(spark, folder).select("InvoiceDate", "Revenue")
    return feature_table(daily_revenue(sales))


def _published(spark: SparkSession, name: str, result: DataFrame, cached: DataFrame) -> DataFrame:
    """Write ``result`` to a fresh table, release ``cached`` and return the table."""
    location = new_location(spark, name)
    try:
        replace_table(result, location)
    finally:
        cached.unpersist()
    return read_stored(spark, location)


def forest_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Forest predictions for the held-out latest days of the stored sales table."""
    features = _sales_features(spark, folder).cache()
    return _published(spark, "forest_holdout", fc.forest_holdout(features), features)


def forest_holdout_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout MAE and R² of the forest over the stored sales table."""
    return fc.holdout_metrics(forest_holdout(spark, folder))


def forecast_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The forecasting command over the stored sales table: seven-day forecast."""
    location = publish_forecast(spark, fc.run_forecast(read_sales_archive(spark, folder)))
    return read_stored(spark, f"{location}/forecast")


def leak_free_holdout_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout MAE and R² of the forest when the rolling mean excludes the day's own revenue.

    The default feature contains the label, which flatters the holdout
    score; this is the score of a forecast that could really be made.
    """
    sales = read_sales_archive(spark, folder).select("InvoiceDate", "Revenue")
    features = feature_table(daily_revenue(sales), leak_free=True).cache()
    holdout = _published(spark, "leak_free_holdout", fc.forest_holdout(features), features)
    return fc.holdout_metrics(holdout)


def forecast_revenue_leak_free(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-day forecast from the forest trained on the leak-free rolling mean."""
    location = publish_forecast(spark, fc.run_forecast(read_sales_archive(spark, folder), leak_free=True))
    return read_stored(spark, f"{location}/forecast")


def forecast_after_load(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast straight from freshly cleaned raw receipt lines."""
    location = publish_forecast(spark, fc.run_forecast(cleaned_sales_lines(spark, folder)))
    return read_stored(spark, f"{location}/forecast")


def forecast_report(spark: SparkSession, table: str) -> DataFrame:
    """The forecasting command on the stored sales table at ``table``, with its progress report.

    Shows the number of lines and days, the last five days with their features and
    the forecast.  Returns those days (Part 'latest') and the forecast (Part
    'forecast'), each with the number of lines and of days.
    """
    sales = read_stored(spark, table, ["InvoiceDate", "Revenue"])
    lines = sales.count()
    run = fc.run_forecast(sales)
    days = run.features.count()
    log.info("%d sales lines, %d days", lines, days)
    latest_location = new_location(spark, "latest_days")
    replace_table(latest_days(run.features), latest_location)
    latest = read_stored(spark, latest_location)
    latest.orderBy("Date").show(truncate=False)
    forecast = read_stored(spark, f"{publish_forecast(spark, run)}/forecast")
    forecast.orderBy("Date").show(truncate=False)
    shown = latest.select(F.lit("latest").alias("Part"), "Date", F.col("Revenue").cast(MONEY_SUM).alias("Revenue"), F.lit(None).cast("double").alias("Predicted_Revenue_TL"))
    coming = forecast.select(F.lit("forecast").alias("Part"), "Date", F.lit(None).cast(MONEY_SUM).alias("Revenue"), "Predicted_Revenue_TL")
    counts = {"Extracted_Lines": F.lit(lines).cast("bigint"), "Series_Days": F.lit(days).cast("bigint")}
    return shown.unionByName(coming).withColumns(counts)


def load_then_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw receipt lines, then forecast from the table just stored."""
    table = new_location(spark, "sales")
    load_sales(read_receipt_lines(spark, folder), table)
    return forecast_report(spark, table)


def category_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-day forecast for every category of the stored sales table."""
    features = fc.category_features(read_sales_archive(spark, folder)).cache()
    return _published(spark, "category_forecast", fc.category_forecast(features), features)


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling-origin backtest of the forest over the stored sales table."""
    features = _sales_features(spark, folder).cache()
    return _published(spark, "forecast_backtest", fc.forecast_backtest(features), features)


def forecast_backtest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """MAE and R² of each rolling origin of the backtest (days with sales only)."""
    backtest = forecast_backtest(spark, folder)
    scored = backtest.where(F.col("Revenue").isNotNull())
    return regression_metrics(scored, label="Revenue", prediction="Prediction", keys=["origin_date"]).join(
        backtest.groupBy("origin_date").agg(F.count_if(F.col("Revenue").isNotNull()).alias("scored_days")),
        "origin_date",
    )


def category_holdout_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout MAE and R² of the pooled category forest, per category.

    A category with a single day of sales cannot be split into training and
    holdout days, so it has no row; every other category is scored (with one
    holdout day its R² is NaN).
    """
    features = fc.category_features(read_sales_archive(spark, folder))
    days = F.count(F.lit(1)).over(Window.partitionBy("Category"))
    kept = features.withColumn("_days", days).where(F.col("_days") >= 2).drop("_days").cache()
    holdout = _published(spark, "category_holdout", fc.category_holdout(kept), kept)
    return regression_metrics(holdout, label="Revenue", prediction="Prediction", keys=["Category"])


def forecaster_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout scores of lags, holiday flags and boosted trees against the forest."""
    return comparison.forecaster_comparison(daily_revenue(read_sales_archive(spark, folder)))


def forecast_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast and four-in-five range of the held-out days and of the next seven days."""
    return horizon.forecast_ranges(daily_revenue(read_sales_archive(spark, folder)))


def reconciled_category_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-day forecasts per category that add up to the forecast total; shows their holdout errors."""
    location = new_location(spark, "category_days")
    replace_table(daily_revenue(read_sales_archive(spark, folder), keys=["Category"]), location)
    forecast, errors = horizon.reconciled_forecast(read_stored(spark, location))
    errors.orderBy("Level").show(truncate=False)
    return forecast
