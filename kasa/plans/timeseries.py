"""The daily revenue series of the stored sales table and the forecaster's features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kasa.functions.numeric import cents_half_even, floor_at_zero
from kasa.operators import series
from kasa.operators.evaluation import regression_metrics
from kasa.sources.tables import read_sales_archive


def _daily(spark: SparkSession, folder: str) -> DataFrame:
    return series.daily_revenue(read_sales_archive(spark, folder).select("InvoiceDate", "Revenue"))


def _features(spark: SparkSession, folder: str) -> DataFrame:
    return series.feature_table(_daily(spark, folder))


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per calendar day with sales, oldest first."""
    return _daily(spark, folder).orderBy("Date")


def daily_revenue_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue for every calendar day between the first and last sale day (0.00 without sales)."""
    return series.daily_revenue_filled(_daily(spark, folder))


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday (Monday 0), day of month and weekend flag of each sale day."""
    days = _daily(spark, folder).select("Date")
    return series.with_calendar_features(days)


def rolling_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-row rolling mean of daily revenue, the day itself included."""
    return series.with_rolling_mean(_daily(spark, folder))


def rolling_mean_leak_free(spark: SparkSession, folder: str) -> DataFrame:
    """Mean revenue of the seven rows before each day, the day itself excluded."""
    return series.with_rolling_mean(
        _daily(spark, folder), include_current=False, name="Rolling_Mean_7d_Prior"
    )


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue seven and fourteen rows earlier, next to each day."""
    return series.lag_features(_daily(spark, folder))


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The forecaster's feature table, one row per sale day."""
    return _features(spark, folder)


def latest_days(spark: SparkSession, folder: str) -> DataFrame:
    """The five latest days of the feature table, oldest first."""
    return series.latest_days(_features(spark, folder))


def chronological_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each day tagged 'train' or 'test'; the latest fifth (rounded up) is held out."""
    return series.chronological_split(_daily(spark, folder)).select("Date", "Revenue", "Split")


def future_features(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows of the seven days after the series ends."""
    return series.future_features(_features(spark, folder))


def series_end_state(spark: SparkSession, folder: str) -> DataFrame:
    """Last date, last day index and the rolling mean on the last day."""
    return series.series_end_state(_features(spark, folder))


def rolling_mean_as_forecast_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout MAE and R² with the day's rolling mean standing in as the prediction."""
    split = series.chronological_split(_features(spark, folder))
    return regression_metrics(
        split.where(F.col("Split") == "test"), label="Revenue", prediction="Rolling_Mean_7d"
    )


def forecast_postprocess(spark: SparkSession, folder: str) -> DataFrame:
    """Floor at zero and round to cents a signed stand-in prediction (Revenue - rolling mean)."""
    features = _features(spark, folder)
    raw = (F.col("Revenue").cast("double") - F.col("Rolling_Mean_7d")).alias("raw")
    return features.select("Date", raw).select(
        "Date", "raw", cents_half_even(floor_at_zero("raw")).alias("Predicted_Revenue_TL")
    )


def rolling_mean_timeline(spark: SparkSession, folder: str, horizon: int = 7) -> DataFrame:
    """History plus seven days at the last rolling mean (a stand-in forecast), with the boundary."""
    features = _features(spark, folder)
    ahead = series.future_features(features, horizon).select(
        "Date", F.col("Rolling_Mean_7d").alias("Value")
    )
    return series.forecast_timeline(features.select("Date", "Revenue"), ahead)


def category_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per category and calendar day with sales."""
    sales = read_sales_archive(spark, folder).select("Category", "InvoiceDate", "Revenue")
    return series.daily_revenue(sales, keys=["Category"])


def category_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The forecaster's features within each category's own series."""
    return series.feature_table(category_daily_revenue(spark, folder), keys=["Category"])


# The same results as DuckDB SQL (tables as views under their names), for the tests.
# Monday is 0: DuckDB's isodow counts Monday 1 .. Sunday 7.

DAILY_REVENUE_SQL = """
SELECT CAST(InvoiceDate AS DATE) AS Date, CAST(SUM(Revenue) AS DECIMAL(28,2)) AS Revenue
FROM sales_archive GROUP BY 1 ORDER BY 1
"""

FEATURE_TABLE_SQL = f"""
SELECT Date, Revenue,
       CAST(isodow(Date) - 1 AS INTEGER) AS Day_of_Week,
       CAST(day(Date) AS INTEGER) AS Day_of_Month,
       CAST(CASE WHEN isodow(Date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS Is_Weekend,
       CAST(SUM(Revenue) OVER (ORDER BY Date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DOUBLE)
         / COUNT(Revenue) OVER (ORDER BY Date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS Rolling_Mean_7d,
       CAST(row_number() OVER (ORDER BY Date) - 1 AS BIGINT) AS Day_Index
FROM ({DAILY_REVENUE_SQL}) daily
"""

DAILY_REVENUE_FILLED_SQL = f"""
WITH daily AS ({DAILY_REVENUE_SQL}),
days AS (
  SELECT CAST(d AS DATE) AS Date
  FROM (SELECT MIN(Date) lo, MAX(Date) hi FROM daily) b,
       generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) g(d))
SELECT days.Date, CAST(COALESCE(daily.Revenue, 0) AS DECIMAL(28,2)) AS Revenue,
       daily.Date IS NOT NULL AS has_sales
FROM days LEFT JOIN daily ON days.Date = daily.Date
"""

CALENDAR_FEATURES_SQL = f"""
SELECT Date, Day_of_Week, Day_of_Month, Is_Weekend FROM ({FEATURE_TABLE_SQL}) f
"""

ROLLING_MEAN_SQL = f"""
SELECT Date, Revenue, Rolling_Mean_7d FROM ({FEATURE_TABLE_SQL}) f
"""

ROLLING_MEAN_LEAK_FREE_SQL = f"""
SELECT Date, Revenue,
       CASE WHEN COUNT(Revenue) OVER w > 0
            THEN CAST(SUM(Revenue) OVER w AS DOUBLE) / COUNT(Revenue) OVER w END AS Rolling_Mean_7d_Prior
FROM ({DAILY_REVENUE_SQL}) daily
WINDOW w AS (ORDER BY Date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
"""

LAG_FEATURES_SQL = f"""
SELECT Date, Revenue,
       lag(Revenue, 7) OVER (ORDER BY Date) AS Lag_7,
       lag(Revenue, 14) OVER (ORDER BY Date) AS Lag_14
FROM ({DAILY_REVENUE_SQL}) daily
"""

LATEST_DAYS_SQL = f"""
SELECT * FROM (SELECT * FROM ({FEATURE_TABLE_SQL}) f ORDER BY Date DESC LIMIT 5) ORDER BY Date
"""

CHRONOLOGICAL_SPLIT_SQL = f"""
SELECT Date, Revenue,
       CASE WHEN row_number() OVER (ORDER BY Date) <= COUNT(*) OVER () - (COUNT(*) OVER () + 4) // 5
            THEN 'train' ELSE 'test' END AS Split
FROM ({DAILY_REVENUE_SQL}) daily
"""

SERIES_END_STATE_SQL = f"""
SELECT MAX(Date) AS last_date, MAX(Day_Index) AS last_index,
       arg_max(Rolling_Mean_7d, Date) AS last_rolling_mean
FROM ({FEATURE_TABLE_SQL}) f
"""

FUTURE_FEATURES_SQL = f"""
WITH e AS ({SERIES_END_STATE_SQL}),
f AS (SELECT CAST(e.last_date + CAST(h AS INTEGER) AS DATE) AS Date, e.last_rolling_mean AS Rolling_Mean_7d,
             CAST(e.last_index + h AS BIGINT) AS Day_Index
      FROM e, generate_series(1, 7) g(h))
SELECT Date, CAST(isodow(Date) - 1 AS INTEGER) AS Day_of_Week, CAST(day(Date) AS INTEGER) AS Day_of_Month,
       CAST(CASE WHEN isodow(Date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS Is_Weekend,
       Rolling_Mean_7d, Day_Index
FROM f
"""

ROLLING_MEAN_METRICS_SQL = f"""
WITH f AS ({FEATURE_TABLE_SQL}),
t AS (SELECT CAST(Revenue AS DOUBLE) AS y, Rolling_Mean_7d AS p,
             row_number() OVER (ORDER BY Date) AS rn, COUNT(*) OVER () AS n FROM f),
h AS (SELECT * FROM t WHERE rn > n - (n + 4) // 5),
s AS (SELECT COUNT(*) AS n, AVG(ABS(y - p)) AS mae, SUM((y - p) * (y - p)) AS sse,
             var_pop(y) * COUNT(*) AS sst FROM h)
SELECT mae AS MAE,
       CASE WHEN n = 1 THEN CAST('NaN' AS DOUBLE)
            WHEN sst = 0 THEN CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sse / sst END AS R2
FROM s
"""

FORECAST_POSTPROCESS_SQL = f"""
SELECT Date, raw, round_even(greatest(raw, 0.0) * 100, 0) / 100 AS Predicted_Revenue_TL
FROM (SELECT Date, CAST(Revenue AS DOUBLE) - Rolling_Mean_7d AS raw FROM ({FEATURE_TABLE_SQL}) f)
"""

ROLLING_MEAN_TIMELINE_SQL = f"""
WITH f AS ({FEATURE_TABLE_SQL}), e AS ({SERIES_END_STATE_SQL})
SELECT Date, CAST(Revenue AS DOUBLE) AS Value, 'history' AS Series, e.last_date AS Forecast_Start
FROM f, e
UNION ALL
SELECT CAST(e.last_date + CAST(h AS INTEGER) AS DATE), e.last_rolling_mean, 'forecast', e.last_date
FROM e, generate_series(1, 7) g(h)
"""

CATEGORY_DAILY_REVENUE_SQL = """
SELECT Category, CAST(InvoiceDate AS DATE) AS Date, CAST(SUM(Revenue) AS DECIMAL(28,2)) AS Revenue
FROM sales_archive GROUP BY Category, 2
"""

CATEGORY_FEATURE_TABLE_SQL = f"""
SELECT Category, Date, Revenue,
       CAST(isodow(Date) - 1 AS INTEGER) AS Day_of_Week,
       CAST(day(Date) AS INTEGER) AS Day_of_Month,
       CAST(CASE WHEN isodow(Date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS Is_Weekend,
       CAST(SUM(Revenue) OVER w AS DOUBLE) / COUNT(Revenue) OVER w AS Rolling_Mean_7d,
       CAST(row_number() OVER (PARTITION BY Category ORDER BY Date) - 1 AS BIGINT) AS Day_Index
FROM ({CATEGORY_DAILY_REVENUE_SQL}) daily
WINDOW w AS (PARTITION BY Category ORDER BY Date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""
