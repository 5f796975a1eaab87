"""The daily revenue series and the forecaster's features.

Only :func:`daily_revenue` touches line-level data: a partial/final hash
aggregate per calendar day (and key).  Everything after it has one row per day
and key, so its size follows the calendar, not the number of receipts.  Series
windows are partitioned by the series keys; the single, unkeyed series runs its
window in one task, which is bounded by the number of days (about 730 for two
years of sales) at any data volume.

Windows count rows, not calendar days: a gap in the dates neither shortens the
rolling mean nor skips a day index.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kasa.functions.calendar import day_of_month, day_of_week, is_weekend
from kasa.schema import MONEY_SUM


def _keys(keys: Sequence[str] | str | None) -> list[str]:
    if keys is None:
        return []
    return [keys] if isinstance(keys, str) else list(keys)


def series_window(keys: Sequence[str] = ()) -> WindowSpec:
    """Rows of one series in date order."""
    window = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return window.orderBy("Date")


def daily_revenue(
    sales: DataFrame,
    keys: Sequence[str] = (),
    date_col: str = "InvoiceDate",
    value_col: str = "Revenue",
) -> DataFrame:
    """Revenue per calendar day (and key); days without sales have no row.

    The time of day is dropped with no time-zone shift (timestamp_ntz -> date).
    """
    keys = _keys(keys)
    return sales.groupBy(*keys, F.to_date(date_col).alias("Date")).agg(
        F.sum(value_col).cast(MONEY_SUM).alias("Revenue")
    )


def daily_revenue_filled(daily: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last sale day; days without sales get 0.00.

    Each day is followed by the empty days up to the next one, so the series is
    read once and no join is needed.
    """
    next_day = F.lead("Date").over(series_window([]))
    last = F.coalesce(F.date_add(next_day, -1), F.col("Date"))
    days = daily.select("Date", "Revenue", last.alias("last")).select(
        F.explode(F.sequence("Date", "last", F.expr("INTERVAL 1 DAY"))).alias("day"), "Date", "Revenue"
    )
    has_sales = F.col("day") == F.col("Date")
    return days.select(
        F.col("day").alias("Date"),
        F.when(has_sales, F.col("Revenue")).otherwise(0).cast(MONEY_SUM).alias("Revenue"),
        has_sales.alias("has_sales"),
    )


def with_calendar_features(df: DataFrame, date_col: str = "Date") -> DataFrame:
    """Add Day_of_Week (Monday 0), Day_of_Month and Is_Weekend (Saturday or Sunday)."""
    return df.withColumns(
        {
            "Day_of_Week": day_of_week(date_col),
            "Day_of_Month": day_of_month(date_col),
            "Is_Weekend": is_weekend(date_col),
        }
    )


def rolling_mean(value: str, window: WindowSpec) -> Column:
    """Mean of ``value`` over the window frame, null over an empty frame.

    The decimal sum is turned into a double before dividing, which keeps every
    digit of the exact sum (a decimal average would round to six places).
    """
    total = F.sum(value).over(window)
    count = F.count(value).over(window)
    return F.when(count > 0, total.cast("double") / count)


def with_rolling_mean(
    df: DataFrame,
    keys: Sequence[str] = (),
    rows: int = 7,
    include_current: bool = True,
    name: str = "Rolling_Mean_7d",
) -> DataFrame:
    """Mean Revenue of the current row and up to ``rows - 1`` earlier rows.

    With ``include_current=False`` the frame is the ``rows`` rows before the
    current one, so the feature no longer contains the day's own label.
    """
    if rows < 1:
        raise ValueError("rows must be at least 1")
    base = series_window(_keys(keys))
    frame = base.rowsBetween(-(rows - 1), 0) if include_current else base.rowsBetween(-rows, -1)
    return df.withColumn(name, rolling_mean("Revenue", frame))


def with_day_index(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Zero-based position of each row in date order within its series."""
    return df.withColumn(
        "Day_Index", (F.row_number().over(series_window(_keys(keys))) - 1).cast("bigint")
    )


def feature_table(daily: DataFrame, keys: Sequence[str] = (), leak_free: bool = False) -> DataFrame:
    """One row per day: Revenue, calendar features, seven-row rolling mean, day index.

    By default the rolling mean includes the day's own revenue, as the
    forecaster has always computed it, so the feature contains the label.
    With ``leak_free`` it is the mean of the seven rows before the day (null
    on the first day, which the model then leaves out).
    """
    keys = _keys(keys)
    window = series_window(keys)
    frame = window.rowsBetween(-7, -1) if leak_free else window.rowsBetween(-6, 0)
    features = with_calendar_features(daily).withColumns(
        {
            "Rolling_Mean_7d": rolling_mean("Revenue", frame),
            "Day_Index": (F.row_number().over(window) - 1).cast("bigint"),
        }
    )
    return features.select(
        *keys,
        "Date",
        "Revenue",
        "Day_of_Week",
        "Day_of_Month",
        "Is_Weekend",
        "Rolling_Mean_7d",
        "Day_Index",
    )


def lag_features(daily: DataFrame, lags: Sequence[int] = (7, 14), keys: Sequence[str] = ()) -> DataFrame:
    """Revenue ``lag`` rows earlier as Lag_<lag>; null where no such row exists."""
    window = series_window(_keys(keys))
    return daily.withColumns({f"Lag_{n}": F.lag("Revenue", n).over(window) for n in lags})


def latest_days(features: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the latest dates, oldest first."""
    return features.orderBy(F.col("Date").desc()).limit(n).orderBy("Date")


def _ceil_fraction(n: Column, fraction: Fraction) -> Column:
    """ceil(n * fraction) in exact integer arithmetic (0.2 * 30 is 6, not 6.000000000000001)."""
    return F.floor((n * fraction.numerator + (fraction.denominator - 1)) / fraction.denominator)


def _too_short(days: Column) -> Column:
    message = F.concat(F.lit("a chronological split needs at least two days, got "), days.cast("string"))
    return F.raise_error(message).cast("string")


def chronological_split(
    series: DataFrame, test_fraction: float = 0.2, keys: Sequence[str] = ()
) -> DataFrame:
    """Tag each row 'train' or 'test': the latest ceil(fraction * n) rows are held out.

    No shuffling, so every training date precedes every test date.  A series
    where either side would be empty fails the job when the tag is computed; an
    unkeyed series also does so without any row.
    """
    fraction = Fraction(str(test_fraction))
    if not 0 < fraction < 1:
        raise ValueError("test_fraction must lie strictly between 0 and 1")
    keys = _keys(keys)
    whole = Window.partitionBy(*keys) if keys else Window.partitionBy()
    n = F.count(F.lit(1)).over(whole)
    position = F.row_number().over(series_window(keys))
    held_out = _ceil_fraction(n, fraction)
    split = (
        F.when((n - held_out < 1) | (held_out < 1), _too_short(n))
        .when(position <= n - held_out, F.lit("train"))
        .otherwise(F.lit("test"))
    )
    tagged = series.withColumn("Split", split)
    if keys:
        return tagged
    # No row, no tag: an empty series is noticed by counting, in a branch that adds no rows.
    count = series.agg(F.count("Revenue").alias("n")) if "Revenue" in series.columns else series.agg(F.count(F.lit(1)).alias("n"))
    noticed = count.where(F.when(F.col("n") < 1, _too_short(F.col("n")).cast("boolean")).otherwise(F.lit(False)))
    nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in series.schema if f.name != "Split"]
    return tagged.unionByName(noticed.select(*nothing, _too_short(F.col("n")).alias("Split")))


def series_end_state(features: DataFrame, keys: Sequence[str] = (), leak_free: bool = False) -> DataFrame:
    """Where each series ends: last date, last day index and the rolling mean on the last day.

    With ``leak_free`` the rolling mean returned is the one the next day
    would get: the mean revenue of the last seven rows.
    """
    keys = _keys(keys)
    if leak_free:
        newest_first = Window.partitionBy(*keys).orderBy(F.col("Date").desc()) if keys else Window.orderBy(
            F.col("Date").desc()
        )
        recent = features.withColumn("_newest", F.row_number().over(newest_first)).where(F.col("_newest") <= 7)
        return recent.groupBy(*keys).agg(
            F.max("Date").alias("last_date"),
            F.max("Day_Index").cast("bigint").alias("last_index"),
            (F.sum("Revenue").cast("double") / F.count("Revenue")).alias("last_rolling_mean"),
        )
    return features.groupBy(*keys).agg(
        F.max("Date").alias("last_date"),
        F.max("Day_Index").cast("bigint").alias("last_index"),
        F.max_by("Rolling_Mean_7d", "Date").alias("last_rolling_mean"),
    )


def future_features(
    features: DataFrame, horizon: int = 7, keys: Sequence[str] = (), leak_free: bool = False
) -> DataFrame:
    """Feature rows for the ``horizon`` calendar days after each series ends.

    The rolling mean is frozen at its value on the last day (the forecast is
    not recursive) and the day index continues.  The horizon is exploded from
    each series' end-state row, so no join is needed.
    """
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    keys = _keys(keys)
    end = series_end_state(features, keys, leak_free)
    steps = end.select(
        *keys,
        "last_date",
        "last_index",
        "last_rolling_mean",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"),
    )
    future = steps.select(
        *keys,
        F.date_add("last_date", F.col("h")).alias("Date"),
        F.col("last_rolling_mean").alias("Rolling_Mean_7d"),
        (F.col("last_index") + F.col("h")).cast("bigint").alias("Day_Index"),
    )
    return with_calendar_features(future).select(
        *keys, "Date", "Day_of_Week", "Day_of_Month", "Is_Weekend", "Rolling_Mean_7d", "Day_Index"
    )


def forecast_timeline(history: DataFrame, forecast: DataFrame, value_col: str = "Value") -> DataFrame:
    """History and forecast on one date axis, with the forecast boundary on every row.

    ``history`` has Date and Revenue; ``forecast`` has Date and ``value_col``.
    Forecast_Start is the last history date.  The window spans the timeline
    itself: one row per day of history plus the horizon.
    """
    past = history.select(
        "Date", F.col("Revenue").cast("double").alias("Value"), F.lit("history").alias("Series")
    )
    ahead = forecast.select(
        "Date", F.col(value_col).cast("double").alias("Value"), F.lit("forecast").alias("Series")
    )
    boundary = F.max(F.when(F.col("Series") == "history", F.col("Date"))).over(Window.partitionBy())
    return past.unionByName(ahead).withColumn("Forecast_Start", boundary)
