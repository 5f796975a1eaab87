"""Forecasts a week ahead from revenue that is already known a week before: ranges, and categories that add up.

Every feature of a day comes from revenue at least seven rows, so at least seven
days, earlier.  A held-out day is therefore forecast exactly as a coming day is,
and its error tells how far off the coming days may be.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kasa.functions.numeric import floor_at_zero
from kasa.operators.evaluation import regression_metrics
from kasa.operators.forecast import ForestSettings, forest, model_rows
from kasa.operators.series import rolling_mean, series_window, with_calendar_features, with_day_index
from kasa.schema import MONEY_SUM

HORIZON = 7
INPUTS = ["Day_of_Week", "Day_of_Month", "Is_Weekend", "Lag_7", "Mean_Week", "Mean_Month"]
# Days whose forecast errors set the width of a range: about a season.
ERROR_DAYS = 91
SERIES = ["Level", "Category"]


def known_features(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add what is known seven days ahead: the calendar, and revenue seven and more rows earlier."""
    window = series_window(keys)
    return with_day_index(with_calendar_features(daily), keys).withColumns(
        {
            "Lag_7": F.lag("Revenue", HORIZON).over(window).cast("double"),
            "Mean_Week": rolling_mean("Revenue", window.rowsBetween(-HORIZON - 6, -HORIZON)),
            "Mean_Month": rolling_mean("Revenue", window.rowsBetween(-HORIZON - 27, -HORIZON)),
        }
    )


def _predict(train: DataFrame, rows: DataFrame, partitions: int, settings: ForestSettings, keys: Sequence[str] = ()) -> DataFrame:
    """``rows`` with ``Predicted`` revenue, from a forest fitted on ``train``."""
    # Dealt by a hash and sorted, so that the seeded forest is repeatable.
    layout = model_rows(train, INPUTS).repartition(partitions, *keys, "Date").sortWithinPartitions(*keys, "Date")
    model = forest(settings, train.sparkSession).fit(layout)
    # The coming days have no revenue yet, which must not leave them out.
    predicted = model.transform(model_rows(rows.withColumnRenamed("Revenue", "Actual"), INPUTS))
    return predicted.select(*keys, "Date", "Day_Index", F.col("Actual").alias("Revenue"), floor_at_zero("prediction").alias("Predicted"))


def _held_out(days: int, fraction: float) -> int:
    share = Fraction(str(fraction))
    return -(-days * share.numerator // share.denominator)


def forecast_ranges(
    daily: DataFrame, settings: ForestSettings = ForestSettings(), coverage: float = 0.8, test_fraction: float = 0.2
) -> DataFrame:
    """A forecast and a range for each held-out day and the seven days after the series (Date, Revenue).

    The range holds the day's revenue with probability ``coverage``.  Its ends are
    the forecast times quantiles of revenue over forecast, taken from the forecasts
    of earlier days that were made without knowing them.  Three forests are fitted:
    for the days before the holdout, which only supply such errors, for the holdout
    and for the coming days.  A series too short for that fails.
    """
    last = F.max("Date").alias("last")
    coming = daily.agg(last).select(
        F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", HORIZON))).alias("Date"), F.lit(None).cast(MONEY_SUM).alias("Revenue")
    )
    rows = known_features(daily.select("Date", "Revenue").unionByName(coming)).cache()
    try:
        days = rows.where(F.col("Revenue").isNotNull()).count()
        held_out = _held_out(days, test_fraction)
        test = days - held_out
        errors = test - held_out
        if held_out < HORIZON or errors < 3 * HORIZON:
            raise ValueError(f"forecast ranges need a longer series than {days} days")

        def stage(bounds: tuple[int, int]) -> DataFrame:
            start, end = bounds
            # Whoever forecasts a past day a week ahead has not seen the week before it.
            known = days if start == days else start - HORIZON + 1
            part = rows.where(F.col("Day_Index").between(start, end - 1))
            return _predict(rows.where(F.col("Day_Index") < known), part, settings.series_partitions, settings)

        with ThreadPoolExecutor(max_workers=3) as pool:
            earlier, holdout, future = pool.map(stage, [(errors, test), (test, days), (days, days + HORIZON)])
        predicted = earlier.unionByName(holdout).unionByName(future)
        # One row per day, so this window is bounded by the calendar.
        seen = series_window().rowsBetween(-HORIZON - ERROR_DAYS + 1, -HORIZON)
        off = F.when(F.col("Predicted") > 0, F.col("Revenue").cast("double") / F.col("Predicted"))
        tail = (1 - coverage) / 2
        ranged = predicted.withColumn("off", off).withColumns(
            {"low": F.percentile("off", F.lit(tail)).over(seen), "high": F.percentile("off", F.lit(1 - tail)).over(seen)}
        )
        result = ranged.where(F.col("Day_Index") >= test).select(
            F.when(F.col("Day_Index") < days, "holdout").otherwise("forecast").alias("Part"),
            "Date",
            F.col("Revenue").cast(MONEY_SUM).alias("Revenue"),
            F.col("Predicted").alias("Predicted_Revenue_TL"),
            (F.col("Predicted") * F.least(F.col("low"), F.lit(1.0))).alias("Lower"),
            (F.col("Predicted") * F.greatest(F.col("high"), F.lit(1.0))).alias("Upper"),
        )
        # One row per day; they are taken now, before the cached days are released.
        return daily.sparkSession.createDataFrame(result.collect(), result.schema)
    finally:
        rows.unpersist()


def every_day(daily: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Revenue of the total and of each category on every day, and the coming days without revenue.

    ``daily`` has Category, Date and Revenue.  Days without sales have zero revenue.
    A null category is one of its own.
    """
    levels = daily.select(F.lit("category").alias("Level"), "Category", "Date", "Revenue").unionByName(
        daily.select(F.lit("total").alias("Level"), F.lit(None).cast("string").alias("Category"), "Date", "Revenue")
    )
    first, last = daily.agg(F.min("Date"), F.max("Date")).first()
    if first is None:
        raise ValueError("a forecast needs at least one day of sales")
    dates = F.sequence(F.lit(first), F.date_add(F.lit(last), horizon))
    blank = levels.select(*SERIES).distinct().select(*SERIES, F.explode(dates).alias("Date")).select(
        "*", F.when(F.col("Date") <= F.lit(last), F.lit(0)).cast(MONEY_SUM).alias("Revenue")
    )
    return levels.unionByName(blank).groupBy(*SERIES, "Date").agg(F.sum("Revenue").cast(MONEY_SUM).alias("Revenue"))


def reconcile(predicted: DataFrame, highest: float) -> DataFrame:
    """Adjust each date's ``Predicted`` revenue by least squares so that the categories add up to the total.

    Squared changes are weighted by one over the forecast.  The total then becomes
    the harmonic mean of its own forecast and the sum of the categories, at most
    ``highest``, and the categories keep their proportions.  They are cut to whole
    cents, whose sum is the total.  A date holds one row per category name.
    """
    date = Window.partitionBy("Date").orderBy(*SERIES).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    category = F.col("Level") == "category"
    parts = F.sum(F.when(category, F.col("Predicted"))).over(date)
    total = F.max(F.when(~category, F.col("Predicted"))).over(date)
    share = F.least(2 * F.col("total") / (F.col("parts") + F.col("total")), F.lit(float(highest)) / F.col("parts"))
    cents = F.when(F.col("parts") > 0, F.floor(F.col("Predicted") * share * 100)).otherwise(0).cast("decimal(28,0)")
    adjusted = predicted.withColumns({"parts": parts, "total": total}).withColumn("cents", F.when(category, cents))
    summed = F.coalesce(F.col("cents"), F.sum("cents").over(date))
    return adjusted.withColumn("Adjusted", (summed / 100).cast(MONEY_SUM)).drop("parts", "total", "cents")


def reconciled_forecast(
    daily: DataFrame, settings: ForestSettings = ForestSettings(), test_fraction: float = 0.2
) -> tuple[DataFrame, DataFrame]:
    """Seven-day forecasts of the total and of every category that add up, and their holdout errors.

    ``daily`` has Category, Date and Revenue.  One forest learns the total, another
    all categories.  The second table has the mean absolute error of each level on
    the latest fifth of the days, before and after the adjustment.  ``daily`` is
    read several times: pass a stored table.
    """
    rows = known_features(every_day(daily), SERIES).cache()
    try:
        total = rows.where((F.col("Level") == "total") & F.col("Revenue").isNotNull())
        days, highest = total.agg(F.count(F.lit(1)), F.max("Revenue")).first()
        test = days - _held_out(days, test_fraction)
        if test <= 2 * HORIZON:
            raise ValueError(f"a reconciled forecast needs a longer series than {days} days")

        def stage(job: tuple[str, int, int, int]) -> DataFrame:
            level, known, start, end = job
            series = rows.where(F.col("Level") == level)
            partitions = settings.series_partitions if level == "total" else settings.pooled_partitions
            part = series.where(F.col("Day_Index").between(start, end - 1))
            return _predict(series.where(F.col("Day_Index") < known), part, partitions, settings, SERIES)

        spans = [(test - HORIZON + 1, test, days), (days, days, days + HORIZON)]
        with ThreadPoolExecutor(max_workers=4) as pool:
            held_total, held_parts, next_total, next_parts = pool.map(stage, [(level, *span) for span in spans for level in ("total", "category")])
        held_out = reconcile(held_total.unionByName(held_parts), highest)
        before = regression_metrics(held_out, label="Revenue", prediction="Predicted", keys=["Level"])
        after = regression_metrics(held_out, label="Revenue", prediction="Adjusted", keys=["Level"])
        errors = before.select("Level", F.col("MAE").alias("MAE_Before")).join(after.select("Level", F.col("MAE").alias("MAE_After")), "Level")
        forecast = reconcile(next_total.unionByName(next_parts), highest).select(*SERIES, "Date", F.col("Adjusted").alias("Predicted_Revenue_TL"))
        # Two rows of errors, and seven per category name; taken before the cached days are released.
        spark = daily.sparkSession
        return spark.createDataFrame(forecast.collect(), forecast.schema), spark.createDataFrame(errors.collect(), errors.schema)
    finally:
        rows.unpersist()
