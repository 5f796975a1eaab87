"""Random-forest revenue forecasting with MLlib.

The forecaster learns daily revenue from five features (weekday, day of
month, weekend flag, seven-row rolling mean, day index), is scored on a
chronological holdout of the latest fifth of the days, is refit on every day,
and predicts the coming days from calendar features, the last rolling mean
(frozen) and the continued day index.  Forecasts are floored at zero and
rounded to cents, ties to even.

Two facts to keep in mind when reading the scores: the rolling mean includes
the day's own revenue (the label), so holdout scores flatter the model; and a
forest averages training labels, so forecasts stay inside the historical range.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kasa.functions.numeric import cents_half_even, floor_at_zero
from kasa.operators.evaluation import regression_metrics
from kasa.operators.series import (
    chronological_split,
    daily_revenue,
    feature_table,
    forecast_timeline,
    future_features,
)
from kasa.schema import FEATURES


@dataclass(frozen=True)
class ForestSettings:
    """Random-forest settings; the defaults are the forecaster's."""

    num_trees: int = 200
    max_depth: int = 10
    seed: int = 42
    # Every feature is considered at each split (MLlib's "auto" would take a third).
    feature_subset: str = "all"
    max_bins: int = 32
    # Upper bound of the node statistics each training task holds per pass;
    # more memory means fewer passes.  The bound actually used is sized from
    # the executors' heap and task slots (see node_stats_budget_mb).
    max_memory_mb: int = 1024
    # Keep each row's current node between passes instead of recomputing it.
    cache_node_ids: bool = True
    # Partitions of the training rows.  They are dealt by a hash of their key
    # and sorted, so the same rows always lie alike: the seeded bootstrap draws
    # per partition.
    series_partitions: int = 4
    pooled_partitions: int = 8


def _megabytes(size: str) -> float:
    units = {"k": 1 / 1024, "m": 1.0, "g": 1024.0, "t": 1024.0 * 1024.0}
    size = size.strip().lower().removesuffix("b")
    if size and size[-1] in units:
        return float(size[:-1]) * units[size[-1]]
    return float(size) / (1024 * 1024)


def node_stats_budget_mb(spark: SparkSession, settings: ForestSettings = ForestSettings()) -> int:
    """Per-task node-statistics budget that fits the heap when every task slot trains at once.

    MLlib gives each training task its own ``maxMemoryInMB`` of statistics, so
    the budget is a quarter of the executor heap shared by the executor's task
    slots (the driver's heap and all cores in local mode), capped by the
    settings and at least 32 MB.
    """
    context = spark.sparkContext
    conf = context.getConf()
    if context.master.startswith("local"):
        heap = _megabytes(conf.get("spark.driver.memory", "1g"))
        slots = context.defaultParallelism
    else:
        heap = _megabytes(conf.get("spark.executor.memory", "1g"))
        # Unset executor cores can mean every core of the worker; assume eight then.
        cores = int(conf.get("spark.executor.cores", "8"))
        slots = max(1, cores // int(conf.get("spark.task.cpus", "1")))
    return int(max(32, min(settings.max_memory_mb, heap / 4 / max(1, slots))))


def forest(
    settings: ForestSettings = ForestSettings(),
    spark: SparkSession | None = None,
) -> RandomForestRegressor:
    """The MLlib estimator for ``settings`` (bootstrap samples, variance impurity)."""
    spark = spark or SparkSession.active()
    return RandomForestRegressor(
        featuresCol="features",
        labelCol="label",
        predictionCol="prediction",
        numTrees=settings.num_trees,
        maxDepth=settings.max_depth,
        seed=settings.seed,
        featureSubsetStrategy=settings.feature_subset,
        maxBins=settings.max_bins,
        maxMemoryInMB=node_stats_budget_mb(spark, settings),
        cacheNodeIds=settings.cache_node_ids,
        bootstrap=True,
    )


def model_rows(features: DataFrame, inputs: Sequence[str] = FEATURES) -> DataFrame:
    """Add the model's ``features`` vector and, where Revenue exists, the double ``label``.

    Rows missing an input or the label are dropped first (none are with the
    default features; a leak-free rolling mean has none on the first day).
    """
    required = [*inputs, "Revenue"] if "Revenue" in features.columns else list(inputs)
    complete = features.dropna(subset=required)
    assembled = VectorAssembler(inputCols=list(inputs), outputCol="features").transform(complete)
    if "Revenue" in features.columns:
        assembled = assembled.withColumn("label", F.col("Revenue").cast("double"))
    return assembled


def _single_series_layout(rows: DataFrame, partitions: int) -> DataFrame:
    # One series has one row per day, so its size is bounded by the calendar.
    return rows.repartition(partitions, "Date").sortWithinPartitions("Date")


def fit_forest(rows: DataFrame, settings: ForestSettings = ForestSettings()) -> RandomForestRegressionModel:
    """Fit the forest on one series' model rows."""
    return forest(settings).fit(_single_series_layout(rows, settings.series_partitions))


def complete_rows(features: DataFrame, inputs: Sequence[str] = FEATURES) -> DataFrame:
    """Rows with every model input and the label present (all of them with the default features)."""
    return features.dropna(subset=[*inputs, "Revenue"])


def _holdout_rows(features: DataFrame, test_fraction: float) -> DataFrame:
    # Incomplete rows go before the split, so the holdout is the latest fifth of the usable days.
    days = complete_rows(features).limit(2).count()
    if days < 2:
        raise ValueError(f"a chronological split needs at least two days, got {days}")
    return model_rows(chronological_split(complete_rows(features), test_fraction))


def _predict_holdout(model: RandomForestRegressionModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows.where(F.col("Split") == "test")).select(
        "Date",
        F.col("label").alias("Revenue"),
        F.col("prediction").cast("double").alias("Prediction"),
    )


def forest_holdout(
    features: DataFrame, settings: ForestSettings = ForestSettings(), test_fraction: float = 0.2
) -> DataFrame:
    """Train on the earlier days and predict the held-out latest days.

    Output: Date, Revenue (the label as double), Prediction (the mean of the
    trees, neither floored nor rounded).
    """
    rows = _holdout_rows(features, test_fraction)
    model = fit_forest(rows.where(F.col("Split") == "train"), settings)
    return _predict_holdout(model, rows)


def holdout_metrics(holdout: DataFrame) -> DataFrame:
    """MAE and R² of the holdout predictions."""
    return regression_metrics(holdout, label="Revenue", prediction="Prediction")


def finish_forecast(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Floor the model's predictions at zero and round them to cents, ties to even."""
    return predictions.select(
        *keys,
        "Date",
        cents_half_even(floor_at_zero("prediction")).alias("Predicted_Revenue_TL"),
    )


def _predict_future(
    model: RandomForestRegressionModel, features: DataFrame, horizon: int, leak_free: bool = False
) -> tuple[DataFrame, DataFrame]:
    predictions = model.transform(model_rows(future_features(features, horizon, leak_free=leak_free)))
    raw = predictions.select("Date", floor_at_zero("prediction").alias("Value"))
    return finish_forecast(predictions), raw


def forecast_from_features(
    features: DataFrame, settings: ForestSettings = ForestSettings(), horizon: int = 7
) -> tuple[DataFrame, DataFrame]:
    """Refit on every day and predict the next ``horizon`` days.

    Returns the finished forecast (Date, Predicted_Revenue_TL) and the raw
    predictions floored but unrounded (Date, Value) for the timeline.
    """
    model = fit_forest(model_rows(features), settings)
    return _predict_future(model, features, horizon)


@dataclass
class ForecastRun:
    """Everything the forecasting command produces."""

    features: DataFrame
    holdout: DataFrame
    metrics: DataFrame
    forecast: DataFrame
    timeline: DataFrame


def run_forecast(
    sales: DataFrame,
    settings: ForestSettings = ForestSettings(),
    horizon: int = 7,
    test_fraction: float = 0.2,
    leak_free: bool = False,
) -> ForecastRun:
    """The forecasting command over sales lines (InvoiceDate, Revenue).

    Daily series -> features -> forest scored on the chronological holdout ->
    forest refit on all days -> forecast and history-plus-forecast timeline.
    With ``leak_free`` the rolling-mean feature excludes the day's own revenue.
    """
    daily = daily_revenue(sales.select("InvoiceDate", "Revenue"))
    return run_forecast_from_daily(daily, settings, horizon, test_fraction, leak_free)


def run_forecast_from_daily(
    daily: DataFrame,
    settings: ForestSettings = ForestSettings(),
    horizon: int = 7,
    test_fraction: float = 0.2,
    leak_free: bool = False,
) -> ForecastRun:
    """The forecasting command from a daily series (Date, Revenue).

    The feature table is cached because both fits and the horizon read it;
    it has one row per day.
    """
    features = feature_table(daily, leak_free=leak_free).cache()
    rows = _holdout_rows(features, test_fraction)
    # The scored model and the refit are independent: fit them as concurrent jobs.
    with ThreadPoolExecutor(max_workers=2) as pool:
        scored = pool.submit(fit_forest, rows.where(F.col("Split") == "train"), settings)
        refit = pool.submit(fit_forest, model_rows(features), settings)
        scored_model, refit_model = scored.result(), refit.result()
    holdout = _predict_holdout(scored_model, rows).cache()
    metrics = holdout_metrics(holdout)
    forecast, raw = _predict_future(refit_model, features, horizon, leak_free)
    timeline = forecast_timeline(features.select("Date", "Revenue"), raw)
    return ForecastRun(features, holdout, metrics, forecast, timeline)


def _with_key_level(features: DataFrame, train: DataFrame, key: str) -> DataFrame:
    """Add ``Key_Level``, the mean training revenue of the row's own series.

    It tells the pooled forest which series a row belongs to by one ordinary
    number, so the trees' bins don't grow with the number of series.  A series
    without training rows gets the level 0.
    """
    levels = train.groupBy(F.col(key).alias("_level_key")).agg(F.avg("Revenue").cast("double").alias("Key_Level"))
    joined = features.join(levels, F.col(key).eqNullSafe(F.col("_level_key")), "left").drop("_level_key")
    return joined.fillna(0.0, subset=["Key_Level"])


POOLED_FEATURES = [*FEATURES, "Key_Level"]


def _fit_pooled(train: DataFrame, key: str, settings: ForestSettings) -> RandomForestRegressionModel:
    """Fit one forest over all series of ``key``, each known by its level."""
    rows = model_rows(_with_key_level(train, train, key), POOLED_FEATURES)
    layout = rows.repartition(settings.pooled_partitions, key, "Date").sortWithinPartitions(key, "Date")
    return forest(settings).fit(layout)


def category_forecast(
    features: DataFrame,
    settings: ForestSettings = ForestSettings(),
    horizon: int = 7,
    key: str = "Category",
) -> DataFrame:
    """A forecast for every category from the per-category feature table.

    ``features`` is :func:`kasa.operators.series.feature_table` keyed by
    ``key`` (each category's own series, windows and day index); cache it, as
    the fit and the horizon both read it.  One pooled forest learns all
    categories at once, so the training rows stay distributed instead of one
    small fit per category.
    """
    model = _fit_pooled(features, key, settings)
    future = _with_key_level(future_features(features, horizon, keys=[key]), features, key)
    return finish_forecast(model.transform(model_rows(future, POOLED_FEATURES)), keys=[key])


def category_holdout(
    features: DataFrame,
    settings: ForestSettings = ForestSettings(),
    test_fraction: float = 0.2,
    key: str = "Category",
) -> DataFrame:
    """Score the pooled per-category forest on each category's latest days.

    Every category's series is split chronologically on its own (a category
    with fewer than two days fails the split); one pooled forest learns the
    training days of all categories.  Output: key, Date, Revenue, Prediction.
    """
    split = chronological_split(features, test_fraction, keys=[key])
    train = split.where(F.col("Split") == "train")
    model = _fit_pooled(train, key, settings)
    test = model_rows(_with_key_level(split.where(F.col("Split") == "test"), train, key), POOLED_FEATURES)
    return model.transform(test).select(
        key,
        "Date",
        F.col("label").alias("Revenue"),
        F.col("prediction").cast("double").alias("Prediction"),
    )


def category_features(sales: DataFrame, key: str = "Category") -> DataFrame:
    """The per-category feature table of sales lines (key, InvoiceDate, Revenue)."""
    daily = daily_revenue(sales.select(key, "InvoiceDate", "Revenue"), keys=[key])
    return feature_table(daily, keys=[key])


def forecast_backtest(
    features: DataFrame,
    settings: ForestSettings = ForestSettings(),
    origins: int | None = None,
    horizon: int = 7,
    step: int = 28,
    parallel_fits: int = 4,
) -> DataFrame:
    """Rolling-origin evaluation: refit at several cutoffs and score each next ``horizon`` days.

    Without ``origins`` the cutoffs go back through the whole history, every
    ``step`` rows.  Cutoff i trains on the rows before index n - horizon - step * i and
    forecasts the following calendar days exactly as the forecast does
    (frozen rolling mean, continued index).  Fits are independent, so they run
    as concurrent Spark jobs; cache ``features``, which every fit reads.
    Output: origin_date (last training day), Date, horizon_day, Revenue
    (actual, null on a day without sales), Prediction, abs_error.
    """
    if (origins is not None and origins < 1) or horizon < 1 or step < 1:
        raise ValueError("origins, horizon and step must be positive")
    n = features.count()
    cutoffs = sorted(range(n - horizon, 1, -step)[:origins])
    if not cutoffs:
        raise ValueError(f"a backtest needs more than {horizon + 1} days, got {n}")
    actual = features.select("Date", F.col("Revenue").cast("double").alias("Revenue"))

    def one_origin(cutoff: int) -> DataFrame:
        train = features.where(F.col("Day_Index") < cutoff)
        forecast, _ = forecast_from_features(train, settings, horizon)
        # The first forecast day is the day after the last training day.
        origin = F.date_add(F.min("Date").over(Window.partitionBy()), -1)
        return (
            forecast.join(actual, "Date", "left")
            .withColumn("origin_date", origin)
            .select(
                "origin_date",
                "Date",
                F.date_diff("Date", "origin_date").cast("int").alias("horizon_day"),
                "Revenue",
                F.col("Predicted_Revenue_TL").alias("Prediction"),
                F.abs(F.col("Revenue") - F.col("Predicted_Revenue_TL")).alias("abs_error"),
            )
        )

    with ThreadPoolExecutor(max_workers=max(1, parallel_fits)) as pool:
        parts = list(pool.map(one_origin, cutoffs))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
