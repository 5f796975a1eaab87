"""Comparing upgrades of the forecaster on the same holdout, none of which sees the day's own revenue."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kasa.functions.calendar import is_fixed_holiday
from kasa.operators.evaluation import regression_metrics
from kasa.operators.forecast import ForestSettings, forest, model_rows
from kasa.operators.series import chronological_split, feature_table, lag_features
from kasa.schema import FEATURES

LAGS = (7, 14)
LAG_COLUMNS = [f"Lag_{n}" for n in LAGS]

# What each candidate learns from.
CANDIDATES = {
    "forest": FEATURES,
    "forest_lags": [*FEATURES, *LAG_COLUMNS],
    "forest_holidays": [*FEATURES, "Is_Holiday"],
    "boosted_trees": FEATURES,
}


def boosted_trees(seed: int = 42) -> GBTRegressor:
    """Shallow boosted trees; many small steps suit a series of some hundred days."""
    return GBTRegressor(labelCol="label", maxIter=40, maxDepth=3, stepSize=0.1, seed=seed)


def forecaster_comparison(daily: DataFrame, settings: ForestSettings = ForestSettings()) -> DataFrame:
    """Holdout MAE and R² of each candidate on a daily series (Date, Revenue), the best one marked.

    All candidates learn from the same days, from the first with every lag to the
    last before the holdout; without such a day the comparison fails.
    Last_Week_MAE is the error of repeating the revenue seven rows earlier.
    """
    features = lag_features(feature_table(daily, leak_free=True), LAGS).withColumn("Is_Holiday", is_fixed_holiday("Date"))
    # One row per day, dealt by a hash and sorted, so that seeded models are repeatable.
    split = chronological_split(features).repartition(settings.series_partitions, "Date").sortWithinPartitions("Date").cache()
    try:
        train = split.where((F.col("Split") == "train") & (F.col("Day_Index") >= max(LAGS)))
        if train.isEmpty():
            raise ValueError(f"the comparison needs training days after the first {max(LAGS)}")

        def predictions(name: str) -> DataFrame:
            estimator = boosted_trees(settings.seed) if name == "boosted_trees" else forest(settings, daily.sparkSession)
            model = estimator.fit(model_rows(train, CANDIDATES[name]))
            held_out = model_rows(split.where(F.col("Split") == "test"), CANDIDATES[name])
            return model.transform(held_out).select(F.lit(name).alias("Candidate"), "label", "prediction", "Lag_7")

        with ThreadPoolExecutor(max_workers=len(CANDIDATES)) as pool:
            first, *others = pool.map(predictions, CANDIDATES)
        for other in others:
            first = first.unionByName(other)
        scores = regression_metrics(first, keys=["Candidate"])
        last_week = regression_metrics(first, prediction="Lag_7", keys=["Candidate"])
        compared = scores.join(last_week.select("Candidate", F.col("MAE").alias("Last_Week_MAE")), "Candidate")
        # Four rows of scores; they are taken now, before the cached days are released.
        best = F.row_number().over(Window.orderBy("MAE", "Candidate")) == 1
        result = compared.withColumn("Best", best)
        return daily.sparkSession.createDataFrame(result.collect(), result.schema)
    finally:
        split.unpersist()
