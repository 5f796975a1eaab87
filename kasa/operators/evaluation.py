"""Holdout scores of a forecast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regression_metrics(
    df: DataFrame, label: str = "label", prediction: str = "prediction", keys: Sequence[str] = ()
) -> DataFrame:
    """MAE and R² of ``prediction`` against ``label``: one row, or one per key.

    R² = 1 - SSres / SStot about the holdout mean, so it can be negative.  With
    constant labels it is 1 for a perfect fit and 0 otherwise; with a single
    row it is NaN.  Both come from one aggregate (SStot as n * var_pop).
    """
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    stats = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(y - p)).alias("MAE"),
        F.sum((y - p) * (y - p)).alias("sse"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("sst"),
    )
    r2 = (
        F.when(F.col("n") == 0, F.lit(None).cast("double"))
        .when(F.col("n") == 1, F.lit(float("nan")))
        .when(F.col("sst") == 0, F.when(F.col("sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - F.col("sse") / F.col("sst"))
    )
    return stats.select(*keys, F.col("MAE").cast("double").alias("MAE"), r2.alias("R2"))
