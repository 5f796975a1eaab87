from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kasa.functions.numeric import cents_half_even, floor_at_zero
from kasa.operators import series
from kasa.operators.evaluation import regression_metrics

GAP_DAYS = [
    (dt.date(2023, 8, 21), 100),
    (dt.date(2023, 8, 22), 200),
    (dt.date(2023, 8, 23), 300),
    (dt.date(2023, 8, 25), 400),
    (dt.date(2023, 8, 26), 500),
    (dt.date(2023, 8, 27), 600),
    (dt.date(2023, 8, 28), 700),
    (dt.date(2023, 8, 30), 800),
    (dt.date(2023, 8, 31), 900),
]


def _daily(spark, days):
    schema = T.StructType([T.StructField("Date", T.DateType()), T.StructField("Revenue", T.DecimalType(28, 2))])
    return spark.createDataFrame([(d, Decimal(v)) for d, v in days], schema)


def test_gap_series_features(spark):
    features = series.chronological_split(series.feature_table(_daily(spark, GAP_DAYS)))
    got = [
        (r["Date"].day, r["Day_of_Week"], r["Day_of_Month"], r["Is_Weekend"], r["Rolling_Mean_7d"], r["Day_Index"], r["Split"])
        for r in features.orderBy("Date").collect()
    ]
    assert got == [
        (21, 0, 21, 0, 100.0, 0, "train"),
        (22, 1, 22, 0, 150.0, 1, "train"),
        (23, 2, 23, 0, 200.0, 2, "train"),
        (25, 4, 25, 0, 250.0, 3, "train"),
        (26, 5, 26, 1, 300.0, 4, "train"),
        (27, 6, 27, 1, 350.0, 5, "train"),
        (28, 0, 28, 0, 400.0, 6, "train"),
        (30, 2, 30, 0, 500.0, 7, "test"),
        (31, 3, 31, 0, 600.0, 8, "test"),
    ]


def test_gap_series_future_rows(spark):
    future = series.future_features(series.feature_table(_daily(spark, GAP_DAYS))).orderBy("Date").collect()
    assert [r["Date"] for r in future] == [dt.date(2023, 9, d) for d in range(1, 8)]
    assert [r["Day_of_Week"] for r in future] == [4, 5, 6, 0, 1, 2, 3]
    assert [r["Is_Weekend"] for r in future] == [0, 1, 1, 0, 0, 0, 0]
    assert [r["Day_Index"] for r in future] == list(range(9, 16))
    assert {r["Rolling_Mean_7d"] for r in future} == {600.0}


def test_horizon_must_be_positive(spark):
    with pytest.raises(ValueError):
        series.future_features(series.feature_table(_daily(spark, GAP_DAYS)), horizon=0)


@pytest.mark.parametrize("n,train,test", [(31, 24, 7), (30, 24, 6), (9, 7, 2), (2, 1, 1)])
def test_split_sizes(spark, n, train, test):
    days = [(dt.date(2023, 8, 1) + dt.timedelta(days=i), 10 + i) for i in range(n)]
    counts = {r["Split"]: r["count"] for r in series.chronological_split(_daily(spark, days)).groupBy("Split").count().collect()}
    assert counts.get("train", 0) == train and counts.get("test", 0) == test
    ordered = series.chronological_split(_daily(spark, days)).orderBy("Date").collect()
    last_train = max(r["Date"] for r in ordered if r["Split"] == "train")
    assert all(r["Date"] > last_train for r in ordered if r["Split"] == "test")


def test_split_of_one_day_fails(spark):
    with pytest.raises(Exception, match="at least two days"):
        series.chronological_split(_daily(spark, GAP_DAYS[:1])).collect()


@pytest.mark.parametrize(
    "labels,predictions,mae,r2",
    [
        ([100, 200, 300], [110, 190, 330], 16.666667, 0.945),
        ([100, 200, 300], [300, 200, 100], 133.333333, -3.0),
        ([5, 5], [5, 5], 0.0, 1.0),
        ([5, 5], [6, 7], 1.5, 0.0),
        ([5], [6], 1.0, float("nan")),
    ],
)
def test_regression_metrics(spark, labels, predictions, mae, r2):
    df = spark.createDataFrame([(float(y), float(p)) for y, p in zip(labels, predictions)], "label double, prediction double")
    row = regression_metrics(df).first()
    assert row["MAE"] == pytest.approx(mae, abs=1e-6)
    if math.isnan(r2):
        assert math.isnan(row["R2"])
    else:
        assert row["R2"] == pytest.approx(r2, abs=1e-9)


def test_floor_and_rounding(spark):
    df = spark.createDataFrame([(-3.2,), (0.125,), (0.375,), (1.015,), (None,)], "x double")
    got = [r[0] for r in df.select(cents_half_even(floor_at_zero("x"))).collect()]
    assert got == [0.0, 0.12, 0.38, 1.01, None]


def test_rolling_mean_counts_rows_not_days(spark):
    rows = series.with_rolling_mean(_daily(spark, GAP_DAYS)).orderBy("Date").collect()
    # 30 August: rows 24th-30th are absent/present, but the frame is the last seven rows.
    assert rows[7]["Rolling_Mean_7d"] == pytest.approx((200 + 300 + 400 + 500 + 600 + 700 + 800) / 7)
    prior = series.with_rolling_mean(_daily(spark, GAP_DAYS), include_current=False, name="p").orderBy("Date").collect()
    assert prior[0]["p"] is None
    assert prior[1]["p"] == 100.0


def test_filled_series_has_every_day(spark):
    filled = series.daily_revenue_filled(_daily(spark, GAP_DAYS)).orderBy("Date").collect()
    assert len(filled) == 11
    missing = [r for r in filled if not r["has_sales"]]
    assert [r["Date"].day for r in missing] == [24, 29]
    assert all(r["Revenue"] == Decimal("0.00") for r in missing)
    assert sum(r["Revenue"] for r in filled) == Decimal(4500)


def test_lags_count_positions(spark):
    rows = series.lag_features(_daily(spark, GAP_DAYS)).orderBy("Date").collect()
    assert rows[6]["Lag_7"] is None
    assert rows[7]["Lag_7"] == Decimal(100)
    assert all(r["Lag_14"] is None for r in rows)


def test_keyed_series_do_not_share_windows(spark):
    sales = spark.createDataFrame(
        [("A", dt.datetime(2023, 8, 1, 10), Decimal("10")), ("B", dt.datetime(2023, 8, 2, 10), Decimal("30")),
         ("A", dt.datetime(2023, 8, 3, 10), Decimal("20"))],
        "Category string, InvoiceDate timestamp_ntz, Revenue decimal(18,2)",
    )
    features = series.feature_table(series.daily_revenue(sales, keys=["Category"]), keys=["Category"])
    got = {(r["Category"], r["Date"].day): (r["Rolling_Mean_7d"], r["Day_Index"]) for r in features.collect()}
    assert got == {("A", 1): (10.0, 0), ("A", 3): (15.0, 1), ("B", 2): (30.0, 0)}
    future = series.future_features(features, keys=["Category"]).where(F.col("Category") == "A").orderBy("Date").first()
    assert future["Date"] == dt.date(2023, 8, 4) and future["Day_Index"] == 2 and future["Rolling_Mean_7d"] == 15.0


def test_leak_free_features_and_future(spark):
    features = series.feature_table(_daily(spark, GAP_DAYS), leak_free=True).orderBy("Date").collect()
    assert features[0]["Rolling_Mean_7d"] is None
    assert features[1]["Rolling_Mean_7d"] == 100.0
    assert features[8]["Rolling_Mean_7d"] == pytest.approx((200 + 300 + 400 + 500 + 600 + 700 + 800) / 7)
    future = series.future_features(series.feature_table(_daily(spark, GAP_DAYS), leak_free=True), leak_free=True).collect()
    # The next day's prior-seven mean is the mean of the last seven days.
    assert {r["Rolling_Mean_7d"] for r in future} == {600.0}
    assert sorted(r["Day_Index"] for r in future) == list(range(9, 16))
