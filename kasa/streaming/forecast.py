"""Refresh the revenue forecast whenever a new day of receipt lines completes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kasa.operators.forecast import ForestSettings, run_forecast_from_daily
from kasa.sources.storage import append_batch, read_stored, replace_table
from kasa.streaming.receipts import daily_revenue_totals

log = logging.getLogger(__name__)


FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("as_of", T.DateType()),
        T.StructField("Date", T.DateType()),
        T.StructField("Predicted_Revenue_TL", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def _last_refresh(spark, forecast_table: str):
    row = spark.read.schema(FORECAST_SCHEMA).parquet(forecast_table).agg(F.max("as_of").alias("as_of")).first()
    return row["as_of"] if row else None


def refresh_forecasts(
    raw: DataFrame,
    daily_table: str,
    forecast_table: str,
    checkpoint: str,
    settings: ForestSettings = ForestSettings(),
    horizon: int = 7,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep daily totals of the arriving lines and re-forecast when a day completes.

    A day is complete once lines of a later day have arrived.  After each
    micro-batch the daily totals (streaming state, complete mode) replace
    ``daily_table``; when the last complete day has moved past the previous
    refresh (and at least two days are complete), the forest is refit on
    the complete days and the next
    ``horizon`` days are appended to ``forecast_table`` under ``as_of`` (the
    last complete day).  Late lines update their day's total and so reach
    the next refresh.
    """
    totals = daily_revenue_totals(raw)
    # Create the forecast table up front (empty, appended to), so every batch can read it.
    spark = raw.sparkSession
    spark.createDataFrame([], FORECAST_SCHEMA).write.mode("append").partitionBy("batch_id").parquet(forecast_table)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        replace_table(batch, daily_table)
        daily = read_stored(spark, daily_table)
        newest = daily.agg(F.max("Date").alias("newest")).first()["newest"]
        if newest is None:
            return
        complete = daily.where(F.col("Date") < F.lit(newest))
        state = complete.agg(F.max("Date").alias("last"), F.count(F.lit(1)).alias("days")).first()
        last_complete = state["last"]
        previous = _last_refresh(spark, forecast_table)
        # The forecaster needs two complete days; until then there is nothing to refresh.
        if state["days"] < 2 or (previous is not None and last_complete <= previous):
            return
        run = run_forecast_from_daily(complete, settings, horizon)
        forecast = run.forecast.select(F.lit(last_complete).alias("as_of"), "Date", "Predicted_Revenue_TL")
        append_batch(forecast, forecast_table, batch_id)
        run.features.unpersist()
        run.holdout.unpersist()
        log.info("forecast refreshed as of %s", last_complete)

    writer = totals.writeStream.outputMode("complete").foreachBatch(on_batch)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
