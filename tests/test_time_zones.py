from __future__ import annotations

from datetime import datetime

import pytest

from kasa.operators.cleaning import clean_sales
from kasa.schema import SALES_COLUMNS
from tests.helpers import canonical


def _under_zone(spark, zone, job, folder):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        return canonical(job(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


@pytest.mark.parametrize("date_format", [None, "yyyy-MM-dd HH:mm"])
def test_text_dates_keep_times_that_summer_time_skips(spark, date_format):
    zone = spark.conf.get("spark.sql.session.timeZone")
    line = spark.createDataFrame([(1, "A", "2023-03-26 02:30", "x", "y", 1, 5.0)], SALES_COLUMNS)
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        assert clean_sales(line, date_format).first().InvoiceDate == datetime(2023, 3, 26, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
