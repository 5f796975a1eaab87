"""Dirty receipt lines, made up for the tests, with the cleaning outcome each one exercises."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMA = T.StructType(
    [
        T.StructField("CustomerID", T.LongType()),
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("InvoiceDate", T.StringType()),
        T.StructField("Gender", T.StringType()),
        T.StructField("Category", T.StringType()),
        T.StructField("Quantity", T.LongType()),
        T.StructField("Revenue", T.DoubleType()),
    ]
)

ROWS = [
    (1, "R1", "2023-08-01 10:00:00", "Erkek", "Denim", 2, 1000.0),  # ordinary line
    (1, "R1", "2023-08-01 10:00:00", "Kadın", "Penye", 1, 300.0),  # one receipt in two groups
    (2, "R2", "2023-08-01 23:59:59", "Kadın", "Denim", 1, 700.0),  # end of a day
    (2, "R2", "2023-08-01 23:59:59", "Kadın", "Denim", 1, 700.0),  # repeated line is kept
    (3, "R3", "2023-08-02 00:00:00", "Erkek Çocuk", "Aksesuar", 3, 150.0),  # start of a day
    (4, None, "2023-08-05 12:00:00", "Kız Çocuk", "Gömlek", 1, 200.0),  # no receipt number
    (5, "R5", "2023-08-06 12:00:00", None, None, 1, 400.0),  # null groups
    (6, "R6", "2023-08-07 12:00:00", "Erkek", "Ceket", 1, 150.0),  # loses the tie for fifth
    (1, "R7", "2023-08-08 12:00:00", "Erkek", "Denim", -1, -500.0),  # return, dropped
    (1, "R8", "2023-08-08 12:00:00", "Erkek", "Denim", 0, 100.0),  # zero quantity
    (1, "R9", "2023-08-08 12:00:00", "Erkek", "Denim", 1, 0.0),  # zero revenue
    (None, "R10", "2023-08-08 12:00:00", "Erkek", "Denim", 1, 100.0),  # no customer
    (1, "R11", None, "Erkek", "Denim", 1, 100.0),  # no date
    (1, "R12", "2023-08-08 12:00:00", "Erkek", "Denim", None, 100.0),  # no quantity
    (1, "R13", "2023-08-08 12:00:00", "Erkek", "Denim", 1, None),  # no revenue
    (1, "R14", "not-a-date", "Erkek", "Denim", -1, -100.0),  # bad date on a dropped line
    (1, "R15", "2023-08-08 12:00:00", "Erkek", "Denim", 1, float("nan")),  # NaN revenue
]


def dirty_lines(spark: SparkSession, extra: list[tuple] | None = None) -> DataFrame:
    return spark.createDataFrame(ROWS + (extra or []), SCHEMA)
