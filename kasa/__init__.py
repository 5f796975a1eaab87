"""kasa: sales receipts to reports and revenue forecasts, as Spark DataFrame jobs.

The package turns the receipt lines that stores export (workbooks, Parquet or a
relational table) into a cleaned ``sales`` table, reports revenue by category,
gender and customer, builds the daily revenue series with its calendar and
rolling features, and trains an MLlib random forest that forecasts the coming
days.  Every step is a ``DataFrame -> DataFrame`` function, so jobs compose
with ``df.transform`` and Catalyst plans them end to end.
"""

__version__ = "0.1.0"
