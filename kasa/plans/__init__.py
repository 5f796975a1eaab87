"""End-to-end jobs: each reads the tables it needs from a data folder and returns a DataFrame.

The job functions take ``(spark, folder)`` where ``folder`` holds the tables
``receipt_lines``, ``sales_archive`` and ``workbooks`` as Parquet files; jobs
that write tables put them in fresh folders under ``spark.checkpoint.dir``.
"""
