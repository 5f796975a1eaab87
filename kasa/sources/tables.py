"""Parquet tables: the raw receipt lines and the stored sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``; columns are pruned lazily by Catalyst."""
    return spark.read.parquet(table_path(folder, name))


def read_receipt_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw receipt lines (``receipt_lines``) under their raw column names."""
    return read_table(spark, folder, "receipt_lines")


def read_sales_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The stored, cleaned sales table of earlier loads (``sales_archive``)."""
    return read_table(spark, folder, "sales_archive")


def read_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """The landing folder's files as rows in the binary-file layout (``workbooks``)."""
    return read_table(spark, folder, "workbooks")


def read_landing_folder(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """The files of a landing folder in the binary-file layout, straight from storage.

    Only ``*.xlsx`` names are loaded; lock files are filtered later by
    :func:`kasa.sources.workbooks.list_workbooks`.
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", str(recursive).lower())
        .load(folder)
    )
