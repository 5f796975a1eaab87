"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "8g",
}


def _build(extra: dict[str, str]) -> SparkSession:
    builder = SparkSession.builder.master("local[8]").appName("kasa-tests")
    for key, value in {**SETTINGS, **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = _build({})
    if not session.conf.get("spark.checkpoint.dir", None):
        # The cluster names the shared folder; only here, where it is unset, tests pick their own.
        session.stop()
        session = _build({"spark.checkpoint.dir": tempfile.mkdtemp(prefix="kasa-tests-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root: Path) -> str:
    return str(data_root / "odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the project's tables registered as views under their names."""
    con = duckdb.connect()
    for table in ("receipt_lines", "return_slips", "sales_archive", "workbooks"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    return con


@pytest.fixture()
def scratch() -> Path:
    return Path(tempfile.mkdtemp(prefix="kasa-test-"))
