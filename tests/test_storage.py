from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kasa.operators.cleaning import clean_receipt_lines
from kasa.plans import loading
from kasa.plans.loading import load_sales, reload_sales_after_stop, stop_first_load
from kasa.sources.storage import read_stored, replace_table
from kasa.sources.tables import read_receipt_lines


def test_loading_twice_equals_loading_once(spark, sf001, scratch):
    raw = read_receipt_lines(spark, sf001)
    once, twice = str(scratch / "once"), str(scratch / "twice")
    first = load_sales(raw, once)
    load_sales(raw, twice)
    load_sales(raw, twice)
    a, b = read_stored(spark, once), read_stored(spark, twice)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert first.raw_rows == raw.count()
    assert first.clean_rows == a.count() == clean_receipt_lines(raw).count()
    assert (first.raw_columns, first.clean_columns) == (10, 10)


def test_restart_replaces_what_a_stopped_load_left(spark, sf001, scratch):
    table = scratch / "sales"
    # Leftovers of a stopped attempt: an uncommitted attempt folder and a stray part file.
    (table / "_temporary" / "0").mkdir(parents=True)
    (table / "_temporary" / "0" / "part-00000.parquet").write_bytes(b"partial")
    stale = table / "content=current" / "part-99999-stale.parquet"
    stale.parent.mkdir()
    stale.write_bytes(b"partial")
    raw = read_receipt_lines(spark, sf001)
    load_sales(raw, str(table))
    stored = read_stored(spark, str(table))
    expected = clean_receipt_lines(raw)
    assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0
    assert not stale.exists()


def test_failed_load_keeps_the_stored_table(spark, sf001, scratch):
    table = str(scratch / "sales")
    raw = read_receipt_lines(spark, sf001)
    load_sales(raw, table)
    before = read_stored(spark, table).count()
    failing = raw.withColumn("net_adet", F.when(F.col("net_adet") == 2, F.raise_error(F.lit("bad upload"))).otherwise(F.col("net_adet")))
    with pytest.raises(Exception, match="bad upload"):
        load_sales(failing, table)
    assert read_stored(spark, table).count() == before > 0


def test_replacing_with_no_rows_empties_the_table(spark, scratch):
    table, rows = str(scratch / "t"), spark.range(5)
    replace_table(rows, table)
    replace_table(rows.where("id < 0"), table)
    assert read_stored(spark, table).count() == 0 and read_stored(spark, table).columns == ["id"]
    replace_table(rows, table)
    assert read_stored(spark, table).count() == 5


def test_missing_source_column_fails_before_writing(spark, sf001, scratch):
    raw = read_receipt_lines(spark, sf001).drop("net_tl")
    with pytest.raises(ValueError, match="net_tl"):
        load_sales(raw, str(scratch / "sales"))
    assert not (scratch / "sales").exists()


def test_load_stopped_early_then_restarted_equals_one_load(spark, odd):
    stored = reload_sales_after_stop(spark, odd)
    expected = clean_receipt_lines(read_receipt_lines(spark, odd))
    assert stored.count() == expected.count()
    assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0


def test_first_load_is_really_stopped(spark, sf001, scratch):
    raw = read_receipt_lines(spark, sf001).repartition(256)
    assert stop_first_load(spark, raw, str(scratch / "sales"))


def test_a_stopped_load_does_not_shuffle_its_lines(spark, sf001, scratch, monkeypatch):
    read_receipt_lines(spark, sf001).repartition(12).write.parquet(str(scratch / "receipt_lines.parquet"))
    attempts = []
    monkeypatch.setattr(loading, "stop_first_load", lambda spark, raw, table: attempts.append(raw) or stop_first_load(spark, raw, table))
    stored = reload_sales_after_stop(spark, str(scratch))
    assert stored.count() == clean_receipt_lines(read_receipt_lines(spark, sf001)).count()
    assert "Exchange" not in attempts[0]._jdf.queryExecution().toString()
