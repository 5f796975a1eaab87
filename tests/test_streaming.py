from __future__ import annotations

import datetime as dt

from kasa.operators.cleaning import clean_receipt_lines
from kasa.operators.reports import category_totals, gender_totals
from kasa.operators.series import daily_revenue
from kasa.schema import RAW_SCHEMA
from kasa.sources.storage import read_stored
from kasa.sources.tables import read_receipt_lines, read_workbook_files
from kasa.streaming import jobs, receipts, refunds
from kasa.streaming.forecast import FORECAST_SCHEMA, refresh_forecasts
from tests.helpers import canonical


def _split_into_arrivals(spark, source: str, target, parts: int) -> None:
    """Write the receipt lines as ``parts`` files that arrive one after another."""
    raw = read_receipt_lines(spark, source)
    for i, piece in enumerate(raw.randomSplit([1.0] * parts, seed=7)):
        piece.coalesce(1).write.parquet(str(target / f"arrival-{i}"))


def _arrive(staging, landing, index: int) -> None:
    source = next((staging / f"arrival-{index}").glob("part-*.parquet"))
    (landing / f"receipt_lines-{index}.parquet").write_bytes(source.read_bytes())


def test_streams_resume_without_double_counting(spark, odd, scratch):
    staging, landing = scratch / "staging", scratch / "landing"
    landing.mkdir()
    _split_into_arrivals(spark, odd, staging, 3)
    sales, checkpoint = str(scratch / "sales"), str(scratch / "cp")
    daily, daily_cp = str(scratch / "daily"), str(scratch / "daily_cp")
    cats, cats_cp = str(scratch / "cats"), str(scratch / "cats_cp")
    revenue, revenue_cp = str(scratch / "rev"), str(scratch / "rev_cp")
    invoices, invoices_cp = str(scratch / "inv"), str(scratch / "inv_cp")

    def lines():
        return receipts.receipt_line_stream(spark, str(landing), max_files_per_trigger=1)

    def run_all():
        receipts.run_to_end(lambda: receipts.append_clean_sales(lines(), sales, checkpoint))
        receipts.run_to_end(lambda: receipts.maintain_result(receipts.daily_revenue_totals(lines()), daily, daily_cp))
        receipts.run_to_end(lambda: receipts.maintain_result(receipts.category_totals(lines()), cats, cats_cp))
        receipts.run_to_end(lambda: receipts.maintain_result(receipts.gender_revenue(lines()), revenue, revenue_cp))
        receipts.run_to_end(lambda: receipts.maintain_result(receipts.gender_receipts(lines()), invoices, invoices_cp))

    _arrive(staging, landing, 0)
    _arrive(staging, landing, 1)
    run_all()
    # Stop, the last file lands, restart from the same checkpoints.
    _arrive(staging, landing, 2)
    run_all()
    run_all()

    batch = clean_receipt_lines(read_receipt_lines(spark, odd))
    assert canonical(read_stored(spark, sales).collect()) == canonical(batch.collect())
    assert canonical(read_stored(spark, daily).collect()) == canonical(daily_revenue(batch).collect())
    assert canonical(read_stored(spark, cats).collect()) == canonical(category_totals(batch).collect())
    genders = {r["Gender"]: (r["TotalRevenue"], r["InvoiceCount"]) for r in gender_totals(batch).collect()}
    streamed_revenue = {r["Gender"]: r["TotalRevenue"] for r in read_stored(spark, revenue).collect()}
    streamed_invoices = {r["Gender"]: r["InvoiceCount"] for r in read_stored(spark, invoices).collect()}
    assert {g: v[0] for g, v in genders.items()} == streamed_revenue
    assert {g: v[1] for g, v in genders.items() if v[1] > 0} == streamed_invoices


def test_forecast_refresh_waits_for_two_complete_days(spark, scratch):
    landing = scratch / "landing"
    landing.mkdir()
    # Made-up receipt lines: day one arrives first, then day two, then the rest of the fortnight.
    days = [dt.datetime(2023, 8, d, 12) for d in range(1, 12)]
    rows = [(1, f"R{i}", day, "Erkek", "Denim", 1, 100.0 + 10 * i, None, None, None) for i, day in enumerate(days)]
    batches = [rows[:1], rows[1:2], rows[2:]]
    for i, part in enumerate(batches):
        spark.createDataFrame(part, RAW_SCHEMA).coalesce(1).write.parquet(str(scratch / f"part-{i}"))
        source = next((scratch / f"part-{i}").glob("part-*.parquet"))
        (landing / f"lines-{i}.parquet").write_bytes(source.read_bytes())
    forecasts = str(scratch / "forecasts")
    lines = receipts.receipt_line_stream(spark, str(landing), max_files_per_trigger=1)
    receipts.run_to_end(lambda: refresh_forecasts(lines, str(scratch / "daily"), forecasts, str(scratch / "cp")))
    refreshed = spark.read.schema(FORECAST_SCHEMA).parquet(forecasts)
    as_of = sorted({r["as_of"] for r in refreshed.collect()})
    # Batch 1 completes no day, batch 2 completes one (too few to fit), batch 3 completes ten.
    assert as_of == [dt.date(2023, 8, 10)]
    assert refreshed.count() == 7


def test_streams_read_a_file_and_a_folder_of_parts_alike(spark, sf001, scratch):
    raw = read_receipt_lines(spark, sf001)
    raw.repartition(3).write.parquet(str(scratch / "receipt_lines.parquet"))
    expected = canonical(category_totals(clean_receipt_lines(raw)).collect())
    for folder in (sf001, str(scratch)):
        assert canonical(jobs.stream_category_totals(spark, folder).collect()) == expected


def test_streamed_ingest_of_an_empty_listing_gives_no_rows(spark, sf001, scratch):
    read_workbook_files(spark, sf001).where("path like '%.csv'").write.parquet(str(scratch / "workbooks.parquet"))
    assert jobs.stream_workbook_ingest(spark, str(scratch)).count() == 0


def test_refund_check_takes_tables_in_by_the_portion(spark, sf001, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "PORTION", 1)
    for table in ("receipt_lines", "return_slips"):
        spark.read.parquet(f"{sf001}/{table}.parquet").repartition(3).write.parquet(str(scratch / f"{table}.parquet"))
    checked = jobs.stream_refund_check(spark, str(scratch))
    assert len({file.split("batch_id=")[1].split("/")[0] for file in checked.inputFiles()}) >= 3
    slips = spark.read.parquet(f"{sf001}/return_slips.parquet")
    assert canonical(checked.collect()) == canonical(refunds.refund_totals(read_receipt_lines(spark, sf001), slips).collect())
