from __future__ import annotations

import datetime
import itertools
import math
import random
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from kasa.operators.categories import name_groups, revenue_breaks, segments
from kasa.operators.dashboard import SalesDashboard
from kasa.operators.stores import busy_spells
from kasa.schema import SALES_SCHEMA
from kasa.sources.tables import read_receipt_lines, read_sales_archive
from kasa.streaming import receipts, refunds
from tests.helpers import canonical


def test_deliveries_count_once_in_any_order(spark, sf001, scratch):
    sales = read_sales_archive(spark, sf001).limit(300).cache()
    halves = sales.where("Quantity = 1"), sales.where("Quantity <> 1")
    whole = SalesDashboard(spark, str(scratch / "whole"))
    whole.take_in(sales, "all")
    parts = SalesDashboard(spark, str(scratch / "parts"))
    # The first half comes again after the second, as after a stop.
    for i in (1, 0, 1):
        parts.take_in(halves[i], f"half-{i}")
    assert canonical(parts.table().collect()) == canonical(whole.table().collect())


def test_bitmaps_are_not_shuffled_while_a_delivery_is_taken_in(spark, scratch, monkeypatch):
    rows = [(n % 7 + 1, None if n % 9 == 0 else f"R{n // 3}", f"C{n % 4}") for n in range(90)]
    sales = spark.createDataFrame(rows, "month int, InvoiceNo string, Category string").select(
        F.make_date(F.lit(2024), "month", F.lit(5)).alias("InvoiceDate"), F.lit(None).cast("string").alias("Gender"),
        "Category", "InvoiceNo", F.lit(2).cast("bigint").alias("Quantity"), F.lit(3).cast("decimal(18,2)").alias("Revenue"),
    )
    written = []
    monkeypatch.setattr(type(sales), "write", property(lambda df, write=type(sales).write.fget: written.append(df) or write(df)))
    dashboard = SalesDashboard(spark, str(scratch / "board"))
    dashboard.take_in(sales, "all")
    # Only sums of lines without a receipt are partly made before they move.
    plan = written[-1]._jdf.queryExecution().toString().split("== Physical Plan ==")[1]
    assert "partial_bitmap_construct_agg" in plan
    below = plan[plan.index("partial_bitmap_construct_agg"):]
    assert "REPARTITION_BY_NUM" in below.split("Join")[0]
    whole = dashboard.table().where("All_Months AND All_Genders AND All_Categories").first()
    assert (whole.TotalQuantity, int(whole.TotalRevenue), whole.InvoiceCount) == (180, 270, 30)


def test_an_empty_delivery_adds_nothing(spark, scratch):
    dashboard = SalesDashboard(spark, str(scratch / "empty"))
    dashboard.take_in(spark.createDataFrame([], SALES_SCHEMA), "none")
    assert not [row for row in dashboard.table().collect() if row.TotalQuantity]


def test_refund_stream_goes_on_after_a_restart(spark, sf001, data_root, scratch):
    raw, slips = read_receipt_lines(spark, sf001).limit(400).cache(), spark.read.parquet(f"{sf001}/return_slips.parquet").cache()
    table, checkpoint = str(scratch / "refunds"), str(scratch / "checkpoint")
    for part in (0, 1):
        # Slips arrive before most of the sales they belong to.
        raw.where(F.pmod(F.hash("stok_kodu"), F.lit(2)) == part).write.mode("append").parquet(str(scratch / "raw"))
        slips.where(F.col("iade_no") % 2 == 1 - part).write.mode("append").parquet(str(scratch / "slips"))
        lines = receipts.receipt_line_stream(spark, str(scratch / "raw"))
        returned = spark.readStream.schema(refunds.SLIP_SCHEMA).parquet(str(scratch / "slips"))
        receipts.run_to_end(lambda: refunds.check_refunds(refunds.refund_totals(lines, returned), table, checkpoint))
    expected = refunds.refund_totals(raw, slips).collect()
    assert expected and canonical(refunds.checked_refunds(spark, table).collect()) == canonical(expected)


def test_busy_spells_run_past_midnight_over_any_number_of_tasks(spark):
    start = datetime.datetime(2024, 1, 1, 22)
    # Store A sells every ten minutes for two days and a half, one receipt twice an hour; B stops before midnight.
    rows = [("A", start + datetime.timedelta(minutes=10 * i), f"A{i // 3 % 60}", 1) for i in range(360)]
    rows += [("B", start + datetime.timedelta(minutes=m), None if m == 5 else f"B{m}", 2) for m in (0, 5, 109, 120, 130)]
    sales = spark.createDataFrame(rows, "magaza string, InvoiceDate timestamp_ntz, InvoiceNo string, Revenue int")
    expected = [("A", 0, 3590, 360, 60, 360), ("B", 0, 5, 2, 1, 4), ("B", 109, 109, 1, 1, 2), ("B", 120, 130, 2, 2, 4)]
    minute = datetime.timedelta(minutes=1)
    for lines_per_task in (50, 1000):
        spells = busy_spells(sales, lines_per_task=lines_per_task)
        found = sorted((r[0], (r[1] - start) // minute, (r[2] - start) // minute, r[3], r[4], int(r[5])) for r in spells.collect())
        assert found == expected
    # Eight tasks put 365 lines in order, whatever the session's number of shuffle partitions.
    assert "hashpartitioning(magaza" in (plan := busy_spells(sales, lines_per_task=50)._jdf.queryExecution().toString())
    assert ", 8), REPARTITION_BY_NUM" in plan


def plain(name):
    letters = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c))
    return letters.lower().replace("ı", "i").strip()


def one_apart(a, b):
    if min(len(a), len(b)) < 4 or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_name_groups_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(2)
    # Made-up spellings: typing errors, case, accents and blanks.
    names = ["Gömlek", "GÖMLEK ", "gomlek", "Gomlk", "Goml", "Denim", "Denın", "DENIM", "Pen", "Pan", "penye", "", " ", "İç Giyim", "ic giyim"]
    names += ["".join(draw.choices("abç", k=draw.randrange(3, 7))) for _ in range(60)]
    counts = {name: draw.randrange(1, 5) for name in names}
    group = {name: {name} for name in counts}
    for a, b in itertools.combinations(counts, 2):
        if plain(a) == plain(b) or one_apart(plain(a), plain(b)):
            merged = group[a] | group[b]
            for name in merged:
                group[name] = merged
    expected = {(name, min(group[name], key=lambda n: (-counts[n], n)), n) for name, n in counts.items()}
    rows = [(name,) for name, n in counts.items() for _ in range(n)] + [(None,)]
    assert set(map(tuple, name_groups(spark.createDataFrame(rows, "Name string")).collect())) == expected


def cost(values, cuts, price):
    return sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in cuts) + price * (len(cuts) - 1)


@pytest.mark.parametrize("n", [1, 7, 8, 13, 16])
def test_segments_cost_no_more_than_any_other_cut(n):
    draw = np.random.default_rng(n)
    for level in (0, 3, 30):
        values = draw.normal(size=n) + level * (np.arange(n) >= n // 2)
        found = segments(values)
        assert found[0][0] == 0 and found[-1][1] == n and all(a[1] == b[0] for a, b in zip(found, found[1:]))
        if n < 8:
            assert len(found) == 1
            continue
        price = 3 * (np.diff(values) ** 2).sum() / (2 * (n - 1)) * math.log(n)
        others = ([0, *inner, n] for k in range(n // 4) for inner in itertools.combinations(range(4, n - 3), k))
        cuts = [list(zip(bounds, bounds[1:])) for bounds in others if min(np.diff(bounds)) >= 4]
        assert cost(values, found, price) <= min(cost(values, c, price) for c in cuts) * (1 + 1e-6)


def test_breaks_are_found_where_planted_and_nowhere_else(spark):
    weeks = spark.range(60).select(F.date_add(F.lit("2024-01-03").cast("date"), (F.col("id") * 7).cast("int")).cast("timestamp_ntz").alias("InvoiceDate"), "id")
    steady = weeks.select(F.lit(None).cast("string").alias("Category"), "InvoiceDate", F.lit(100).cast("decimal(18,2)").alias("Revenue"))
    moved = weeks.select(F.lit("A").alias("Category"), "InvoiceDate", F.expr("cast(100 + id % 3 + if(id < 25, 0, 80) as decimal(18,2))").alias("Revenue"))
    rows = revenue_breaks(steady.unionByName(moved)).orderBy("Category", "Start_Week").collect()
    assert [(row.Category, str(row.Start_Week), row.Weeks) for row in rows] == [(None, "2024-01-01", 60), ("A", "2024-01-01", 25), ("A", "2024-06-24", 35)]
