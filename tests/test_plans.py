"""The physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

from kasa.plans import loading, reporting, timeseries


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def test_cleaning_filters_reach_the_scan(spark, sf001):
    plan = _plan(loading.cleaned_sales_lines(spark, sf001))
    for pushed in ("IsNotNull(cari_kod)", "IsNotNull(tarih)", "GreaterThan(net_adet,0)", "GreaterThan(net_tl,0.0)"):
        assert pushed in plan
    assert "Exchange" not in plan


def test_reports_read_only_their_columns_and_keep_the_top_k(spark, sf001):
    plan = _plan(reporting.top_customers(spark, sf001))
    assert "ReadSchema: struct<CustomerID:bigint,Revenue:decimal(18,2)>" in plan
    assert "ReadSchema: struct<CustomerID:bigint,InvoiceNo:string>" in plan
    assert "TakeOrderedAndProject" in plan
    # The tree lists parents first: receipts are counted above the join with the best accounts.
    tree = plan.split("\n\n")[0]
    assert tree.index("HashAggregate") < tree.index("BroadcastHashJoin")
    assert "partial_sum" in plan


def test_daily_series_aggregates_before_its_window(spark, sf001):
    plan = _plan(timeseries.feature_table(spark, sf001))
    assert "ReadSchema: struct<InvoiceDate:timestamp_ntz,Revenue:decimal(18,2)>" in plan
    # The tree lists parents first: the window sits above the per-day aggregate,
    # so only per-day rows reach the single-series window.
    tree = plan.split("\n\n")[0]
    assert tree.index("Window") < tree.index("HashAggregate")


def test_distinct_counts_shuffle_on_group_and_receipt(spark, sf001):
    plan = _plan(reporting.revenue_by_gender(spark, sf001))
    assert "Keys [2]: [Gender" in plan and "InvoiceNo" in plan
