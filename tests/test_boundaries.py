"""Thresholds and quirks, worked by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row, functions as F

from shoplake.operators import (audits, baskets, clicks, fraud, quality, rfm, serving)
from shoplake.operators.orders import current_orders

from .rows import feed, feed_row

NEWEST = dt.datetime(2026, 10, 1, 12, 0, 0)


def _rfm_orders(spark, cases):
    """One customer per case: ``frequency`` orders summing to ``monetary``, the last ``recency`` days ago."""
    rows, mid = [], 0
    for n, (frequency, monetary, recency) in enumerate(cases):
        cents = round(monetary * 100)
        for k in range(frequency):
            mid += 1
            share = cents // frequency + (cents % frequency if k == 0 else 0)
            when = NEWEST - dt.timedelta(days=recency + (frequency - 1 - k))
            rows.append(feed_row(mid, f"ORD-{mid}", f"CUST-{n}", share / 100,
                                 when.strftime("%Y-%m-%d %H:%M:%S")))
    mid += 1
    rows.append(feed_row(mid, f"ORD-{mid}", None, 1.0, NEWEST.strftime("%Y-%m-%d %H:%M:%S")))
    return current_orders(feed(spark, rows))


RFM_CASES = [
    ((4, 1500.00, 20), "Champions", "Champions", "Champions"),
    ((4, 1499.99, 20), "Loyal Customers", "Champions", "Loyal Customers"),
    ((3, 1200.00, 20), "Loyal Customers", "Champions", "Loyal Customers"),
    ((2, 500.00, 0), "Loyal Customers", "Loyal Customers", "Loyal Customers"),
    ((2, 499.99, 3), "New Active", "New Active", "New Active"),
    ((1, 1000.00, 5), "New Active", "High Value", "New Active"),
    ((1, 1000.00, 7), "Big Spenders", "High Value", "New Active"),
    ((1, 800.00, 8), "Standard", "High Value", "Standard"),
    ((1, 799.99, 8), "Standard", "Standard", "Standard"),
]


def test_recency_counts_midnights(spark):
    df = feed(spark, [feed_row(1, "ORD-1", "CUST-A", created_at="2026-09-01 23:59:00"),
                      feed_row(2, "ORD-2", "CUST-B", created_at="2026-09-02 00:01:00")])
    got = {r.customer_id: r.recency_days for r in rfm.customer_recency(current_orders(df)).collect()}
    assert got == {"CUST-A": 1, "CUST-B": 0}


def _products(spark, rows):
    return spark.createDataFrame(rows, "product_id string, name string, category string, cost_price double, "
                                       "retail_price double, stock_quantity long, supplier string")


def test_velocity_without_window(spark):
    rows = [feed_row(1, "O1", "C1", suspect=True, created_at="2025-01-01 00:00:00"),
            feed_row(2, "O2", "C1", created_at="2025-06-01 00:00:00"),
            feed_row(3, "O3", "C1", created_at="2026-01-01 00:00:00"),
            feed_row(4, "O4", "C2", suspect=True), feed_row(5, "O4", "C2", suspect=True),
            feed_row(6, "O4", "C2", suspect=True), feed_row(7, "O5", None, suspect=True)]
    orders = current_orders(feed(spark, rows))
    ids = {r.alert_id for r in fraud.velocity_alerts(orders, NEWEST).collect()}
    assert ids == {"ALT-VELO-O1"}
    assert {r.customer_id: r.orders for r in fraud.repeat_customers(orders).collect()} == {"C1": 3}


def test_high_value_threshold_and_alert_upsert(spark):
    first = current_orders(feed(spark, [feed_row(1, "O1", total=2500.0), feed_row(2, "O2", total=1999.99),
                                        feed_row(3, "O3", total=2000.0)]))
    alerts = fraud.fraud_alerts(first, NEWEST)
    assert {r.alert_id for r in alerts.collect()} == {"ALT-HIGH-O1", "ALT-HIGH-O3"}
    corrected = current_orders(feed(spark, [feed_row(4, "O1", total=50.0), feed_row(3, "O3", total=2000.0)]))
    later = NEWEST + dt.timedelta(days=1)
    rerun = {r.alert_id: r for r in fraud.fraud_alerts(corrected, later, existing=alerts).collect()}
    assert set(rerun) == {"ALT-HIGH-O1", "ALT-HIGH-O3"}
    assert rerun["ALT-HIGH-O1"].detected_at == NEWEST and rerun["ALT-HIGH-O3"].detected_at == later


def test_kpis_on_empty_input(spark):
    orders = current_orders(feed(spark, []))
    customers = spark.createDataFrame([], "customer_id string")
    assert serving.order_kpis(orders, customers).collect() == [Row(orders=0, revenue=0.0, aov=0.0, fraud=0,
                                                                   customers=0)]
    assert fraud.alert_summary(fraud.fraud_alerts(orders, NEWEST)).collect() == [Row(total_alerts=0,
                                                                                    high_severity_alerts=0)]


def test_pricing_examples(spark):
    def item(price, qty):
        return {"product_id": "P", "product_name": "n", "category": "c", "unit_price": price, "quantity": qty,
                "line_total": None}
    df = feed(spark, [feed_row(1, "O1", discount=0.0, items=[item(100.0, 1)]),
                      feed_row(2, "O2", discount=0.0, items=[item(50.0, 2), item(0.01, 1)]),
                      feed_row(3, "O3", discount=50.0, items=[item(32.5, 1), item(None, 3)]),
                      feed_row(4, "O4", items=[])])
    from shoplake.operators.orders import keyed_orders
    got = {r.order_id: r.total_amount for r in baskets.price_orders(keyed_orders(df, keep=("items",))).collect()}
    assert got == {"O1": 119.99, "O2": 110.01, "O3": 5.0}
    b = {r.order_id: r for r in baskets.assemble_baskets(keyed_orders(df, keep=("items",))).collect()}
    assert (b["O2"].item_count, b["O2"].total_units, b["O4"].item_count, b["O4"].primary_category) == (2, 3, 0,
                                                                                                      "General")


def test_quality_checks(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 0.0), ("b", -1.0), (None, None), (None, 2.0)],
                               "order_id string, total_amount double")
    assert [tuple(r) for r in quality.check_unique(df, "order_id").collect()] == [("a", 2)]
    assert quality.check_positive(df).count() == 2
    nulls = {r.column_name: r.failures for r in quality.check_not_null({"t": df}).collect()}
    assert nulls == {"order_id": 2, "total_amount": 1}


def test_shop_path_keeps_ampersand(spark):
    click_rows = spark.createDataFrame([(1, "E1", "P1"), (2, "E2", "P9"), (3, "E3", None)],
                                       "message_id long, event_id string, product_id string")
    products = _products(spark, [("P1", "n", "Home & Garden", 1.0, 2.0, 1, "s")])
    got = {r.message_id: r.shop_url for r in clicks.enrich_clicks(click_rows, products).collect()}
    assert got == {1: "/shop/home-&-garden/P1", 2: None, 3: None}


def test_reconciliation_and_orphans(spark):
    df = current_orders(feed(spark, [feed_row(1, "O1", "C1", total=119.99, subtotal=100.0, tax=10.0, shipping=9.99),
                                     feed_row(2, "O2", "C9", total=5000.0, subtotal=100.0, tax=10.0)]))
    assert [r.order_id for r in audits.order_total_reconciliation(df).collect()] == ["O2"]
    loaded = spark.createDataFrame([("C1",)], "customer_id string")
    assert [(r.customer_id, r.orders, r.revenue) for r in audits.orphan_order_customers(df, loaded).collect()] == \
        [("C9", 1, 5000.0)]


@pytest.mark.parametrize("partitions", [1, 7])
def test_results_do_not_depend_on_partitioning(spark, sf_dir, partitions):
    from shoplake.operators import sales
    from shoplake.sources.tables import read_table
    base = sales.gold_daily_sales(current_orders(read_table(spark, sf_dir, "order_feed")))
    moved = sales.gold_daily_sales(current_orders(read_table(spark, sf_dir, "order_feed").repartition(partitions)))
    assert sorted(base.collect()) == sorted(moved.collect())


def test_revenue_agrees_across_rollups(spark, sf_dir):
    from shoplake import jobs
    total = jobs.order_kpis(spark, sf_dir).collect()[0].revenue
    sums = [F.sum("gross_revenue"), F.sum("net_revenue"), F.sum("total_revenue"), F.sum("revenue")]
    for df, agg in zip([jobs.gold_daily_sales(spark, sf_dir), jobs.fct_daily_sales(spark, sf_dir),
                        jobs.gold_category_sales(spark, sf_dir), jobs.daily_revenue_trend(spark, sf_dir)], sums):
        assert round(df.agg(agg).collect()[0][0], 2) == round(total, 2)


def test_currency_rate_in_effect(spark):
    from shoplake.operators.currency import convert_order_currency
    history = spark.createDataFrame(
        [("USD", "EUR", 0.5, dt.datetime(2026, 9, 2, 6, 0)), ("USD", "EUR", 0.5, dt.datetime(2026, 9, 2, 6, 0)),
         ("USD", "EUR", None, dt.datetime(2026, 9, 3, 6, 0)), ("USD", "EUR", 0.25, dt.datetime(2026, 9, 4, 6, 0))],
        "base_currency string, target_currency string, rate double, updated_at timestamp_ntz")
    df = current_orders(feed(spark, [
        feed_row(1, "EARLY", total=10.0, created_at="2026-08-01 00:00:00"),
        feed_row(2, "BEFORE6", total=10.0, created_at="2026-09-04 05:59:59", currency="usd"),
        feed_row(3, "AFTER6", total=10.0, created_at="2026-09-04 06:00:00"),
        feed_row(4, "LATE", total=10.0, created_at="2026-12-01 00:00:00")]))
    got = {r.order_id: (r.rate, r.converted_total) for r in convert_order_currency(df, history).collect()}
    assert got == {"EARLY": (0.5, 5.0), "BEFORE6": (0.5, 5.0), "AFTER6": (0.25, 2.5), "LATE": (0.25, 2.5)}
