"""Order landing: acceptance, defaults, last arrival, rejects, lake rows."""

from __future__ import annotations

import datetime as dt

from shoplake.operators import orders

from .rows import feed, feed_row


def test_last_arrival_wins_even_with_older_created_at(spark):
    df = feed(spark, [feed_row(1, "ORD-A", total=10.0, created_at="2026-09-02 10:00:00"),
                      feed_row(2, "ORD-A", total=20.0, created_at="2026-09-01 09:00:00")])
    rows = orders.current_orders(df).collect()
    assert len(rows) == 1 and rows[0].total_amount == 20.0
    assert rows[0].created_at == dt.datetime(2026, 9, 1, 9, 0, 0)
    assert orders.landed_orders(df).count() == 2


def test_defaults_and_category_rule(spark):
    items = [{"product_id": "P", "product_name": "n", "category": "Books", "unit_price": 1.0, "quantity": 1,
              "line_total": 1.0}]
    df = feed(spark, [feed_row(1, "ORD-A", customer_id=None, total=None, created_at=None, suspect=None,
                               primary_category="", items=items),
                      feed_row(2, "ORD-B", primary_category=None, items=[]),
                      feed_row(3, "ORD-C", primary_category="Toys", created_at="2026-09-03T04:05:06")])
    got = {r.order_id: r for r in orders.current_orders(df).collect()}
    a = got["ORD-A"]
    assert (a.customer_id, a.item_count, a.total_amount, a.payment_method, a.currency, a.city,
            a.is_fraud_suspect, a.fraud_reason, a.order_status) == (None, 1, 0.0, "credit_card", "USD", "", False,
                                                                   "", "COMPLETED")
    assert a.primary_category == "Books" and got["ORD-B"].primary_category == "General"
    assert a.created_at == dt.datetime(2026, 9, 1, 12, 1, 0)  # received_at cut to the second
    assert got["ORD-C"].created_at == dt.datetime(2026, 9, 3, 4, 5, 6)


def test_rejects_and_reasons(spark):
    df = feed(spark, [feed_row(1, None), feed_row(2, "ORD-B", created_at="yesterday"),
                      feed_row(3, None, created_at="junk"), feed_row(4, "ORD-D")])
    got = {r.message_id: r.reason for r in orders.order_rejects(df).collect()}
    assert got == {1: "missing_order_id", 2: "bad_created_at", 3: "missing_order_id"}
    assert [r.order_id for r in orders.current_orders(df).collect()] == ["ORD-D"]


def test_lake_rows_keep_text_time_and_ingest_date(spark):
    df = feed(spark, [feed_row(1, "ORD-A", created_at="2026-08-20T23:59:59")])
    row = orders.landed_orders(df).collect()[0]
    assert row.created_at == "2026-08-20 23:59:59"
    assert (row.year, row.month, row.day) == (2026, 9, 1)
