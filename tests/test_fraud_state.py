"""Fraud scoring with state per customer: corrections, moved orders, retries, and what a batch opens."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from shoplake import jobs
from shoplake.operators import fraud, orders
from shoplake.sources.tables import read_table
from shoplake.streaming.customer_state import CustomerState
from shoplake.streaming.orders import OrderIngest, OrderStreamPaths, stream_alerts

from .conftest import data_dir
from .rows import feed, feed_row


def _landed(spark, rows):
    return orders.accepted_orders(feed(spark, rows), keep=("message_id", "received_at"))


def _orders(df):
    return sorted((r.order_id, r.customer_id) for r in df.collect())


def test_orders_leave_a_customer_when_corrected(spark):
    state = CustomerState(spark, tempfile.mkdtemp(prefix="state-", dir="/tmp"), ["message_id"], compact_every=2)
    state.update(_landed(spark, [feed_row(n, f"O{n}", "ANN") for n in range(1, 4)]), 0)
    moved = _landed(spark, [feed_row(4, "O1", "BEN"), feed_row(5, "O9", "ANN")])
    for _ in range(2):
        touched, theirs = state.update(moved, 1)
        assert _orders(touched) == [("O1", "BEN"), ("O9", "ANN")]
        assert _orders(theirs) == [("O1", "BEN"), ("O2", "ANN"), ("O3", "ANN"), ("O9", "ANN")]
    _, theirs = state.update(_landed(spark, [feed_row(6, "O1", None), feed_row(7, "O8", "BEN"), feed_row(2, "O8", "ANN")]), 2)
    assert _orders(theirs) == [("O2", "ANN"), ("O3", "ANN"), ("O8", "BEN"), ("O9", "ANN")]
    touched, theirs = state.update(_landed(spark, [feed_row(8, "O1", "ANN")]), 3)
    assert _orders(theirs) == [("O1", "ANN"), ("O2", "ANN"), ("O3", "ANN"), ("O9", "ANN")]


def test_a_batch_opens_only_the_parts_of_its_customers(spark):
    state = CustomerState(spark, tempfile.mkdtemp(prefix="state-", dir="/tmp"), ["message_id"], parts=16)
    state.update(_landed(spark, [feed_row(n, f"O{n}", f"C{n}") for n in range(200)]), 0)
    _, theirs = state.update(_landed(spark, [feed_row(300, "O7", "C7")]), 1)
    log = spark.read.parquet(state.members)
    part = log.filter("customer_id = 'C7'").select("part").distinct().collect()
    assert len(part) == 1 and log.select("part").distinct().count() > 8
    plan = theirs._jdf.queryExecution().executedPlan().toString()
    assert "part#" in plan and f" IN ({part[0][0]})" in plan or f" = {part[0][0]})" in plan
    assert _orders(theirs) == [("O7", "C7")]


def test_alerts_equal_a_rescore_of_all_orders_after_each_batch(spark):
    """Also for an ingest that was not scored at first."""
    rows = read_table(spark, data_dir("sf0.001"), "order_feed")
    later = read_table(spark, data_dir("sf0.001"), "order_corrections").unionByName(
        feed(spark, [feed_row(10_000_000 + n, f"NEW{n}", "CUST-1000", suspect=True) for n in range(3)]))
    batches = [rows.filter(F.col("message_id") % 3 == n) for n in range(3)] + [later]
    for scored_from in (0, 2):
        paths = OrderStreamPaths(tempfile.mkdtemp(prefix="scored-", dir="/tmp"))
        seen, expected = None, {}
        for n, batch in enumerate(batches):
            handler = OrderIngest(spark, paths, score_fraud=n >= scored_from, as_of="2026-12-31 00:00:00")
            handler(batch, n)
            seen = batch if seen is None else seen.unionByName(batch)
            if n >= scored_from:
                current = orders.current_orders(seen)
                expected |= {r.alert_id: r.total_amount for r in fraud.detect_alerts(current).collect()}
        assert {r.alert_id: r.total_amount for r in stream_alerts(spark, paths).collect()} == expected


def test_outdated_alerts_after_corrections(spark):
    source = data_dir("sf0.01")
    first = read_table(spark, source, "order_feed")
    last = orders.current_orders(first.unionByName(read_table(spark, source, "order_corrections")))
    kept = {r.alert_id for r in fraud.detect_alerts(last).collect()}
    now = {r.order_id: r.total_amount for r in last.collect()}
    expected = sorted((r.alert_id, r.order_id, r.customer_id or "", r.alert_type, r.total_amount, now[r.order_id])
                      for r in fraud.detect_alerts(orders.current_orders(first)).collect() if r.alert_id not in kept)
    got = sorted((r[0], r[1], r[2] or "", *r[3:]) for r in jobs.stream_fraud_alerts_corrections(spark, source).collect())
    assert got == expected and len(got) > 10


def test_velocity_bursts_cross_midnight_and_include_both_ends(spark):
    times = ["23:30:00", "23:59:59", "00:30:00", "00:30:00", "00:30:01", "09:00:00"]
    rows = [feed_row(n, f"O{n}", "ANN", total=1.5, created_at=f"2026-09-0{1 if t > '12' else 2} {t}") for n, t in enumerate(times)]
    rows += [feed_row(10 + n, f"N{n}", None) for n in range(4)]
    got = {r.order_id: (r.orders_in_window, r.window_amount) for r in fraud.velocity_bursts(orders.current_orders(feed(spark, rows))).collect()}
    assert got == {"O2": (4, 6.0), "O3": (4, 6.0), "O4": (4, 6.0)}
