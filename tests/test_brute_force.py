"""Queries without reference SQL, checked against plain Python / pandas over the same small tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import pandas as pd

from shoplake import jobs

from .conftest import data_dir

SF = "sf0.001"


def test_buffer_ingest_keeps_last_line_per_order(spark):
    sf = data_dir(SF)
    flat = jobs.flatten_order_payloads(spark, sf).collect()
    last = {}
    for row in sorted(flat, key=lambda r: (r.file_name, r.line_no)):
        last[row.order_id] = row
    want = sorted((r.order_id, r.total_amount, r.created_at) for r in last.values())
    got = sorted((r.order_id, r.total_amount, r.created_at) for r in jobs.ingest_event_buffer(spark, sf).collect())
    assert got == want


def test_currency_matches_merge_asof(spark):
    sf = data_dir(SF)
    orders = jobs.current_orders(spark, sf).toPandas()
    rates = jobs.exchange_rate_history(spark, sf).toPandas().dropna(subset=["rate", "updated_at"])
    rates = rates.drop_duplicates(["target_currency", "updated_at"]).sort_values("updated_at")
    orders = orders[orders["currency"].str.upper() == "USD"].sort_values("created_at")
    expected = {}
    for target, group in rates.groupby("target_currency"):
        merged = pd.merge_asof(orders[["order_id", "created_at", "total_amount"]], group[["updated_at", "rate"]],
                               left_on="created_at", right_on="updated_at", direction="backward")
        merged["rate"] = merged["rate"].fillna(group["rate"].iloc[0])
        for r in merged.itertuples():
            expected[(r.order_id, target)] = round(r.rate, 12)
    got = {(r.order_id, r.target_currency): round(r.rate, 12)
           for r in jobs.convert_order_currency(spark, sf).collect()}
    assert got == expected


def test_cross_border_city_signal(spark):
    sf = data_dir(SF)
    orders = jobs.current_orders(spark, sf).collect()
    counts = defaultdict(Counter)
    for o in orders:
        if o.city and o.country:
            counts[o.city][o.country] += 1
    usual = {city: min(c, key=lambda k: (-c[k], k)) for city, c in counts.items()}
    want = {o.order_id for o in orders if o.city in usual and o.country and o.country != usual[o.city]}
    got = {r.order_id for r in jobs.cross_border_risk(spark, sf).collect() if r.city_mismatch}
    assert got == want


def test_windowed_counts_cover_every_order_once(spark):
    sf = data_dir(SF)
    orders = jobs.current_orders(spark, sf).collect()
    counts = jobs.windowed_order_counts(spark, sf).collect()
    assert sum(r.orders for r in counts) == len(orders)
    assert all((r.window_end - r.window_start).total_seconds() == 3600 for r in counts)


def test_last_click_before_the_order_decides(spark):
    from shoplake.operators.fraud import cross_border_risk
    orders = spark.createDataFrame([("O1", "C1", "", "DE", 1.0, False, 10), ("O2", "C1", "", "", 1.0, False, 10)],
                                   "order_id string, customer_id string, city string, country string, "
                                   "total_amount double, is_fraud_suspect boolean, created_at int")
    clicks = spark.createDataFrame([("C1", "FR", 5, 1), ("C1", "DE", 20, 2)],
                                   "customer_id string, country string, event_time int, message_id long")
    assert [(r.order_id, r.click_country) for r in cross_border_risk(orders, clicks).collect()] == [("O1", "FR")]
