"""Plans that write: API loads, gold and lake batches, marts, refresh and warehouse publishing."""

from __future__ import annotations

import glob
import tempfile

from pyspark.sql import functions as F

from shoplake import jobs
from shoplake.operators import orders
from shoplake.plans.api_load import WarehousePaths, incremental_customer_load, load_api_extracts, stored_customers
from shoplake.plans.gold_batch import run_gold_batch, run_lake_metrics
from shoplake.plans.marts import build_marts
from shoplake.sources import extracts
from shoplake.sources.lake import write_lake_orders
from shoplake.sources.tables import read_table

from .compare import _norm
from .conftest import data_dir

AS_OF = "2026-11-21 00:00:00"


def _rows(df):
    return sorted(tuple(_norm(v) for v in r) for r in df.collect())


def _fresh():
    return tempfile.mkdtemp(prefix="plan-", dir="/tmp")


def test_api_load_rules_and_widening(spark):
    sf = data_dir("sf0.001")
    records = read_table(spark, sf, "customer_records")
    catalog = read_table(spark, sf, "product_catalog")
    rates = read_table(spark, sf, "exchange_rate_snapshots")
    paths = WarehousePaths(_fresh())
    early = records.filter("load_id < 7").drop("phone")
    load_api_extracts(spark, early, catalog.filter("load_id = 1"), rates, paths)
    counts = {r.table_name: r.row_count for r in load_api_extracts(spark, records, catalog, rates, paths).collect()}
    assert counts["customers"] == extracts.current_customers(records).count()
    assert counts["products"] == extracts.current_products(catalog).count()
    assert counts["exchange_rates"] == 2 * rates.count()
    assert _rows(stored_customers(spark, paths)) == _rows(extracts.current_customers(records))


def test_incremental_load_matches_full_merge(spark):
    records = read_table(spark, data_dir("sf0.001"), "customer_records")
    paths = WarehousePaths(_fresh())
    cut = records.filter("load_id = 4").agg(F.max("extracted_at")).first()[0]
    first = incremental_customer_load(spark, records, paths, until=cut).collect()[0]
    second = incremental_customer_load(spark, records, paths).collect()[0]
    third = incremental_customer_load(spark, records, paths).collect()[0]
    assert first.records_loaded + second.records_loaded == records.count()
    assert third.records_loaded == 0 and third.cursor_after == second.cursor_after
    assert _rows(stored_customers(spark, paths)) == _rows(extracts.current_customers(records))


def test_gold_batch_and_lake_metrics_equal_their_queries(spark, sf_dir):
    root = _fresh()
    feed = read_table(spark, sf_dir, "order_feed")
    counts = {r.table_name: r.row_count
              for r in run_gold_batch(spark, orders.current_orders(feed), f"{root}/gold", f"{root}/exp", AS_OF)
              .collect()}
    assert counts["gold_daily_sales"] == jobs.gold_daily_sales(spark, sf_dir).count()
    assert _rows(spark.read.parquet(f"{root}/exp/gold_category_sales.parquet")) == \
        _rows(jobs.gold_category_sales(spark, sf_dir))
    write_lake_orders(orders.landed_orders(feed), f"{root}/lake", batch_id=0)
    assert glob.glob(f"{root}/lake/year=2026/month=*/day=*/batch_id=0/*.parquet")
    run_lake_metrics(spark, f"{root}/lake", f"{root}/exp")
    assert _rows(spark.read.parquet(f"{root}/exp/lake_customer_rfm.parquet")) == \
        _rows(jobs.lake_customer_rfm(spark, sf_dir))


def test_refresh_rerun_only_appends_rates(spark):
    sf = data_dir("sf0.001")
    root = _fresh()
    from shoplake.plans.refresh import end_to_end_refresh
    from shoplake.streaming.orders import read_order_feed_stream

    def run():
        counts, report = end_to_end_refresh(
            spark, read_table(spark, sf, "customer_records"), read_table(spark, sf, "product_catalog"),
            read_table(spark, sf, "exchange_rate_snapshots"),
            read_order_feed_stream(spark, sf, "order_feed.parquet"), root, AS_OF)
        return {r.table_name: r.row_count for r in counts.collect()}, report.count()

    first, checks = run()
    second, _ = run()
    assert len(first) == 16 and checks == 12
    assert first["raw_orders"] == jobs.current_orders(spark, sf).count()
    assert first["fraud_alerts"] == jobs.fraud_alerts(spark, sf).count()
    assert second["exchange_rates"] == 2 * first["exchange_rates"]
    assert {k: v for k, v in second.items() if k != "exchange_rates"} == \
        {k: v for k, v in first.items() if k != "exchange_rates"}


def test_publish_warehouse_round_trip(spark):
    sf = data_dir("sf0.001")
    got = {r.table_name: r.row_count for r in jobs.publish_warehouse(spark, sf).collect()}
    assert got["gold_daily_sales"] == jobs.gold_daily_sales(spark, sf).count()
    assert got["dim_products"] == jobs.dim_products(spark, sf).count()


def test_event_buffer_files_are_jsonl(spark):
    sf = data_dir("sf0.001")
    lines = jobs.write_event_buffer(spark, sf)
    assert lines.count() == jobs.current_orders(spark, sf).count() + read_table(spark, sf, "click_feed").count()
