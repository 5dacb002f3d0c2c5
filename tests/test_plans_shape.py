"""Physical plans of the batch jobs stay JVM-side: no Python UDFs and no cartesian joins."""

from __future__ import annotations

import pytest

from shoplake import jobs

BATCH_JOBS = [
    "current_orders", "order_rejects", "current_customers", "current_products", "exchange_rate_history",
    "stg_orders", "stg_customers", "stg_products", "dim_products", "customer_lifetime", "dim_customers",
    "catalog_listing", "customer_preview", "gold_daily_sales", "gold_category_sales", "gold_customer_rfm",
    "lake_daily_sales", "lake_category_sales", "lake_customer_rfm", "lake_vs_current_revenue", "hourly_sales",
    "fct_daily_sales", "customer_recency", "fct_customer_rfm", "fct_fraud_monitoring", "high_value_alerts",
    "repeat_customers", "velocity_alerts", "fraud_alerts", "alert_summary", "latest_alerts", "cross_border_risk",
    "order_kpis", "daily_revenue_trend", "top_countries", "latest_orders", "category_ranking",
    "rfm_segment_counts", "table_row_counts", "quality_report", "check_not_null", "check_unique",
    "check_positive", "check_not_empty", "duplicate_order_report", "late_arrival_report",
    "order_total_reconciliation", "orphan_order_customers", "assemble_baskets", "price_orders",
    "land_click_events", "enrich_clicks", "click_daily_activity", "session_summary", "route_envelopes",
    "flatten_order_payloads", "publish_order_events", "convert_order_currency",
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_python_or_cartesian_nodes(spark, sf_dir, name):
    plan = getattr(jobs, name)(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in FORBIDDEN if node in plan]
