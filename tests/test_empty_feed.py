"""Jobs that write return their columns and no rows when the order feed is empty."""

from __future__ import annotations

import pytest

from shoplake import jobs
from shoplake.operators.clicks import LANDED_CLICK_COLUMNS
from shoplake.schemas import (ALERT_COLUMNS, CLICK_FEED_SCHEMA, ENVELOPE_LINES_SCHEMA, LAKE_SCHEMA, ORDER_COLUMNS,
                              ORDER_FEED_SCHEMA)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("empty")
    for name, schema in (("order_feed", ORDER_FEED_SCHEMA), ("envelope_lines", ENVELOPE_LINES_SCHEMA),
                         ("click_feed", CLICK_FEED_SCHEMA)):
        spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.mark.parametrize("job, columns", [
    (jobs.landed_orders, LAKE_SCHEMA.names), (jobs.stream_orders_to_lake, ORDER_COLUMNS),
    (jobs.stream_fraud_alerts, ALERT_COLUMNS), (jobs.ingest_event_buffer, ORDER_COLUMNS),
    (jobs.fraud_alerts, ALERT_COLUMNS), (jobs.land_click_stream, [*LANDED_CLICK_COLUMNS, "event_time", "event_date"])])
def test_empty_feed_gives_no_rows(spark, empty_dir, job, columns):
    result = job(spark, empty_dir)
    assert result.columns == columns and result.count() == 0
