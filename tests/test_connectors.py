"""Topic encoding and decoding, JSON extracts and table migration, without external services."""

from __future__ import annotations

import json
import tempfile

from pyspark.sql import functions as F

from shoplake import jobs
from shoplake.operators.orders import add_default_column, current_orders
from shoplake.sources import extracts, topics
from shoplake.sources.tables import read_table

from .compare import _norm
from .conftest import data_dir


def test_order_messages_keep_nulls_and_round_trip_through_kafka_records(spark):
    sf = data_dir("sf0.001")
    current = current_orders(read_table(spark, sf, "order_feed"))
    messages = topics.publish_order_events(current, read_table(spark, sf, "click_feed"))
    orders_out = messages.filter(F.col("topic") == topics.ORDER_TOPIC)
    assert orders_out.count() == current.count()
    sample = json.loads(orders_out.first().value)
    assert len(sample) == 19 and "customer_id" in sample
    clicks_out = messages.filter(F.col("topic") == topics.CLICK_TOPIC).first().value
    assert "timestamp" in json.loads(clicks_out) and "event_timestamp" not in json.loads(clicks_out)
    records = orders_out.select(F.encode("value", "UTF-8").alias("value"), F.lit(0).alias("partition"),
                                F.monotonically_increasing_id().alias("offset"),
                                F.current_timestamp().alias("timestamp"))
    decoded = topics.decode_order_records(records)
    back = decoded.select("order_id", "customer_id", "total_amount", "created_at")
    want = current.select("order_id", "customer_id", "total_amount",
                          F.date_format("created_at", "yyyy-MM-dd HH:mm:ss").alias("created_at"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_json_extracts_flatten_nested_records(spark):
    records = read_table(spark, data_dir("sf0.001"), "customer_records")
    folder = tempfile.mkdtemp(prefix="extracts-", dir="/tmp")
    records.drop("extracted_at").write.json(f"{folder}/customers")
    loaded = extracts.ingest_api_records(spark, f"{folder}/customers")
    assert {"preferences__preferred_category", "preferences__newsletter_subscribed",
            "preferences__preferred_currency"} <= set(loaded.columns)
    assert "preferences" not in loaded.columns
    merged = extracts.current_customers(loaded)
    want = extracts.current_customers(records)
    assert sorted(tuple(_norm(v) for v in r) for r in merged.select("customer_id", "tier").collect()) == \
        sorted(tuple(_norm(v) for v in r) for r in want.select("customer_id", "tier").collect())


def test_default_column_added_to_older_table(spark):
    older = spark.createDataFrame([("O1",)], "order_id string")
    assert add_default_column(older).collect()[0].primary_category == "General"
    mixed = spark.createDataFrame([("O1", None), ("O2", "Toys")], "order_id string, primary_category string")
    assert {r.order_id: r.primary_category for r in add_default_column(mixed).collect()} == \
        {"O1": "General", "O2": "Toys"}


def test_lake_category_sales_falls_back_to_country(spark):
    sf = data_dir("sf0.001")
    from shoplake.operators.sales import lake_category_sales
    lake = jobs.landed_order_rows(spark, sf).drop("primary_category")
    out = lake_category_sales(lake)
    assert out.columns[0] == "country"


def test_kafka_records_may_write_numbers_as_strings(spark):
    value = json.dumps({"order_id": "A", "total_amount": "12.5", "item_count": "3", "tax": 1.25})
    records = spark.range(1).select(F.encode(F.lit(value), "UTF-8").alias("value"), F.lit(0).alias("partition"),
                                    F.col("id").alias("offset"), F.current_timestamp().alias("timestamp"))
    row = topics.decode_order_records(records).first()
    assert (row.order_id, row.total_amount, row.item_count, row.tax) == ("A", 12.5, 3, 1.25)
