"""Column layouts of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

# The nineteen columns of a landed order, in table order, with the value an
# absent or null field takes on landing.  created_at defaults to the ingest
# time and primary_category to a rule (see operators.orders).
ORDER_FIELDS: list[tuple[str, T.DataType, object]] = [
    ("order_id", T.StringType(), None),
    ("customer_id", T.StringType(), None),
    ("item_count", T.IntegerType(), 1),
    ("primary_category", T.StringType(), None),
    ("subtotal", T.DoubleType(), 0.0),
    ("discount", T.DoubleType(), 0.0),
    ("tax", T.DoubleType(), 0.0),
    ("shipping", T.DoubleType(), 0.0),
    ("total_amount", T.DoubleType(), 0.0),
    ("payment_method", T.StringType(), "credit_card"),
    ("currency", T.StringType(), "USD"),
    ("city", T.StringType(), ""),
    ("country", T.StringType(), ""),
    ("device", T.StringType(), ""),
    ("ip_address", T.StringType(), ""),
    ("is_fraud_suspect", T.BooleanType(), False),
    ("fraud_reason", T.StringType(), ""),
    ("order_status", T.StringType(), "COMPLETED"),
    ("created_at", T.TimestampNTZType(), None),
]

ORDER_COLUMNS = [name for name, _, _ in ORDER_FIELDS]
MONEY_COLUMNS = ["subtotal", "discount", "tax", "shipping", "total_amount"]
LAKE_PARTITIONS = ["year", "month", "day"]

# Rows of the raw order lake: created_at is kept as text.
LAKE_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType() if n == "created_at" else t) for n, t, _ in ORDER_FIELDS]
    + [T.StructField(p, T.IntegerType()) for p in LAKE_PARTITIONS])

ITEM_TYPE = T.ArrayType(T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("line_total", T.DoubleType()),
]))

# The order topic as delivered: broker position plus the raw payload.
ORDER_FEED_SCHEMA = T.StructType(
    [T.StructField("message_id", T.LongType()),
     T.StructField("feed_partition", T.IntegerType()),
     T.StructField("feed_offset", T.LongType()),
     T.StructField("received_at", T.TimestampType()),
     T.StructField("order_id", T.StringType()),
     T.StructField("customer_id", T.StringType()),
     T.StructField("items", ITEM_TYPE)]
    + [T.StructField(n, t) for n, t, _ in ORDER_FIELDS[2:-1]]
    + [T.StructField("event_timestamp", T.StringType()),
       T.StructField("created_at", T.StringType())]
)

CLICK_FEED_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("feed_partition", T.IntegerType()),
    T.StructField("feed_offset", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("page_url", T.StringType()),
    T.StructField("duration_seconds", T.IntegerType()),
    T.StructField("device", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("event_timestamp", T.StringType()),
])

CLICK_PAYLOAD_COLUMNS = ["event_id", "session_id", "customer_id", "event_type", "product_id",
                         "category", "page_url", "duration_seconds", "device", "country"]

ENVELOPE_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

ALERT_COLUMNS = ["alert_id", "order_id", "customer_id", "total_amount", "alert_type",
                 "risk_score", "severity", "detected_at"]
