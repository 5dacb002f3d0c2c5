"""Order and click topics: JSON messages in and out.

Outgoing rows carry a ``topic`` and a JSON ``value`` (nulls written, never
omitted) and can be sent with Spark's Kafka sink.  Incoming Kafka records
are decoded from UTF-8 JSON into the order feed's columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from ..functions.times import format_order_time
from ..functions.variant import decimal_number
from ..schemas import CLICK_PAYLOAD_COLUMNS, ORDER_COLUMNS, ORDER_FEED_SCHEMA

ORDER_TOPIC = "ecommerce.orders"
CLICK_TOPIC = "ecommerce.events"
_JSON_OPTIONS = {"ignoreNullFields": "false"}


def order_payload(orders: DataFrame) -> DataFrame:
    """Orders as a struct of the nineteen columns, created_at as ``yyyy-MM-dd HH:mm:ss`` text."""
    fields = [format_order_time("created_at").alias("created_at") if c == "created_at" else F.col(c)
              for c in ORDER_COLUMNS]
    return orders.select(F.struct(*fields).alias("payload"))


def click_payload(clicks: DataFrame) -> DataFrame:
    """Clicks as a struct of their fields, the event time under the key ``timestamp``."""
    fields = [F.col(c) for c in CLICK_PAYLOAD_COLUMNS] + [F.col("event_timestamp").alias("timestamp")]
    return clicks.select(F.struct(*fields).alias("payload"))


def publish_order_events(orders: DataFrame, clicks: DataFrame, order_topic: str = ORDER_TOPIC,
                         click_topic: str = CLICK_TOPIC) -> DataFrame:
    """One message per order and per click: ``topic`` and JSON ``value``."""
    def messages(payloads: DataFrame, topic: str) -> DataFrame:
        return payloads.select(F.lit(topic).alias("topic"),
                               F.to_json("payload", _JSON_OPTIONS).alias("value"))
    return messages(order_payload(orders), order_topic).unionByName(messages(click_payload(clicks), click_topic))


def send_to_kafka(messages: DataFrame, bootstrap_servers: str, **options) -> None:
    """Send ``topic``/``value`` rows to Kafka (UTF-8 values); needs the Kafka connector."""
    (messages.select("topic", F.encode("value", "UTF-8").alias("value"))
             .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
             .options(**options).save())


def decode_order_records(records: DataFrame) -> DataFrame:
    """Kafka records (value, partition, offset, timestamp) as order feed rows.

    Kafka gives no single message id; arrival order is the broker time, then
    partition and offset (see ``KAFKA_ARRIVAL_ORDER``), and ``message_id`` is null.
    Numbers and booleans may be written as strings.
    """
    fields = ORDER_FEED_SCHEMA.fields[4:]
    as_text = T.StructType([f if isinstance(f.dataType, T.ArrayType) else T.StructField(f.name, T.StringType())
                            for f in fields])
    parsed = F.from_json(F.decode(F.col("value"), "UTF-8"), as_text)
    return records.select(
        F.lit(None).cast("long").alias("message_id"),
        F.col("partition").alias("feed_partition"), F.col("offset").alias("feed_offset"),
        F.col("timestamp").alias("received_at"), parsed.alias("__p")).select(
        "message_id", "feed_partition", "feed_offset", "received_at",
        *[_typed(F.col(f"__p.{f.name}"), f.dataType).alias(f.name) for f in fields])


def _typed(text: Column, dtype: T.DataType) -> Column:
    """A JSON scalar, read as text, as its column's type; null if it does not read as one."""
    if isinstance(dtype, T.DoubleType):
        return decimal_number(text)
    if isinstance(dtype, T.IntegerType):
        number = decimal_number(text)
        return F.when(number == F.floor(number), number.try_cast("int"))
    return text.try_cast("boolean") if isinstance(dtype, T.BooleanType) else text


KAFKA_ARRIVAL_ORDER = ["received_at", "feed_partition", "feed_offset"]
