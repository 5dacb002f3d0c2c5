"""The order topic as the broker delivers it: raw records to typed order rows, one by one.

Each record keeps its topic partition and offset.  Records that cannot be
read go to a quarantine with their position and the reason, and never stop
the run.  The checkpoint makes a restart read only new records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.times import received_second
from ..functions.variant import kind, parse_single
from ..operators.payloads import flatten_with_reasons
from ..schemas import ORDER_COLUMNS, ORDER_FIELDS
from ..sources.topics import ORDER_TOPIC
from . import keyed_log

_POSITION = ("partition", "offset")
NOT_AN_OBJECT = "not_a_json_object"


def read_order_topic(spark: SparkSession, bootstrap_servers: str, topic: str = ORDER_TOPIC, **options) -> DataFrame:
    """The topic's records as a stream, from the earliest offset on; needs Spark's Kafka connector."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("subscribe", topic)
                 .option("startingOffsets", "earliest").options(**options).load())


def decode_orders(records: DataFrame) -> DataFrame:
    """Typed order columns of each record, with its position and ``reject_reason`` (null if accepted).

    ``records`` have partition, offset, timestamp and value: the UTF-8 text of
    one JSON object.  Without a creation time, an order takes the record's
    time, cut to the second.
    """
    keys = (*_POSITION, "timestamp")
    text = F.try_validate_utf8(F.col("value").cast("string"))
    parsed = parse_single(records.select(*keys, text.alias("text")), keys, "text")
    is_object = F.coalesce(kind(F.col("json")).startswith("OBJECT"), F.lit(False))
    payloads = parsed.select(*keys, is_object.alias("is_object"), F.when(is_object, F.col("json")).alias("payload"))
    typed = flatten_with_reasons(payloads, received_second("timestamp"), (*_POSITION, "is_object"))
    reason = F.when(~F.col("is_object"), NOT_AN_OBJECT).otherwise(F.col("reject_reason"))
    return typed.select(*_POSITION, *ORDER_COLUMNS, reason.alias("reject_reason"))


def consume_order_topic(spark: SparkSession, records: DataFrame, root: str) -> DataFrame:
    """Land all records that the stream holds and were not landed before; returns every accepted order.

    A batch that is done again replaces its own folders.  ``topic_rejects`` has the records left out.
    """
    def land(batch: DataFrame, batch_id: int) -> None:
        rows = decode_orders(batch).persist()
        try:
            accepted = rows.filter("reject_reason is null").drop("reject_reason")
            keyed_log.write_batch(accepted, f"{root}/orders", batch_id)
            rejects = rows.filter("reject_reason is not null").select(*_POSITION, F.col("reject_reason").alias("reason"))
            keyed_log.write_batch(rejects, f"{root}/quarantine", batch_id)
        finally:
            rows.unpersist()

    (records.writeStream.foreachBatch(land).option("checkpointLocation", f"{root}/checkpoint")
            .trigger(availableNow=True).start().awaitTermination())
    columns = ", ".join(f"{n} {t.simpleString()}" for n, t, _ in ORDER_FIELDS)
    landed = keyed_log.read_log(spark, f"{root}/orders", f"partition int, offset long, {columns}")
    return landed.select(*_POSITION, *ORDER_COLUMNS)


def topic_rejects(spark: SparkSession, root: str) -> DataFrame:
    """(partition, offset, reason) of each record that was not landed."""
    log = keyed_log.read_log(spark, f"{root}/quarantine", "partition int, offset long, reason string")
    return log.select(*_POSITION, "reason")
