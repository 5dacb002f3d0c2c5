"""Streaming ingest of the order topic into the raw lake and the keyed order table.

Per micro-batch: accepted messages are appended to the lake under the
ingest date, written to the keyed table's log, and rejected messages go to
a quarantine; optionally the batch is then scored for fraud.  The keyed
table is the last arrival (largest message id) per order id, so late and
repeated orders are accepted at any age, in any batch split, with no
watermark.  ``trigger(availableNow=True)`` stops the query once no new
message is left; the checkpoint makes a restart read only new messages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ..operators import fraud
from ..operators.orders import add_default_column, to_lake_rows, with_landing_fields
from ..operators.upsert import latest_per_key
from ..schemas import ALERT_COLUMNS, ORDER_COLUMNS, ORDER_FEED_SCHEMA, ORDER_FIELDS
from ..sources.lake import read_lake_orders, write_lake_orders
from ..sources.tables import ANY_FILE, read_file_stream
from . import keyed_log
from .customer_state import CustomerState


@dataclass
class OrderStreamPaths:
    """Where one ingest pipeline keeps its outputs and checkpoint."""

    root: str

    @property
    def lake(self) -> str:
        return f"{self.root}/lake/raw/orders"

    @property
    def keyed_log(self) -> str:
        return f"{self.root}/warehouse/raw_orders_log"

    @property
    def rejects(self) -> str:
        return f"{self.root}/quarantine/orders"

    @property
    def alerts_log(self) -> str:
        return f"{self.root}/warehouse/fraud_alerts_log"

    @property
    def customer_state(self) -> str:
        return f"{self.root}/warehouse/customer_state"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoints/orders"


def read_order_feed_stream(spark: SparkSession, folder: str, file_glob: str = ANY_FILE,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """The order topic as a file stream of order feed Parquet files, from the earliest file.

    ``file_glob`` names files, or folders of part files.
    """
    return read_file_stream(spark, ORDER_FEED_SCHEMA, folder, file_glob, max_files_per_trigger)


ARRIVAL_ORDER = ("message_id",)


class OrderIngest:
    """foreachBatch handler that lands, keys, quarantines and (optionally) scores orders.

    ``arrival_order`` names the columns that order arrivals: the message id
    for the order feed, or broker time, partition and offset for Kafka
    records (``sources.topics.KAFKA_ARRIVAL_ORDER``).
    """

    def __init__(self, spark: SparkSession, paths: OrderStreamPaths, score_fraud: bool = False, as_of=None,
                 arrival_order: tuple[str, ...] = ARRIVAL_ORDER, compact_every: int = keyed_log.COMPACT_EVERY):
        self.spark, self.paths, self.score_fraud, self.as_of = spark, paths, score_fraud, as_of
        self.arrival_order, self.compact_every = tuple(arrival_order), compact_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        keyed_log.compact(self.spark, self.paths.keyed_log, batch_id, self.compact_every, ["order_id"], self.arrival_order)
        rows = with_landing_fields(batch).persist()
        try:
            accepted = rows.filter(F.col("reject_reason").isNull())
            carried = list(dict.fromkeys(("message_id", "received_at") + self.arrival_order))
            landed = accepted.select(*[F.col(f"landed_{c}").alias(c) for c in ORDER_COLUMNS], *carried)
            if not landed.isEmpty():
                write_lake_orders(to_lake_rows(landed), self.paths.lake, batch_id)
                keyed_log.write_batch(landed.select(*ORDER_COLUMNS, *self.arrival_order),
                                      self.paths.keyed_log, batch_id)
            rejects = rows.filter(F.col("reject_reason").isNotNull()).select(
                "message_id", "order_id", F.col("reject_reason").alias("reason"))
            if not rejects.isEmpty():
                keyed_log.write_batch(rejects, self.paths.rejects, batch_id)
            if self.score_fraud and not landed.isEmpty():
                self._score(landed, batch_id)
        finally:
            rows.unpersist()

    def _score(self, landed: DataFrame, batch_id: int) -> None:
        """Apply both alert rules to the batch's orders and the current orders of its customers.

        A table that was ingested without scoring so far is read once, as part of the batch.
        """
        state = CustomerState(self.spark, self.paths.customer_state, self.arrival_order, compact_every=self.compact_every)
        clock = self.as_of if self.as_of is not None else keyed_log.batch_clock(landed)
        known = batch_id == 0 or state.has_batches_before(batch_id)
        seed = landed if known else keyed_log.read_log(self.spark, self.paths.keyed_log)
        touched, theirs = state.update(seed, batch_id)
        alerts = fraud.high_value_alerts(touched, clock).unionByName(fraud.velocity_alerts(theirs, clock))
        keyed_log.write_batch(alerts, self.paths.alerts_log, batch_id)

    def current_orders(self) -> DataFrame:
        """The keyed order table: last arrival per order id over the whole log."""
        arrival = [ORDER_FEED_SCHEMA[c] for c in self.arrival_order]
        schema = T.StructType([T.StructField(n, t) for n, t, _ in ORDER_FIELDS] + arrival)
        log = add_default_column(keyed_log.read_log(self.spark, self.paths.keyed_log, schema))
        return latest_per_key(log, ["order_id"], list(self.arrival_order)).select(*ORDER_COLUMNS)


def stream_orders_to_lake(spark: SparkSession, feed: DataFrame, paths: OrderStreamPaths,
                          score_fraud: bool = False, as_of=None,
                          arrival_order: tuple[str, ...] = ARRIVAL_ORDER) -> OrderIngest:
    """Run the ingest until no new message is left; returns the handler to read results.

    For the Kafka topic, pass ``sources.topics.decode_order_records`` of a
    ``readStream.format("kafka")`` source with ``startingOffsets=earliest``
    and ``arrival_order=KAFKA_ARRIVAL_ORDER``.
    """
    handler = OrderIngest(spark, paths, score_fraud, as_of, arrival_order)
    query = (feed.writeStream.foreachBatch(handler).option("checkpointLocation", paths.checkpoint)
                 .trigger(availableNow=True).start())
    query.awaitTermination()
    return handler


def keyed_orders(spark: SparkSession, paths: OrderStreamPaths,
                 arrival_order: tuple[str, ...] = ARRIVAL_ORDER) -> DataFrame:
    """The keyed order table of an ingest pipeline."""
    return OrderIngest(spark, paths, arrival_order=arrival_order).current_orders()


def landed_lake(spark: SparkSession, paths: OrderStreamPaths) -> DataFrame:
    return read_lake_orders(spark, paths.lake)


def quarantined(spark: SparkSession, paths: OrderStreamPaths) -> DataFrame:
    return keyed_log.read_log(spark, paths.rejects, "message_id long, order_id string, reason string").select("message_id", "order_id", "reason")


def stream_alerts(spark: SparkSession, paths: OrderStreamPaths) -> DataFrame:
    """The alert table: per alert id, the row of the batch that last raised it."""
    if not keyed_log.log_exists(spark, paths.alerts_log):
        return fraud.fraud_alerts(keyed_orders(spark, paths)).limit(0)
    log = keyed_log.read_log(spark, paths.alerts_log)
    return latest_per_key(log, ["alert_id"], ["batch_id"]).select(*ALERT_COLUMNS)
