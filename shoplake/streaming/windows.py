"""Event-time windowed order counts on the live order stream.

Event time is the order's created_at (UTC), or its receive time when absent.
The stream keeps the event time of each accepted message; a window counts the
orders whose last arrival falls into it.  An order counts once however late
it arrives, and the counts do not depend on how the stream was cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.orders import with_landing_fields
from ..operators.upsert import latest_per_key
from . import keyed_log

_EVENTS = "order_id string, event_time timestamp_ntz, message_id long"


def count_by_window(events: DataFrame, window: str = "1 hour") -> DataFrame:
    """Orders per event-time window, each by its last arrival."""
    return (latest_per_key(events, ["order_id"], ["message_id"])
            .groupBy(F.window("event_time", window).alias("w")).agg(F.count(F.lit(1)).alias("orders"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "orders"))


def run_windowed_counts(spark: SparkSession, feed: DataFrame, out_root: str, checkpoint: str,
                        window: str = "1 hour") -> DataFrame:
    """Run to the end of the input and return the count of every window."""
    def write(batch: DataFrame, batch_id: int) -> None:
        accepted = with_landing_fields(batch).filter(F.col("reject_reason").isNull())
        keyed_log.write_batch(accepted.select("order_id", F.col("landed_created_at").alias("event_time"), "message_id"),
                              out_root, batch_id)
    query = (feed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if not keyed_log.log_exists(spark, out_root):
        return count_by_window(keyed_log.empty_like(spark, _EVENTS), window)
    return count_by_window(keyed_log.read_log(spark, out_root), window)
