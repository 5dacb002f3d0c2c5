"""Audits of the order feed: repeats, late arrivals, totals, orphan customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.money import cents, dollars
from ..functions.times import utc_wall_clock
from ..schemas import ORDER_COLUMNS, ORDER_FEED_SCHEMA
from .orders import accepted_orders

# Payload columns compared when telling versions of an order apart.
_VERSION_COLUMNS = [f.name for f in ORDER_FEED_SCHEMA.fields
                    if f.name not in ("message_id", "feed_partition", "feed_offset", "received_at",
                                      "items", "event_timestamp")]


def duplicate_order_report(feed: DataFrame) -> DataFrame:
    """Orders delivered two or more times: deliveries, distinct versions, first and last receipt."""
    payload = F.struct(*[F.col(c) for c in _VERSION_COLUMNS])
    agg = (feed.filter(F.col("order_id").isNotNull()).groupBy("order_id")
               .agg(F.count(F.lit(1)).alias("deliveries"),
                    F.count_distinct(payload).alias("versions"),
                    F.min("received_at").alias("first_received_at"),
                    F.max("received_at").alias("last_received_at")))
    return agg.filter(F.col("deliveries") >= 2).withColumn("changed", F.col("versions") > 1)


def late_arrival_report(feed: DataFrame, lag_seconds: int = 3600) -> DataFrame:
    """Per order date: accepted messages with a stated created_at, late ones and the largest lag."""
    stated = feed.filter(F.col("created_at").isNotNull())
    rows = accepted_orders(stated, keep=("received_at",))
    lag_micros = F.timestamp_diff("MICROSECOND", F.col("created_at"), utc_wall_clock("received_at"))
    lag = F.floor(lag_micros / F.lit(1_000_000)).cast("long")
    return (rows.withColumn("__lag", lag)
                .groupBy(F.to_date("created_at").alias("order_date"))
                .agg(F.count(F.lit(1)).alias("messages"),
                     F.count_if(F.col("__lag") > lag_seconds).alias("late_messages"),
                     F.max("__lag").alias("max_lag_seconds")))


def order_total_reconciliation(orders: DataFrame) -> DataFrame:
    """Orders whose total differs by a cent or more from max(5.00, subtotal - discount + tax + shipping)."""
    expected = F.greatest(F.lit(500).cast("long"),
                          cents("subtotal") - cents("discount") + cents("tax") + cents("shipping"))
    return (orders.withColumn("__expected", expected)
                  .filter(cents("total_amount") != F.col("__expected"))
                  .select("order_id", "total_amount", dollars("__expected").alias("expected_total"),
                          "is_fraud_suspect"))


def orphan_order_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Order customers never loaded from the customer API: orders, revenue, last order time.

    Orders are aggregated per customer first; the anti join then compares
    one row per customer with the loaded ids.
    """
    per_customer = (orders.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
                          .agg(F.count(F.lit(1)).alias("orders"),
                               F.sum(cents("total_amount")).alias("__cents"),
                               F.max("created_at").alias("last_order_at")))
    orphans = per_customer.join(customers.select("customer_id"), "customer_id", "left_anti")
    return orphans.select("customer_id", "orders", dollars("__cents").alias("revenue"), "last_order_at")


def reconcile_orders(topic: DataFrame, buffer: DataFrame) -> DataFrame:
    """Every order of either keyed table: where it was found, and which columns differ if in both.

    Nulls are equal to each other only; id and creation time are not compared.
    """
    compared = sorted(c for c in ORDER_COLUMNS if c not in ("order_id", "created_at"))
    both = topic.select("order_id", F.struct(*ORDER_COLUMNS).alias("t")).join(
        buffer.select("order_id", F.struct(*ORDER_COLUMNS).alias("b")), "order_id", "full")
    differing = F.filter(F.array(*(F.when(~F.col(f"t.{c}").eqNullSafe(F.col(f"b.{c}")), c) for c in compared)),
                         lambda name: name.isNotNull())
    in_topic, in_buffer = F.col("t").isNotNull(), F.col("b").isNotNull()
    return both.select(
        "order_id", F.when(in_topic & in_buffer, "both").when(in_topic, "topic").otherwise("buffer").alias("found_in"),
        F.col("t.total_amount").alias("topic_amount"), F.col("b.total_amount").alias("buffer_amount"),
        F.when(in_topic & in_buffer, differing).alias("differing_columns"))


# Reference SQL (DuckDB, over the input tables as views).
def _reference_sql():
    from .orders import CURRENT_ORDERS_SQL, _LANDED_ROWS_SQL
    from ..sources.extracts import CURRENT_CUSTOMERS_SQL
    w = f"WITH current_orders AS ({CURRENT_ORDERS_SQL}) "
    cols = ", ".join(_VERSION_COLUMNS)
    dup = f"""
SELECT order_id, count(*) AS deliveries, count(DISTINCT ({cols})) AS versions,
  min(received_at) AS first_received_at, max(received_at) AS last_received_at,
  count(DISTINCT ({cols})) > 1 AS changed
FROM order_feed WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""
    late = f"""
SELECT CAST(created_at AS DATE) AS order_date, count(*) AS messages, count_if(lag > 3600) AS late_messages,
  max(lag) AS max_lag_seconds
FROM (SELECT created_at, CAST(floor(date_diff('microsecond', created_at, timezone('UTC', received_at))
                                    / 1000000.0) AS BIGINT) AS lag
      FROM ({_LANDED_ROWS_SQL}) l WHERE message_id IN (SELECT message_id FROM order_feed
                                                         WHERE created_at IS NOT NULL)) t
GROUP BY 1
"""
    c = "CAST(round({} * 100) AS BIGINT)"
    recon = w + f"""
SELECT order_id, total_amount, e / 100.0 AS expected_total, is_fraud_suspect
FROM (SELECT *, greatest(500, {c.format('subtotal')} - {c.format('discount')} + {c.format('tax')}
                              + {c.format('shipping')}) AS e FROM current_orders) t
WHERE {c.format('total_amount')} <> e
"""
    orphan = w + f"""
SELECT customer_id, count(*) AS orders,
  CAST(sum({c.format('total_amount')}) AS BIGINT) / 100.0 AS revenue, max(created_at) AS last_order_at
FROM current_orders WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM ({CURRENT_CUSTOMERS_SQL}) cc WHERE customer_id IS NOT NULL)
GROUP BY 1
"""
    return dup, late, recon, orphan


(DUPLICATE_ORDER_REPORT_SQL, LATE_ARRIVAL_REPORT_SQL, ORDER_TOTAL_RECONCILIATION_SQL,
 ORPHAN_ORDER_CUSTOMERS_SQL) = _reference_sql()
