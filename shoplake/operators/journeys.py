"""Customers over time: from clicks to carts and orders, and back again in later weeks.

Clicks are each event's first delivery.  A busy customer's events never meet
in one task: they are grouped by day or by product as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.money import cent_sum, dollars
from .clicks import first_deliveries


def _timed_clicks(landed: DataFrame) -> DataFrame:
    return first_deliveries(landed).filter("event_time is not null")


def _ordered_products(orders_with_items: DataFrame) -> DataFrame:
    """(customer_id, product_id, created_at) per item line that names a product and has a customer."""
    return (orders_with_items.filter("customer_id is not null")
            .select("customer_id", "created_at", F.explode("items.product_id").alias("product_id")).filter("product_id is not null"))


def attribute_orders(orders: DataFrame, landed: DataFrame) -> DataFrame:
    """Credit each order to its customer's last click at or before it, and to that click's session.

    Orders look among the clicks of their own day first, then take the last
    click of an earlier day, which is found from one row per customer and day.
    """
    clicks = _timed_clicks(landed).filter("customer_id is not null and session_id is not null")
    click = F.struct("event_time", "message_id", "session_id", "event_id")
    clicks = clicks.select("customer_id", F.col("event_time").alias("at"), click.alias("click"))
    known = orders.filter("customer_id is not null and created_at is not null")
    events = (known.select("order_id", "customer_id", F.col("created_at").alias("at"))
                   .unionByName(clicks, allowMissingColumns=True).withColumn("day", F.to_date("at")))
    days = events.groupBy("customer_id", "day").agg(F.max("click").alias("latest"))
    earlier = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("customer_id", "day", F.last("latest", ignorenulls=True).over(earlier).alias("earlier"))
    # A range takes in all clicks of the order's own time.
    same_day = Window.partitionBy("customer_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = (events.withColumn("same_day", F.max("click").over(same_day)).filter("order_id is not null")
                   .join(days, ["customer_id", "day"], "left")
                   .select("order_id", F.coalesce("same_day", "earlier").alias("click"), F.col("at").alias("created_at")))
    rest = orders.filter("customer_id is null or created_at is null").select("order_id")
    clicked_at = F.col("click.event_time")
    return found.unionByName(rest, allowMissingColumns=True).select(
        "order_id", "click.session_id", "click.event_id", clicked_at.alias("clicked_at"),
        F.timestamp_diff("SECOND", clicked_at, F.col("created_at")).alias("gap_seconds"))


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Per week of first order and week since: how many customers order again, and what they spend."""
    day = F.to_date("created_at")
    weekly = (orders.filter("customer_id is not null")
              .groupBy("customer_id", F.date_sub(day, F.weekday(day)).alias("week")).agg(cent_sum("total_amount").alias("cents")))
    first = weekly.withColumn("cohort_week", F.min("week").over(Window.partitionBy("customer_id")))
    weeks = first.groupBy("cohort_week", F.expr("cast(datediff(week, cohort_week) / 7 as int)").alias("weeks_since")).agg(
        F.count("*").alias("active_customers"), F.sum("cents").alias("cents"))
    # Every customer of a cohort is active in its first week.
    size = F.first("active_customers").over(Window.partitionBy("cohort_week").orderBy("weeks_since"))
    return weeks.withColumn("cohort_size", size).select(
        "cohort_week", "weeks_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"), dollars("cents").alias("revenue"))


def conversion_funnel(orders_with_items: DataFrame, landed: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: customers' viewed products, those then put in the cart, and those then ordered."""
    pair = ["customer_id", "product_id"]
    clicks = _timed_clicks(landed).filter("customer_id is not null and product_id is not null")
    # One row per pair and event time decides both steps, however often a customer clicks.
    viewed = clicks.filter("event_type = 'product_view'").groupBy(pair).agg(F.min("event_time").alias("viewed_at"))
    carted = (clicks.filter("event_type = 'add_to_cart'").select(*pair, "event_time").join(viewed, pair)
                    .filter("event_time >= viewed_at").groupBy(pair).agg(F.min("event_time").alias("carted_at")))
    ordered = (_ordered_products(orders_with_items).groupBy(pair).agg(F.max("created_at").alias("ordered_at")))
    journeys = viewed.join(carted, pair, "left").join(ordered, pair, "left")
    counts = (journeys.groupBy("product_id").agg(F.count("*").alias("viewed"), F.count("carted_at").alias("carted"),
                                                 F.count_if(F.col("ordered_at") >= F.col("carted_at")).alias("ordered"))
                      .join(products.select("product_id", "category"), "product_id", "left"))
    totals = counts.groupBy("category").agg(*(F.sum(n).alias(n) for n in ("viewed", "carted", "ordered")))
    return totals.withColumn("conversion_rate", F.col("ordered") / F.col("viewed"))


def abandoned_carts(orders_with_items: DataFrame, landed: DataFrame, window_hours: int = 24) -> DataFrame:
    """Products last added to a session's cart that the customer didn't order within ``window_hours``.

    Carts younger than that, by the newest click, are left out: the order may still come.
    """
    clicks = _timed_clicks(landed)
    hours = F.make_dt_interval(hours=F.lit(window_hours))
    last = F.max(F.struct("event_time", "message_id", "event_type", "customer_id")).alias("last")
    carts = (clicks.filter("event_type in ('add_to_cart', 'remove_from_cart') and session_id is not null and product_id is not null")
                   .groupBy("session_id", "product_id").agg(last).filter("last.event_type = 'add_to_cart'")
                   .select("session_id", "product_id", "last.customer_id", F.col("last.event_time").alias("added_at"))
                   .filter(F.col("added_at") <= clicks.select(F.max("event_time")).scalar() - hours))
    ordered = _ordered_products(orders_with_items).alias("o")
    c = carts.alias("c")
    in_time = F.col("o.created_at").between(F.col("c.added_at"), F.col("c.added_at") + hours)
    return c.join(ordered, (F.col("c.customer_id") == F.col("o.customer_id")) & (F.col("c.product_id") == F.col("o.product_id"))
                  & in_time, "left_anti")


# Reference SQL (DuckDB, over the input tables as views).
def _reference_sql():
    from ..sources.extracts import CURRENT_PRODUCTS_SQL
    from .clicks import LAND_CLICK_EVENTS_SQL
    from .order_items import SILVER_ORDER_ITEMS_SQL
    from .orders import CURRENT_ORDERS_SQL
    clicks = f"""clicks AS (
  SELECT * FROM ({LAND_CLICK_EVENTS_SQL}) QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY message_id) = 1
), orders_now AS (SELECT * REPLACE (CAST(created_at AS TIMESTAMP) AS created_at) FROM ({CURRENT_ORDERS_SQL}))"""
    bought = f"""bought AS (
  SELECT o.customer_id, i.product_id, o.created_at FROM ({SILVER_ORDER_ITEMS_SQL}) i JOIN orders_now o USING (order_id)
)"""
    attributed = f"""
WITH {clicks}
SELECT o.order_id, c.session_id, c.event_id, c.event_time AS clicked_at,
  CAST(floor(epoch_us(o.created_at - c.event_time) / 1000000) AS BIGINT) AS gap_seconds
FROM orders_now o LEFT JOIN clicks c
  ON c.customer_id = o.customer_id AND c.session_id IS NOT NULL AND c.event_time <= o.created_at
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY c.event_time DESC, c.message_id DESC) = 1
"""
    cohorts = f"""
WITH {clicks}, own AS (
  SELECT customer_id, CAST(date_trunc('week', created_at) AS DATE) AS week, total_amount,
    min(CAST(date_trunc('week', created_at) AS DATE)) OVER (PARTITION BY customer_id) AS cohort_week
  FROM orders_now WHERE customer_id IS NOT NULL
), sizes AS (SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM own GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_since, cohort_size,
  count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / cohort_size AS retention,
  CAST(sum(CAST(round(total_amount * 100) AS BIGINT)) AS BIGINT) / 100.0 AS revenue
FROM own JOIN sizes USING (cohort_week) GROUP BY cohort_week, week, cohort_size
"""
    funnel = f"""
WITH {clicks}, {bought}, viewed AS (
  SELECT customer_id, product_id, min(event_time) AS viewed_at FROM clicks
  WHERE event_type = 'product_view' AND customer_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
), steps AS (
  SELECT v.*, (SELECT min(event_time) FROM clicks c WHERE c.event_type = 'add_to_cart' AND c.customer_id = v.customer_id
    AND c.product_id = v.product_id AND c.event_time >= v.viewed_at) AS carted_at FROM viewed v
)
SELECT p.category, count(*) AS viewed, count(carted_at) AS carted, count_if(ordered) AS ordered, count_if(ordered) / count(*) AS conversion_rate
FROM (SELECT *, EXISTS (SELECT 1 FROM bought b WHERE b.customer_id = s.customer_id AND b.product_id = s.product_id
                        AND b.created_at >= s.carted_at) AS ordered FROM steps s)
LEFT JOIN ({CURRENT_PRODUCTS_SQL}) p USING (product_id) GROUP BY 1
"""
    abandoned = f"""
WITH {clicks}, {bought}, last AS (
  SELECT * FROM clicks WHERE event_type IN ('add_to_cart', 'remove_from_cart') AND session_id IS NOT NULL
    AND product_id IS NOT NULL AND event_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_id, product_id ORDER BY event_time DESC, message_id DESC) = 1
)
SELECT session_id, product_id, customer_id, event_time AS added_at FROM last l
WHERE event_type = 'add_to_cart' AND event_time <= (SELECT max(event_time) FROM clicks) - INTERVAL 24 HOUR
  AND NOT EXISTS (SELECT 1 FROM bought b WHERE b.customer_id = l.customer_id AND b.product_id = l.product_id
                  AND b.created_at BETWEEN l.event_time AND l.event_time + INTERVAL 24 HOUR)
"""
    return attributed, cohorts, funnel, abandoned


ATTRIBUTE_ORDERS_SQL, COHORT_RETENTION_SQL, CONVERSION_FUNNEL_SQL, ABANDONED_CARTS_SQL = _reference_sql()
