"""Click events: typed landing, catalog enrichment, daily activity and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.times import parse_instant
from .upsert import latest_per_key

LANDED_CLICK_COLUMNS = ["message_id", "received_at", "event_id", "session_id", "customer_id", "event_type",
                        "product_id", "category", "page_url", "duration_seconds", "device", "country"]


def land_click_events(clicks: DataFrame) -> DataFrame:
    """Every click message with its event time (offset applied, UTC wall clock) and date."""
    event_time = parse_instant("event_timestamp")
    return clicks.select(*LANDED_CLICK_COLUMNS, event_time.alias("event_time"),
                         F.to_date(event_time).alias("event_date"))


def first_deliveries(landed: DataFrame) -> DataFrame:
    """Keep each event id's first delivery (smallest message id)."""
    return latest_per_key(landed, ["event_id"], [-F.col("message_id")])


def shop_path(category, product_id):
    """``/shop/<category lower-cased, spaces as '-'>/<product_id>``; null without a category."""
    slug = F.replace(F.lower(category), F.lit(" "), F.lit("-"))
    return F.when(category.isNotNull(), F.concat(F.lit("/shop/"), slug, F.lit("/"), product_id))


def enrich_clicks(clicks: DataFrame, products: DataFrame) -> DataFrame:
    """Each click with its current product's category and shop path; no click is dropped.

    The catalog side is one row per product and of fixed size; Spark
    broadcasts it from its measured size and falls back to a shuffle join
    beyond the broadcast threshold.
    """
    catalog = products.select("product_id", F.col("category").alias("catalog_category"))
    joined = clicks.select("message_id", "event_id", "product_id").join(catalog, "product_id", "left")
    return joined.select("message_id", "event_id", "product_id", "catalog_category",
                         shop_path(F.col("catalog_category"), F.col("product_id")).alias("shop_url"))


def click_daily_activity(landed: DataFrame) -> DataFrame:
    """Per event date and type: events, distinct sessions and distinct customers."""
    firsts = first_deliveries(landed)
    return (firsts.groupBy("event_date", "event_type")
                  .agg(F.count(F.lit(1)).alias("events"),
                       F.count_distinct("session_id").alias("sessions"),
                       F.count_distinct("customer_id").alias("customers")))


def session_summary(landed: DataFrame) -> DataFrame:
    """One row per session: customer, events, first and last event time, views, cart adds, duration."""
    firsts = first_deliveries(landed).filter(F.col("session_id").isNotNull())
    return (firsts.groupBy("session_id")
                  .agg(F.min("customer_id").alias("customer_id"),
                       F.count(F.lit(1)).alias("events"),
                       F.min("event_time").alias("first_event_at"),
                       F.max("event_time").alias("last_event_at"),
                       F.count_if(F.col("event_type") == "product_view").alias("product_views"),
                       F.count_if(F.col("event_type") == "add_to_cart").alias("cart_adds"),
                       F.coalesce(F.sum("duration_seconds"), F.lit(0)).cast("long")
                        .alias("total_duration_seconds")))


# Reference SQL (DuckDB, over the input tables as views).
LAND_CLICK_EVENTS_SQL = """
SELECT message_id, received_at, event_id, session_id, customer_id, event_type, product_id, category, page_url,
  duration_seconds, device, country, timezone('UTC', try_cast(event_timestamp AS TIMESTAMPTZ)) AS event_time,
  CAST(timezone('UTC', try_cast(event_timestamp AS TIMESTAMPTZ)) AS DATE) AS event_date
FROM click_feed
"""
_FIRSTS = (f"firsts AS (SELECT * FROM ({LAND_CLICK_EVENTS_SQL}) l "
           f"QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY message_id) = 1)")
CLICK_DAILY_ACTIVITY_SQL = f"""
WITH {_FIRSTS}
SELECT event_date, event_type, count(*) AS events, count(DISTINCT session_id) AS sessions,
  count(DISTINCT customer_id) AS customers FROM firsts GROUP BY 1, 2
"""
SESSION_SUMMARY_SQL = f"""
WITH {_FIRSTS}
SELECT session_id, min(customer_id) AS customer_id, count(*) AS events, min(event_time) AS first_event_at,
  max(event_time) AS last_event_at, count_if(event_type = 'product_view') AS product_views,
  count_if(event_type = 'add_to_cart') AS cart_adds,
  CAST(coalesce(sum(duration_seconds), 0) AS BIGINT) AS total_duration_seconds
FROM firsts WHERE session_id IS NOT NULL GROUP BY 1
"""


def _enrich_sql() -> str:
    from ..sources.extracts import CURRENT_PRODUCTS_SQL
    return f"""
SELECT c.message_id, c.event_id, c.product_id, p.category AS catalog_category,
  CASE WHEN p.category IS NOT NULL
       THEN '/shop/' || replace(lower(p.category), ' ', '-') || '/' || c.product_id END AS shop_url
FROM click_feed c LEFT JOIN ({CURRENT_PRODUCTS_SQL}) p ON c.product_id = p.product_id
"""


ENRICH_CLICKS_SQL = _enrich_sql()
