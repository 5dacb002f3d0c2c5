"""Fraud rules: high-value alerts, velocity alerts and the monitoring fact.

Velocity means three or more current orders *ever* for the customer, with no
time window, and flags only orders already marked suspect.  Alerts are
upserted by alert id and never retracted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.money import cents, dollars
from ..schemas import ALERT_COLUMNS
from .rfm import _as_of_column
from .upsert import upsert

HIGH_VALUE_THRESHOLD = 2000.0
CRITICAL_THRESHOLD = 4000.0
VELOCITY_MIN_ORDERS = 3


def _alert_rows(orders: DataFrame, prefix: str, alert_type: str, score: float, severity: str,
                as_of) -> DataFrame:
    return orders.select(
        F.concat(F.lit(prefix), F.col("order_id")).alias("alert_id"),
        "order_id", "customer_id", "total_amount",
        F.lit(alert_type).alias("alert_type"),
        F.lit(score).cast("double").alias("risk_score"),
        F.lit(severity).alias("severity"),
        _as_of_column(as_of).alias("detected_at"))


def high_value_alerts(orders: DataFrame, as_of=None, threshold: float = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """One alert per order with a total of ``threshold`` or more, whatever its flag."""
    return _alert_rows(orders.filter(F.col("total_amount") >= threshold),
                       "ALT-HIGH-", "HIGH_TRANSACTION_VALUE", 0.85, "HIGH", as_of)


def repeat_customers(orders: DataFrame, min_orders: int = VELOCITY_MIN_ORDERS) -> DataFrame:
    """Customers with at least ``min_orders`` current orders, over all time."""
    return (orders.filter(F.col("customer_id").isNotNull())
                  .groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
                  .filter(F.col("orders") >= min_orders))


def velocity_alerts(orders: DataFrame, as_of=None, min_orders: int = VELOCITY_MIN_ORDERS,
                    repeaters: DataFrame | None = None) -> DataFrame:
    """Suspect orders of repeat customers.

    A semi join against the aggregated customer set: the set is one row per
    customer, so adaptive execution broadcasts it when small and splits a
    hot customer's partition of the order side when it is not.
    """
    if repeaters is None:
        repeaters = repeat_customers(orders, min_orders)
    suspects = orders.filter(F.col("is_fraud_suspect") & F.col("customer_id").isNotNull())
    flagged = suspects.join(repeaters.select("customer_id"), "customer_id", "left_semi")
    return _alert_rows(flagged, "ALT-VELO-", "VELOCITY_BURST", 0.75, "MEDIUM", as_of)


def detect_alerts(orders: DataFrame, as_of=None) -> DataFrame:
    """High-value and velocity alerts of the given orders (ids differ, so an order can raise both)."""
    return high_value_alerts(orders, as_of).unionByName(velocity_alerts(orders, as_of))


def fraud_alerts(orders: DataFrame, as_of=None, existing: DataFrame | None = None) -> DataFrame:
    """Upsert this run's alerts into ``existing`` by alert id; nothing is deleted."""
    detected = detect_alerts(orders, as_of)
    if existing is None:
        return detected.select(*ALERT_COLUMNS)
    return upsert(existing.select(*ALERT_COLUMNS), detected, ["alert_id"]).select(*ALERT_COLUMNS)


def outdated_alerts(alerts: DataFrame, orders: DataFrame) -> DataFrame:
    """Stored alerts that the rules no longer give for the current orders, with the amounts then and now."""
    now = orders.select("order_id", F.col("total_amount").alias("current_amount"))
    return (alerts.join(detect_alerts(orders).select("alert_id"), "alert_id", "left_anti").join(now, "order_id", "left")
                  .select("alert_id", "order_id", "customer_id", "alert_type", F.col("total_amount").alias("alerted_amount"),
                          "current_amount"))


def velocity_bursts(orders: DataFrame, window_minutes: int = 60, min_orders: int = VELOCITY_MIN_ORDERS) -> DataFrame:
    """Orders that are at least their customer's third within an hour, whether marked suspect or not.

    The window reaches back from each order's creation, both ends included,
    and holds orders of the same second too.  Time is cut into blocks, and
    each block also gets the orders of the last ``window_minutes`` before it.
    So the orders of one very busy customer spread over many tasks.
    """
    reach = window_minutes * 60
    block = 24 * max(reach, 1)
    second = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("created_at"))
    own = F.floor(F.col("__second") / block)
    timed = (orders.filter("customer_id is not null").select("order_id", "customer_id", "created_at", cents("total_amount").alias("__cents"))
                   .withColumn("__second", second).withColumn("__own", own))
    blocks = F.array_distinct(F.array("__own", F.floor((F.col("__second") + reach) / block)))
    recent = Window.partitionBy("customer_id", "__block").orderBy("__second").rangeBetween(-reach, 0)
    counted = timed.withColumn("__block", F.explode(blocks)).withColumns({
        "orders_in_window": F.count(F.lit(1)).over(recent), "__window_cents": F.sum("__cents").over(recent)})
    return counted.filter((F.col("__block") == F.col("__own")) & (F.col("orders_in_window") >= min_orders)).select(
        "order_id", "customer_id", "created_at", "orders_in_window", dollars("__window_cents").alias("window_amount"))


def risk_severity(amount: Column) -> Column:
    return (F.when(amount >= CRITICAL_THRESHOLD, "CRITICAL")
             .when(amount >= HIGH_VALUE_THRESHOLD, "HIGH").otherwise("MEDIUM"))


def fct_fraud_monitoring(staged: DataFrame) -> DataFrame:
    """Suspect or large staged orders with a severity grade; a null reason becomes HIGH_VALUE_THRESHOLD."""
    picked = staged.filter(F.col("is_fraud_suspect") | (F.col("total_amount_usd") >= HIGH_VALUE_THRESHOLD))
    return picked.select(
        "order_id", "customer_id", "total_amount_usd", "payment_method", "country", "city",
        "ip_address", "device",
        F.coalesce(F.col("fraud_reason"), F.lit("HIGH_VALUE_THRESHOLD")).alias("fraud_reason"),
        risk_severity(F.col("total_amount_usd")).alias("risk_severity"),
        F.col("created_at").alias("incident_time"))


def alert_summary(alerts: DataFrame) -> DataFrame:
    """One row: all alerts and those of severity exactly 'HIGH'."""
    return alerts.agg(F.count(F.lit(1)).alias("total_alerts"),
                      F.count_if(F.col("severity") == "HIGH").alias("high_severity_alerts"))


def cross_border_risk(orders: DataFrame, clicks: DataFrame | None = None) -> DataFrame:
    """Orders whose location signals disagree.

    Two signals are checked: the order's country against the country most
    orders from the same city give (ties broken by the smaller code), and
    against the country of the customer's latest click, when landed clicks
    are given.  Each city's country profile is
    a (city, country) count, so a hot city is pre-aggregated before ranking.
    """
    located = orders.filter((F.col("city") != "") & (F.col("country") != ""))
    profile = (located.groupBy("city", "country").agg(F.count(F.lit(1)).alias("__n"))
                      .groupBy("city")
                      .agg(F.min_by(F.col("country"), F.struct(-F.col("__n"), F.col("country")))
                           .alias("city_country")))
    flagged = orders.join(profile, "city", "left")
    signals = flagged.withColumn(
        "city_mismatch", F.col("city_country").isNotNull() & (F.col("country") != "")
        & (F.col("country") != F.col("city_country")))
    if clicks is not None:
        seen = clicks.filter("customer_id is not null and country is not null").select(
            "customer_id", F.col("event_time").alias("__time"), F.col("country").alias("__click"), F.lit(None).alias("order_id"))
        placed = orders.filter("customer_id is not null").select(
            "customer_id", F.col("created_at").alias("__time"), F.lit(None).alias("__click"), "order_id")
        before = Window.partitionBy("customer_id").orderBy("__time", F.col("order_id").isNotNull(), "__click")
        last_click = (seen.unionByName(placed)
                      .withColumn("click_country", F.last("__click", ignorenulls=True).over(before.rowsBetween(Window.unboundedPreceding, 0)))
                      .filter("order_id is not null").select("order_id", "click_country"))
        signals = signals.join(last_click, "order_id", "left").withColumn(
            "click_mismatch", F.col("click_country").isNotNull() & (F.col("country") != "")
            & (F.col("country") != F.col("click_country")))
    else:
        signals = signals.withColumn("click_country", F.lit(None).cast("string")) \
                         .withColumn("click_mismatch", F.lit(False))
    return (signals.filter(F.col("city_mismatch") | F.col("click_mismatch"))
                   .select("order_id", "customer_id", "city", "country", "city_country", "click_country",
                           "city_mismatch", "click_mismatch", "total_amount", "is_fraud_suspect",
                           "created_at"))


# Reference SQL (DuckDB, over the input tables as views).
def _reference_sql():
    from .orders import CURRENT_ORDERS_SQL, FEED_CLOCK_SQL
    from .staging import STG_ORDERS_SQL
    with_current = f"WITH current_orders AS ({CURRENT_ORDERS_SQL}) "
    high = (f"SELECT 'ALT-HIGH-' || order_id AS alert_id, order_id, customer_id, total_amount, "
            f"'HIGH_TRANSACTION_VALUE' AS alert_type, CAST(0.85 AS DOUBLE) AS risk_score, 'HIGH' AS severity, "
            f"{FEED_CLOCK_SQL} AS detected_at FROM current_orders WHERE total_amount >= 2000")
    repeat = ("SELECT customer_id, count(*) AS orders FROM current_orders WHERE customer_id IS NOT NULL "
              "GROUP BY 1 HAVING count(*) >= 3")
    velo = (f"SELECT 'ALT-VELO-' || order_id AS alert_id, order_id, customer_id, total_amount, "
            f"'VELOCITY_BURST' AS alert_type, CAST(0.75 AS DOUBLE) AS risk_score, 'MEDIUM' AS severity, "
            f"{FEED_CLOCK_SQL} AS detected_at FROM current_orders "
            f"WHERE is_fraud_suspect AND customer_id IN (SELECT customer_id FROM ({repeat}) r)")
    alerts = f"{with_current}{high} UNION ALL {velo}"
    monitoring = f"""
SELECT order_id, customer_id, total_amount_usd, payment_method, country, city, ip_address, device,
  coalesce(fraud_reason, 'HIGH_VALUE_THRESHOLD') AS fraud_reason,
  CASE WHEN total_amount_usd >= 4000 THEN 'CRITICAL' WHEN total_amount_usd >= 2000 THEN 'HIGH'
       ELSE 'MEDIUM' END AS risk_severity, created_at AS incident_time
FROM ({STG_ORDERS_SQL}) s WHERE is_fraud_suspect OR total_amount_usd >= 2000
"""
    summary = (f"WITH a AS ({alerts}) SELECT count(*) AS total_alerts, "
               f"count_if(severity = 'HIGH') AS high_severity_alerts FROM a")
    latest = (f"WITH a AS ({alerts}) SELECT CAST(row_number() OVER (ORDER BY detected_at DESC, alert_id) AS INTEGER)"
              f" AS position, alert_id, order_id, customer_id, total_amount, alert_type, severity, detected_at "
              f"FROM a ORDER BY detected_at DESC, alert_id LIMIT 10")
    bursts = f"""{with_current}
SELECT o.order_id, any_value(o.customer_id) AS customer_id, any_value(o.created_at) AS created_at,
  count(*) AS orders_in_window, CAST(sum(CAST(round(w.total_amount * 100) AS BIGINT)) AS BIGINT) / 100.0 AS window_amount
FROM current_orders o JOIN current_orders w ON w.customer_id = o.customer_id
  AND w.created_at BETWEEN o.created_at - INTERVAL 60 MINUTE AND o.created_at
GROUP BY o.order_id HAVING count(*) >= 3
"""
    return (with_current + high, with_current + repeat, with_current + velo, alerts, monitoring, summary, latest, bursts)


(HIGH_VALUE_ALERTS_SQL, REPEAT_CUSTOMERS_SQL, VELOCITY_ALERTS_SQL, FRAUD_ALERTS_SQL, FCT_FRAUD_MONITORING_SQL,
 ALERT_SUMMARY_SQL, LATEST_ALERTS_SQL, VELOCITY_BURSTS_SQL) = _reference_sql()
