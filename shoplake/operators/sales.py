"""Sales rollups over the keyed orders, the staged orders and the raw lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.money import average_cents, cent_sum, cents, dollars
from .orders import CURRENT_ORDERS_SQL, DEFAULT_CATEGORY, LANDED_ORDERS_SQL, lake_orders_typed
from .staging import STG_ORDERS_SQL


def _revenue_aggs(amount: str, count_name: str, revenue_name: str) -> list:
    return [F.count(F.lit(1)).alias(count_name), cent_sum(amount).alias(f"__{revenue_name}")]


def _finish_revenue(df: DataFrame, count_name: str, revenue_name: str, avg_name: str) -> DataFrame:
    return (df.withColumn(avg_name, dollars(average_cents(f"__{revenue_name}", count_name)))
              .withColumn(revenue_name, dollars(f"__{revenue_name}"))
              .drop(f"__{revenue_name}"))


def _daily_by_country(orders: DataFrame, fraud_name: str) -> DataFrame:
    agg = (orders.groupBy(F.to_date("created_at").alias("order_date"), "country")
                 .agg(*_revenue_aggs("total_amount", "total_orders", "gross_revenue"),
                      cent_sum("discount").alias("__discounts"),
                      F.count_if(F.col("is_fraud_suspect")).alias(fraud_name)))
    agg = _finish_revenue(agg, "total_orders", "gross_revenue", "avg_order_value")
    return agg.select("order_date", "country", "total_orders", "gross_revenue", "avg_order_value",
                      dollars("__discounts").alias("total_discounts"), fraud_name)


def gold_daily_sales(orders: DataFrame) -> DataFrame:
    """Per order date and country: orders, revenue, average, discounts, suspect orders."""
    return _daily_by_country(orders, "fraud_count")


def lake_daily_sales(lake: DataFrame) -> DataFrame:
    """As :func:`gold_daily_sales` over every lake row, repeats counted."""
    return _daily_by_country(lake_orders_typed(lake), "fraud_suspect_count")


def fct_daily_sales(staged: DataFrame) -> DataFrame:
    """Per date, country and payment method: gross, discounts, tax, shipping, net, average, flagged."""
    agg = (staged.groupBy("order_date", "country", "payment_method")
                 .agg(F.count(F.lit(1)).alias("total_orders"),
                      cent_sum("subtotal_usd").alias("__gross"),
                      cent_sum("discount_usd").alias("__disc"),
                      cent_sum("tax_usd").alias("__tax"),
                      cent_sum("shipping_usd").alias("__ship"),
                      cent_sum("total_amount_usd").alias("__net"),
                      F.count_if(F.col("is_fraud_suspect")).alias("flagged_fraud_orders")))
    return agg.select(
        "order_date", "country", "payment_method", "total_orders",
        dollars("__gross").alias("gross_sales"), dollars("__disc").alias("total_discounts"),
        dollars("__tax").alias("total_tax"), dollars("__ship").alias("total_shipping"),
        dollars("__net").alias("net_revenue"),
        dollars(average_cents("__net", "total_orders")).alias("avg_order_value"),
        "flagged_fraud_orders")


def _category_sales(orders: DataFrame, key) -> DataFrame:
    agg = orders.groupBy(key).agg(*_revenue_aggs("total_amount", "total_orders", "total_revenue"))
    agg = _finish_revenue(agg, "total_orders", "total_revenue", "avg_basket")
    return agg.select(agg.columns[0], "total_orders", "total_revenue", "avg_basket")


def gold_category_sales(orders: DataFrame) -> DataFrame:
    """Per primary category ('General' for null): orders, revenue, average basket."""
    key = F.coalesce(F.col("primary_category"), F.lit(DEFAULT_CATEGORY)).alias("category")
    return _category_sales(orders, key)


def lake_category_sales(lake: DataFrame) -> DataFrame:
    """Per landed primary category, repeats counted; by country for a lake without categories."""
    key = "primary_category" if "primary_category" in lake.columns else "country"
    return _category_sales(lake, F.col(key))


def hourly_sales(orders: DataFrame) -> DataFrame:
    """Per order date and UTC hour: orders, revenue and average order value."""
    agg = (orders.groupBy(F.to_date("created_at").alias("order_date"),
                          F.hour("created_at").cast("int").alias("order_hour"))
                 .agg(*_revenue_aggs("total_amount", "total_orders", "gross_revenue")))
    agg = _finish_revenue(agg, "total_orders", "gross_revenue", "avg_order_value")
    return agg.select("order_date", "order_hour", "total_orders", "gross_revenue", "avg_order_value")


def lake_vs_current_revenue(lake: DataFrame, orders: DataFrame) -> DataFrame:
    """Per order date, lake rows and revenue beside keyed rows and revenue.

    Both sides are tagged and unioned, then grouped once: one shuffle, no join.
    """
    tagged = (lake_orders_typed(lake).select("created_at", "total_amount", F.lit(True).alias("__lake"))
              .unionByName(orders.select("created_at", "total_amount", F.lit(False).alias("__lake"))))
    amount = cents("total_amount")
    agg = (tagged.groupBy(F.to_date("created_at").alias("order_date"))
                 .agg(F.count_if(F.col("__lake")).alias("lake_rows"),
                      F.count_if(~F.col("__lake")).alias("current_rows"),
                      F.coalesce(F.sum(F.when(F.col("__lake"), amount)), F.lit(0)).alias("__lake_c"),
                      F.coalesce(F.sum(F.when(~F.col("__lake"), amount)), F.lit(0)).alias("__cur_c")))
    return agg.select("order_date", "lake_rows", "current_rows",
                      dollars("__lake_c").alias("lake_revenue"), dollars("__cur_c").alias("current_revenue"),
                      dollars(F.col("__lake_c") - F.col("__cur_c")).alias("excess_revenue"))



# Reference SQL (DuckDB, over the input tables as views).  Amounts are summed as whole cents.
def _cents_sum(x: str) -> str:
    return f"CAST(sum(CAST(round({x} * 100) AS BIGINT)) AS BIGINT)"


_WITH_CURRENT = f"WITH current_orders AS ({CURRENT_ORDERS_SQL}) "
_WITH_LAKE = (f"WITH lake AS (SELECT * REPLACE (CAST(created_at AS TIMESTAMP) AS created_at) "
              f"FROM ({LANDED_ORDERS_SQL}) l) ")
_WITH_STAGED = f"WITH stg_orders AS ({STG_ORDERS_SQL}) "


def _daily_sql(source: str, fraud: str) -> str:
    return f"""
SELECT order_date, country, total_orders, gross / 100.0 AS gross_revenue,
  round(gross / total_orders) / 100.0 AS avg_order_value, disc / 100.0 AS total_discounts, {fraud}
FROM (SELECT CAST(created_at AS DATE) AS order_date, country, count(*) AS total_orders,
        {_cents_sum('total_amount')} AS gross, {_cents_sum('discount')} AS disc,
        count_if(is_fraud_suspect) AS {fraud}
      FROM {source} GROUP BY ALL) t
"""


GOLD_DAILY_SALES_SQL = _WITH_CURRENT + _daily_sql("current_orders", "fraud_count")
LAKE_DAILY_SALES_SQL = _WITH_LAKE + _daily_sql("lake", "fraud_suspect_count")

_CATEGORY_SQL = """
SELECT {key}, total_orders, rev / 100.0 AS total_revenue, round(rev / total_orders) / 100.0 AS avg_basket
FROM (SELECT {expr} AS {key}, count(*) AS total_orders, {cents} AS rev FROM {source} GROUP BY 1) t
"""
GOLD_CATEGORY_SALES_SQL = _WITH_CURRENT + _CATEGORY_SQL.format(
    key="category", expr="coalesce(primary_category, 'General')", cents=_cents_sum("total_amount"),
    source="current_orders")
LAKE_CATEGORY_SALES_SQL = _WITH_LAKE + _CATEGORY_SQL.format(
    key="primary_category", expr="primary_category", cents=_cents_sum("total_amount"), source="lake")

HOURLY_SALES_SQL = _WITH_CURRENT + f"""
SELECT order_date, order_hour, total_orders, rev / 100.0 AS gross_revenue,
  round(rev / total_orders) / 100.0 AS avg_order_value
FROM (SELECT CAST(created_at AS DATE) AS order_date, CAST(hour(created_at) AS INTEGER) AS order_hour,
        count(*) AS total_orders, {_cents_sum('total_amount')} AS rev FROM current_orders GROUP BY 1, 2) t
"""

FCT_DAILY_SALES_SQL = _WITH_STAGED + f"""
SELECT order_date, country, payment_method, total_orders, g / 100.0 AS gross_sales,
  d / 100.0 AS total_discounts, t / 100.0 AS total_tax, s / 100.0 AS total_shipping,
  n / 100.0 AS net_revenue, round(n / total_orders) / 100.0 AS avg_order_value, flagged_fraud_orders
FROM (SELECT order_date, country, payment_method, count(*) AS total_orders,
        {_cents_sum('subtotal_usd')} g, {_cents_sum('discount_usd')} d, {_cents_sum('tax_usd')} t,
        {_cents_sum('shipping_usd')} s, {_cents_sum('total_amount_usd')} n,
        count_if(is_fraud_suspect) AS flagged_fraud_orders
      FROM stg_orders GROUP BY 1, 2, 3) x
"""

LAKE_VS_CURRENT_REVENUE_SQL = f"""
WITH current_orders AS ({CURRENT_ORDERS_SQL}),
lake AS (SELECT CAST(created_at AS TIMESTAMP) AS created_at, total_amount FROM ({LANDED_ORDERS_SQL}) l),
l AS (SELECT CAST(created_at AS DATE) d, count(*) n, {_cents_sum('total_amount')} c FROM lake GROUP BY 1),
c AS (SELECT CAST(created_at AS DATE) d, count(*) n, {_cents_sum('total_amount')} c
      FROM current_orders GROUP BY 1)
SELECT coalesce(l.d, c.d) AS order_date, coalesce(l.n, 0) AS lake_rows, coalesce(c.n, 0) AS current_rows,
  coalesce(l.c, 0) / 100.0 AS lake_revenue, coalesce(c.c, 0) / 100.0 AS current_revenue,
  (coalesce(l.c, 0) - coalesce(c.c, 0)) / 100.0 AS excess_revenue
FROM l FULL OUTER JOIN c ON l.d = c.d
"""
