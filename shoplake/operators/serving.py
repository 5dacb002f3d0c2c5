"""Dashboard queries: headline figures, trends, rankings and short lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.money import average_cents, cent_sum, dollars


def order_kpis(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row: orders, revenue, average order value, suspect orders and loaded customers.

    The customer count is a scalar subquery, so the two inputs are never joined.
    """
    agg = orders.agg(F.count(F.lit(1)).alias("orders"),
                     F.coalesce(cent_sum("total_amount"), F.lit(0)).alias("__cents"),
                     F.count_if(F.col("is_fraud_suspect")).alias("fraud"))
    return agg.select(
        "orders", dollars("__cents").alias("revenue"),
        F.coalesce(dollars(average_cents("__cents", "orders")), F.lit(0.0)).alias("aov"),
        "fraud", customers.select(F.count(F.lit(1))).scalar().alias("customers"))


def daily_revenue_trend(orders: DataFrame) -> DataFrame:
    """Revenue, orders and average value per order date, ascending."""
    agg = (orders.groupBy(F.to_date("created_at").alias("order_date"))
                 .agg(cent_sum("total_amount").alias("__cents"), F.count(F.lit(1)).alias("orders")))
    return (agg.select("order_date", dollars("__cents").alias("revenue"), "orders",
                       dollars(average_cents("__cents", "orders")).alias("aov"))
               .orderBy(F.col("order_date").asc_nulls_last()))


def top_countries(orders: DataFrame, n: int = 8) -> DataFrame:
    """The ``n`` countries with the highest revenue; equal revenue by country ascending."""
    agg = orders.groupBy("country").agg(cent_sum("total_amount").alias("__cents"))
    return (agg.orderBy(F.col("__cents").desc(), F.col("country").asc_nulls_last()).limit(n)
               .select("country", dollars("__cents").alias("revenue")))


LATEST_ORDER_COLUMNS = ["order_id", "customer_id", "primary_category", "total_amount", "payment_method",
                        "city", "country", "is_fraud_suspect", "created_at"]


def latest_orders(orders: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest orders; equal times by smaller order id."""
    return (orders.orderBy(F.col("created_at").desc_nulls_last(), F.col("order_id").asc())
                  .limit(n).select(*LATEST_ORDER_COLUMNS))


def _numbered(top: DataFrame, order, name: str = "position") -> DataFrame:
    """Number the rows of an already limited (bounded) result from 1."""
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def latest_alerts(alerts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest alerts, numbered from 1; equal times by smaller alert id."""
    order = [F.col("detected_at").desc_nulls_last(), F.col("alert_id").asc()]
    top = alerts.orderBy(*order).limit(n)
    return _numbered(top, order).select("position", "alert_id", "order_id", "customer_id", "total_amount",
                                        "alert_type", "severity", "detected_at")


def category_ranking(category_sales: DataFrame) -> DataFrame:
    """Categories by gold revenue, numbered from 1 without gaps; ties by category.

    The input holds one row per category (already aggregated), so numbering
    it in one ordered pass touches only those rows.
    """
    order = [F.col("total_revenue").desc_nulls_last(), F.col("category").asc_nulls_last()]
    return _numbered(category_sales.select("category", "total_revenue"), order) \
        .select("position", "category", "total_revenue")


def rfm_segment_counts(rfm: DataFrame) -> DataFrame:
    """Customers per gold RFM segment."""
    return rfm.groupBy("customer_segment").agg(F.count(F.lit(1)).alias("count"))


def catalog_listing(products: DataFrame) -> DataFrame:
    """Every current product with prices and stock."""
    return products.select("product_id", "name", "category", "cost_price", "retail_price", "stock_quantity")


def customer_preview(customers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` loaded customers with the smallest ids."""
    return (customers.orderBy(F.col("customer_id").asc_nulls_last()).limit(n)
                     .select("customer_id", "first_name", "last_name", "country", "tier", "loyalty_points"))


def row_counts(tables: dict[str, DataFrame], name_column: str = "table_name") -> DataFrame:
    """One row per named table with its row count (0 for an empty table)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(name_column), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def table_row_counts(orders: DataFrame, dim_customers: DataFrame, dim_products: DataFrame,
                     fct_daily_sales: DataFrame) -> DataFrame:
    """Row counts of the keyed orders, both dimensions and the daily sales fact."""
    return row_counts({"raw_orders": orders, "dim_customers": dim_customers,
                       "dim_products": dim_products, "fct_daily_sales": fct_daily_sales})


# Reference SQL (DuckDB, over the input tables as views).
def _reference_sql():
    from .dimensions import DIM_PRODUCTS_SQL
    from .staging import STG_CUSTOMERS_SQL
    from .orders import CURRENT_ORDERS_SQL
    from .sales import FCT_DAILY_SALES_SQL, GOLD_CATEGORY_SALES_SQL
    from ..sources.extracts import CURRENT_CUSTOMERS_SQL, CURRENT_PRODUCTS_SQL
    w = f"WITH current_orders AS ({CURRENT_ORDERS_SQL}) "
    cents = "CAST(sum(CAST(round(total_amount * 100) AS BIGINT)) AS BIGINT)"
    kpis = w + f"""
SELECT orders, coalesce(c, 0) / 100.0 AS revenue,
  CASE WHEN orders = 0 THEN 0.0 ELSE round(c / orders) / 100.0 END AS aov, fraud,
  (SELECT count(*) FROM ({CURRENT_CUSTOMERS_SQL}) cc) AS customers
FROM (SELECT count(*) AS orders, {cents} AS c, count_if(is_fraud_suspect) AS fraud FROM current_orders) t
"""
    trend = w + f"""
SELECT order_date, c / 100.0 AS revenue, orders, round(c / orders) / 100.0 AS aov
FROM (SELECT CAST(created_at AS DATE) AS order_date, {cents} AS c, count(*) AS orders
      FROM current_orders GROUP BY 1) t ORDER BY order_date
"""
    top = w + f"""
SELECT country, c / 100.0 AS revenue FROM (SELECT country, {cents} AS c FROM current_orders GROUP BY 1) t
ORDER BY c DESC, country LIMIT 8
"""
    latest = w + """
SELECT order_id, customer_id, primary_category, total_amount, payment_method, city, country,
  is_fraud_suspect, created_at FROM current_orders ORDER BY created_at DESC, order_id LIMIT 10
"""
    ranking = f"""
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, category) AS INTEGER) AS position, category,
  total_revenue FROM ({GOLD_CATEGORY_SALES_SQL}) g
"""
    listing = (f"SELECT product_id, name, category, cost_price, retail_price, stock_quantity "
               f"FROM ({CURRENT_PRODUCTS_SQL}) p")
    preview = (f"SELECT customer_id, first_name, last_name, country, tier, loyalty_points "
               f"FROM ({CURRENT_CUSTOMERS_SQL}) c ORDER BY customer_id LIMIT 10")
    counts = (f"SELECT 'raw_orders' AS table_name, count(*) AS row_count FROM ({CURRENT_ORDERS_SQL}) a "
              f"UNION ALL SELECT 'dim_customers', count(*) FROM ({STG_CUSTOMERS_SQL}) b "
              f"UNION ALL SELECT 'dim_products', count(*) FROM ({DIM_PRODUCTS_SQL}) c "
              f"UNION ALL SELECT 'fct_daily_sales', count(*) FROM ({FCT_DAILY_SALES_SQL}) d")
    return kpis, trend, top, latest, ranking, listing, preview, counts


(ORDER_KPIS_SQL, DAILY_REVENUE_TREND_SQL, TOP_COUNTRIES_SQL, LATEST_ORDERS_SQL, CATEGORY_RANKING_SQL,
 CATALOG_LISTING_SQL, CUSTOMER_PREVIEW_SQL, TABLE_ROW_COUNTS_SQL) = _reference_sql()
