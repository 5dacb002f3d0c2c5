"""Item lines of the current orders, and what each product earned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.money import cents, dollars
from ..functions.times import utc_wall_clock


def _trimmed(text: str) -> Column:
    """Without white space at either end; null if nothing is left."""
    return F.nullif(F.regexp_replace(text, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", ""), F.lit(""))


def order_items(orders_with_items: DataFrame) -> DataFrame:
    """One row per item line of each order, with its place in the list; null entries keep their place."""
    lines = orders_with_items.select("order_id", "created_at", F.posexplode("items").alias("__place", "item")).filter("item is not null")
    return lines.select("order_id", (F.col("__place") + 1).alias("line_no"), "created_at", "item.*").select(
        "order_id", "line_no", "product_id", _trimmed("product_name").alias("product_name"), _trimmed("category").alias("category"),
        "unit_price", "quantity", "line_total", F.to_date("created_at").alias("order_date"), "created_at")


def product_profitability(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Units, revenue and gross profit of each product sold, in exact cents.

    A line's cost is that of the newest catalog load at the time of its order,
    or of the first load for older orders.  Each product's few costs are kept
    in one row, so the lines are joined once and only by product.
    """
    cost = F.struct("load_id", utc_wall_clock("extracted_at").alias("since"), cents("cost_price").alias("cents"))
    costs = catalog.groupBy("product_id").agg(F.sort_array(F.collect_list(cost)).alias("costs"))
    known = F.filter("costs", lambda c: c["since"] <= F.col("created_at"))
    applied = F.coalesce(F.try_element_at(known, F.lit(-1)), F.get("costs", 0))
    quantity = F.coalesce(F.col("quantity").cast("long"), F.lit(0))
    lines = (items.filter("product_id is not null").join(costs, "product_id", "left")
                  .select("product_id", quantity.alias("units"), (F.coalesce(cents("unit_price"), F.lit(0)) * quantity).alias("revenue"),
                          (applied["cents"] * quantity).alias("cost")))
    return lines.groupBy("product_id").agg(
        F.sum("units").alias("units"), dollars(F.sum("revenue")).alias("revenue"),
        F.sum(F.when(F.col("cost").isNull(), F.col("units")).otherwise(0)).alias("uncosted_units"),
        dollars(F.sum(F.col("revenue") - F.col("cost"))).alias("gross_profit"))


# Reference SQL (DuckDB, over the input tables as views).
def _reference_sql():
    from .orders import _LANDED_ROWS_SQL
    items = f"""
WITH keyed AS (
  SELECT l.order_id, CAST(l.created_at AS TIMESTAMP) AS created_at, f.items
  FROM ({_LANDED_ROWS_SQL}) l JOIN order_feed f USING (message_id)
  QUALIFY row_number() OVER (PARTITION BY l.order_id ORDER BY message_id DESC) = 1
), lines AS (
  SELECT order_id, created_at, unnest(items) AS item, CAST(generate_subscripts(items, 1) AS INTEGER) AS line_no FROM keyed
)
SELECT order_id, line_no, item.product_id AS product_id, nullif(trim(item.product_name, E' \\t\\r\\n'), '') AS product_name,
  nullif(trim(item.category, E' \\t\\r\\n'), '') AS category, item.unit_price AS unit_price, item.quantity AS quantity,
  item.line_total AS line_total, CAST(created_at AS DATE) AS order_date"""
    return f"{items} FROM lines WHERE item IS NOT NULL", """
WITH items AS (
""" + items + """, created_at FROM lines WHERE item IS NOT NULL AND item.product_id IS NOT NULL
), ranked AS (
  SELECT i.order_id, i.line_no, i.product_id, coalesce(i.quantity, 0) AS units,
    coalesce(CAST(round(i.unit_price * 100) AS BIGINT), 0) * coalesce(i.quantity, 0) AS revenue,
    CAST(round(c.cost_price * 100) AS BIGINT) * coalesce(i.quantity, 0) AS cost
  FROM items i LEFT JOIN product_catalog c ON c.product_id = i.product_id
  QUALIFY row_number() OVER (PARTITION BY i.order_id, i.line_no ORDER BY
    coalesce(c.extracted_at AT TIME ZONE 'UTC' <= i.created_at, false) DESC,
    CASE WHEN c.extracted_at AT TIME ZONE 'UTC' <= i.created_at THEN -c.load_id ELSE c.load_id END) = 1
)
SELECT product_id, CAST(sum(units) AS BIGINT) AS units, CAST(sum(revenue) AS BIGINT) / 100.0 AS revenue,
  CAST(sum(CASE WHEN cost IS NULL THEN units ELSE 0 END) AS BIGINT) AS uncosted_units,
  CAST(sum(revenue - cost) AS BIGINT) / 100.0 AS gross_profit
FROM ranked GROUP BY product_id
"""


SILVER_ORDER_ITEMS_SQL, PRODUCT_PROFITABILITY_SQL = _reference_sql()
