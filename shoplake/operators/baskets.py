"""Baskets and pricing from the item lines each keyed order carries."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.money import dollars
from .orders import DEFAULT_CATEGORY


def assemble_baskets(orders_with_items: DataFrame) -> DataFrame:
    """Per order: item lines, units (null quantity as 0) and the first line's category."""
    items = F.coalesce(F.col("items"), F.array())
    units = F.aggregate(items, F.lit(0).cast("long"),
                        lambda acc, x: acc + F.coalesce(x.getField("quantity"), F.lit(0)).cast("long"))
    first = F.get(items, 0).getField("category")
    category = F.when(first.isNotNull() & (first != ""), first).otherwise(F.lit(DEFAULT_CATEGORY))
    return orders_with_items.select("order_id", F.size(items).cast("int").alias("item_count"),
                                    units.alias("total_units"), category.alias("primary_category"))


def _line_cents(item):
    """Unit price to the cent times quantity; a null price or quantity gives 0."""
    return F.coalesce(F.round(item.getField("unit_price") * 100).cast("long")
                      * item.getField("quantity").cast("long"), F.lit(0).cast("long"))


TAX_RATE_PERCENT = 10
FREE_SHIPPING_ABOVE_CENTS = 10000
SHIPPING_CENTS = 999
MIN_TOTAL_CENTS = 500


def price_orders(orders_with_items: DataFrame) -> DataFrame:
    """Price each order with items from its lines and discount, in cents.

    line = unit price (to the cent) x quantity; tax = 10% of subtotal before
    discount, to the cent; shipping free above 100.00, else 9.99; total =
    max(5.00, subtotal - discount + tax + shipping).
    """
    with_items = orders_with_items.filter(F.size(F.col("items")) > 0)
    subtotal = F.aggregate(F.col("items"), F.lit(0).cast("long"), lambda acc, x: acc + _line_cents(x))
    priced = with_items.select(
        "order_id", subtotal.alias("__sub"),
        F.round(F.coalesce(F.col("discount"), F.lit(0.0)) * 100).cast("long").alias("__disc"))
    priced = priced.withColumn("__tax", F.round(F.col("__sub") * TAX_RATE_PERCENT / F.lit(100.0)).cast("long"))
    priced = priced.withColumn("__ship", F.when(F.col("__sub") > FREE_SHIPPING_ABOVE_CENTS, F.lit(0))
                                          .otherwise(F.lit(SHIPPING_CENTS)).cast("long"))
    total = F.greatest(F.lit(MIN_TOTAL_CENTS).cast("long"),
                       F.col("__sub") - F.col("__disc") + F.col("__tax") + F.col("__ship"))
    return priced.select("order_id", dollars("__sub").alias("subtotal"), dollars("__tax").alias("tax"),
                         dollars("__ship").alias("shipping"), dollars(total).alias("total_amount"))


# Reference SQL (DuckDB, over the input tables as views).
def _reference_sql():
    from .orders import _LANDED_ROWS_SQL
    keyed = (f"SELECT l.order_id, l.discount, f.items FROM ({_LANDED_ROWS_SQL}) l JOIN order_feed f "
             f"USING (message_id) QUALIFY row_number() OVER (PARTITION BY l.order_id ORDER BY message_id DESC) = 1")
    baskets = f"""
SELECT order_id, CAST(coalesce(len(items), 0) AS INTEGER) AS item_count,
  CAST(coalesce(list_sum(list_transform(items, lambda x: coalesce(x.quantity, 0))), 0) AS BIGINT) AS total_units,
  CASE WHEN items[1].category <> '' THEN items[1].category ELSE 'General' END AS primary_category
FROM ({keyed}) k
"""
    line = "coalesce(CAST(round(x.unit_price * 100) AS BIGINT) * x.quantity, 0)"
    priced = f"""
SELECT order_id, s / 100.0 AS subtotal, t / 100.0 AS tax, h / 100.0 AS shipping,
  greatest(500, s - CAST(round(discount * 100) AS BIGINT) + t + h) / 100.0 AS total_amount
FROM (SELECT order_id, discount, s, CAST(round(s / 10.0) AS BIGINT) AS t,
        CASE WHEN s > 10000 THEN 0 ELSE 999 END AS h
      FROM (SELECT order_id, discount,
              CAST(list_sum(list_transform(items, lambda x: {line})) AS BIGINT) AS s
            FROM ({keyed}) k WHERE len(items) > 0) a) b
"""
    return baskets, priced


ASSEMBLE_BASKETS_SQL, PRICE_ORDERS_SQL = _reference_sql()
