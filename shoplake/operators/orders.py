"""Order landing: accept or reject each message, apply defaults, key by order.

A message of the order topic is accepted when it has an order id and its
``created_at`` is absent or reads as ``yyyy-MM-dd HH:mm:ss`` (``T`` allowed).
Accepted messages become rows of nineteen typed columns; absent values take
landing defaults.  The raw lake keeps every accepted message; the keyed
order table keeps the last arrival of each order id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.times import format_order_time, parse_order_time, received_second
from ..schemas import ORDER_COLUMNS, ORDER_FIELDS
from .upsert import latest_per_key

DEFAULT_CATEGORY = "General"


def resolve_primary_category(stated: Column, first_item_category: Column) -> Column:
    """The stated category unless null or '', else the first item's, else 'General'."""
    return (F.when(stated.isNotNull() & (stated != ""), stated)
             .when(first_item_category.isNotNull() & (first_item_category != ""), first_item_category)
             .otherwise(F.lit(DEFAULT_CATEGORY)))


def with_landing_fields(messages: DataFrame, ingest_time: Column | None = None) -> DataFrame:
    """Add ``reject_reason`` and the nineteen landed columns (prefixed ``landed_``).

    ``messages`` has the order payload columns as typed fields (``items``
    optional).  A missing ``created_at`` takes ``ingest_time``, by default
    the message's receive time cut to the second.
    """
    if ingest_time is None:
        ingest_time = received_second("received_at")
    parsed_created = parse_order_time("created_at")
    reason = (F.when(F.col("order_id").isNull(), F.lit("missing_order_id"))
               .when(F.col("created_at").isNotNull() & parsed_created.isNull(), F.lit("bad_created_at")))
    first_category = (F.get(F.col("items"), 0).getField("category")
                      if "items" in messages.columns else F.lit(None).cast("string"))
    landed = {}
    for name, dtype, default in ORDER_FIELDS:
        if name == "primary_category":
            value = resolve_primary_category(F.col(name), first_category)
        elif name == "created_at":
            value = F.coalesce(parsed_created, ingest_time)
        elif default is None:
            value = F.col(name)
        else:
            value = F.coalesce(F.col(name), F.lit(default))
        landed[f"landed_{name}"] = value.cast(dtype)
    return messages.withColumn("reject_reason", reason).withColumns(landed)


def _landed_columns() -> list[Column]:
    return [F.col(f"landed_{n}").alias(n) for n in ORDER_COLUMNS]


def accepted_orders(feed: DataFrame, ingest_time: Column | None = None,
                    keep: tuple[str, ...] = ("message_id",)) -> DataFrame:
    """Every accepted message as a landed order row, plus the ``keep`` columns."""
    rows = with_landing_fields(feed, ingest_time).filter(F.col("reject_reason").isNull())
    return rows.select(*_landed_columns(), *keep)


def order_rejects(feed: DataFrame) -> DataFrame:
    """Messages that cannot be landed: message_id, order_id and the reason."""
    rows = with_landing_fields(feed).filter(F.col("reject_reason").isNotNull())
    return rows.select("message_id", "order_id", F.col("reject_reason").alias("reason"))


def keyed_orders(feed: DataFrame, keep: tuple[str, ...] = ("message_id",)) -> DataFrame:
    """The last accepted arrival (largest message_id) of each order id."""
    rows = accepted_orders(feed, keep=tuple(dict.fromkeys(("message_id",) + keep)))
    latest = latest_per_key(rows, ["order_id"], ["message_id"])
    return latest.select(*ORDER_COLUMNS, *keep)


def current_orders(feed: DataFrame) -> DataFrame:
    """Keyed order table: nineteen columns, one row per order id, last arrival wins."""
    return keyed_orders(feed, keep=()).select(*ORDER_COLUMNS)


def to_lake_rows(orders: DataFrame, ingest_time: Column | str = "received_at") -> DataFrame:
    """Landed rows as stored in the raw lake.

    ``created_at`` is kept as ``yyyy-MM-dd HH:mm:ss`` text; year, month and
    day are the UTC calendar date of the ingest time (not of created_at).
    """
    ingest_day = F.to_date(received_second(ingest_time) if isinstance(ingest_time, str) else ingest_time)
    cols = [format_order_time("created_at").alias("created_at") if n == "created_at" else F.col(n)
            for n in ORDER_COLUMNS]
    return orders.select(*cols, F.year(ingest_day).alias("year"), F.month(ingest_day).alias("month"),
                         F.dayofmonth(ingest_day).alias("day"))


def landed_orders(feed: DataFrame) -> DataFrame:
    """Raw lake rows: every accepted message, repeats kept, with its ingest date."""
    return to_lake_rows(accepted_orders(feed, keep=("received_at",)))


def lake_orders_typed(lake: DataFrame) -> DataFrame:
    """Lake rows with ``created_at`` read back as ``timestamp_ntz``."""
    return lake.withColumn("created_at", parse_order_time("created_at"))


def add_default_column(df: DataFrame, name: str = "primary_category",
                       default: object = DEFAULT_CATEGORY) -> DataFrame:
    """Add a column holding ``default`` when a table written before it existed lacks it.

    When the column exists but older files read it as null, the default fills it.
    """
    if name in df.columns:
        return df.withColumn(name, F.coalesce(F.col(name), F.lit(default)))
    return df.withColumn(name, F.lit(default))


# Reference SQL (DuckDB, over the input tables as views) for the landing rules.
_LANDED_ROWS_SQL = """
SELECT message_id, received_at, order_id, customer_id,
  coalesce(item_count, 1) AS item_count,
  CASE WHEN primary_category <> '' THEN primary_category
       WHEN items[1].category <> '' THEN items[1].category
       ELSE 'General' END AS primary_category,
  coalesce(subtotal, 0.0) AS subtotal, coalesce(discount, 0.0) AS discount,
  coalesce(tax, 0.0) AS tax, coalesce(shipping, 0.0) AS shipping,
  coalesce(total_amount, 0.0) AS total_amount,
  coalesce(payment_method, 'credit_card') AS payment_method, coalesce(currency, 'USD') AS currency,
  coalesce(city, '') AS city, coalesce(country, '') AS country, coalesce(device, '') AS device,
  coalesce(ip_address, '') AS ip_address, coalesce(is_fraud_suspect, false) AS is_fraud_suspect,
  coalesce(fraud_reason, '') AS fraud_reason, coalesce(order_status, 'COMPLETED') AS order_status,
  coalesce(created_ts, date_trunc('second', timezone('UTC', received_at))) AS created_at
FROM (SELECT *, coalesce(try_strptime(created_at, '%Y-%m-%d %H:%M:%S'),
                         try_strptime(created_at, '%Y-%m-%dT%H:%M:%S')) AS created_ts
      FROM order_feed) f
WHERE order_id IS NOT NULL AND (created_at IS NULL OR created_ts IS NOT NULL)
"""

_NINETEEN = ("order_id, customer_id, item_count, primary_category, subtotal, discount, tax, shipping, "
             "total_amount, payment_method, currency, city, country, device, ip_address, is_fraud_suspect, "
             "fraud_reason, order_status, created_at")

CURRENT_ORDERS_SQL = f"""
SELECT {_NINETEEN} FROM ({_LANDED_ROWS_SQL}) landed
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY message_id DESC) = 1
"""

LANDED_ORDERS_SQL = f"""
SELECT {_NINETEEN.replace('created_at', "strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at")},
  CAST(year(timezone('UTC', received_at)) AS INTEGER) AS year,
  CAST(month(timezone('UTC', received_at)) AS INTEGER) AS month,
  CAST(day(timezone('UTC', received_at)) AS INTEGER) AS day
FROM ({_LANDED_ROWS_SQL}) landed
"""

ORDER_REJECTS_SQL = """
SELECT message_id, order_id,
  CASE WHEN order_id IS NULL THEN 'missing_order_id' ELSE 'bad_created_at' END AS reason
FROM order_feed
WHERE order_id IS NULL
   OR (created_at IS NOT NULL AND coalesce(try_strptime(created_at, '%Y-%m-%d %H:%M:%S'),
                                           try_strptime(created_at, '%Y-%m-%dT%H:%M:%S')) IS NULL)
"""

# The feed's clock: the latest receive time cut to the second.
FEED_CLOCK_SQL = "(SELECT date_trunc('second', timezone('UTC', max(received_at))) FROM order_feed)"
