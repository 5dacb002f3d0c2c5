"""API extract loads: merge customers, replace products, append exchange rates.

Loads are applied in load id order.  The stored customer table is merged by
customer id (latest load wins, customers absent from a load keep their
row), the product table is overwritten by the latest load, and rate rows
are appended with no key.  Nested fields are stored flat
(``preferences__preferred_category``) and the stored table widens when a
field such as ``phone`` first appears.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.serving import row_counts
from ..sources import extracts, snapshots
from ..sources.tables import path_exists


@dataclass
class WarehousePaths:
    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/warehouse/{name}"


def load_api_extracts(spark: SparkSession, customer_records: DataFrame, product_catalog: DataFrame,
                      rate_snapshots: DataFrame, paths: WarehousePaths) -> DataFrame:
    """Apply one load of all three extracts; returns each stored table's row count."""
    _merge_into_stored(spark, customer_records, paths.table("customers"))
    extracts.replace_products(extracts.current_products(product_catalog), paths.table("products"))
    extracts.append_exchange_rates(extracts.exchange_rate_history(rate_snapshots), paths.table("exchange_rates"))
    return row_counts(stored_extracts(spark, paths))


def _merge_into_stored(spark: SparkSession, records: DataFrame, path: str) -> None:
    held = snapshots.newest_path(spark, path)
    stored = None if held is None else extracts.read_widened(spark, held)
    snapshots.replace_table(extracts.merge_customers(stored, extracts.flatten_nested(records)), path)


def stored_extracts(spark: SparkSession, paths: WarehousePaths) -> dict[str, DataFrame]:
    """The stored customers, products and exchange rates, by table name."""
    replaced = {name: spark.read.parquet(snapshots.newest_path(spark, paths.table(name))) for name in ("customers", "products")}
    return replaced | {"exchange_rates": spark.read.parquet(paths.table("exchange_rates"))}


def stored_customers(spark: SparkSession, paths: WarehousePaths) -> DataFrame:
    stored = extracts.read_widened(spark, snapshots.newest_path(spark, paths.table("customers")))
    for column in extracts.CUSTOMER_COLUMNS:
        if column not in stored.columns:
            stored = stored.withColumn(column, F.lit(None).cast("string"))
    return stored.select(*extracts.CUSTOMER_COLUMNS)


def incremental_customer_load(spark: SparkSession, customer_records: DataFrame, paths: WarehousePaths,
                              until=None) -> DataFrame:
    """Load only customer records extracted after the stored cursor (and up to ``until``).

    The cursor is the latest ``extracted_at`` loaded so far, kept beside the
    table.  Returns a one-row run log: cursor before and after, records
    loaded and customers held afterwards.
    """
    cursor_path = paths.table("customers_cursor")
    cursor = (spark.read.parquet(cursor_path).select(F.max("extracted_at")).scalar()
              if path_exists(spark, cursor_path) else F.lit(None).cast("timestamp"))
    fresh = customer_records.filter(cursor.isNull() | (F.col("extracted_at") > cursor))
    if until is not None:
        fresh = fresh.filter(F.col("extracted_at") <= F.lit(until))
    fresh = fresh.checkpoint(eager=True)
    run = (fresh.agg(F.max("extracted_at").alias("__last"), F.count(F.lit(1)).alias("records_loaded"))
                .select(cursor.alias("cursor_before"), F.coalesce(F.col("__last"), cursor).alias("cursor_after"),
                        "records_loaded")
                .checkpoint(eager=True))
    customers_path = paths.table("customers")
    if not fresh.isEmpty():
        _merge_into_stored(spark, fresh, customers_path)
        fresh.agg(F.max("extracted_at").alias("extracted_at")).write.mode("append").parquet(cursor_path)
    stored = snapshots.newest_path(spark, customers_path)
    held = spark.read.parquet(stored).select(F.count(F.lit(1))).scalar() if stored else F.lit(0).cast("long")
    return run.withColumn("customers_held", held)
