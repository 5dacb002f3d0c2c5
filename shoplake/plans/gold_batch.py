"""Daily gold batch over the keyed order table, and the raw-lake metrics batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import rfm, sales
from ..operators.orders import add_default_column, lake_orders_typed
from ..operators.serving import row_counts
from ..sources.lake import read_lake_orders
from ..sources.snapshots import newest_path, replace_table
from . import storage

GOLD_TABLES = ("gold_daily_sales", "gold_category_sales", "gold_customer_rfm")
LAKE_OUTPUTS = ("lake_daily_sales", "lake_category_sales", "lake_customer_rfm")


def run_gold_batch(spark: SparkSession, keyed_orders: DataFrame, gold_root: str, export_root: str,
                   as_of=None) -> DataFrame:
    """Rebuild the three gold tables in full and overwrite a Parquet copy of each.

    Each build is a new snapshot, so a failed one leaves the tables as they were.

    The keyed orders are checkpointed once and shared by the three builds.
    """
    orders = add_default_column(keyed_orders).checkpoint(eager=True)
    built = {"gold_daily_sales": sales.gold_daily_sales(orders),
             "gold_category_sales": sales.gold_category_sales(orders),
             "gold_customer_rfm": rfm.gold_customer_rfm(orders, as_of)}
    for name, df in built.items():
        replace_table(df, f"{gold_root}/{name}")
        storage.overwrite(read_gold_table(spark, gold_root, name), f"{export_root}/{name}.parquet")
    return row_counts({name: read_gold_table(spark, gold_root, name) for name in GOLD_TABLES})


def read_gold_table(spark: SparkSession, gold_root: str, name: str) -> DataFrame:
    """A gold table as its last complete build left it."""
    return spark.read.parquet(newest_path(spark, f"{gold_root}/{name}"))


def run_lake_metrics(spark: SparkSession, lake_root: str, export_root: str) -> DataFrame:
    """Daily, category and RFM metrics over the whole lake, read from its root."""
    lake = read_lake_orders(spark, lake_root)
    built = {"lake_daily_sales": sales.lake_daily_sales(lake),
             "lake_category_sales": sales.lake_category_sales(lake),
             "lake_customer_rfm": rfm.lake_customer_rfm(lake_orders_typed(lake))}
    for name, df in built.items():
        storage.overwrite(df, f"{export_root}/{name}.parquet")
    return row_counts({name: spark.read.parquet(f"{export_root}/{name}.parquet") for name in LAKE_OUTPUTS})
