"""Full refresh, in order: API loads, order ingest, gold batch, marts and checks, fraud detection.

Each stage runs after the previous one has finished writing.  Rerunning on
the same input changes nothing except appending the exchange rates again:
the order stream's checkpoint holds back messages already consumed, and
every other table is rebuilt in full or upserted by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import fraud
from ..operators.serving import row_counts
from ..schemas import ALERT_COLUMNS
from ..streaming.orders import OrderStreamPaths, keyed_orders, stream_orders_to_lake
from ..sources import snapshots
from . import storage
from .api_load import WarehousePaths, load_api_extracts, stored_extracts
from .gold_batch import GOLD_TABLES, read_gold_table, run_gold_batch
from .marts import MARTS, STAGING_VIEWS, build_marts


def run_fraud_detection(spark: SparkSession, orders: DataFrame, alerts_path: str, as_of=None) -> DataFrame:
    """Upsert this run's alerts into the stored alert table by alert id; none is deleted."""
    stored = snapshots.newest_path(spark, alerts_path)
    existing = spark.read.parquet(stored).select(*ALERT_COLUMNS) if stored else None
    return spark.read.parquet(snapshots.replace_table(fraud.fraud_alerts(orders, as_of, existing), alerts_path))


def end_to_end_refresh(spark: SparkSession, customer_records: DataFrame, product_catalog: DataFrame,
                       rate_snapshots: DataFrame, order_stream: DataFrame, root: str, as_of=None
                       ) -> tuple[DataFrame, DataFrame]:
    """Run every stage; returns (row count per written table, quality report)."""
    wh = WarehousePaths(root)
    load_api_extracts(spark, customer_records, product_catalog, rate_snapshots, wh)
    stream = OrderStreamPaths(root)
    stream_orders_to_lake(spark, order_stream, stream)
    raw_orders_path = snapshots.replace_table(keyed_orders(spark, stream), wh.table("raw_orders"))
    raw_orders = spark.read.parquet(raw_orders_path)
    if as_of is None:
        as_of = raw_orders.select(F.max("created_at")).scalar()
    run_gold_batch(spark, raw_orders, f"{root}/gold", f"{root}/exports", as_of)
    _, report = build_marts(spark, raw_orders_path, snapshots.newest_path(spark, wh.table("customers")),
                            snapshots.newest_path(spark, wh.table("products")), f"{root}/analytics.db", as_of)
    storage.overwrite(report, f"{root}/quality/quality_report")
    alerts = run_fraud_detection(spark, raw_orders, wh.table("fraud_alerts"), as_of)
    tables = stored_extracts(spark, wh)
    tables["raw_orders"] = raw_orders
    tables.update({name: read_gold_table(spark, f"{root}/gold", name) for name in GOLD_TABLES})
    tables.update({name: spark.table(f"analytics.{name}") for name in (*STAGING_VIEWS, *MARTS)})
    tables["fraud_alerts"] = alerts
    return row_counts(tables), spark.read.parquet(f"{root}/quality/quality_report")
