"""Analytics build: staging views and mart tables in schema ``analytics``, then the data checks.

The keyed orders and the loaded customer and product tables are registered
in ``analytics`` as external Parquet tables; the three staging models are
published over them as views, and the five marts are rebuilt in full as
tables.  The quality report is evaluated after building; failing checks are
reported and never stop the build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import dimensions, fraud, quality, rfm, sales
from ..operators.serving import row_counts

SCHEMA = "analytics"

# Staging views in Spark SQL, over the registered source tables.  They state
# the same rules as operators.staging (tests check that they agree).
STG_ORDERS_VIEW_SQL = """
SELECT order_id, customer_id, item_count, coalesce(primary_category, 'General') AS primary_category,
  CAST(round(subtotal * 100) AS BIGINT) / 100D AS subtotal_usd,
  CAST(round(discount * 100) AS BIGINT) / 100D AS discount_usd,
  CAST(round(tax * 100) AS BIGINT) / 100D AS tax_usd,
  CAST(round(shipping * 100) AS BIGINT) / 100D AS shipping_usd,
  CAST(round(total_amount * 100) AS BIGINT) / 100D AS total_amount_usd,
  lower(payment_method) AS payment_method, currency, city, country, device, ip_address, is_fraud_suspect,
  fraud_reason, order_status, created_at, to_date(created_at) AS order_date
FROM analytics.raw_orders WHERE order_id IS NOT NULL
"""

STG_CUSTOMERS_VIEW_SQL = """
SELECT customer_id, first_name, last_name,
  concat(coalesce(first_name, ''), ' ', coalesce(last_name, '')) AS full_name, email, country, tier,
  loyalty_points,
  timestampadd(MICROSECOND, unix_micros(try_to_timestamp(registered_at)), timestamp_ntz'1970-01-01 00:00:00')
    AS registered_at
FROM analytics.customers WHERE customer_id IS NOT NULL
"""

STG_PRODUCTS_VIEW_SQL = """
SELECT product_id, name AS product_name, category, cost_price, retail_price,
  round((retail_price - cost_price) * 100) / 100 AS gross_margin_usd,
  round(try_divide(retail_price - cost_price, retail_price) * 100 * 10) / 10 AS margin_percentage,
  stock_quantity, supplier
FROM analytics.products WHERE product_id IS NOT NULL
"""

STAGING_VIEWS = {"stg_orders": STG_ORDERS_VIEW_SQL, "stg_customers": STG_CUSTOMERS_VIEW_SQL,
                 "stg_products": STG_PRODUCTS_VIEW_SQL}
MARTS = ("dim_customers", "dim_products", "fct_daily_sales", "fct_customer_rfm", "fct_fraud_monitoring")


def _register_source(spark: SparkSession, name: str, path: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {SCHEMA}.{name}")
    spark.sql(f"CREATE TABLE {SCHEMA}.{name} USING parquet LOCATION '{path}'")


def build_marts(spark: SparkSession, raw_orders_path: str, customers_path: str, products_path: str,
                schema_location: str, as_of=None) -> tuple[DataFrame, DataFrame]:
    """Build staging views and marts; returns (model row counts, quality report)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {SCHEMA} LOCATION '{schema_location}'")
    for name, path in (("raw_orders", raw_orders_path), ("customers", customers_path),
                       ("products", products_path)):
        _register_source(spark, name, path)
    for name, body in STAGING_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {SCHEMA}.{name} AS {body}")
    stg_orders = spark.table(f"{SCHEMA}.stg_orders")
    stg_customers = spark.table(f"{SCHEMA}.stg_customers")
    stg_products = spark.table(f"{SCHEMA}.stg_products")
    marts = {
        "dim_customers": dimensions.dim_customers(stg_customers, dimensions.customer_lifetime(stg_orders)),
        "dim_products": dimensions.dim_products(stg_products),
        "fct_daily_sales": sales.fct_daily_sales(stg_orders),
        "fct_customer_rfm": rfm.fct_customer_rfm(stg_orders, as_of),
        "fct_fraud_monitoring": fraud.fct_fraud_monitoring(stg_orders),
    }
    for name, df in marts.items():
        (df.write.mode("overwrite").option("path", f"{schema_location}/{name}")
           .saveAsTable(f"{SCHEMA}.{name}"))
    models = {name: spark.table(f"{SCHEMA}.{name}") for name in (*STAGING_VIEWS, *MARTS)}
    report = quality.quality_report({"raw_orders": spark.table(f"{SCHEMA}.raw_orders"),
                                     "stg_orders": models["stg_orders"],
                                     "dim_customers": models["dim_customers"],
                                     "fct_daily_sales": models["fct_daily_sales"]})
    return row_counts(models, name_column="model_name"), report
