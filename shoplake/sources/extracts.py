"""API extracts: customers merged by id, products replaced, exchange rates appended.

Nested records are flattened into ``parent__child`` columns, and a stored
table widens when a new field appears (rows loaded before it read null).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from ..functions.times import parse_instant
from ..operators.upsert import latest_per_key
from .snapshots import replace_table

CUSTOMER_COLUMNS = ["customer_id", "load_id", "first_name", "last_name", "email", "country", "tier",
                    "loyalty_points", "preferences__preferred_category",
                    "preferences__newsletter_subscribed", "preferences__preferred_currency",
                    "registered_at", "phone"]
PRODUCT_COLUMNS = ["product_id", "name", "category", "cost_price", "retail_price", "stock_quantity",
                   "supplier"]


def flatten_nested(df: DataFrame, separator: str = "__") -> DataFrame:
    """Replace every struct column by its fields, named ``parent__child`` (recursively)."""
    def expand(field: T.StructField, path: list[str]):
        if isinstance(field.dataType, T.StructType):
            for child in field.dataType.fields:
                yield from expand(child, path + [child.name])
        else:
            yield F.col(".".join(f"`{p}`" for p in path)).alias(separator.join(path))
    return df.select(*[c for f in df.schema.fields for c in expand(f, [f.name])])


def ingest_api_records(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON extract records with an inferred schema, flattened."""
    return flatten_nested(spark.read.json(path))


def merge_customers(stored: DataFrame | None, records: DataFrame) -> DataFrame:
    """The record of the greatest load per customer id, over what is stored and what is new."""
    flat = flatten_nested(records) if "preferences" in records.columns else records
    newest = latest_per_key(flat, ["customer_id"], ["load_id"])
    if stored is None:
        return newest
    return latest_per_key(stored.unionByName(newest, allowMissingColumns=True), ["customer_id"], ["load_id"])


def current_customers(records: DataFrame) -> DataFrame:
    """One row per customer id: its record from the greatest load, preferences flattened."""
    merged = merge_customers(None, records)
    for column in CUSTOMER_COLUMNS:
        if column not in merged.columns:
            merged = merged.withColumn(column, F.lit(None).cast("string"))
    return merged.select(*CUSTOMER_COLUMNS)


def customer_history(records: DataFrame) -> DataFrame:
    """Every version of each customer record, with the time from which and until which it held.

    A version is a run of successive loads with equal attributes, where nulls
    are equal; repeats within a load count once.  The last one has no end.
    """
    flat = flatten_nested(records)
    attributes = CUSTOMER_COLUMNS[CUSTOMER_COLUMNS.index("first_name"):]
    flat = flat.withColumns({c: F.lit(None).cast("string") for c in attributes if c not in flat.columns})
    loads = Window.partitionBy("customer_id").orderBy("load_id")
    values = F.struct(*attributes)
    firsts = (flat.dropDuplicates(["customer_id", "load_id"])
                  .withColumn("__changed", ~values.eqNullSafe(F.lag(values).over(loads))).filter("__changed"))
    return firsts.select("customer_id", F.row_number().over(loads).alias("version"), F.col("extracted_at").alias("valid_from"),
                         F.lead("extracted_at").over(loads).alias("valid_to"), *attributes)


def current_products(catalog: DataFrame) -> DataFrame:
    """The products of the greatest load id; products missing from it are gone."""
    latest_load = catalog.select(F.max("load_id")).scalar()
    return catalog.filter(F.col("load_id") == latest_load).select(*PRODUCT_COLUMNS)


def exchange_rate_history(snapshots: DataFrame) -> DataFrame:
    """Every rate row appended, repeats kept, with the update instant as UTC wall clock."""
    return snapshots.select("base_currency", "target_currency", "rate",
                            parse_instant("updated_at").alias("updated_at"))


def replace_products(products: DataFrame, path: str) -> None:
    replace_table(products, path)


def append_exchange_rates(rates: DataFrame, path: str) -> None:
    rates.write.mode("append").parquet(path)


def read_widened(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored table whose files may differ in columns; missing columns read null."""
    return spark.read.option("mergeSchema", "true").parquet(path)


# Reference SQL (DuckDB, over the input tables as views).
CURRENT_CUSTOMERS_SQL = """
SELECT customer_id, load_id, first_name, last_name, email, country, tier, loyalty_points,
  preferences.preferred_category AS preferences__preferred_category,
  preferences.newsletter_subscribed AS preferences__newsletter_subscribed,
  preferences.preferred_currency AS preferences__preferred_currency, registered_at, phone
FROM customer_records
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY load_id DESC) = 1
"""

CURRENT_PRODUCTS_SQL = """
SELECT product_id, name, category, cost_price, retail_price, stock_quantity, supplier
FROM product_catalog WHERE load_id = (SELECT max(load_id) FROM product_catalog)
"""

EXCHANGE_RATE_HISTORY_SQL = """
SELECT base_currency, target_currency, rate, timezone('UTC', try_cast(updated_at AS TIMESTAMPTZ)) AS updated_at
FROM exchange_rate_snapshots
"""

CUSTOMER_HISTORY_SQL = """
WITH flat AS (
  SELECT DISTINCT customer_id, load_id, extracted_at, first_name, last_name, email, country, tier, loyalty_points,
    preferences.preferred_category AS preferences__preferred_category,
    preferences.newsletter_subscribed AS preferences__newsletter_subscribed,
    preferences.preferred_currency AS preferences__preferred_currency, registered_at, phone
  FROM customer_records
), packed AS (
  SELECT *, to_json(struct_pack(first_name, last_name, email, country, tier, loyalty_points, preferences__preferred_category,
    preferences__newsletter_subscribed, preferences__preferred_currency, registered_at, phone)) AS attributes FROM flat
), firsts AS (
  SELECT * FROM packed
  QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY customer_id ORDER BY load_id)
)
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, extracted_at AS valid_from,
  lead(extracted_at) OVER w AS valid_to,
  first_name, last_name, email, country, tier, loyalty_points, preferences__preferred_category,
  preferences__newsletter_subscribed, preferences__preferred_currency, registered_at, phone
FROM firsts WINDOW w AS (PARTITION BY customer_id ORDER BY load_id)
"""
