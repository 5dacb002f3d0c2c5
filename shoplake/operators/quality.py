"""Data-quality checks: not null, unique, positive, not empty and the full contract.

Each table is scanned once per report: all its null and positive counts are
conditional counts in one aggregate.  Failing checks are reported, never raised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .serving import row_counts


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, top-level column): the number of null values."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])
        long = counts.unpivot([], [F.col(f"`{c}`") for c in df.columns], "column_name", "failures")
        parts.append(long.select(F.lit(name).alias("table_name"), "column_name",
                                 F.col("failures").cast("long").alias("failures")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn("passed", F.col("failures") == 0)


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values occurring in two or more rows, with their number of rows."""
    return (df.filter(F.col(column).isNotNull()).groupBy(F.col(column).cast("string").alias("value"))
              .agg(F.count(F.lit(1)).alias("occurrences"))
              .filter(F.col("occurrences") >= 2))


def check_positive(df: DataFrame, column: str = "total_amount", key: str = "order_id") -> DataFrame:
    """Rows whose value is 0 or less (null passes): the key and the value."""
    return df.filter(F.col(column) <= 0).select(key, column)


def check_not_empty(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per table and whether it has rows."""
    return row_counts(tables).withColumn("passed", F.col("row_count") > 0)


# The data contract: (table, column, check) in report order.
CONTRACT = [
    ("raw_orders", "order_id", "not_null"),
    ("raw_orders", "order_id", "unique"),
    ("raw_orders", "total_amount", "positive"),
    ("stg_orders", "order_id", "not_null"),
    ("stg_orders", "order_id", "unique"),
    ("stg_orders", "total_amount_usd", "not_null"),
    ("stg_orders", "total_amount_usd", "positive"),
    ("dim_customers", "customer_id", "not_null"),
    ("dim_customers", "customer_id", "unique"),
    ("fct_daily_sales", "order_date", "not_null"),
    ("fct_daily_sales", "net_revenue", "not_null"),
    ("fct_daily_sales", "net_revenue", "positive"),
]


def _duplicate_values(df: DataFrame, column: str) -> DataFrame:
    return (df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("__n"))
              .filter(F.col("__n") > 1).agg(F.count(F.lit(1)).alias("failures")))


def quality_report(tables: dict[str, DataFrame], contract=CONTRACT) -> DataFrame:
    """Evaluate every check of ``contract``: failures and whether the check passed.

    not_null counts nulls, positive counts values of 0 or less, unique counts
    distinct non-null values that occur more than once.
    """
    parts = []
    for table in dict.fromkeys(t for t, _, _ in contract):
        df = tables[table]
        checks = [(c, k) for t, c, k in contract if t == table]
        simple = [(c, k) for c, k in checks if k != "unique"]
        if simple:
            agg = df.agg(*[(F.count_if(F.col(c).isNull()) if k == "not_null" else F.count_if(F.col(c) <= 0))
                           .alias(f"{c}:{k}") for c, k in simple])
            long = agg.unpivot([], [F.col(f"`{c}:{k}`") for c, k in simple], "__check", "failures")
            parts.append(long.select(F.lit(table).alias("table_name"),
                                     F.split("__check", ":").getItem(0).alias("column_name"),
                                     F.split("__check", ":").getItem(1).alias("check_name"),
                                     F.col("failures").cast("long").alias("failures")))
        for c, k in checks:
            if k == "unique":
                parts.append(_duplicate_values(df, c).select(
                    F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                    F.lit("unique").alias("check_name"), F.col("failures").cast("long")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn("passed", F.col("failures") == 0)


# Reference SQL (DuckDB, over the input tables as views).
CHECK_UNIQUE_SQL = """
SELECT order_id AS value, count(*) AS occurrences FROM order_feed WHERE order_id IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
"""


def _check_positive_sql() -> str:
    from .orders import CURRENT_ORDERS_SQL
    return f"SELECT order_id, total_amount FROM ({CURRENT_ORDERS_SQL}) o WHERE total_amount <= 0"


CHECK_POSITIVE_SQL = _check_positive_sql()


def _quality_report_sql() -> str:
    from .orders import CURRENT_ORDERS_SQL
    from .sales import FCT_DAILY_SALES_SQL
    sources = {"raw_orders": CURRENT_ORDERS_SQL,
               "fct_daily_sales": FCT_DAILY_SALES_SQL}
    parts = []
    for table, column, check in CONTRACT:
        src = f"({sources[table]}) s"
        if check == "not_null":
            failures = f"SELECT count_if({column} IS NULL) FROM {src}"
        elif check == "positive":
            failures = f"SELECT count_if({column} <= 0) FROM {src}"
        else:
            failures = (f"SELECT count(*) FROM (SELECT {column} FROM {src} WHERE {column} IS NOT NULL "
                        f"GROUP BY 1 HAVING count(*) > 1) d")
        parts.append(f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{check}' AS check_name, "
                     f"CAST(({failures}) AS BIGINT) AS failures")
    return f"SELECT *, failures = 0 AS passed FROM ({' UNION ALL '.join(parts)}) r"


QUALITY_REPORT_SQL = _quality_report_sql()
