"""Recency, frequency and monetary (RFM) segments.

Recency is the number of calendar-day boundaries from a customer's last
order to the newest order in the data (never the clock).  The reference time
is a scalar subquery, evaluated once and used as a literal: no join.
Three rule sets exist and are kept apart: gold, mart and lake.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.money import cent_sum, dollars


@dataclass(frozen=True)
class RfmRules:
    """Thresholds of one segment rule set; the first matching rule wins."""

    champion_orders: int
    champion_spend: float
    loyal_orders: int
    loyal_spend: float
    new_active_days: int
    big_spender_label: str | None
    big_spender_spend: float | None

    def segment(self, frequency: Column, monetary: Column, recency: Column) -> Column:
        rule = (F.when((frequency >= self.champion_orders) & (monetary >= self.champion_spend), "Champions")
                 .when((frequency >= self.loyal_orders) & (monetary >= self.loyal_spend), "Loyal Customers")
                 .when(recency <= self.new_active_days, "New Active"))
        if self.big_spender_label:
            rule = rule.when(monetary >= self.big_spender_spend, self.big_spender_label)
        return rule.otherwise("Standard")


GOLD_RULES = RfmRules(4, 1500, 2, 500, 5, "Big Spenders", 1000)
MART_RULES = RfmRules(3, 1200, 2, 500, 3, "High Value", 800)
LAKE_RULES = RfmRules(4, 1500, 2, 500, 7, None, None)


def _as_of_column(as_of) -> Column:
    if as_of is None:
        return F.current_timestamp().cast("timestamp_ntz")
    if isinstance(as_of, Column):
        return as_of.cast("timestamp_ntz")
    return F.lit(as_of).cast("timestamp_ntz")


def customer_figures(orders: DataFrame, amount: str = "total_amount") -> DataFrame:
    """Per non-null customer: frequency, monetary (dollars, from exact cents), recency_days."""
    newest = orders.select(F.max("created_at")).scalar()
    per_customer = (orders.filter(F.col("customer_id").isNotNull())
                          .groupBy("customer_id")
                          .agg(F.count(F.lit(1)).alias("frequency"),
                               cent_sum(amount).alias("__cents"),
                               F.max("created_at").alias("__last")))
    return per_customer.select(
        "customer_id",
        F.datediff(F.to_date(newest), F.to_date("__last")).cast("long").alias("recency_days"),
        "frequency",
        dollars("__cents").alias("monetary"))


def customer_recency(orders: DataFrame) -> DataFrame:
    """Days from each customer's last order to the newest order of all rows."""
    return customer_figures(orders).select("customer_id", "recency_days")


def gold_customer_rfm(orders: DataFrame, as_of=None) -> DataFrame:
    """Gold RFM over the keyed orders; ``calculated_at`` is ``as_of``."""
    f = customer_figures(orders)
    seg = GOLD_RULES.segment(F.col("frequency"), F.col("monetary"), F.col("recency_days"))
    return f.select("customer_id", "recency_days", "frequency", F.col("monetary").alias("monetary_value"),
                    seg.alias("customer_segment"), _as_of_column(as_of).alias("calculated_at"))


def fct_customer_rfm(staged: DataFrame, as_of=None) -> DataFrame:
    """Mart RFM over the staged orders; ``snapshot_timestamp`` is ``as_of``."""
    f = customer_figures(staged, amount="total_amount_usd")
    seg = MART_RULES.segment(F.col("frequency"), F.col("monetary"), F.col("recency_days"))
    return f.select("customer_id", "frequency", F.col("monetary").alias("monetary_value"), "recency_days",
                    seg.alias("rfm_segment"), _as_of_column(as_of).alias("snapshot_timestamp"))


def lake_customer_rfm(lake_typed: DataFrame) -> DataFrame:
    """Lake RFM over every lake row (repeats counted); four segments."""
    f = customer_figures(lake_typed)
    seg = LAKE_RULES.segment(F.col("frequency"), F.col("monetary"), F.col("recency_days"))
    return f.select("customer_id", "recency_days", "frequency", "monetary", seg.alias("customer_segment"))


# Reference SQL (DuckDB, over the input tables as views).
def _rfm_sql(source_cte: str, source: str, amount: str, select: str) -> str:
    return f"""
WITH {source_cte},
f AS (SELECT customer_id, count(*) AS frequency,
        CAST(sum(CAST(round({amount} * 100) AS BIGINT)) AS BIGINT) / 100.0 AS monetary,
        date_diff('day', CAST(max(created_at) AS DATE),
                  CAST((SELECT max(created_at) FROM {source}) AS DATE)) AS recency_days
      FROM {source} WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT {select} FROM f
"""


def _sql_segments(r: RfmRules) -> str:
    big = f"WHEN monetary >= {r.big_spender_spend} THEN '{r.big_spender_label}' " if r.big_spender_label else ""
    return (f"CASE WHEN frequency >= {r.champion_orders} AND monetary >= {r.champion_spend} THEN 'Champions' "
            f"WHEN frequency >= {r.loyal_orders} AND monetary >= {r.loyal_spend} THEN 'Loyal Customers' "
            f"WHEN recency_days <= {r.new_active_days} THEN 'New Active' {big}ELSE 'Standard' END")


def _reference_sql():
    from .orders import CURRENT_ORDERS_SQL, FEED_CLOCK_SQL, LANDED_ORDERS_SQL
    from .staging import STG_ORDERS_SQL
    current = f"current_orders AS ({CURRENT_ORDERS_SQL})"
    lake = f"lake AS (SELECT * REPLACE (CAST(created_at AS TIMESTAMP) AS created_at) FROM ({LANDED_ORDERS_SQL}) l)"
    staged = f"stg_orders AS ({STG_ORDERS_SQL})"
    recency = _rfm_sql(current, "current_orders", "total_amount", "customer_id, recency_days")
    gold = _rfm_sql(current, "current_orders", "total_amount",
                    f"customer_id, recency_days, frequency, monetary AS monetary_value, "
                    f"{_sql_segments(GOLD_RULES)} AS customer_segment, {FEED_CLOCK_SQL} AS calculated_at")
    mart = _rfm_sql(staged, "stg_orders", "total_amount_usd",
                    f"customer_id, frequency, monetary AS monetary_value, recency_days, "
                    f"{_sql_segments(MART_RULES)} AS rfm_segment, {FEED_CLOCK_SQL} AS snapshot_timestamp")
    lake_rfm = _rfm_sql(lake, "lake", "total_amount",
                        f"customer_id, recency_days, frequency, monetary, {_sql_segments(LAKE_RULES)} "
                        f"AS customer_segment")
    return recency, gold, mart, lake_rfm


CUSTOMER_RECENCY_SQL, GOLD_CUSTOMER_RFM_SQL, FCT_CUSTOMER_RFM_SQL, LAKE_CUSTOMER_RFM_SQL = _reference_sql()
RFM_SEGMENT_COUNTS_SQL = (f"WITH g AS ({GOLD_CUSTOMER_RFM_SQL}) "
                          f"SELECT customer_segment, count(*) AS count FROM g GROUP BY 1")
