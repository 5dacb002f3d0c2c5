"""Order amounts in other currencies, at the exchange rate in effect when ordered.

Snapshots give a rate per target currency at an update time.  A rate is in
effect from its update until the next non-null snapshot of that currency.
This is an as-of join; it runs as an equi-join on the calendar day plus a
time filter: each validity interval is split into the days it covers, so an
order meets only the one or two intervals of its own day.  Orders placed
before the first snapshot of a currency use that first snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.money import round_to_cent

_FAR_FUTURE = "timestamp_ntz'9999-12-31 00:00:00'"
_FAR_PAST = "timestamp_ntz'1900-01-01 00:00:00'"


def rate_intervals(history: DataFrame) -> DataFrame:
    """(base, target, valid_from, valid_to, rate, rate_updated_at), one interval per snapshot."""
    snaps = (history.filter(F.col("rate").isNotNull() & F.col("updated_at").isNotNull())
                    .groupBy("base_currency", "target_currency", "updated_at")
                    .agg(F.max("rate").alias("rate")))
    by_time = Window.partitionBy("base_currency", "target_currency").orderBy("updated_at")
    first = F.row_number().over(by_time) == 1
    return snaps.select(
        "base_currency", "target_currency", "rate", F.col("updated_at").alias("rate_updated_at"),
        F.when(first, F.expr(_FAR_PAST)).otherwise(F.col("updated_at")).alias("valid_from"),
        F.coalesce(F.lead("updated_at").over(by_time), F.expr(_FAR_FUTURE)).alias("valid_to"))


def convert_order_currency(orders: DataFrame, history: DataFrame) -> DataFrame:
    """One row per order and target currency with the rate in effect and the converted total.

    An order in a currency without rates keeps one row, with a null target.

    Intervals are split into the days of the rates' own span; an order's day
    is clamped into that span, so orders before the first or after the last
    snapshot meet the open-ended first or last interval.
    """
    intervals = rate_intervals(history)
    span = intervals.agg(F.struct(F.to_date(F.min("rate_updated_at")).alias("first"),
                                  F.to_date(F.max("rate_updated_at")).alias("last"))).scalar()
    first_day, last_day = span.getField("first"), span.getField("last")
    daily = (intervals
             .withColumn("rate_day", F.explode(F.sequence(F.greatest(F.to_date("valid_from"), first_day),
                                                          F.least(F.to_date("valid_to"), last_day)))))
    base_orders = orders.withColumn("base_currency", F.upper(F.col("currency"))).withColumn(
        "__rate_day", F.least(F.greatest(F.to_date("created_at"), first_day), last_day))
    joined = base_orders.join(
        daily, (base_orders["base_currency"] == daily["base_currency"])
        & (base_orders["__rate_day"] == daily["rate_day"])
        & (base_orders["created_at"] >= daily["valid_from"])
        & (base_orders["created_at"] < daily["valid_to"]), "left")
    return joined.select(
        "order_id", "created_at", base_orders["base_currency"].alias("currency"), "total_amount",
        "target_currency", "rate", "rate_updated_at",
        round_to_cent(F.col("total_amount") * F.col("rate")).alias("converted_total"))
