"""A fraud risk score for new orders, learned from which earlier ones were found suspect."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import DataFrame, functions as F

from ..functions.money import cents

HOLD_OUT_DAYS = 14
_AMOUNTS = ("subtotal", "discount", "tax", "shipping", "total_amount")
# Width of the hashed vector of texts; those that share a place share a weight.
_PLACES = 1 << 12


def _features(orders: DataFrame) -> DataFrame:
    """What was known when the order was placed: amounts, how they add up, time of day, place and means of payment.

    Flag, reason and status are results of the check that the score replaces, and no part of it.
    """
    stated = sum((F.coalesce(cents(c), F.lit(0)) for c in ("subtotal", "tax", "shipping")), F.lit(0)) - F.coalesce(cents("discount"), F.lit(0))
    gap = F.coalesce(cents("total_amount"), F.lit(0)) - stated
    size = lambda amount: F.signum(amount) * F.log1p(F.abs(amount))
    texts = ("payment_method", "currency", "city", "country", "device", "primary_category")
    return orders.select(
        "order_id", "created_at", F.coalesce(F.col("is_fraud_suspect").cast("double"), F.lit(0.0)).alias("label"),
        *(size(F.coalesce(F.col(c), F.lit(0.0))).alias(f"log_{c}") for c in _AMOUNTS), size(gap / 100.0).alias("log_gap"),
        (F.abs(gap) > 1).cast("double").alias("unbalanced"), F.coalesce(F.col("item_count"), F.lit(0)).cast("double").alias("items"),
        F.hour("created_at").cast("string").alias("hour"), F.col("customer_id").isNull().cast("double").alias("anonymous"),
        F.floor(size(F.coalesce(F.col("total_amount"), F.lit(0.0))) * 2).cast("string").alias("price_band"),
        *(F.coalesce(F.lower(F.trim(c)), F.lit("")).alias(c) for c in texts))


def score_fraud_risk(orders: DataFrame, days: int = HOLD_OUT_DAYS) -> DataFrame:
    """(order_id, risk_score) for the orders of the last ``days`` days, learned from all before them.

    If the earlier orders are all suspect or all not, every score is their share.
    """
    rows = _features(orders)
    cutoff = orders.select(F.max("created_at") - F.make_dt_interval(F.lit(days))).scalar()
    known, new = rows.filter(F.col("created_at") < cutoff), rows.filter(F.col("created_at") >= cutoff)
    share = known.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
    if share in (0.0, 1.0):
        return new.select("order_id", F.lit(share).alias("risk_score"))
    numbers = [c for c in rows.columns if c.startswith("log_")] + ["unbalanced", "items", "anonymous"]
    words = [c for c, t in rows.dtypes if t == "string" and c != "order_id"]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=numbers, outputCol="amounts"),
        StandardScaler(inputCol="amounts", outputCol="scaled"),
        FeatureHasher(inputCols=words, outputCol="hashed", numFeatures=_PLACES),
        VectorAssembler(inputCols=["scaled", "hashed"], outputCol="features"),
        LogisticRegression(maxIter=40, regParam=0.001),
    ]).fit(known)
    return model.transform(new).select("order_id", vector_to_array("probability")[1].alias("risk_score"))
