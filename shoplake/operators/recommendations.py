"""Products to recommend to each customer, learned from what all customers bought and looked at."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window, functions as F

# What counts how much as a sign of interest; the weight of views grows slower than their number.
BOUGHT, CLICKED = 4.0, 1.0
# Gives products without any buyer a place in the model.
_NOBODY = 0
# Customers and products whose scores are worked out together, 16 MB of them at most.
_USERS, _ITEMS = 1024, 4096


def recommend_products(purchases: DataFrame, clicks: DataFrame, products: DataFrame, count: int = 10) -> DataFrame:
    """(customer_id, rank, product_id, score): the best ``count`` products that each customer has not bought.

    Purchases and clicks have customer_id and product_id, repeats included.
    Each customer and product gets a short vector, fitted so that products of
    interest score high (implicit alternating least squares).  Blocks of
    customers then meet blocks of products, and what a customer bought is
    taken out before its best products are picked.
    """
    wares = _numbered(products.select("product_id").distinct(), "product_id", "item")
    signs = purchases.select("customer_id", "product_id", F.lit(BOUGHT).alias("weight"), F.lit(1).alias("bought")).unionByName(
        clicks.select("customer_id", "product_id", F.lit(CLICKED).alias("weight"), F.lit(0).alias("bought")))
    signs = signs.filter("customer_id is not null and product_id is not null").groupBy("customer_id", "product_id").agg(
        F.sum("weight").alias("weight"), F.max("bought").alias("bought"))
    customers = _numbered(signs.select("customer_id").distinct(), "customer_id", "user")
    known = (signs.join(wares, "product_id").join(customers, "customer_id")
                  .select("user", "item", F.log1p("weight").alias("weight"), "bought").checkpoint())
    everything = wares.select(F.lit(_NOBODY).alias("user"), "item", F.lit(0.01).alias("weight"))
    model = ALS(rank=16, maxIter=8, regParam=0.1, alpha=10.0, implicitPrefs=True, userCol="user", itemCol="item",
                ratingCol="weight", seed=7).fit(known.select("user", "item", "weight").unionByName(everything))

    found = _best_unbought(model, known, count)
    # Customers who were only interested in products that are gone get what most others bought.
    buyers = known.groupBy("item").agg(F.sum("bought").alias("buyers"))
    popular = wares.join(buyers, "item", "left").select("item", F.coalesce("buyers", F.lit(0)).cast("double").alias("score"))
    if top := popular.orderBy(F.desc("score"), "item").limit(count).collect():
        others = customers.join(known, "user", "left_anti")
        found = found.unionByName(others.select("user", F.inline(F.array(
            *(F.struct(F.lit(r.item).alias("item"), F.lit(r.score).alias("score")) for r in top)))))
    order = Window.partitionBy("user").orderBy(F.desc("score"), "item")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
                 .join(customers, "user").join(wares, "item").select("customer_id", "rank", "product_id", "score"))


def _best_unbought(model: ALSModel, known: DataFrame, count: int) -> DataFrame:
    """(user, item, score): the best items that each user in ``known`` has not bought, ``count`` from each block of items."""
    taken = known.groupBy("user").agg(F.collect_list(F.when(F.col("bought") == 1, F.col("item"))).alias("taken"))
    users = (taken.join(model.userFactors.withColumnRenamed("id", "user"), "user")
                  .groupBy(F.floor(F.col("user") / _USERS).alias("block"))
                  .agg(F.collect_list(F.struct("user", "features", "taken")).alias("users")))
    items = (model.itemFactors.groupBy(F.floor(F.col("id") / _ITEMS).alias("block"))
                  .agg(F.sort_array(F.collect_list(F.struct("id", "features"))).alias("items")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some_users, some_items in zip(batch["users"], batch["items"]):
                user, item = some_users.values, some_items.values
                user_ids, item_ids = user.field("user").to_numpy(), item.field("id").to_numpy()
                scores = _vectors(user.field("features")) @ _vectors(item.field("features")).T
                bought = user.field("taken")
                rows, gone = np.repeat(np.arange(len(user)), bought.value_lengths().to_numpy()), bought.flatten().to_numpy()
                at = np.searchsorted(item_ids, gone).clip(max=len(item_ids) - 1)
                here = item_ids[at] == gone
                scores[rows[here], at[here]] = -np.inf
                rows, columns = _highest(scores, count)
                yield pa.RecordBatch.from_arrays([pa.array(user_ids[rows]), pa.array(item_ids[columns]),
                                                  pa.array(scores[rows, columns].astype(float))], ["user", "item", "score"])

    return users.select("users").crossJoin(items.select("items")).mapInArrow(score, "user int, item int, score double")


def _vectors(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _highest(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``count`` highest finite scores of each row; of equal ones the first."""
    if count < scores.shape[1]:
        least = np.partition(scores, -count, axis=1)[:, -count, None]
        above, equal = scores > least, scores == least
        missing = count - above.sum(1, keepdims=True)
        return np.nonzero((above | equal & (equal.cumsum(1) <= missing)) & (scores > -np.inf))
    return np.nonzero(scores > -np.inf)


def _numbered(values: DataFrame, column: str, name: str) -> DataFrame:
    """Number the distinct ``values`` from 1 in their order, without bringing them together in one task."""
    parts = values.orderBy(column).withColumn("__part", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition.
    starts = parts.groupBy("__part").count().select("__part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start"))
    place = F.row_number().over(Window.partitionBy("__part").orderBy(column))
    return parts.join(F.broadcast(starts), "__part").select(column, (F.col("__start") + place).cast("int").alias(name)).checkpoint()
