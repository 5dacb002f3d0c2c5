"""What fraud scoring remembers between batches: the current orders of each customer.

Two slim logs hold it.  One has the versions of each order, so that a
correction that moves an order to another customer is noticed.  The other has
the orders of each customer, with a mark on those that moved away.  Both are
divided by a hash of their key, and a batch opens only the parts that hold its
own orders and customers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.upsert import latest_per_key
from . import keyed_log

PARTS = 32
_COLUMNS = ("order_id", "customer_id", "total_amount", "is_fraud_suspect")


class CustomerState:
    """Current orders by customer, kept below ``root`` as logs of ``parts`` parts each."""

    def __init__(self, spark: SparkSession, root: str, arrival_order: Sequence[str], parts: int = PARTS,
                 compact_every: int = keyed_log.COMPACT_EVERY):
        self.spark, self.arrival, self.parts, self.compact_every = spark, list(arrival_order), parts, compact_every
        self.versions, self.members = f"{root}/versions", f"{root}/members"

    def has_batches_before(self, batch_id: int) -> bool:
        return keyed_log.has_batches_before(self.spark, self.versions, batch_id)

    def update(self, landed: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Take in a batch of landed orders.

        Returns the current versions of the batch's orders, and all current
        orders of the customers that it names.  Doing a batch again changes nothing.
        """
        rows = landed.select(*_COLUMNS, *self.arrival)
        for log, keys in ((self.versions, ["order_id", "customer_id"]), (self.members, ["customer_id", "order_id"])):
            keyed_log.compact(self.spark, log, batch_id, self.compact_every, keys, self.arrival, divided_by="part")
        self._write(rows, self.versions, "order_id", batch_id)
        versions = self._read(self.versions, rows, "order_id")
        current = latest_per_key(versions, ["order_id"], self.arrival).select(*_COLUMNS, *self.arrival)
        left = (versions.select("order_id", F.col("customer_id").alias("earlier")).distinct()
                        .join(current, "order_id").filter(~F.col("earlier").eqNullSafe(F.col("customer_id")))
                        .withColumn("customer_id", F.col("earlier")).drop("earlier"))
        moves = current.withColumn("gone", F.lit(False)).unionByName(left.withColumn("gone", F.lit(True)))
        self._write(moves.filter("customer_id is not null"), self.members, "customer_id", batch_id)
        members = self._read(self.members, rows, "customer_id")
        theirs = latest_per_key(members, ["customer_id", "order_id"], self.arrival).filter("not gone")
        return current.select(*_COLUMNS), theirs.select(*_COLUMNS)

    def _part(self, key: str):
        return F.pmod(F.xxhash64(key), F.lit(self.parts)).cast("int")

    def _write(self, rows: DataFrame, log: str, key: str, batch_id: int) -> None:
        keyed_log.write_batch(rows.withColumn("part", self._part(key)), log, batch_id, divided_by="part")

    def _read(self, log: str, rows: DataFrame, key: str) -> DataFrame:
        """Rows of the log whose key is in ``rows``; other parts are not opened."""
        keys = rows.select(key).filter(F.col(key).isNotNull()).distinct()
        parts = [r[0] for r in keys.select(self._part(key)).distinct().collect()]
        return keyed_log.read_log(self.spark, log).filter(F.col("part").isin(parts)).join(keys, key, "left_semi")
