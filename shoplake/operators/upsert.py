"""Keyed tables on Parquet: the latest arrival per key wins.

Parquet has no primary key, so a keyed table is kept as an append log of
arrivals with an ordering (message id, batch id, file position ...).  The
current table is the last arrival of each key.  A snapshot is written as
``old rows without a newer arrival`` plus ``the newest arrivals`` into a new
folder, never over the folder being read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row that sorts last by ``order_by``.

    ``row_number() = 1`` lets Spark insert a partial group limit before the
    shuffle, so repeated keys are already reduced map-side.
    """
    order = [(F.col(c) if isinstance(c, str) else c).desc() for c in order_by]
    window = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("__arrival_rank", F.row_number().over(window))
              .filter(F.col("__arrival_rank") == 1)
              .drop("__arrival_rank"))


def upsert(current: DataFrame, arrivals: DataFrame, keys: Sequence[str],
           order_by: Sequence[str | Column] = ()) -> DataFrame:
    """Replace whole rows of ``current`` by key with the last of ``arrivals``.

    Keys absent from ``arrivals`` keep their row; new keys are inserted.
    Columns are matched by name; a column only one side has reads null on
    the other (schema widening).
    """
    newest = latest_per_key(arrivals, keys, order_by) if order_by else arrivals
    kept = current.join(newest.select(*keys), list(keys), "left_anti")
    return kept.unionByName(newest, allowMissingColumns=True)
