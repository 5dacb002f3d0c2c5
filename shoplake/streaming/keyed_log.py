"""A keyed table kept as a log of batches: each batch's rows under ``batch_id=N``.

Writing a batch overwrites only its own folder, so retries are idempotent.
The current table is the last arrival per key over the whole log.  From time
to time the log is compacted: a snapshot beside it holds the last arrivals
of all batches so far, and readers open only that and the batches after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ..operators.upsert import latest_per_key
from ..sources import snapshots
from ..sources.tables import child_names, path_exists

# Batches after which a log is compacted.
COMPACT_EVERY = 50
_BATCH = "batch_id="


def write_batch(rows: DataFrame, root: str, batch_id: int, divided_by: str | None = None) -> None:
    """Write a batch; with ``divided_by``, in one folder for each value of that column."""
    _write(rows, f"{root}/{_BATCH}{int(batch_id)}", divided_by)


def _write(rows: DataFrame, path: str, divided_by: str | None) -> None:
    if divided_by is None:
        rows.write.mode("overwrite").parquet(path)
    else:
        # Brings the rows of a value together, in several tasks where there are many.
        (rows.hint("rebalance", divided_by).write.mode("overwrite").option("partitionOverwriteMode", "static")
             .partitionBy(divided_by).parquet(path))


def read_log(spark: SparkSession, root: str, schema: T.StructType | str | None = None) -> DataFrame:
    """The rows of the log, less those that a compaction found replaced.

    Rows from a snapshot have no ``batch_id``.  With ``schema``, a log that
    was never written to reads as no rows.
    """
    if schema is not None and not log_exists(spark, root):
        return empty_like(spark, schema)
    through = snapshots.newest_number(spark, _snapshots(root))
    if through is None:
        return spark.read.option("mergeSchema", "true").parquet(root)
    compacted = spark.read.parquet(snapshots.snapshot_path(_snapshots(root), through))
    newer = [n for n in _batches(spark, root) if n > through]
    if not newer:
        return compacted
    batches = spark.read.option("mergeSchema", "true").option("basePath", root).parquet(*(f"{root}/{_BATCH}{n}" for n in newer))
    return compacted.unionByName(batches, allowMissingColumns=True)


def compact(spark: SparkSession, root: str, batch_id: int, every: int, keys: Sequence[str], order_by: Sequence[str],
            divided_by: str | None = None) -> None:
    """Before batch ``batch_id`` is written, snapshot the log if ``every`` batches came since the last snapshot.

    Only the newest batch of a stream can be retried, so earlier ones are
    final.  A batch that a snapshot already covers comes from a stream that
    lost its checkpoint and counts from 0 again; its rows would never be
    read, so this raises.
    """
    earlier = [n for n in _batches(spark, root) if n < batch_id]
    through = snapshots.newest_number(spark, _snapshots(root))
    if through is not None and batch_id <= through:
        raise ValueError(f"{root} already holds batches up to {through}; a stream with a new checkpoint needs a new folder")
    if sum(through is None or n > through for n in earlier) < every:
        return
    # A retried batch leaves its own folder in the log; the snapshot must not hold it.
    rows = read_log(spark, root).filter(F.col("batch_id").isNull() | (F.col("batch_id") < batch_id))
    latest = latest_per_key(rows, keys, order_by).drop("batch_id")
    _write(latest, snapshots.snapshot_path(_snapshots(root), max(earlier)), divided_by)


def _snapshots(root: str) -> str:
    return f"{root}_snapshots"


def _batches(spark: SparkSession, root: str) -> list[int]:
    return [int(n.removeprefix(_BATCH)) for n in child_names(spark, root) if n.startswith(_BATCH)]


def has_batches_before(spark: SparkSession, root: str, batch_id: int) -> bool:
    return any(n < batch_id for n in _batches(spark, root))


def log_exists(spark: SparkSession, root: str) -> bool:
    return path_exists(spark, root)


def empty_like(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def batch_clock(batch: DataFrame, column: str = "received_at"):
    """Latest receive time of a batch, cut to the second (a scalar subquery)."""
    from ..functions.times import received_second
    return batch.select(F.max(received_second(column))).scalar()
