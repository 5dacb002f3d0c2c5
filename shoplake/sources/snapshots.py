"""Tables that are rewritten as a whole, kept as numbered snapshots.

Each rewrite goes to a new folder ``snapshot-<n>`` below the table's path,
and readers take the newest one that was written to its end.  A result may
therefore read the table that it replaces, and a write that fails leaves the
table as it was.  Older snapshots stay for queries that still read them;
remove them by the retention rule of the storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .tables import child_names, path_exists

_PREFIX = "snapshot-"


def _numbers(spark: SparkSession, path: str) -> list[int]:
    """Numbers of all snapshots, unfinished ones included, newest first."""
    return sorted((int(n.removeprefix(_PREFIX)) for n in child_names(spark, path) if n.startswith(_PREFIX)), reverse=True)


def newest_number(spark: SparkSession, path: str) -> int | None:
    """Number of the newest complete snapshot; None if the table was never written."""
    return next((n for n in _numbers(spark, path) if path_exists(spark, f"{snapshot_path(path, n)}/_SUCCESS")), None)


def snapshot_path(path: str, number: int) -> str:
    return f"{path}/{_PREFIX}{number}"


def newest_path(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete snapshot; None if the table was never written."""
    number = newest_number(spark, path)
    return None if number is None else snapshot_path(path, number)


def next_number(spark: SparkSession, path: str) -> int:
    """The number after those of all snapshots, unfinished ones included."""
    return max(_numbers(spark, path), default=0) + 1


def replace_table(df: DataFrame, path: str) -> str:
    """Write ``df`` as the table's next snapshot; returns its folder."""
    folder = snapshot_path(path, next_number(df.sparkSession, path))
    df.write.parquet(folder)
    return folder
