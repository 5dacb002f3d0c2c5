"""The raw order lake: append-only snappy Parquet under year=/month=/day=.

Each write names its batch as the innermost partition.  Dynamic partition
overwrite replaces exactly the (date, batch) folders a batch writes, so a
retried batch replaces its own files instead of adding a second copy.
Reading the root discovers every date partition.
"""

from __future__ import annotations

import uuid
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..schemas import LAKE_PARTITIONS, LAKE_SCHEMA
from . import snapshots
from .tables import child_names, path_exists

BATCH_COLUMN = "batch_id"
# Size that compaction aims at for a file.
TARGET_BYTES = 256 << 20
_COVERED = "covered-"


def write_lake_orders(lake_rows: DataFrame, lake_root: str, batch_id: int | str | None = None) -> None:
    """Append one batch of lake rows; an empty batch writes nothing.

    A batch that may be retried names itself with ``batch_id``, and replaces
    what an earlier attempt wrote.  Without it every call adds its rows.
    """
    name = uuid.uuid4().hex if batch_id is None else str(batch_id)
    rows = lake_rows.withColumn(BATCH_COLUMN, F.lit(name))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("compression", "snappy")
         .partitionBy(*LAKE_PARTITIONS, BATCH_COLUMN).parquet(lake_root))


def read_lake_orders(spark: SparkSession, lake_root: str) -> DataFrame:
    """Every lake row from the root, with its ingest-date partition columns.

    A column that older files lack reads as null; a lake never written to has no rows.
    """
    if not path_exists(spark, lake_root):
        return spark.createDataFrame([], LAKE_SCHEMA)
    return _union(spark, [s.select(*LAKE_SCHEMA.names) for s in _sources(spark, lake_root)[0]], LAKE_SCHEMA)


def compact_lake(spark: SparkSession, lake_root: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge the small files of each ingest date into as few as ``target_bytes`` allows; every row stays.

    The merged rows go to a snapshot beside the lake, with a list of the batch
    folders it covers.  Readers open it, and the folders that came later, once
    it is complete: until then, and if the run fails, they go on with the old
    files.  These stay on disk; remove them by your retention rule.  Returns
    the rows and the numbers of files of each date.
    """
    sources, folders = _sources(spark, lake_root)
    files = _union(spark, [s.select(*LAKE_PARTITIONS, "_metadata.file_path", "_metadata.file_size").distinct() for s in sources])
    before = files.groupBy(*LAKE_PARTITIONS).agg(F.count(F.lit(1)).alias("files_before"), F.sum("file_size").alias("bytes"))
    wanted = F.least("files_before", F.ceil(F.col("bytes") / target_bytes))
    rows = _union(spark, [s.select(*LAKE_SCHEMA.names) for s in sources])
    spread = F.pmod(F.xxhash64("order_id", "created_at", "total_amount"), "__files")
    merged = (rows.join(before.select(*LAKE_PARTITIONS, wanted.alias("__files")), LAKE_PARTITIONS)
                  .withColumn("__file", spread).repartition(*LAKE_PARTITIONS, "__file").select(*LAKE_SCHEMA.names))
    number = max(snapshots.next_number(spark, _compacted(lake_root)), 1 + max(
        (int(n.removeprefix(_COVERED)) for n in child_names(spark, _compacted(lake_root)) if n.startswith(_COVERED)), default=0))
    # One row per date, read before the snapshot changes what the lake's files are.
    before = before.drop("bytes")
    counts = before.collect()
    spark.createDataFrame([(f,) for f in folders], "folder string").write.parquet(f"{_compacted(lake_root)}/{_COVERED}{number}")
    path = snapshots.snapshot_path(_compacted(lake_root), number)
    merged.write.partitionBy(*LAKE_PARTITIONS).parquet(path)
    after = (spark.read.schema(LAKE_SCHEMA).parquet(path).groupBy(*LAKE_PARTITIONS, F.col("_metadata.file_path")).count()
                  .groupBy(*LAKE_PARTITIONS).agg(F.sum("count").alias("row_count"), F.count(F.lit(1)).alias("files_after")))
    return (after.join(spark.createDataFrame(counts, before.schema), LAKE_PARTITIONS)
                 .select(*LAKE_PARTITIONS, "row_count", "files_before", "files_after"))


def _compacted(lake_root: str) -> str:
    return f"{lake_root}_compacted"


def _union(spark: SparkSession, parts: list[DataFrame], schema=None) -> DataFrame:
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def _sources(spark: SparkSession, lake_root: str) -> tuple[list[DataFrame], list[str]]:
    """The tables that together hold the lake's rows, and the batch folders that they cover."""
    lake = spark.read.schema(LAKE_SCHEMA).parquet(lake_root)
    number = snapshots.newest_number(spark, _compacted(lake_root))
    depth = len(LAKE_PARTITIONS) + 1
    folders = sorted({"/".join(unquote(f).split("/")[-1 - depth:-1]) for f in lake.inputFiles()})
    if number is None:
        return [lake], folders
    covered = {r.folder for r in spark.read.parquet(f"{_compacted(lake_root)}/{_COVERED}{number}").collect()}
    merged = spark.read.schema(LAKE_SCHEMA).parquet(snapshots.snapshot_path(_compacted(lake_root), number))
    newer = [f"{lake_root}/{f}" for f in folders if f not in covered]
    later = [spark.read.schema(LAKE_SCHEMA).option("basePath", lake_root).parquet(*newer)] if newer else []
    return [merged, *later], folders
