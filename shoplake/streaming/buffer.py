"""Ingest of the offline buffer feed: JSONL envelope files, consumed in name order.

Only order envelopes are landed; clicks, heartbeats and malformed lines are
skipped and never stop the run, and rejected order payloads are
quarantined with their position.  The keyed order table takes, per order
id, the row that comes last in reading order (greatest file name, then line
number), which does not depend on how files were split into batches.
Input files are never deleted; the checkpoint remembers consumed files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T

from ..operators.orders import to_lake_rows
from ..operators.payloads import flatten_with_reasons, route_envelopes
from ..operators.upsert import latest_per_key
from ..schemas import ENVELOPE_LINES_SCHEMA, ORDER_COLUMNS, ORDER_FIELDS
from ..sources.lake import read_lake_orders, write_lake_orders
from ..sources.tables import ANY_FILE, read_file_stream
from . import keyed_log
from .orders import OrderStreamPaths

_KEYS = ("file_name", "line_no")


def read_buffer_text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
                            ) -> DataFrame:
    """JSONL buffer files as a stream of lines with their file name and position."""
    reader = spark.readStream.format("text").option("pathGlobFilter", "*.jsonl")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.load(folder).select(
        F.col("value").alias("line"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("__block"))
    return lines


def number_text_lines(batch: DataFrame) -> DataFrame:
    """Give lines read from text files their 1-based line number within the file.

    The lines of a file block are read in order by one task, so ids taken
    before any shuffle count them.  A line's number is its place in the block
    after the lines of all earlier blocks of the file; only these few sums are
    sorted, and one large file is numbered by many tasks.
    """
    if "line_no" in batch.columns:
        return batch
    lines = batch.withColumn("__seq", F.monotonically_increasing_id())
    earlier = Window.partitionBy("file_name").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file_name", "__block").agg(F.min("__seq").alias("__first"), F.count(F.lit(1)).alias("__lines"))
    starts = blocks.select("file_name", "__block",
                           (F.coalesce(F.sum("__lines").over(earlier), F.lit(0)) + 1 - F.col("__first")).alias("__shift"))
    return lines.join(starts, ["file_name", "__block"]).select(
        "file_name", (F.col("__seq") + F.col("__shift")).cast("int").alias("line_no"), "line")


def read_envelope_table_stream(spark: SparkSession, folder: str, file_glob: str = ANY_FILE) -> DataFrame:
    """Buffer lines kept as a (file_name, line_no, line) Parquet table, as a stream."""
    return read_file_stream(spark, ENVELOPE_LINES_SCHEMA, folder, file_glob)


class BufferIngest:
    """foreachBatch handler for buffer lines."""

    def __init__(self, spark: SparkSession, paths: OrderStreamPaths, ingest_time: Column):
        self.spark, self.paths, self.ingest_time = spark, paths, ingest_time

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        keyed_log.compact(self.spark, self.paths.keyed_log, batch_id, keyed_log.COMPACT_EVERY, ["order_id"], _KEYS)
        lines = number_text_lines(batch)
        typed = flatten_with_reasons(route_envelopes(lines), self.ingest_time, _KEYS).persist()
        try:
            accepted = typed.filter(F.col("reject_reason").isNull()).select(*_KEYS, *ORDER_COLUMNS)
            if not accepted.isEmpty():
                lake_rows = to_lake_rows(accepted.withColumn("__ingest", self.ingest_time), F.col("__ingest"))
                write_lake_orders(lake_rows, self.paths.lake, batch_id)
                keyed_log.write_batch(accepted, self.paths.keyed_log, batch_id)
            rejects = typed.filter(F.col("reject_reason").isNotNull()).select(
                *_KEYS, F.col("reject_reason").alias("reason"))
            if not rejects.isEmpty():
                keyed_log.write_batch(rejects, self.paths.rejects, batch_id)
        finally:
            typed.unpersist()

    def current_orders(self) -> DataFrame:
        schema = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())]
                              + [T.StructField(n, t) for n, t, _ in ORDER_FIELDS])
        log = keyed_log.read_log(self.spark, self.paths.keyed_log, schema)
        return latest_per_key(log, ["order_id"], list(_KEYS)).select(*ORDER_COLUMNS)


def ingest_event_buffer(spark: SparkSession, lines: DataFrame, paths: OrderStreamPaths,
                        ingest_time) -> BufferIngest:
    """Consume buffer lines until none are left; returns the handler to read results."""
    if not isinstance(ingest_time, Column):
        ingest_time = F.lit(ingest_time)
    handler = BufferIngest(spark, paths, ingest_time.cast("timestamp_ntz"))
    query = (lines.writeStream.foreachBatch(handler).option("checkpointLocation", paths.checkpoint)
                  .trigger(availableNow=True).start())
    query.awaitTermination()
    return handler


def buffer_rejects(spark: SparkSession, paths: OrderStreamPaths) -> DataFrame:
    return keyed_log.read_log(spark, paths.rejects, "file_name string, line_no int, reason string").select(*_KEYS, "reason")


def buffer_lake(spark: SparkSession, paths: OrderStreamPaths) -> DataFrame:
    return read_lake_orders(spark, paths.lake)
