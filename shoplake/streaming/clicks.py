"""Landing the click topic as a typed append-only log, partitioned by event date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.clicks import land_click_events
from ..schemas import CLICK_FEED_SCHEMA
from ..sources.tables import ANY_FILE, path_exists, read_file_stream


def read_click_feed_stream(spark: SparkSession, folder: str, file_glob: str = ANY_FILE,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """The click topic as a file stream; ``file_glob`` names files, or folders of part files."""
    return read_file_stream(spark, CLICK_FEED_SCHEMA, folder, file_glob, max_files_per_trigger)


def stream_click_lake(spark: SparkSession, clicks: DataFrame, lake_root: str, checkpoint: str) -> None:
    """Append each batch's landed clicks under event_date=/batch_id= (a retry overwrites its own)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        landed = land_click_events(batch).withColumn("batch_id", F.lit(int(batch_id)))
        if landed.isEmpty():
            return
        (landed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .partitionBy("event_date", "batch_id").parquet(lake_root))
    query = (clicks.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
                   .trigger(availableNow=True).start())
    query.awaitTermination()


def read_click_lake(spark: SparkSession, lake_root: str) -> DataFrame:
    """Every landed click; a lake never written to has no rows."""
    if not path_exists(spark, lake_root):
        return land_click_events(spark.createDataFrame([], CLICK_FEED_SCHEMA))
    lake = spark.read.parquet(lake_root)
    cols = [c for c in lake.columns if c not in ("event_date", "batch_id")]
    return lake.select(*cols, F.col("event_date").cast("date").alias("event_date"))
