"""Input tables: one Parquet dataset per name below a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

ANY_FILE = "*.parquet"
INPUT_TABLES = ["order_feed", "click_feed", "envelope_lines", "customer_records", "product_catalog",
                "exchange_rate_snapshots"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan the named table; filters and projections reach the Parquet reader."""
    return spark.read.parquet(table_path(root, name))


def read_file_stream(spark: SparkSession, schema: StructType, folder: str, name_glob: str = ANY_FILE,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet files below ``folder`` as a stream.

    ``name_glob`` picks tables by name; each may be one file or a folder of part files.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if name_glob == ANY_FILE:
        return reader.option("pathGlobFilter", name_glob).parquet(folder)
    # In braces any name is a pattern; Spark takes a plain path of a stream for a folder.
    return reader.parquet(f"{folder.rstrip('/')}/{{{name_glob}}}")


def _on_file_system(spark: SparkSession, path: str):
    """The path and its file system, whichever Spark can reach."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there."""
    p, files = _on_file_system(spark, path)
    return files.exists(p)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it is not there."""
    p, files = _on_file_system(spark, path)
    return [status.getPath().getName() for status in files.listStatus(p)] if files.exists(p) else []
