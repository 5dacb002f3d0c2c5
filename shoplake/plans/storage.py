"""Small helpers for the folders a plan writes."""

from __future__ import annotations

from pyspark.sql import DataFrame


def overwrite(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)
