"""Writing the offline buffer feed: one JSON envelope per line in ``.jsonl`` files.

Files are named ``buffer_<yyyyMMdd_HHmmss>_<n>.jsonl`` so that name order is
write order, which is the order consumers read them in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from .topics import click_payload, order_payload

_JSON_OPTIONS = {"ignoreNullFields": "false"}


def envelope_lines(orders: DataFrame, clicks: DataFrame) -> DataFrame:
    """``{"type": "order"|"event", "payload": ...}`` lines for orders and clicks."""
    def wrap(payloads: DataFrame, kind: str) -> DataFrame:
        return payloads.select(F.to_json(F.struct(F.lit(kind).alias("type"), F.col("payload")),
                                         _JSON_OPTIONS).alias("line"))
    return wrap(order_payload(orders), "order").unionByName(wrap(click_payload(clicks), "event"))


def write_event_buffer(spark: SparkSession, lines: DataFrame, folder: str,
                       written_at: dt.datetime | None = None) -> list[str]:
    """Write lines as text files into ``folder`` and give them ``.jsonl`` names; returns the names.

    Spark writes into a staging folder inside ``folder``; the part files it
    produced are then renamed to their buffer names.
    """
    stamp = (written_at or dt.datetime.now(dt.timezone.utc)).strftime("%Y%m%d_%H%M%S")
    staging = f"{folder.rstrip('/')}/_writing_{stamp}"
    lines.write.mode("error").text(staging)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src_dir = jvm.org.apache.hadoop.fs.Path(staging)
    fs = src_dir.getFileSystem(conf)
    names = []
    parts = sorted(s.getPath().getName() for s in fs.listStatus(src_dir) if s.getPath().getName().startswith("part-"))
    for n, part in enumerate(parts):
        name = f"buffer_{stamp}_{n:05d}.jsonl"
        fs.rename(jvm.org.apache.hadoop.fs.Path(f"{staging}/{part}"),
                  jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}"))
        names.append(name)
    fs.delete(src_dir, True)
    return names
