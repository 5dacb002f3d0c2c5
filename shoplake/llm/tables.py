"""Intermediate tables in the cluster's shared folder, and batch-wise Python steps."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Hashable
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from ..session import work_dir

# Size of the batches of rows that go to Python; a single row may be larger.
_BATCH_BYTES = 8 << 20


def bound_batches(spark: SparkSession) -> None:
    """Send rows to Python in batches of a few megabytes, whatever the length of the texts.

    By default a batch may take 64 MB in the executor and several times that as Python objects.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(_BATCH_BYTES))


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it back, which cuts its lineage.

    An executor that is lost later costs only a reread: the files are shared.
    The folder stays, since the returned DataFrame reads it when it is used.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, start: Callable[[], Callable[[dict[str, list]], dict[str, list]]],
                schema: str) -> DataFrame:
    """Run a Python function over column lists, one Arrow batch at a time.

    ``start`` is called once per task and returns the function, so it can
    hold what all batches of the task share.
    """
    bound_batches(df.sparkSession)
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches):
        compute = start()
        for batch in batches:
            if batch.num_rows:
                columns = compute(batch.to_pydict())
                yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in arrow], schema=arrow)
        # The worker may stay idle next to those of the following stages.
        del compute
        trim_memory()

    return df.mapInArrow(run, schema)


def text_groups(texts: list[str | None], characters: int) -> list[list[str | None]]:
    """The texts in groups of neighbours, each of about as many ``characters``; a longer text ends its group."""
    groups, size = [[]], 0
    for text in texts:
        if size > characters:
            groups.append([])
            size = 0
        groups[-1].append(text)
        size += len(text or "")
    return groups


# What a worker process keeps between tasks: the tools of one operator at a time.
_TOOLS: dict[Hashable, Any] = {}


def worker_tools(key: Hashable, make: Callable[[], Any]) -> Any:
    """Tools that are costly to set up, kept for the worker's next tasks until another operator needs its own."""
    if key not in _TOOLS:
        release_memory()
        _TOOLS[key] = make()
    return _TOOLS[key]


def release_memory() -> None:
    """Drop kept tools and the memory that they took."""
    _TOOLS.clear()
    trim_memory()


def trim_memory() -> None:
    """Give freed memory back to the system, where the executor's other processes can use it."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)
