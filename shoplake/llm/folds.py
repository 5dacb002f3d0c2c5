"""Which labelled rows a model may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Above this estimated size, a table of ids is joined by a shuffle instead of a broadcast.
BROADCAST_BYTES = 64 << 20


def held_out(id_column: Column) -> Column:
    """True for the quarter of ids kept for testing: CRC-32 of the id as text leaves 2 modulo 4."""
    return F.coalesce(F.crc32(id_column.cast("string")) % 4 == 2, F.lit(False))


def small_if_measured(table: DataFrame, row_bytes: int = 32) -> DataFrame:
    """Ask for a broadcast of ``table`` if counting shows that it is small; else leave the join to Spark."""
    return F.broadcast(table) if table.count() * row_bytes <= BROADCAST_BYTES else table
