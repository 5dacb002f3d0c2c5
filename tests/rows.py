"""Builders of small order feed rows for boundary tests (values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from shoplake.schemas import ORDER_FEED_SCHEMA

_BASE = dt.datetime(2026, 9, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


def feed_row(message_id: int, order_id: str | None, customer_id: str | None = "CUST-1", total: float | None = 10.0,
             created_at: str | None = "2026-09-01 12:00:00", suspect: bool | None = False, **fields):
    row = {f.name: None for f in ORDER_FEED_SCHEMA.fields}
    row.update(message_id=message_id, feed_partition=0, feed_offset=message_id,
               received_at=_BASE + dt.timedelta(minutes=message_id), order_id=order_id, customer_id=customer_id,
               total_amount=total, created_at=created_at, is_fraud_suspect=suspect)
    row.update(fields)
    return tuple(row[f.name] for f in ORDER_FEED_SCHEMA.fields)


def feed(spark, rows):
    return spark.createDataFrame(rows, ORDER_FEED_SCHEMA)
