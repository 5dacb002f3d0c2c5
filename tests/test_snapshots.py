"""Rewritten tables and keyed logs keep what was stored when a write fails, is retried or is compacted."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shoplake.sources import snapshots
from shoplake.streaming import keyed_log
from shoplake.streaming.orders import OrderIngest, OrderStreamPaths

from .rows import feed, feed_row


def _ids(spark, path):
    return sorted(r.id for r in spark.read.parquet(snapshots.newest_path(spark, path)).collect())


def test_table_can_be_replaced_by_a_result_read_from_it(spark):
    path = f"{tempfile.mkdtemp(prefix='snapshots-', dir='/tmp')}/table"
    assert snapshots.newest_path(spark, path) is None
    snapshots.replace_table(spark.range(2), path)
    snapshots.replace_table(spark.read.parquet(snapshots.newest_path(spark, path)).union(spark.range(5, 6)), path)
    assert _ids(spark, path) == [0, 1, 5]


def test_failed_write_leaves_the_table_readable(spark):
    path = f"{tempfile.mkdtemp(prefix='snapshots-', dir='/tmp')}/table"
    snapshots.replace_table(spark.range(2), path)
    with pytest.raises(Exception, match="no such row"):
        snapshots.replace_table(spark.range(3).filter(F.raise_error(F.lit("no such row")).isNull()), path)
    assert _ids(spark, path) == [0, 1]
    os.makedirs(snapshots.snapshot_path(path, 7))  # as a writer that was killed leaves it
    snapshots.replace_table(spark.range(1), path)
    assert _ids(spark, path) == [0]


def test_compaction_keeps_the_last_arrival_of_each_order(spark):
    paths = OrderStreamPaths(tempfile.mkdtemp(prefix="compact-", dir="/tmp"))
    handler = OrderIngest(spark, paths, score_fraud=True, compact_every=2)
    for batch in range(5):
        rows = feed(spark, [feed_row(10 * batch + 1, "SAME", total=float(batch)), feed_row(10 * batch + 2, f"O{batch}")])
        handler(rows, batch)
        handler(rows, batch)
    totals = {r.order_id: r.total_amount for r in handler.current_orders().collect()}
    assert totals == {"SAME": 4.0} | {f"O{i}": 10.0 for i in range(5)}
    # The snapshot through batch 3 holds five orders, and batch 4 two rows.
    assert keyed_log.read_log(spark, paths.keyed_log).count() == 7


def test_stream_that_lost_its_checkpoint_does_not_write_unread_batches(spark):
    paths = OrderStreamPaths(tempfile.mkdtemp(prefix="compact-", dir="/tmp"))
    handler = OrderIngest(spark, paths, compact_every=1)
    for batch in range(2):
        handler(feed(spark, [feed_row(batch, f"O{batch}")]), batch)
    with pytest.raises(ValueError, match="new checkpoint"):
        handler(feed(spark, [feed_row(9, "NEW")]), 0)
