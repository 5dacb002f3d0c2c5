"""Streams equal the batch result after split input, restarts and retried batches."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from shoplake import jobs
from shoplake.operators import fraud, orders
from shoplake.operators.clicks import land_click_events
from shoplake.operators.payloads import flatten_order_payloads, route_envelopes
from shoplake.sources.buffer import envelope_lines, write_event_buffer
from shoplake.sources.lake import read_lake_orders
from shoplake.sources.tables import read_table
from shoplake.streaming import buffer as buffer_stream
from shoplake.streaming.orders import (OrderIngest, OrderStreamPaths, keyed_orders, quarantined,
                                       read_order_feed_stream, stream_alerts, stream_orders_to_lake)

from .compare import _norm
from .conftest import data_dir


def _rows(df):
    return sorted(tuple(_norm(v) for v in r) for r in df.collect())


def _split_feed(spark, feed, folder, pieces):
    """Write the feed as ``pieces`` files by message id range, in arrival order."""
    bounds = feed.agg(F.min("message_id"), F.max("message_id")).collect()[0]
    step = (bounds[1] - bounds[0]) // pieces + 1
    for k in range(pieces):
        lo = bounds[0] + k * step
        part = feed.filter((F.col("message_id") >= lo) & (F.col("message_id") < lo + step))
        part.coalesce(1).write.parquet(f"{folder}/part_{k:03d}")


def test_order_stream_equals_batch_after_restart(spark):
    feed = read_table(spark, data_dir("sf0.001"), "order_feed")
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    source = f"{work}/source"
    _split_feed(spark, feed, source, 6)
    paths = OrderStreamPaths(f"{work}/out")
    first = spark.read.parquet(f"{source}/part_00[0-2]")
    staging = f"{work}/feed_files"
    first.write.parquet(f"{staging}/a")
    stream_orders_to_lake(spark, read_order_feed_stream(spark, f"{staging}/*", max_files_per_trigger=1), paths)
    rest = spark.read.parquet(*[f"{source}/part_{k:03d}" for k in range(3, 6)])
    rest.write.parquet(f"{staging}/b")
    stream_orders_to_lake(spark, read_order_feed_stream(spark, f"{staging}/*", max_files_per_trigger=1), paths)
    assert _rows(keyed_orders(spark, paths)) == _rows(orders.current_orders(feed))
    lake = read_lake_orders(spark, paths.lake)
    assert _rows(lake) == _rows(orders.landed_orders(feed))
    assert _rows(quarantined(spark, paths)) == _rows(orders.order_rejects(feed))


def test_streams_read_tables_of_several_part_files(spark):
    root = tempfile.mkdtemp(prefix="parts-", dir="/tmp")
    names = ("order_feed", "order_corrections", "click_feed", "envelope_lines")
    tables = {n: read_table(spark, data_dir("sf0.001"), n) for n in names}
    for name, table in tables.items():
        table.repartition(3).write.parquet(f"{root}/{name}.parquet")
    clicks = jobs.land_click_stream(spark, root)
    assert clicks.count() > 0 and _rows(clicks) == _rows(land_click_events(tables["click_feed"]))
    assert _rows(jobs.stream_orders_to_lake(spark, root)) == _rows(orders.current_orders(tables["order_feed"]))
    for job in (jobs.ingest_event_buffer, jobs.stream_fraud_alerts_corrections):
        assert _rows(job(spark, root)) == _rows(job(spark, data_dir("sf0.001")))


def test_retried_batch_leaves_outputs_unchanged(spark):
    feed = read_table(spark, data_dir("sf0.001"), "order_feed")
    paths = OrderStreamPaths(tempfile.mkdtemp(prefix="retry-", dir="/tmp"))
    handler = OrderIngest(spark, paths)
    handler(feed, 0)
    handler(feed, 0)
    assert read_lake_orders(spark, paths.lake).count() == orders.landed_orders(feed).count()
    assert _rows(handler.current_orders()) == _rows(orders.current_orders(feed))


def test_stream_alerts_cover_batch_alerts(spark):
    feed = read_table(spark, data_dir("sf0.001"), "order_feed")
    work = tempfile.mkdtemp(prefix="alerts-", dir="/tmp")
    _split_feed(spark, feed, f"{work}/source", 4)
    paths = OrderStreamPaths(f"{work}/out")
    stream = read_order_feed_stream(spark, f"{work}/source/*", max_files_per_trigger=1)
    stream_orders_to_lake(spark, stream, paths, score_fraud=True)
    streamed = {r.alert_id for r in stream_alerts(spark, paths).collect()}
    batch = {r.alert_id for r in fraud.fraud_alerts(orders.current_orders(feed)).collect()}
    assert batch <= streamed
    current = {r.order_id: r for r in orders.current_orders(feed).collect()}
    for alert_id in streamed - batch:
        assert alert_id.split("-", 2)[2] in current


def test_buffer_round_trip_reproduces_current_orders(spark):
    sf = data_dir("sf0.001")
    current = orders.current_orders(read_table(spark, sf, "order_feed"))
    folder = tempfile.mkdtemp(prefix="buffer-", dir="/tmp")
    names = write_event_buffer(spark, envelope_lines(current, read_table(spark, sf, "click_feed")), folder)
    assert names and all(n.endswith(".jsonl") for n in names)
    lines = spark.read.text(folder).select(F.col("value").alias("line"),
                                           F.col("_metadata.file_name").alias("file_name"),
                                           F.monotonically_increasing_id().cast("int").alias("line_no"))
    again = flatten_order_payloads(route_envelopes(lines), F.lit(None)).drop("file_name", "line_no")
    assert _rows(again) == _rows(current)
    paths = OrderStreamPaths(f"{folder}_out")
    handler = buffer_stream.ingest_event_buffer(
        spark, buffer_stream.read_buffer_text_stream(spark, folder, max_files_per_trigger=1), paths,
        F.lit("2026-11-30 00:00:00"))
    assert _rows(handler.current_orders()) == _rows(current)


def test_older_keyed_log_without_category_gets_default(spark):
    from .rows import feed, feed_row
    paths = OrderStreamPaths(tempfile.mkdtemp(prefix="migrate-", dir="/tmp"))
    old = orders.accepted_orders(feed(spark, [feed_row(1, "OLD")])).drop("primary_category")
    old.write.parquet(f"{paths.keyed_log}/batch_id=0")
    OrderIngest(spark, paths)(feed(spark, [feed_row(2, "NEW", primary_category="Toys")]), 1)
    got = {r.order_id: r.primary_category for r in keyed_orders(spark, paths).collect()}
    assert got == {"OLD": "General", "NEW": "Toys"}


def test_kafka_style_arrival_order(spark):
    from shoplake.sources.topics import KAFKA_ARRIVAL_ORDER
    from .rows import feed, feed_row
    paths = OrderStreamPaths(tempfile.mkdtemp(prefix="kafka-", dir="/tmp"))
    rows = feed(spark, [feed_row(1, "O1", total=1.0), feed_row(2, "O1", total=2.0)]).withColumn(
        "message_id", F.lit(None).cast("long"))
    handler = OrderIngest(spark, paths, arrival_order=KAFKA_ARRIVAL_ORDER)
    handler(rows, 0)
    assert [r.total_amount for r in handler.current_orders().collect()] == [2.0]


def test_appends_to_the_lake_add_up(spark):
    from shoplake.sources.lake import write_lake_orders
    from .rows import feed, feed_row
    root = tempfile.mkdtemp(prefix="appends-", dir="/tmp")
    for name in ("A", "B"):
        write_lake_orders(orders.landed_orders(feed(spark, [feed_row(1, name)])), root)
    assert {r.order_id for r in read_lake_orders(spark, root).collect()} == {"A", "B"}


def test_window_counts_do_not_depend_on_batches_or_lateness(spark):
    from shoplake.streaming.windows import run_windowed_counts
    from .rows import feed, feed_row
    rows = [feed_row(i, f"O{i}", created_at=f"2026-09-{i + 1:02d} 10:00:00") for i in range(1, 6)]
    rows.append(feed_row(9, "LATE", created_at="2026-07-01 10:00:00"))
    counts = []
    for pieces in (1, 6):
        work = tempfile.mkdtemp(prefix="windows-", dir="/tmp")
        _split_feed(spark, feed(spark, rows), f"{work}/source", pieces)
        stream = read_order_feed_stream(spark, f"{work}/source/*", max_files_per_trigger=1)
        counts.append(_rows(run_windowed_counts(spark, stream, f"{work}/out", f"{work}/checkpoint")))
    assert counts[0] == counts[1] and len(counts[0]) == 6
