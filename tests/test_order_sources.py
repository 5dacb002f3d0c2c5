"""Topic records, lake compaction, reconciliation and line numbers, on small made-up rows and the order feed."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from shoplake import jobs
from shoplake.operators import audits, orders
from shoplake.sources.lake import compact_lake, read_lake_orders, write_lake_orders
from shoplake.sources.tables import child_names, read_table
from shoplake.streaming.buffer import number_text_lines, read_buffer_text_stream
from shoplake.streaming.order_topic import consume_order_topic, topic_rejects

from .compare import _norm
from .conftest import data_dir
from .rows import feed, feed_row

RECORDS = "partition int, offset long, timestamp timestamp, value binary"
# Values made up for the test, the unreadable ones included.
VALUES = [
    '{"order_id": "A", "total_amount": "12.5", "item_count": 2, "city": "Zürich", "created_at": "2026-09-01T10:00:00"}',
    '{"order_id": "A", "total_amount": 3, "is_fraud_suspect": "True"}', '{"order_id": "B", "total_amount": "abc"}',
    '{"order_id": "C", "item_count": 1.5}', '{"order_id": "D", "is_fraud_suspect": "maybe"}', '[1]', 'null', '', None,
    '{"order_id": "E"', '{"order_id": "F"} {}', '{"order_id": null, "total_amount": 1}', b'{"order_id": "\xff"}',
    '{"order_id": "G", "created_at": "n/a"}', '{"order_id":"H"},17', '{"order_id": "I", "items": null, "total_amount": null}',
]


def _records(spark, values, first=0):
    at = dt.datetime(2026, 9, 2, 8, 30, 5, 900_000, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(n % 3, n, at, v.encode() if isinstance(v, str) else v)
                                  for n, v in enumerate(values, first)], RECORDS)


def test_topic_records_are_landed_once_or_quarantined(spark):
    work = tempfile.mkdtemp(prefix="topic-", dir="/tmp")
    runs = []
    for start, stop in ((0, 9), (9, len(VALUES))):
        _records(spark, VALUES[start:stop], start).coalesce(1).write.mode("append").parquet(f"{work}/source")
        stream = spark.readStream.schema(RECORDS).parquet(f"{work}/source")
        runs.append({r.offset: r for r in consume_order_topic(spark, stream, f"{work}/out").collect()})
    assert sorted(runs[0]) == [0, 1] and sorted(runs[1]) == [0, 1, 15]
    first, second, last = (runs[1][n] for n in (0, 1, 15))
    assert (first.total_amount, first.item_count, first.city, first.created_at) == (12.5, 2, "Zürich", dt.datetime(2026, 9, 1, 10))
    assert (second.order_id, second.total_amount, second.is_fraud_suspect) == ("A", 3.0, True)
    assert (last.total_amount, last.created_at, last.partition) == (0.0, dt.datetime(2026, 9, 2, 8, 30, 5), 0)
    reasons = {r.offset: r.reason for r in topic_rejects(spark, f"{work}/out").collect()}
    broken = "not_a_json_object"
    assert reasons == {2: "bad_total_amount", 3: "bad_item_count", 4: "bad_is_fraud_suspect", 5: broken, 6: broken, 7: broken,
                       8: broken, 9: broken, 10: broken, 11: "missing_order_id", 12: broken, 13: "bad_created_at", 14: broken}


def _sorted(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=str)


def test_compaction_keeps_every_row_and_later_batches(spark):
    rows = orders.landed_orders(read_table(spark, data_dir("sf0.001"), "order_feed"))
    root = tempfile.mkdtemp(prefix="lake-", dir="/tmp") + "/orders"
    for n in range(4):
        write_lake_orders(rows.filter(F.pmod(F.xxhash64("order_id"), F.lit(4)) == n), root, n)
    before = _sorted(read_lake_orders(spark, root))
    report = compact_lake(spark, root).collect()
    assert before == _sorted(read_lake_orders(spark, root)) == _sorted(rows)
    assert sum(r.row_count for r in report) == len(before)
    assert all(1 == r.files_after <= r.files_before for r in report) and any(r.files_before > 1 for r in report)
    write_lake_orders(rows.limit(5), root, 4)
    assert read_lake_orders(spark, root).count() == len(before) + 5
    again = compact_lake(spark, root, target_bytes=2000).collect()
    assert sum(r.row_count for r in again) == len(before) + 5 == read_lake_orders(spark, root).count()


def test_unfinished_compaction_changes_nothing(spark, monkeypatch):
    rows = orders.landed_orders(feed(spark, [feed_row(n, f"O{n}") for n in range(6)]))
    root = tempfile.mkdtemp(prefix="lake-", dir="/tmp") + "/orders"
    write_lake_orders(rows, root, 0)
    compact_lake(spark, root)
    write_lake_orders(rows, root, 1)
    with monkeypatch.context() as broken:
        broken.setattr("shoplake.sources.snapshots.snapshot_path", lambda path, n: f"{path}/elsewhere-{n}" if n > 1 else f"{path}/snapshot-{n}")
        compact_lake(spark, root)
    assert "covered-2" in child_names(spark, f"{root}_compacted")
    assert read_lake_orders(spark, root).count() == 12
    compact_lake(spark, root)
    assert read_lake_orders(spark, root).count() == 12


def test_reconciliation_names_differing_columns(spark):
    topic = orders.current_orders(feed(spark, [feed_row(1, "BOTH", total=5.0, city="Oslo"), feed_row(2, "SAME"), feed_row(3, "TOPIC")]))
    buffer = orders.current_orders(feed(spark, [feed_row(1, "BOTH", total=6.0, customer_id=None, city="oslo"), feed_row(2, "SAME"),
                                                feed_row(4, "BUFFER", total=7.0)]))
    got = {r.order_id: tuple(r)[1:] for r in audits.reconcile_orders(topic, buffer).collect()}
    assert got == {"BOTH": ("both", 5.0, 6.0, ["city", "customer_id", "total_amount"]), "SAME": ("both", 10.0, 10.0, []),
                   "TOPIC": ("topic", 10.0, None, None), "BUFFER": ("buffer", None, 7.0, None)}


def test_reconciled_sources_hold_every_order_once(spark):
    source = data_dir("sf0.001")
    got = jobs.reconcile_order_sources(spark, source).collect()
    ids = {r.order_id for r in got}
    topic = {r.order_id for r in jobs.current_orders(spark, source).collect()}
    buffer = {r.order_id for r in jobs.ingest_event_buffer(spark, source).collect()}
    assert len(ids) == len(got) and ids == topic | buffer
    assert {r.order_id for r in got if r.found_in == "both"} == topic & buffer


def test_lines_of_one_large_file_are_numbered_by_many_tasks(spark):
    folder = tempfile.mkdtemp(prefix="lines-", dir="/tmp")
    texts = [json.dumps({"n": n, "pad": "x" * (n % 90)}) for n in range(3000)]
    for name, lines in (("a.jsonl", texts), ("b.jsonl", texts[:7])):
        with open(f"{folder}/{name}", "w") as file:
            file.write("\n".join(lines) + "\n")
    tasks, numbered = [], []

    def keep(batch, _):
        tasks.append(batch.rdd.getNumPartitions())
        numbered.extend(number_text_lines(batch).collect())

    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        (read_buffer_text_stream(spark, folder).writeStream.foreachBatch(keep)
         .option("checkpointLocation", f"{folder}_checkpoint").trigger(availableNow=True).start().awaitTermination())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert tasks[0] > 5
    assert {(r.file_name, r.line_no): r.line for r in numbered} == {
        (name, n + 1): t for name, lines in (("a.jsonl", texts), ("b.jsonl", texts[:7])) for n, t in enumerate(lines)}


@pytest.mark.parametrize("tail", [",{size}", " 1", "}"])
def test_envelope_lines_hold_nothing_after_the_value(spark, tail):
    from shoplake.operators.payloads import route_envelopes
    line = '{"type": "order", "payload": {"order_id": "O1"}}'
    line += tail.replace("{size}", str(len(line) + 3))
    rows = spark.createDataFrame([("f", 1, line)], "file_name string, line_no int, line string")
    assert route_envelopes(rows).count() == 0
