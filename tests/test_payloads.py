"""Envelope routing and payload typing on made-up buffer lines (invented for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from shoplake.operators.payloads import flatten_order_payloads, payload_rejects, route_envelopes

INGEST = dt.datetime(2026, 11, 1, 8, 0, 0)


def _lines(spark, texts):
    return spark.createDataFrame([("buffer_20260901_000000_a.jsonl", n + 1, t) for n, t in enumerate(texts)],
                                 "file_name string, line_no int, line string")


def _order(**payload):
    return json.dumps({"type": "order", "payload": payload})


def test_route_skips_malformed_lines(spark):
    texts = ["", "   ", '{"type": "order", "payload": {"order_id": "O1"', "not json at all",
             '{"type": "event", "payload": {"event_id": "E1"}}', '{"type": "order"}',
             '{"type": "order", "payload": [1]}', '{"type": "heartbeat", "payload": {}}',
             '{"type": "Order", "payload": {}}', '{"type": "order", "payload": {}} trailing', "[1, 2]",
             _order(order_id="O2", coupon_code="X"), _order(order_id="O2", coupon_code="X")]
    rows = route_envelopes(_lines(spark, texts)).collect()
    assert [r.line_no for r in rows] == [12, 13]
    events = route_envelopes(_lines(spark, texts), "event").collect()
    assert [r.line_no for r in events] == [5]


def test_a_line_holds_one_json_value(spark):
    one = _order(order_id="O1")
    texts = [one + one, one + " " + one, one + ", " + one, one + " }", one + "]", "  " + one + " ", one + "\t"]
    assert [r.line_no for r in route_envelopes(_lines(spark, texts)).collect()] == [6, 7]


def test_payload_defaults_and_lenient_numbers(spark):
    texts = [_order(order_id="O1"),
             _order(order_id="O2", total_amount="12.5", is_fraud_suspect="TRUE", item_count="3",
                    primary_category="", items=[{"category": "Books"}], created_at="2026-09-01T10:00:00"),
             _order(order_id="O3", total_amount=None, is_fraud_suspect=False, fraud_reason=None)]
    got = {r.order_id: r for r in flatten_order_payloads(route_envelopes(_lines(spark, texts)), INGEST).collect()}
    o1 = got["O1"]
    assert (o1.item_count, o1.total_amount, o1.payment_method, o1.currency, o1.city, o1.is_fraud_suspect,
            o1.order_status, o1.primary_category, o1.created_at) == (1, 0.0, "credit_card", "USD", "", False,
                                                                     "COMPLETED", "General", INGEST)
    o2 = got["O2"]
    assert (o2.total_amount, o2.is_fraud_suspect, o2.item_count, o2.primary_category) == (12.5, True, 3, "Books")
    assert o2.created_at == dt.datetime(2026, 9, 1, 10, 0, 0)
    assert got["O3"].fraud_reason == "" and got["O3"].total_amount == 0.0


def test_payload_rejects(spark):
    texts = [_order(total_amount=1.0), _order(order_id=None), _order(order_id=7),
             _order(order_id="O4", total_amount="abc"), _order(order_id="O5", item_count=2.5),
             _order(order_id="O6", is_fraud_suspect="yes"), _order(order_id="O7", created_at="soon"),
             _order(order_id="O8", subtotal=True), _order(order_id="O9", city={"name": "x"}),
             _order(order_id="O10", item_count=2.0), _order(order_id="O11", total_amount="12.5d"),
             _order(order_id="O12", total_amount="NaN")]
    lines = route_envelopes(_lines(spark, texts))
    reasons = {r.line_no: r.reason for r in payload_rejects(lines, INGEST).collect()}
    assert reasons == {1: "missing_order_id", 2: "missing_order_id", 3: "missing_order_id",
                       4: "bad_total_amount", 5: "bad_item_count", 6: "bad_is_fraud_suspect",
                       7: "bad_created_at", 8: "bad_subtotal", 9: "bad_city", 11: "bad_total_amount",
                       12: "bad_total_amount"}
    kept = flatten_order_payloads(lines, F.lit(INGEST)).collect()
    assert [(r.order_id, r.item_count) for r in kept] == [("O10", 2)]


def test_unicode_and_escapes_survive(spark):
    texts = ['{"type": "order", "payload": {"order_id": "O1", "city": "K\\u00f6ln"}}',
             '{"type": "order", "payload": {"order_id": "O2", "city": "Köln"}}']
    got = {r.order_id: r.city for r in flatten_order_payloads(route_envelopes(_lines(spark, texts)),
                                                              INGEST).collect()}
    assert got == {"O1": "Köln", "O2": "Köln"}
