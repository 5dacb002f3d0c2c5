"""Envelope routing and order payload flattening for the offline buffer feed.

Buffer lines are meant to be ``{"type": "order"|"event", "payload": {...}}``.
Lines are parsed to ``VARIANT`` once; malformed lines, other types and
envelopes without an object payload are skipped, never raised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.times import parse_order_time
from ..functions.variant import kind, member, once, read_boolean, read_double, read_string, read_whole
from ..schemas import ORDER_COLUMNS, ORDER_FIELDS
from .orders import resolve_primary_category


def route_envelopes(lines: DataFrame, envelope_type: str = "order",
                    keys: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Payloads of well-formed envelopes whose ``type`` is exactly ``envelope_type``.

    A line holds one JSON value and nothing else.  The parser stops after the
    first value, so each line is parsed as the first of two array elements:
    the second, the line's length, is found and is the last only if nothing follows the value.
    """
    size = F.length("line")
    pair = F.try_parse_json(F.concat(F.lit("["), F.col("line"), F.lit(","), size.cast("string"), F.lit("]")))
    parsed = once(lines, keys, size.alias("__size"), pair.alias("__pair"))
    alone = ((F.try_variant_get("__pair", "$[1]", "int") == F.col("__size"))
             & F.try_variant_get("__pair", "$[2]", "variant").isNull())
    found = once(parsed.filter(alone), keys,
                 F.try_variant_get("__pair", "$[0].type", "variant").alias("__type"),
                 F.try_variant_get("__pair", "$[0].payload", "variant").alias("payload"))
    return found.filter((kind(F.col("__type")) == "STRING")
                        & (F.try_variant_get("__type", "$", "string") == envelope_type)
                        & kind(F.col("payload")).startswith("OBJECT")).select(*keys, "payload")


def _readers(ingest_time: Column) -> tuple[dict[str, Column], list[tuple[str, Column]]]:
    """Typed value and unreadable flag per column, from the ``__v_<name>``/``__k_<name>`` columns."""
    values, problems = {}, []
    for name, dtype, default in ORDER_FIELDS:
        value, k = F.col(f"__v_{name}"), F.col(f"__k_{name}")
        type_name = dtype.simpleString()
        if name == "created_at":
            text, bad = read_string(value, k, strict=True)
            parsed = parse_order_time(text)
            bad = bad | (text.isNotNull() & parsed.isNull())
            read = F.coalesce(parsed, ingest_time)
        elif type_name == "string":
            read, bad = read_string(value, k, strict=(name == "order_id"))
        elif type_name == "double":
            read, bad = read_double(value, k)
        elif type_name == "int":
            read, bad = read_whole(value, k)
        else:
            read, bad = read_boolean(value, k)
        if name == "primary_category":
            read = resolve_primary_category(read, F.col("__first_category"))
        elif default is not None:
            read = F.coalesce(read, F.lit(default))
        values[name] = read.cast(dtype)
        if name != "order_id":
            problems.append((name, bad))
    return values, problems


def flatten_with_reasons(payloads: DataFrame, ingest_time: Column,
                         keys: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Typed order columns plus ``reject_reason`` (null when the payload is accepted).

    Each member is looked up, and its JSON type named, once per row in a
    first projection; the typed values and the reason build on those columns.
    """
    payload = F.col("payload")
    members = [member(payload, n).alias(f"__v_{n}") for n, _, _ in ORDER_FIELDS]
    # The ingest time may be read from any column of the input, so it is taken first.
    looked_up = once(payloads, keys, ingest_time.alias("__ingest_time"), *members,
                     F.try_variant_get(payload, "$.items[0].category", "string").alias("__first_category"))
    with_kinds = once(looked_up, looked_up.columns,
                      *[kind(F.col(f"__v_{n}")).alias(f"__k_{n}") for n, _, _ in ORDER_FIELDS])
    values, problems = _readers(F.col("__ingest_time"))
    flags = once(with_kinds, keys, *[v.alias(n) for n, v in values.items()],
                 *[bad.alias(f"__bad_{n}") for n, bad in problems])
    reason = F.when(F.col("order_id").isNull(), F.lit("missing_order_id"))
    for name, _ in problems:
        reason = reason.when(F.col(f"__bad_{name}"), F.lit(f"bad_{name}"))
    return flags.select(*keys, *ORDER_COLUMNS, reason.alias("reject_reason"))


def flatten_order_payloads(payloads: DataFrame, ingest_time, keys: tuple[str, ...] = ("file_name", "line_no")
                           ) -> DataFrame:
    """Accepted order payloads as typed rows (repeats kept)."""
    rows = flatten_with_reasons(payloads, _time(ingest_time), keys)
    return rows.filter(F.col("reject_reason").isNull()).select(*keys, *ORDER_COLUMNS)


def payload_rejects(payloads: DataFrame, ingest_time, keys: tuple[str, ...] = ("file_name", "line_no")
                    ) -> DataFrame:
    """Rejected order payloads with their position and reason."""
    rows = flatten_with_reasons(payloads, _time(ingest_time), keys)
    return rows.filter(F.col("reject_reason").isNotNull()).select(*keys, F.col("reject_reason").alias("reason"))


def store_order_payloads(payloads: DataFrame, ingest_time, orders_path: str, rejects_path: str) -> None:
    """Write accepted orders and rejected payloads to two new folders."""
    flatten_order_payloads(payloads, ingest_time).write.parquet(orders_path)
    payload_rejects(payloads, ingest_time).write.parquet(rejects_path)


def _time(ingest_time) -> Column:
    return ingest_time.cast("timestamp_ntz") if isinstance(ingest_time, Column) \
        else F.lit(ingest_time).cast("timestamp_ntz")
