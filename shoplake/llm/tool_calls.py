"""Chat turns that call tools, linked with their results and written as canonical JSON.

Calls meet their results by the call's identifier; where it repeats, a result
belongs to the last call before it.  A call may use
the result of another one; calls are ordered so that each comes after what it
uses.  Arguments are checked against the tool's schema.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame, Window, functions as F

from .tables import map_batches, stored

_TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict,
          "null": type(None)}
_KEY = ["conv_id", "call_id"]
# One call among those that share an identifier: its turn, and its place among those of that turn.
_CALL = [*_KEY, "call_turn", "place"]


def canonical_json(value) -> str:
    """JSON with sorted keys and no spare spaces; equal values give equal texts."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def schema_problem(value, schema: dict, name: str = "arguments") -> str | None:
    """The first way in which a value breaks a schema of type, properties, required, items and enum; else None."""
    kind = schema.get("type")
    if kind and (not isinstance(value, _TYPES[kind]) or isinstance(value, bool) and kind in ("integer", "number")):
        return f"{name} is not of type {kind}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{name} is not an allowed value"
    if isinstance(value, dict):
        for key in schema.get("required", []):
            if key not in value:
                return f"{name}.{key} is missing"
        for key, part in sorted(value.items()):
            known = schema.get("properties", {}).get(key)
            if known is None and schema.get("additionalProperties") is False:
                return f"{name}.{key} is unknown"
            if known is not None and (problem := schema_problem(part, known, f"{name}.{key}")):
                return problem
    if isinstance(value, list) and "items" in schema:
        return next((p for i, part in enumerate(value) if (p := schema_problem(part, schema["items"], f"{name}[{i}]"))), None)
    return None


def _parse(text: str | None):
    def number(x):
        if not math.isfinite(value := float(x)):
            raise ValueError(f"{x} is out of range")
        return value

    return json.loads(text or "", parse_float=number, parse_constant=number)


def format_call(name: str | None, arguments: str | None, call_id: str | None, result: str | None, has_result: bool,
                schemas: dict[str, dict]) -> tuple[str, str | None]:
    """(status, message) of a call; the message is null if the arguments are not valid."""
    try:
        parsed = _parse(arguments)
    except (ValueError, RecursionError):
        return "arguments are not JSON", None
    if name not in schemas:
        return "unknown tool", None
    if problem := schema_problem(parsed, schemas[name]):
        return problem, None
    message = {"tool_call": {"id": call_id, "name": name, "arguments": parsed}}
    if has_result:
        message["tool_result"] = {"id": call_id, "content": result}
    return ("ok" if has_result else "no result"), canonical_json(message)


def call_depths(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, depth): how many calls each one builds on; null if it builds on itself.

    ``calls`` has unique (conv_id, call_id) and ``after``, the call whose
    result it uses.  Each step doubles how far every call looks back, so long
    conversations take few steps, and no conversation is gathered in a task.
    """
    known = calls.select("conv_id", F.col("call_id").alias("after"), F.lit(True).alias("exists"))
    back = stored(calls.select(*_KEY, "after").join(known, ["conv_id", "after"], "left").select(
        *_KEY, F.when(F.col("exists"), F.col("after")).alias("back"),
        F.when(F.col("exists"), 1).otherwise(0).cast("long").alias("depth")), "call_depths")
    for _ in range(max(1, back.count()).bit_length() + 1):
        if back.filter("back is not null").isEmpty():
            break
        further = back.select("conv_id", F.col("call_id").alias("back"), F.col("back").alias("next"), F.col("depth").alias("more"))
        back = stored(back.join(further, ["conv_id", "back"], "left").select(
            *_KEY, F.col("next").alias("back"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")), "call_depths")
    return back.select(*_KEY, F.when(F.col("back").isNull(), F.col("depth")).alias("depth"))


def _with_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """(conv_id, call_id, call_turn, place, call, result): every call and every result once, together where they belong.

    A result belongs to the last turn up to its own that made a call with its
    identifier, or else to the first.  Several calls of one turn take their
    results in order.  Calls without a turn come first.
    """
    empty = lambda *names: [F.lit(None).cast("string").alias(n) for n in names]
    rows = (calls.select(*_KEY, "turn", F.lit(False).alias("is_result"), "name", "arguments", "after", *empty("content"))
            .unionByName(results.select(*_KEY, "turn", F.lit(True).alias("is_result"), *empty("name", "arguments", "after"), "content"))
            .withColumn("at", F.coalesce(F.col("turn").cast("long"), F.lit(-2**63))))
    same = Window.partitionBy(*_KEY)
    made = F.when(~F.col("is_result"), F.col("at"))
    rows = rows.withColumn("call_turn", F.coalesce(F.max(made).over(same.orderBy("at", "is_result")), F.min(made).over(same)))
    order = Window.partitionBy(*_KEY, "call_turn", "is_result").orderBy("at", "name", "arguments", "after", "content")
    return rows.withColumn("place", F.row_number().over(order)).groupBy(*_CALL).agg(
        F.max(F.when(~F.col("is_result"), F.struct("turn", "name", "arguments", "after"))).alias("call"),
        F.max(F.when(F.col("is_result"), F.struct("turn", "content"))).alias("result"))


def _used_calls(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, after) with both calls named by identifier, turn and place.

    ``after`` means the last call of that identifier up to the same turn, or
    else the first; a call that names its own identifier means one of an earlier turn.
    """
    call = F.struct(*_CALL[1:])
    made = calls.select("conv_id", F.col("call_id").alias("id"), F.col("call_turn").alias("at"), F.lit(1).alias("step"), call.alias("call"))
    uses = calls.filter("after is not null").select(
        "conv_id", F.col("after").alias("id"), F.col("call_turn").alias("at"),
        F.when(F.col("after") == F.col("call_id"), 0).otherwise(2).alias("step"), call.alias("call"))
    same = Window.partitionBy("conv_id", "id")
    target = F.when(F.col("step") == 1, F.col("call"))
    used = made.union(uses).withColumn("after", F.coalesce(
        F.max(target).over(same.orderBy("at", "step")), F.min(target).over(same))).filter("step != 1")
    alone = calls.filter("after is null").select("conv_id", call.alias("call_id"), F.lit(None).cast(used.schema["after"].dataType).alias("after"))
    return alone.union(used.select("conv_id", "call", "after"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """(conv_id, call_id, turn, depth, status, message), one row per call and per result without a call of its own.

    ``calls`` has conv_id, call_id, turn, name, arguments (JSON) and after (an
    earlier call_id or null); ``results`` has conv_id, call_id, turn, content.
    Ordering a conversation by depth, turn and call_id puts every call after
    what it uses.  Turns may use an identifier anew.  Calls and results without
    an identifier are linked with nothing: they have a row each, and a null
    depth.  Status is ``ok``, ``no result``, ``repeated identifier`` (a further
    call of the same turn), ``no call``, ``repeated result``, ``no
    identifier``, ``circular`` or what is wrong with the arguments; the
    message is null unless it is one of the first three.
    """
    named = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    pairs = stored(_with_results(calls.filter(named), results.filter(named)), "tool_calls")
    made = pairs.filter("call is not null")
    depths = call_depths(_used_calls(made.select(*_CALL, "call.after"))).select("conv_id", "call_id.*", "depth")
    joined = made.join(depths, _CALL).select(
        *_KEY, "place", "call.turn", "depth", "call.name", "call.arguments", "result.content", F.col("result").isNotNull().alias("has_result"))

    def start():
        def compute(rows):
            made = [("circular", None) if d is None else format_call(n, a, i, c, h, schemas) for d, n, a, i, c, h in zip(
                *(rows[k] for k in ("depth", "name", "arguments", "call_id", "content", "has_result")))]
            status = ["repeated identifier" if m and p > 1 else s for (s, m), p in zip(made, rows["place"])]
            return {**{k: rows[k] for k in (*_KEY, "turn", "depth")}, "status": status, "message": [m for _, m in made]}
        return compute

    linked = map_batches(joined, start, f"conv_id {calls.schema['conv_id'].dataType.simpleString()}, call_id string, "
                                        "turn long, depth long, status string, message string")
    rest = lambda df, status: df.select(*_KEY, F.col("turn").cast("long"), F.lit(None).cast("long").alias("depth"),
                                        status.alias("status"), F.lit(None).cast("string").alias("message"))
    orphans = pairs.filter("call is null").select(*_KEY, "call_turn", "result.turn")
    unnamed = F.lit("no identifier")
    return (linked.union(rest(orphans, F.when(F.col("call_turn").isNull(), "no call").otherwise("repeated result")))
                  .union(rest(calls.filter(~named), unnamed)).union(rest(results.filter(~named), unnamed)))
