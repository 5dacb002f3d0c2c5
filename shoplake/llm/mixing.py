"""Mix sources to target weights by a min-cost flow over membership patterns.

Documents may belong to several sources.  Those with the same set of sources
form a pattern, whose words can fill the quota of any of its sources.  A
min-cost flow routes words from patterns to quotas; a first copy costs
nothing and each further copy more than the one before, so words repeat only
where first copies cannot fill the quotas.  Documents are then selected in a
seeded random order until their pattern's share is reached.

Only sums and places of each pattern's order come to the driver.  The order is cut by hash
thresholds per pattern, found from sums over hash ranges, so no task ever
holds all documents of a source.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, Window, functions as F

from .folds import small_if_measured
from .tables import stored

WORD = r"[^\x20\x09-\x0D]+"
# Ranges of the selection hash that are summed up before single documents are looked at.
RANGES = 4096
FIRST_PLACE = -2**63


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def share_targets(sizes: dict, weights: dict, total: float, max_copies: int) -> dict:
    """Split ``total`` over the sources by weight, none above ``max_copies`` times its size.

    What a full source cannot take is shared by the others, again by weight, until none is above.
    """
    targets, open_sources, left = {}, set(sizes), float(total)
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if unit * weights[s] >= max_copies * sizes[s]}
        if not full:
            return targets | {s: unit * weights[s] for s in open_sources}
        targets |= {s: float(max_copies * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_sources -= full
    return targets


def route_words(patterns: dict[tuple, int], quotas: dict, max_copies: int) -> dict[tuple, int]:
    """Words to take of each pattern so that quotas fill as far as possible at the least repetition cost.

    ``patterns`` maps a tuple of sources to its words.  Successive shortest
    paths: each augmentation follows the cheapest way that still has room.
    """
    start, end = object(), object()
    room: dict = {}
    cost: dict = {}
    ways: dict = {start: set(), end: set()}

    def connect(a, b, capacity, price):
        room[a, b], cost[a, b] = capacity, price
        room.setdefault((b, a), 0)
        cost[b, a] = -price
        ways.setdefault(a, set()).add(b)
        ways.setdefault(b, set()).add(a)

    for p, words in patterns.items():
        for copy in range(max_copies):
            connect(start, ("copy", copy, p), words, copy)
            connect(("copy", copy, p), ("pattern", p), words, 0)
        for s in p:
            connect(("pattern", p), ("source", s), words * max_copies, 0)
    for s, quota in quotas.items():
        connect(("source", s), end, quota, 0)

    while True:
        best, came_from, waiting = {start: 0}, {}, deque([start])
        while waiting:
            a = waiting.popleft()
            for b in ways[a]:
                if room[a, b] > 0 and best[a] + cost[a, b] < best.get(b, float("inf")):
                    best[b], came_from[b] = best[a] + cost[a, b], a
                    waiting.append(b)
        if end not in came_from:
            break
        path, node = [], end
        while node is not start:
            path.append((came_from[node], node))
            node = came_from[node]
        flow = min(room[step] for step in path)
        for a, b in path:
            room[a, b] -= flow
            room[b, a] += flow
    return {p: sum(room[("copy", c, p), start] for c in range(max_copies)) for p in patterns}


def mix_sources(documents: DataFrame, quotas: dict, max_copies: int = 2, seed: int = 7) -> DataFrame:
    """Add ``copies``: how often the mix takes each document.

    ``documents`` has id, size (words) and sources (array of strings, which
    may hold null as a source of its own).  ``quotas`` maps sources to words.
    Every pattern comes near its share: its documents are gone through in a
    random order, and each that still fits the share is taken.  The same rows
    and seed give the same choice; rows that repeat an id are chosen together.
    """
    pattern = F.to_json(F.struct(F.array_sort(F.array_distinct("sources")).alias("s")), {"ignoreNullFields": "false"})
    rows = documents.withColumn("__pattern", pattern).withColumn("__order", F.xxhash64(F.lit(seed), F.col("id")))
    sums = rows.groupBy("__pattern").agg(F.first("sources").alias("sources"), F.sum("size").alias("size")).collect()
    named = {r["__pattern"]: tuple(dict.fromkeys(r["sources"] or [])) for r in sums}
    sizes = {r["__pattern"]: r["size"] for r in sums}
    taken = route_words({named[p]: n for p, n in sizes.items()}, {s: round(q) for s, q in quotas.items()}, max_copies)
    whole = {p: taken[named[p]] // n if n else 0 for p, n in sizes.items()}
    rest = {p: taken[named[p]] - whole[p] * n for p, n in sizes.items()}
    units = stored(rows.groupBy("__pattern", "__order").agg(F.sum("size").alias("unit"), F.count("*").alias("rows")), "mix_units")
    parts = _parts(units.drop("rows"), {p: n for p, n in rest.items() if n > 0})
    rule = rows.sparkSession.createDataFrame(
        [(p, whole[p], parts.get(p, [])) for p in sizes],
        "__pattern string, whole int, parts array<struct<since: long, until: long, gap: long>>")
    repeated = small_if_measured(units.filter("rows > 1").drop("rows"))
    more = F.exists("parts", lambda part: (F.col("__order") >= part["since"]) & (F.coalesce("unit", "size") <= part["gap"])
                    & (part["until"].isNull() | (F.col("__order") < part["until"])))
    return (rows.join(small_if_measured(rule), "__pattern").join(repeated, ["__pattern", "__order"], "left")
                .withColumn("copies", F.col("whole") + more.cast("int"))
                .drop("__pattern", "__order", "whole", "parts", "unit"))


def _parts(units: DataFrame, rest: dict[str, int]) -> dict[str, list[tuple[int, int | None, int]]]:
    """By pattern, the parts of the order that give ``rest`` words: (since, until, gap).

    From place ``since`` on, all that is no larger than ``gap`` is taken, up
    to ``until``, where the gap is too small for the next; a null is the end.
    From there on, the next part takes what fits the gap that is left, until
    nothing does.  The order is random, so each part leaves a fraction of the
    documents that fitted, and their number grows with the logarithm of the documents'.
    """
    parts: dict[str, list] = {p: [] for p in rest}
    gaps = {p: (FIRST_PLACE, gap) for p, gap in rest.items()}
    units = units.withColumn("place", F.shiftright("__order", 64 - RANGES.bit_length() + 1))
    by_pattern = Window.partitionBy("__pattern")
    while gaps:
        now = units.sparkSession.createDataFrame([(p, *g) for p, g in gaps.items()], "__pattern string, since long, gap long")
        fitting = units.join(F.broadcast(now), "__pattern").filter("__order >= since and unit <= gap")
        cut = (fitting.groupBy("__pattern", "place", "gap").agg(F.sum("unit").alias("words"))
               .withColumn("upto", F.sum("words").over(by_pattern.orderBy("place")))
               .filter("upto > gap and upto - words <= gap")
               .select("__pattern", "place", (F.col("upto") - F.col("words")).alias("start")))
        inside = (fitting.join(F.broadcast(cut), ["__pattern", "place"])
                  .withColumn("upto", F.col("start") + F.sum("unit").over(by_pattern.orderBy("__order"))))
        ends = {r["__pattern"]: (r["until"], r["filled"]) for r in inside.filter("upto > gap").groupBy("__pattern").agg(
            F.min("__order").alias("until"), F.min(F.col("upto") - F.col("unit")).alias("filled")).collect()}
        for p, (since, gap) in gaps.items():
            parts[p].append((since, ends.get(p, (None,))[0], gap))
        gaps = {p: (until, gaps[p][1] - filled) for p, (until, filled) in ends.items() if filled < gaps[p][1]}
    return parts
