"""Removal of text that occurs earlier, byte by byte, with suffix arrays.

Every string of ``length`` bytes (a window) holds one chosen gram of fewer
bytes, which depends on the window alone.  Neighbouring windows with the same
gram form a run, and equal windows lie in runs with equal grams.  Spark brings
the runs of a gram together.  Those that are equal are kept once: all windows
of the others occur earlier.  The distinct ones are sorted into a suffix array
with the lengths of common prefixes of neighbours.  A scan with a stack visits
the intervals of its tree of common prefixes; an interval whose suffixes
follow different bytes is a maximal repeat, and its suffixes are all places
where it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window, functions as F

from .tables import map_batches, stored

# Windows of a text whose grams are chosen at a time; at most 2**24.
_BLOCK = 1 << 20
# The runs of a gram with more distinct ones than this are split into single windows, which meet only equal ones.
_CROWDED = 4096
_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], np.uint64)


def _gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` bytes, a power of two, doubled from single bytes."""
    h, reach = data.astype(np.uint64) + np.uint64(1), 1
    while reach < size:
        left = h[:-reach] * _MULTIPLIERS[0]
        h = (left ^ (left >> np.uint64(29))) + h[reach:]
        reach *= 2
    h = h * _MULTIPLIERS[1]
    h ^= h >> np.uint64(32)
    h *= _MULTIPLIERS[0]
    return h ^ (h >> np.uint64(29))


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def window_runs(text: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(grams, starts, windows) of the runs of a text, a block at a time.

    The gram of a window is that of the least hash, the first of equal ones.
    """
    size = 1 << max(0, (length // 3).bit_length() - 1)
    places = np.uint64((1 << 24) - 1)
    for start in range(0, len(text) - length + 1, _BLOCK):
        hashes = _gram_hashes(np.frombuffer(text, np.uint8)[start:start + _BLOCK + length - 1], size)
        keyed = (hashes & ~places) | np.arange(len(hashes), dtype=np.uint64)
        chosen = (_window_minima(keyed, length - size + 1) & places).astype(np.int64)
        starts = np.concatenate([[0], np.flatnonzero(chosen[1:] != chosen[:-1]) + 1])
        yield hashes[chosen[starts]].view(np.int64), start + starts, np.diff(starts, append=len(chosen))


def _common_prefix(x: bytes, y: bytes, least: int) -> int:
    """Length of the common prefix; 0 if below ``least``."""
    if x[:least] != y[:least]:
        return 0
    high = min(len(x), len(y))
    if x[:high] == y[:high]:
        return high
    low = least
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if x[low:middle] == y[low:middle] else (low, middle)
    return low


def maximal_repeats(runs: list[tuple[bytes, int]], length: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """(bytes, [(run, offset), ...]) of each string of at least ``length`` bytes that repeats, with all its places.

    ``runs`` are strings and how many of their first offsets count.  Strings
    that every place would extend to the left by the same byte are left out.
    """
    suffixes = sorted((text[i:], r, i) for r, (text, windows) in enumerate(runs) for i in range(windows))
    before = [(r, -1) if i == 0 else runs[r][0][i - 1] for _, r, i in suffixes]
    shared, changes = [], [0]
    for i in range(1, len(suffixes)):
        shared.append(_common_prefix(suffixes[i - 1][0], suffixes[i][0], length))
        changes.append(changes[-1] + (before[i] != before[i - 1]))
    stack: list[tuple[int, int]] = []
    for i, depth in enumerate([*shared, 0], 1):
        first = i - 1
        while stack and stack[-1][0] > depth:
            size, first = stack.pop()
            if changes[i - 1] > changes[first]:
                yield size, [(r, offset) for _, r, offset in suffixes[first:i]]
        if depth and (not stack or stack[-1][0] < depth):
            stack.append((depth, first))


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same bytes as spans that neither overlap nor touch."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def _later_places(runs: list[tuple[bytes, int, int, int]], length: int) -> list[tuple[int, int, int]]:
    """(doc, start, end) of all but the first place of each repeat; runs are (text, windows, doc, start)."""
    spans: dict[int, list[tuple[int, int]]] = {}
    for size, places in maximal_repeats([r[:2] for r in runs], length):
        earliest = min((runs[r][2], runs[r][3] + i) for r, i in places)
        for r, i in places:
            start = runs[r][3] + i
            if (runs[r][2], start) != earliest:
                spans.setdefault(runs[r][2], []).append((start, start + size))
    return [(doc, *span) for doc, found in spans.items() for span in merged(found)]


def _runs(texts: DataFrame, length: int) -> DataFrame:
    """Runs of all texts.  Of those that are equal within a batch, all but the first are marked as copies.

    Copies are decided, so they get a gram of their own, which spreads them over the tasks.
    ``place`` holds start, windows and the mark in one number, since there are many runs to shuffle.
    """
    width = length.bit_length()

    def start():
        def compute(rows):
            grams, contents, docs, starts, windows = [], [], [], [], []
            for doc, text in sorted(zip(rows["doc"], rows["text"])):
                view = memoryview(text)
                for gram, start, count in window_runs(text, length):
                    contents += [xxhash.xxh3_64_intdigest(view[s:e])
                                 for s, e in zip(start.tolist(), (start + count + length - 1).tolist())]
                    grams.append(gram)
                    docs.append(np.full(len(gram), doc))
                    starts.append(start)
                    windows.append(count)
            if not grams:
                return {n: [] for n in ("gram", "content", "doc", "place")}
            gram, doc, start, count = map(np.concatenate, (grams, docs, starts, windows))
            content = np.array(contents, np.uint64).view(np.int64)
            order = np.argsort(content, kind="stable")
            copy = np.zeros(len(order), bool)
            copy[order[1:]] = (content[order[1:]] == content[order[:-1]]) & (gram[order[1:]] == gram[order[:-1]])
            gram = np.where(copy, gram ^ (doc * 1_000_003 + start) * 0x2545F4914F6CDD1D, gram)
            return {"gram": gram, "content": content, "doc": doc, "place": (start << width | count) << 1 | copy}
        return compute
    return map_batches(texts, start, "gram long, content long, doc long, place long")


def _numbered(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(doc, id, text): bytes of the texts and a number that orders them, the id itself if it can serve."""
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"))
    if texts.schema["id"].dataType.typeName() in ("long", "integer") and \
            texts.groupBy("id").count().filter("id is null or count > 1").isEmpty():
        return texts.select(F.coalesce(F.col("id").cast("long"), F.lit(0)).alias("doc"), "id", "text")
    ordered = texts.orderBy(F.col("id").isNull(), "id", "text")
    return stored(ordered.select(F.monotonically_increasing_id().alias("doc"), "id", "text"), "numbered_texts")


def remove_repeated_text(documents: DataFrame, length: int = 100, id_column: str = "doc_id", text_column: str = "text",
                         crowded: int = _CROWDED) -> DataFrame:
    """(id, n_bytes, n_spans, kept) for every row: the text without what occurs earlier.

    Texts are UTF-8 bytes, null counts as ''.  A byte goes if a string of
    ``length`` bytes around it also starts earlier: in a row with a smaller
    id, or further to the front of the same text.  ``n_spans`` counts the
    stretches removed.  Null ids come last; rows that repeat an id are
    separate texts, in the order of their bytes.
    """
    texts = _numbered(documents, id_column, text_column)
    of_gram = Window.partitionBy("gram")
    places = of_gram.orderBy("content", "doc", "place")
    width, place = length.bit_length(), F.col("place")
    runs = (_runs(texts.select("doc", "text"), length)
            .withColumn("copy", (place % 2 == 1) | F.col("content").eqNullSafe(F.lag("content").over(places)))
            .withColumn("distinct", F.sum((~F.col("copy")).cast("int")).over(of_gram)))
    found = stored(runs.filter("copy or distinct > 1").select(
        "gram", "doc", F.shiftright(place, width + 1).alias("start"),
        F.shiftright(place, 1).bitwiseAND((1 << width) - 1).alias("windows"), "copy", "distinct"), "repeated_runs", "zstd")
    ends = F.col("start") + F.col("windows") + (length - 1)
    copies = found.filter("copy").select("doc", "start", ends.alias("end"))
    wanted = found.filter("not copy").groupBy("doc").agg(
        F.collect_list(F.struct("gram", "distinct", "start", "windows")).alias("runs"))

    def cut_runs():
        def compute(rows):
            out = []
            for doc, text, runs in zip(rows["doc"], rows["text"], rows["runs"]):
                for run in runs:
                    start, windows = run["start"], run["windows"]
                    if run["distinct"] <= crowded:
                        out.append((run["gram"], text[start:start + windows + length - 1], windows, doc, start))
                        continue
                    for i in range(start, start + windows):
                        part = text[i:i + length]
                        out.append((xxhash.xxh3_64_intdigest(part) - (1 << 63), part, 1, doc, i))
            return dict(zip(("gram", "text", "windows", "doc", "start"), map(list, zip(*out))))
        return compute

    def match(batches):
        gram, last, distinct = None, None, []
        for batch in batches:
            later = []
            for g, *run in zip(*(batch[n].to_pylist() for n in ("gram", "text", "windows", "doc", "start"))):
                if g != gram:
                    later += _later_places(distinct, length) if len(distinct) > 1 else []
                    gram, last, distinct = g, None, []
                if run[0] == last:
                    later.append((run[2], run[3], run[3] + len(last)))
                else:
                    last = run[0]
                    distinct.append(run)
            yield _spans(later)
        if len(distinct) > 1:
            yield _spans(_later_places(distinct, length))

    distinct_runs = map_batches(texts.select("doc", "text").join(wanted.hint("shuffle_hash"), "doc"), cut_runs,
                                "gram long, text binary, windows long, doc long, start long")
    matches = (distinct_runs.repartition("gram").sortWithinPartitions("gram", "text", "doc", "start")
                            .mapInArrow(match, "doc long, start long, end long"))
    spans = copies.union(matches).groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def remove():
        def compute(rows):
            out = {"id": rows["id"], "n_bytes": list(map(len, rows["text"])), "n_spans": [], "kept": []}
            for text, spans in zip(rows["text"], rows["spans"]):
                gone = merged([(s["start"], s["end"]) for s in spans or []])
                edges = [0, *(e for span in gone for e in span), len(text)]
                out["n_spans"].append(len(gone))
                out["kept"].append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            return out
        return compute

    id_type = texts.schema["id"].dataType.simpleString()
    return map_batches(texts.join(spans.hint("shuffle_hash"), "doc", "left").select("id", "text", "spans"), remove,
                       f"id {id_type}, n_bytes long, n_spans long, kept binary").withColumnRenamed("id", id_column)


def _spans(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc", "start", "end"])
