"""Document fingerprints by winnowing.

A rolling hash gives each group of ``GRAM`` characters a number.  In every
window of ``WINDOW`` numbers the smallest is chosen, the rightmost of equal
ones.  The chosen numbers and their positions are the fingerprint.  Two texts
that share a passage of ``GRAM + WINDOW - 1`` characters share a whole window
and so at least one number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

# Both are powers of two: hashes and minima of a width come from two of half the width.
GRAM = 16
WINDOW = 16
_BASE = 0x9E3779B97F4A7C15
# Characters worked on at a time; bounds the memory of a very long text.
_BLOCK = 1 << 20


class Fingerprint(NamedTuple):
    hashes: np.ndarray
    positions: np.ndarray

    def digest(self) -> str:
        """Hex digest of all chosen hashes and positions."""
        return hashlib.sha256(self.hashes.astype("<u8").tobytes() + self.positions.astype("<i8").tobytes()).hexdigest()


def winnow(text: str | None) -> Fingerprint:
    """The fingerprint of a text; that of a null or empty text is empty.

    A text shorter than ``GRAM`` has one number, of all its characters; one
    with fewer numbers than a window has one window.
    """
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    if not len(codes):
        return Fingerprint(np.empty(0, np.uint64), np.empty(0, np.int64))
    n_windows = max(1, len(codes) - GRAM - WINDOW + 2)
    hashes, positions = [], []
    for start in range(0, n_windows, _BLOCK):
        values, at = _window_minima(_rolling_hashes(codes[start:start + _BLOCK + GRAM + WINDOW - 2]))
        hashes.append(values)
        positions.append(at + start)
    positions, first = np.unique(np.concatenate(positions), return_index=True)
    return Fingerprint(np.concatenate(hashes)[first], positions)


def _rolling_hashes(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each group of ``GRAM`` characters, or of all if there are fewer."""
    values = (codes + np.uint64(1)) * np.uint64(_BASE)
    values ^= values >> np.uint64(29)
    if len(codes) < GRAM:
        factors = np.array([pow(_BASE, i, 1 << 64) for i in range(len(codes), 0, -1)], np.uint64)
        values = np.array([(values * factors).sum(dtype=np.uint64)])
    else:
        width = 1
        while width < GRAM:
            values = values[:-width] * np.uint64(pow(_BASE, width, 1 << 64)) + values[width:]
            width *= 2
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _window_minima(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest value of each window and its position; the rightmost of equal ones."""
    if len(values) < WINDOW:
        last = len(values) - 1 - int(values[::-1].argmin())
        return values[last:last + 1], np.array([last])
    at, width = np.arange(len(values)), 1
    while width < WINDOW:
        right = values[width:] <= values[:-width]
        at = np.where(right, at[width:], at[:-width])
        values = np.where(right, values[width:], values[:-width])
        width *= 2
    return values, at


def likeness(a: Fingerprint, b: Fingerprint) -> float:
    """Share of the numbers of either fingerprint that both have; 1 for two empty ones."""
    x, y = np.unique(a.hashes), np.unique(b.hashes)
    both = len(np.intersect1d(x, y, assume_unique=True))
    return both / (len(x) + len(y) - both) if len(x) + len(y) else 1.0


def with_replaced_end(text: str, following: str) -> str:
    """``text`` with its last third replaced by as many characters from the start of ``following``."""
    n = len(text) // 3
    return text[:len(text) - n] + following[:n]


def compare_with_edits(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every text, a copy of it with another end, and tell how alike they are.

    The copy's last third comes from the next document in descending id
    order, after the last from the first.  Returns (id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next)
    for every row.  Null texts count as empty; null ids come last; rows that
    repeat an id follow one another by text.

    Texts move once, into partitions of consecutive ids.  Each partition also
    gets the row that follows its last one, so tasks need nothing else.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.coalesce(text_column, F.lit("")).alias("text"),
                            F.coalesce(F.col(id_column).cast("long"), F.lit(-(1 << 63))).alias("key"))
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = rows.agg(F.percentile_approx("key", [i / parts for i in range(1, parts)], 100 * parts)
                      if parts > 1 else F.array()).first()[0] or []
    rows = rows.withColumn("part", _place("key", sorted(set(bounds))))
    tops = sorted((r["part"], r["top"]) for r in rows.groupBy("part").agg(F.max("key").alias("top")).collect())
    follows = {part: tops[(i + 1) % len(tops)][0] for i, (part, _) in enumerate(tops)}
    top_of, next_of = [None] * (parts + 1), [None] * (parts + 1)
    for part, top in tops:
        top_of[part], next_of[part] = top, follows[part]
    copies = F.filter(F.array(
        F.struct(F.col("part"), F.lit(False).alias("guest")),
        F.when(F.element_at(F.lit(top_of).cast("array<long>"), F.col("part") + 1) == F.col("key"), F.struct(
            F.element_at(F.lit(next_of).cast("array<int>"), F.col("part") + 1).alias("part"), F.lit(True).alias("guest")))),
        lambda c: c.isNotNull())
    dealt = (rows.select("id", "key", "text", F.inline(copies)).repartitionById(parts, F.col("part"))
                 .sortWithinPartitions("part", "guest", F.desc("key"), "text").select("id", "text", "part", "guest"))
    schema = ("id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    return dealt.mapInArrow(_compare_neighbours, schema).withColumnRenamed("id", id_column)


def _place(key: str, bounds: list[int]):
    """How many bounds are at or below the key, counted in two steps of about the root of their number."""
    if not bounds:
        return F.lit(0)
    width = max(1, int(len(bounds) ** 0.5))
    groups = [bounds[i:i + width] for i in range(0, len(bounds), width)]
    upto = F.size(F.filter(F.lit([g[0] for g in groups]), lambda b: b <= F.col(key)))
    table = F.array(*(F.lit(g) for g in groups))
    within = F.size(F.filter(F.element_at(table, F.greatest(upto, F.lit(1))), lambda b: b <= F.col(key)))
    return F.when(upto == 0, 0).otherwise((upto - 1) * width + within)


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row but the guests is finished when the next one of its part arrives."""
    held = None
    for batch in batches:
        done = []
        for row in zip(*(batch.column(i).to_pylist() for i in range(4))):
            doc_id, text, part, guest = row
            own = winnow(text)
            if held and not held[3] and held[2] == part:
                done.append(_compared(*held[:2], held[4], text, own))
            held = (*row, own)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=[
                "id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def _compared(doc_id, text: str, own: Fingerprint, following: str, other: Fingerprint) -> tuple:
    edited = with_replaced_end(text, following)
    changed = winnow(edited)
    sha = hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest()
    return doc_id, len(text), sha, own.digest(), changed.digest(), likeness(own, changed), likeness(own, other)
