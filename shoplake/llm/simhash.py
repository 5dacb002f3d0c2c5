"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit per position of a 64-bit hash: set where more than
half of the document's word shingles have it set.  Similar texts differ in
few bits.  Two fingerprints of eight bytes that differ in at most ``d`` bits
share at least ``8 - d`` bytes at the same positions.  An inverted index on
bytes and their positions finds the pairs that reach this count; the number
of differing bits then decides.

One byte alone would send a pair of every 256 documents to the count, so the
index keys on three positions at a time.  The 20 position triples are chosen
so that any four positions hold one of them; every pair with four shared
bytes therefore meets.  A pair is counted only under its first shared triple.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from .components import connected_components
from .tables import map_batches, stored

BYTES = 8
HASH_SEED = 42
# Shingles whose bits are added up at a time; bounds the memory of a very long text.
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text as an unsigned integer; 0 without words.

    Words are runs of characters other than ASCII white space, A-Z lower-cased.
    A text of fewer words than ``shingle`` has one shingle, its whole sequence.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    counts = np.zeros(64, np.int64)
    for start in range(0, n, _BLOCK):
        part = words[start:start + _BLOCK + shingle - 1]
        grams = zip(*(part[i:] for i in range(shingle))) if len(words) >= shingle else [part]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(g), HASH_SEED) for g in grams], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<u8")[0])


def position_triples() -> list[tuple[int, ...]]:
    """The fewest byte triples such that any four of the eight positions hold one of them.

    Positions form three groups in a ring.  Chosen are the triples within one
    group and those with two positions in a group and one in the next.
    """
    def chosen(triple):
        groups = sorted(p % 3 for p in triple)
        return groups in ([0, 0, 0], [1, 1, 1], [2, 2, 2], [0, 0, 1], [1, 1, 2], [0, 2, 2])

    return [t for t in combinations(range(BYTES), 3) if chosen(t)]


def _mask(positions) -> int:
    """The bits of these bytes, as a signed 64-bit integer."""
    return int.from_bytes(bytes(255 if p in positions else 0 for p in range(BYTES)), "little", signed=True)


def _first_shared_triple(differing: Column) -> Column:
    """Index of the first triple whose bytes do not differ."""
    return F.coalesce(*(F.when(differing.bitwiseAND(F.lit(_mask(t))) == 0, F.lit(i))
                        for i, t in enumerate(position_triples())))


def fingerprint_links(prints: DataFrame, max_bits: int, crowded: int = 10_000) -> DataFrame:
    """Pairs (a, b) of the distinct longs in ``prints.fingerprint`` that connect all near fingerprints.

    All pairs at ``max_bits`` or fewer are linked directly, except within an
    index entry of more than ``crowded`` fingerprints.  There, comparing all
    pairs would grow with the square of the entry, so each fingerprint links
    to the points half the distance away instead, which lie between it and
    all its near ones: the same components, in linear work.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("the index finds all pairs up to 4 differing bits")
    triples = F.array(*(F.struct(F.lit(i).alias("triple"), F.col("fingerprint").bitwiseAND(F.lit(_mask(t))).alias("bytes"))
                        for i, t in enumerate(position_triples())))
    index = prints.select("fingerprint", F.inline(triples))
    full = stored(index.groupBy("triple", "bytes").count().filter(F.col("count") > crowded), "crowded_entries")
    some_full = not full.isEmpty()
    entries = index.join(full, ["triple", "bytes"], "left_anti") if some_full else index
    left, right = entries.alias("l"), entries.alias("r")
    differing = F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint"))
    shared = sum((F.when(differing.bitwiseAND(F.lit(_mask([p]))) == 0, 1).otherwise(0) for p in range(BYTES)), F.lit(0))
    links = left.join(right, (F.col("l.triple") == F.col("r.triple")) & (F.col("l.bytes") == F.col("r.bytes"))
                      & (F.col("l.fingerprint") < F.col("r.fingerprint"))
                      & (shared >= BYTES - max_bits) & (F.bit_count(differing) <= max_bits)
                      & (_first_shared_triple(differing) == F.col("l.triple"))
                      ).select(F.col("l.fingerprint").alias("a"), F.col("r.fingerprint").alias("b"))
    if not some_full:
        return links
    return links.union(_midpoint_links(index.join(full, ["triple", "bytes"], "left_semi")
                                            .select("fingerprint").distinct(), max_bits))


def _midpoint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect all fingerprints at most ``max_bits`` apart, without comparing pairs.

    Between two such fingerprints lies a point at most half of ``max_bits``,
    rounded down, from one and half, rounded up, from the other.  Everything
    that reaches a point links to the least fingerprint on its near side.
    """
    near, far = max_bits // 2, max_bits - max_bits // 2

    def points(radius):
        masks = [sum(1 << b for b in bits) for k in range(radius + 1) for bits in combinations(range(64), k)]
        signed = np.array(masks, np.uint64).view(np.int64).tolist()
        return prints.select("fingerprint", F.explode(F.lit(signed)).alias("mask")).select(
            "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("point"))

    least = points(near).groupBy("point").agg(F.min("fingerprint").alias("b"))
    return (points(far).join(least, "point").filter("fingerprint != b")
                       .select(F.col("fingerprint").alias("a"), "b").distinct())


def simhash_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """(id, fingerprint, component_id) for every row; component_id is the smallest id of its group.

    A group holds all documents reachable over fingerprints that differ in at
    most ``max_bits`` bits.  Texts that are null or without words have the
    fingerprint 0 and link like others.  Rows that repeat an id each give a
    row.  Null ids never name a group unless all its ids are null.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def start():
        def compute(rows):
            prints = np.array([fingerprint(t, shingle) for t in rows["text"]], np.uint64).view(np.int64)
            return {"id": rows["id"], "fingerprint": prints}
        return compute

    id_type = texts.schema["id"].dataType.simpleString()
    rows = stored(map_batches(texts, start, f"id {id_type}, fingerprint long"), "fingerprints")
    distinct = rows.groupBy("fingerprint").agg(F.min("id").alias("least_id"))
    groups = connected_components(fingerprint_links(distinct, max_bits), "a", "b")
    rooted = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("root"))
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = rooted.join(least, "root").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
