"""Alignment of two tokenizers' tokens over the same bytes.

Both tokenizers cut a text into tokens that cover all its bytes.  Where a
token of each ends at the same byte, a group ends: the smallest stretches
that both cut at either end.  Within a group, each pair of tokens that share
bytes is a link.

A byte range of a text gives a fragment: tokens before its first common
boundary (open, since the group began earlier), closed groups, and tokens
after its last one (open again).  Joining neighbouring fragments is
associative, so very long texts are cut into ranges, encoded by many tasks
and joined as a tree.  Tokens belong to the range in which they start.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, functions as F

from .byte_bpe import SPLIT_PATTERN, read_ranks
from .tables import map_batches, stored, text_groups, worker_tools

# Both tokenizers start a new token at a single space between other characters, so texts are encoded word by word.
_BREAK = re.compile(r"(?<=\S) (?=\S)")
# Characters encoded at a time.
_CHARACTERS = 1_000_000
# Distinct words remembered with their ids; a few more until the texts at hand are done.
_WORDS = 300_000
# Ranges of a long text are cut within a word only if the word's ends are this near.
_MARGIN = 1024
# Fragments joined by one task at a time.
_FAN_IN = 8
# Pairs of ids whose counts one pass holds in memory, about 20 bytes each.
_PAIRS = 4_000_000

_FRAGMENT = ("row long, part long, sound boolean, closed boolean, head_a binary, head_b binary, a binary, b binary, "
             "tail_a binary, tail_b binary, n_groups long, n_links long")


@dataclass(frozen=True)
class Fragment:
    """Tokens of a byte range: ids of both tokenizers as little-endian unsigned 16-bit integers.

    Without a common boundary (``closed`` is false) all tokens are in the head.
    ``sound`` is false if the tokens do not spell the text.
    """

    sound: bool = True
    closed: bool = False
    head_a: bytes = b""
    head_b: bytes = b""
    a: bytes = b""
    b: bytes = b""
    tail_a: bytes = b""
    tail_b: bytes = b""
    n_groups: int = 0
    n_links: int = 0

    def __add__(self, other: Fragment) -> Fragment:
        """The fragment of both ranges; ``other`` follows.  ``Fragment()`` changes nothing."""
        sound = self.sound and other.sound
        if not self.closed:
            return replace(other, sound=sound, head_a=self.head_a + other.head_a, head_b=self.head_b + other.head_b)
        if not other.closed:
            return replace(self, sound=sound, tail_a=self.tail_a + other.head_a, tail_b=self.tail_b + other.head_b)
        a, b = self.tail_a + other.head_a, self.tail_b + other.head_b
        return Fragment(sound, True, self.head_a, self.head_b, self.a + a + other.a, self.b + b + other.b,
                        other.tail_a, other.tail_b, self.n_groups + other.n_groups + bool(a),
                        self.n_links + other.n_links + (len(a) // 2 + len(b) // 2 - 1 if a else 0))


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indices of all ranges (start, count), one after the other."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(counts.sum())


class TokenPair:
    """A byte-level BPE vocabulary (``ranks``) and a SentencePiece model that marks spaces with U+2581."""

    def __init__(self, ranks: dict[bytes, int], pieces: bytes):
        self._a = tiktoken.Encoding("byte level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode()
                        for i in range(self._b.get_piece_size()) for p in [self._b.id_to_piece(i)]]
        self.a_lengths = np.array(list(map(len, self.a_bytes)))
        self.b_lengths = np.array(list(map(len, self.b_bytes)))
        self._forget()

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray], list[bool]]:
        """Ids of a space and each text by either tokenizer, and whether both spell it."""
        if len(self._known) > _WORDS:
            self._forget()
        before = len(self._known)
        words = [np.array([self._known.setdefault(w, len(self._known)) for w in _BREAK.split(t)]) for t in texts]
        new = list(islice(self._known, before, None))
        a = [self._a.encode_ordinary(" " + w) for w in new]
        b = self._b.encode(new, num_threads=1)
        spelled_a, spelled_b = self.a_bytes.__getitem__, self.b_bytes.__getitem__
        self._sound = np.concatenate([self._sound, np.array([
            b"".join(map(spelled_a, i)) == (" " + w).encode() == b"".join(map(spelled_b, j)) for w, i, j in zip(new, a, b)], bool)])

        def of_texts(side, ids):
            flat, counts = self._ids[side]
            counts = np.concatenate([counts, np.fromiter(map(len, ids), np.int64, len(ids))])
            flat = np.concatenate([flat, np.fromiter(chain.from_iterable(ids), np.uint16)])
            self._ids[side] = flat, counts
            starts = np.cumsum(counts) - counts
            return [flat[_ranges(starts[w], counts[w])] for w in words]

        return of_texts(0, a), of_texts(1, b), [bool(self._sound[w].all()) for w in words]

    def _forget(self) -> None:
        """Start anew with the words that are encoded already."""
        self._known: dict[str, int] = {}
        self._sound = np.empty(0, bool)
        self._ids = [(np.empty(0, np.uint16), np.empty(0, np.int64))] * 2

    def fragment(self, text: str, low: int, high: int | None) -> Fragment:
        """The tokens of a space and ``text`` that start at the bytes from ``low`` up to ``high`` (or the end)."""
        (a,), (b,), (sound,) = self.encode([text])
        if not sound:
            return Fragment(sound=False)

        def cut(ids, lengths):
            bounds = np.concatenate([[0], np.cumsum(lengths[ids])])
            first, last = np.searchsorted(bounds, [low, bounds[-1] if high is None else high])
            return ids[first:last], bounds[first:last + 1]

        a, a_bounds = cut(a, self.a_lengths)
        b, b_bounds = cut(b, self.b_lengths)
        _, i, j = np.intersect1d(a_bounds, b_bounds, assume_unique=True, return_indices=True)
        if not len(i):
            return Fragment(head_a=a.tobytes(), head_b=b.tobytes())
        parts = [ids[s].tobytes() for s in (slice(0, i[0]), slice(i[0], i[-1]), slice(i[-1], None)) for ids in [a]]
        others = [b[s].tobytes() for s in (slice(0, j[0]), slice(j[0], j[-1]), slice(j[-1], None))]
        groups = len(i) - 1
        return Fragment(True, True, parts[0], others[0], parts[1], others[1], parts[2], others[2], groups,
                        int(i[-1] - i[0] + j[-1] - j[0] - groups))

    def links(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Indices (a, b) of the tokens of each link, its last byte, and whether it ends a group.

        Stretches between neighbouring boundaries of either kind lie in one token of each: these are the links.
        """
        ends_a, ends_b = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])
        at_a, at_b = (np.zeros(ends_a[-1] + 1 if len(a) else 1, np.int32) for _ in range(2))
        at_a[ends_a], at_b[ends_b] = 1, 1
        ends = np.flatnonzero(at_a | at_b)
        return np.cumsum(at_a)[ends] - at_a[ends], np.cumsum(at_b)[ends] - at_b[ends], ends, (at_a & at_b)[ends] > 0


def byte_ranges(text: str, characters: int) -> Iterator[tuple[str, int, int | None]]:
    """(words, low, high) for ranges of a text: the words that a range touches, and its bytes within them.

    Ranges have about this many characters.  They are cut anywhere, except in
    words that reach far beyond the cut; there they end with the word.
    """
    start, low = 0, 0
    while True:
        cut = start + characters
        begin = max((m.end() for m in _BREAK.finditer(text, max(start, cut - _MARGIN), cut + 1) if m.end() <= cut), default=None)
        end = _BREAK.search(text, cut)
        if begin is None or (end.start() if end else len(text)) - cut > _MARGIN:
            if end is None:
                yield text[start:], low, None
                return
            yield text[start:end.start()], low, None
            start, low = end.end(), 0
            continue
        stop = end.start() if end else len(text)
        if cut >= stop:
            yield text[start:stop], low, None
            if end is None:
                return
            start, low = end.end(), 0
            continue
        yield text[start:stop], low, 1 + len(text[start:cut].encode())
        start, low = begin, 1 + len(text[begin:cut].encode())


def align_texts(documents: DataFrame, ranks_path: str, pieces_path: str, text_column: str = "text",
                long_text: int = 1 << 16) -> DataFrame:
    """Encode each text with both tokenizers and align the tokens.

    Returns the other columns with ``a_ids`` and ``b_ids`` (the ids of a
    space and the text as little-endian unsigned 16-bit integers),
    ``n_groups`` and ``n_links``.  Texts that are null or empty, or that
    either tokenizer cannot spell, have no tokens.  Texts of more than
    ``long_text`` characters are encoded in ranges by several tasks.
    """
    spark = documents.sparkSession
    pair = _shared_pair(spark, ranks_path, pieces_path)
    keys = [c for c in documents.columns if c != text_column]
    texts = documents.select(F.struct(*keys).alias("keys"), F.col(text_column).alias("text"))
    key_type = texts.schema["keys"].dataType.simpleString()
    schema = f"keys {key_type}, a_ids binary, b_ids binary, n_groups long, n_links long"

    def whole():
        tokens = pair()

        def compute(rows):
            out = {"keys": rows["keys"], "a_ids": [], "b_ids": [], "n_groups": [], "n_links": []}
            for group in text_groups(rows["text"], _CHARACTERS):
                a, b, sound = tokens.encode([t or "" for t in group])
                none = np.empty(0, np.uint16)
                a, b = ([x if t and ok else none for x, t, ok in zip(ids, group, sound)] for ids in (a, b))
                _, _, ends, closing = tokens.links(np.concatenate(a), np.concatenate(b))
                last = np.cumsum([tokens.a_lengths[x].sum() for x in a])
                links = np.searchsorted(ends, last, "right")
                groups = np.concatenate([[0], np.cumsum(closing)])[links]
                out["a_ids"] += [x.tobytes() for x in a]
                out["b_ids"] += [x.tobytes() for x in b]
                out["n_groups"] += np.diff(groups, prepend=0).tolist()
                out["n_links"] += np.diff(links, prepend=0).tolist()
            return out
        return compute

    def cut():
        def compute(rows):
            parts = [(r, i, *p) for r, t in zip(rows["row"], rows["text"]) for i, p in enumerate(byte_ranges(t, long_text))]
            return dict(zip(("row", "part", "text", "low", "high"), map(list, zip(*parts))))
        return compute

    def encode():
        tokens = pair()

        def compute(rows):
            found = map(tokens.fragment, rows["text"], rows["low"], rows["high"])
            return _columns(zip(rows["row"], rows["part"], found))
        return compute

    short = map_batches(texts.filter(F.coalesce(F.length("text"), F.lit(0)) <= long_text), whole, schema)
    long_texts = texts.filter(F.length("text") > long_text)
    if long_texts.isEmpty():
        return short.select("keys.*", "a_ids", "b_ids", "n_groups", "n_links")
    long_texts = stored(long_texts.withColumn("row", F.monotonically_increasing_id()), "long_texts")
    ranges = map_batches(long_texts.select("row", "text"), cut, "row long, part long, text string, low long, high long")
    fragments = map_batches(ranges.repartition("row", "part"), encode, _FRAGMENT)
    joined = join_fragments(fragments)
    none = F.lit(b"")
    rows = long_texts.join(joined, "row").select(
        "keys", *(F.when(F.col("sound"), F.col(c)).otherwise(none).alias(f"{c}_ids") for c in "ab"),
        *(F.when(F.col("sound"), F.col(c)).otherwise(0).alias(c) for c in ("n_groups", "n_links")))
    return short.union(rows).select("keys.*", "a_ids", "b_ids", "n_groups", "n_links")


def _columns(rows) -> dict[str, list]:
    names = ["row", "part", *Fragment.__dataclass_fields__]
    return dict(zip(names, map(list, zip(*((r, p, *vars(f).values()) for r, p, f in rows)))))


def join_fragments(fragments: DataFrame) -> DataFrame:
    """Join the fragments of each ``row`` in the order of ``part``, a few neighbours at a time, until one is left."""
    names = list(Fragment.__dataclass_fields__)

    def join(table: pa.Table) -> pa.Table:
        parts = sorted(table.to_pylist(), key=lambda r: r["part"])
        whole = Fragment()
        for part in parts:
            whole += Fragment(**{n: part[n] for n in names})
        return pa.Table.from_pydict(_columns([(parts[0]["row"], parts[0]["part"] // _FAN_IN, whole)]), table.schema)

    while True:
        fragments = stored(fragments, "fragments")
        if fragments.filter("part > 0").isEmpty():
            return fragments
        fragments = fragments.groupBy("row", F.floor(F.col("part") / _FAN_IN)).applyInArrow(join, _FRAGMENT)


def _shared_pair(spark, ranks_path: str, pieces_path: str):
    """A function that gives the pair of tokenizers within a task; the driver reads the files once."""
    with open(pieces_path, "rb") as file:
        shared = spark.sparkContext.broadcast((read_ranks(ranks_path), file.read()))
    name = (ranks_path, pieces_path)

    return lambda: worker_tools(name, lambda: TokenPair(*shared.value))


def _id_groups(rows: dict[str, list], size: int = 500_000) -> Iterator[tuple[slice, list, np.ndarray, np.ndarray]]:
    """Neighbouring rows with about ``size`` bytes of ids: their slice, and the ids of each, flat."""
    start, held = 0, 0
    for stop, a in enumerate(rows["a_ids"], 1):
        held += len(a)
        if held >= size or stop == len(rows["a_ids"]):
            part = slice(start, stop)
            yield part, *(np.frombuffer(b"".join(rows[c][part]), np.uint16) for c in ("a_ids", "b_ids"))
            start, held = stop, 0


def count_links(aligned: DataFrame, ranks_path: str, pieces_path: str) -> DataFrame:
    """(a, b, count): how many links of all texts hold this pair of ids."""
    pair = _shared_pair(aligned.sparkSession, ranks_path, pieces_path)

    def start():
        tokens = pair()

        def compute(rows):
            keys, counts = np.empty(0, np.int64), np.empty(0, np.int64)
            for _, a, b in _id_groups(rows):
                i, j, _, _ = tokens.links(a, b)
                found, times = np.unique(a[i].astype(np.int64) << 16 | b[j], return_counts=True)
                keys, place = np.unique(np.concatenate([keys, found]), return_inverse=True)
                counts = np.bincount(place, np.concatenate([counts, times]), len(keys)).astype(np.int64)
            return {"a": keys >> 16, "b": keys & 0xFFFF, "count": counts}
        return compute

    partial = map_batches(aligned.select("a_ids", "b_ids"), start, "a int, b int, count long")
    return partial.groupBy("a", "b").agg(F.sum("count").alias("count"))


def _group_digests(tokens: TokenPair, written: pa.Array, a: np.ndarray, b: np.ndarray, links: tuple,
                   sizes: list[tuple[int, int]]) -> Iterator[str]:
    """Digest of the groups of each text, written as text; ``sizes`` are the texts' numbers of a and b tokens."""
    i, j, _, closing = links
    last_a, last_b = i[closing], j[closing]
    ends_a, ends_b = (np.zeros(len(x), np.int64) for x in (a, b))
    ends_a[last_a], ends_b[last_b] = 1, 1
    group_a, group_b = np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) - ends_b
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + np.concatenate([[0], last_b + 1])[group_a]] = a.astype(np.int64) * 2 + ends_a
    order[np.arange(len(b)) + last_a[group_b] + 1] = (len(tokens.a_bytes) + b.astype(np.int64)) * 2 + ends_b
    strings = written.take(pa.array(order))
    _, offsets, data = strings.buffers()
    offsets, data = np.frombuffer(offsets, np.int32, len(strings) + 1), memoryview(data or b"")
    place = 0
    for n_a, n_b in sizes:
        after = place + n_a + n_b
        yield hashlib.sha256(data[offsets[place]:offsets[after] - 1]).hexdigest() if n_a else ""
        place = after


def summarize_links(aligned: DataFrame, counts: DataFrame, ranks_path: str, pieces_path: str, pairs: int = _PAIRS) -> DataFrame:
    """Replace the ids of each text by figures about them.

    ``n_a`` and ``n_b`` are numbers of tokens.  ``groups_sha256`` is a digest
    of the groups written as text: a group is its a ids and its b ids in
    decimal, as in ``1,2|3;4|5,6``; without tokens the digest is ''.
    ``count_sum`` adds up the counts of the text's links, and ``n_best`` is
    how many of them have the highest count of their b id; ``counts`` comes
    from ``count_links``.  A pass over the texts holds the counts of about
    ``pairs`` pairs; more take more passes.
    """
    spark = aligned.sparkSession
    pair = _shared_pair(spark, ranks_path, pieces_path)
    counts = stored(counts, "link_counts")
    shards = max(1, -(-counts.count() // pairs))
    others = [c for c in aligned.columns if c not in ("a_ids", "b_ids")]
    if shards > 1:
        aligned = stored(aligned.withColumn("__row", F.monotonically_increasing_id()), "aligned")
        others = ["__row"]
    rows = aligned.select(F.struct(*others).alias("keys"), "a_ids", "b_ids")
    schema = (f"keys {rows.schema['keys'].dataType.simpleString()}, n_a long, n_b long, groups_sha256 string, "
              "count_sum long, n_best long")

    def one_pass(shard: int) -> DataFrame:
        table = counts.filter(F.col("b") % shards == shard).toArrow()
        keys = table["a"].to_numpy().astype(np.int64) << 16 | table["b"].to_numpy()
        order = np.argsort(keys)
        highest = np.zeros(1 << 16, np.int64)
        np.maximum.at(highest, table["b"].to_numpy(), table["count"].to_numpy())
        shared = spark.sparkContext.broadcast((keys[order], table["count"].to_numpy()[order], highest))

        def start():
            tokens, (keys, times, highest) = pair(), shared.value
            written = pa.array([f"{i}{end}" for n, ends in ((len(tokens.a_bytes), ",|"), (len(tokens.b_bytes), ",;"))
                                for i in range(n) for end in ends])

            def compute(rows):
                out = {"keys": rows["keys"], "n_a": [len(x) // 2 for x in rows["a_ids"]],
                       "n_b": [len(x) // 2 for x in rows["b_ids"]], "groups_sha256": [], "count_sum": [], "n_best": []}
                for part, a, b in _id_groups(rows):
                    links = i, j, ends, _ = tokens.links(a, b)
                    of_b = b[j]
                    known = of_b % shards == shard
                    found = np.zeros(len(i), np.int64)
                    found[known] = times[np.searchsorted(keys, a[i][known].astype(np.int64) << 16 | of_b[known])]
                    last = np.concatenate([[0], np.cumsum(tokens.a_lengths[a])])[np.cumsum(out["n_a"][part])]
                    stops = np.searchsorted(ends, last, "right")
                    for name, values in (("count_sum", found), ("n_best", known & (found == highest[of_b]))):
                        out[name] += np.diff(np.concatenate([[0], np.cumsum(values)])[stops], prepend=0).tolist()
                    sizes = list(zip(out["n_a"][part], out["n_b"][part]))
                    out["groups_sha256"] += [None] * len(sizes) if shard else _group_digests(tokens, written, a, b, links, sizes)
                return out
            return compute
        return map_batches(rows, start, schema)

    if shards == 1:
        return one_pass(0).select("keys.*", "n_a", "n_b", "groups_sha256", "count_sum", "n_best")
    sums = reduce(DataFrame.union, map(one_pass, range(shards))).groupBy("keys.__row").agg(
        *(F.max(c).alias(c) for c in ("n_a", "n_b", "groups_sha256")), *(F.sum(c).alias(c) for c in ("count_sum", "n_best")))
    return aligned.drop("a_ids", "b_ids").join(sums, "__row").drop("__row")
