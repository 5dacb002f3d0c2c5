"""Byte-level BPE encoding and decoding with recursive queries.

Each task runs DuckDB over its own share of the texts.  Texts are split into
words by the tokenizer's pattern.  A table holds one row per token and
position of each distinct word, at first one per byte.  A recursive query
joins neighbouring tokens to the merge table and contracts the pair of least
rank, the leftmost of equal ones, until no pair of any word can merge.
Decoding joins ids to their bytes and aggregates these in order.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from .tables import map_batches, text_groups, worker_tools

# How texts are split into words before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Distinct pieces of text a worker remembers, and characters it encodes or decodes at a time.
_KEPT = 350_000
_CHARACTERS = 1_000_000
# Words of more bytes than this are encoded by a query that contracts many pairs of a word at once.
_LONG = 256

# Keys hold the word above bit 32 and the place of the token below it.  Each step joins neighbours to the merge
# table and contracts one pair of each word: that of least rank, the leftmost of equal ones.
ENCODE_WORDS = """
WITH RECURSIVE tokens(key, token, done) AS (
    SELECT key, token, false FROM letters
    UNION ALL
    (
        WITH near AS (
            SELECT key, token, lead(token) OVER w AS following, lead(key) OVER w AS next, lag(key) OVER w AS previous
            FROM tokens WHERE NOT done WINDOW w AS (ORDER BY key)
        ), pairs AS (
            SELECT key, token, previous, merged
            FROM near LEFT JOIN merges
              ON pair = CASE WHEN key >> 32 = next >> 32 THEN (token::BIGINT << 20) + following END
        ), least AS (
            SELECT key >> 32 AS word, min((merged::BIGINT << 32) + (key & 4294967295)) AS pick FROM pairs GROUP BY word
        )
        SELECT key, CASE WHEN key & 4294967295 = pick & 4294967295 THEN merged ELSE token END, pick IS NULL
        FROM pairs JOIN least ON word = key >> 32
        WHERE pick IS NULL OR previous IS DISTINCT FROM (word << 32) + (pick & 4294967295)
    )
)
SELECT list(token ORDER BY key) AS ids FROM tokens WHERE done GROUP BY key >> 32 ORDER BY key >> 32
"""

# The same for long words.  One step contracts each pair that is the least within the reach of a token: what
# happens beyond cannot change it, so the result stays that of one pair at a time.  Of a run of equal tokens,
# every other pair is contracted if no earlier merge could come in between (``runs``).
ENCODE_LONG_WORDS = """
WITH RECURSIVE tokens(step, word, place, token) AS (
    SELECT 0, key >> 32, key & 4294967295, token FROM letters
    UNION ALL
    (
        WITH pairs AS (
            SELECT t.*, m.merged, coalesce(m.merged, 2147483647) AS rank, coalesce(m.runs, false) AS runs
            FROM (SELECT *, lead(token) OVER (PARTITION BY word ORDER BY place) AS following FROM tokens) t
            LEFT JOIN merges m ON m.pair = (t.token::BIGINT << 20) + t.following
        ), around AS (
            SELECT *, row_number() OVER w AS i,
                   NOT runs OR lag(rank) OVER w IS DISTINCT FROM rank AS begins,
                   min(rank) OVER (w ROWS BETWEEN {reach} PRECEDING AND 1 PRECEDING) AS before,
                   min(rank) OVER (w ROWS BETWEEN 1 FOLLOWING AND {reach} FOLLOWING) AS after,
                   min(rank) OVER (PARTITION BY word) AS least
            FROM pairs WINDOW w AS (PARTITION BY word ORDER BY place)
        ), runs AS (
            SELECT *, max(CASE WHEN begins THEN i END) OVER w AS run,
                   last_value(CASE WHEN begins THEN before IS NULL OR rank < before END IGNORE NULLS) OVER w AS leads
            FROM around WHERE least < 2147483647
            WINDOW w AS (PARTITION BY word ORDER BY place ROWS UNBOUNDED PRECEDING)
        ), chosen AS (
            SELECT *, merged IS NOT NULL AND leads AND (i - run) % 2 = 0 AND (after IS NULL OR rank <= after) AS contract
            FROM runs
        )
        SELECT step + 1, word, place, CASE WHEN contract THEN merged ELSE token END
        FROM (SELECT *, lag(contract, 1, false) OVER (PARTITION BY word ORDER BY place) AS absorbed FROM chosen)
        WHERE NOT absorbed
    )
)
SELECT list(token ORDER BY place) AS ids
FROM (SELECT *, max(step) OVER (PARTITION BY word) AS last FROM tokens)
WHERE step = last GROUP BY word ORDER BY word
"""

# One thread aggregates the sorted rows in their order.
DECODE_TEXTS = """
SELECT text, string_agg(bytes, '') AS decoded
FROM (SELECT text, bytes FROM ids JOIN vocabulary USING (token) ORDER BY place)
GROUP BY text
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file of lines with a base64 token and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """(pair, merged, runs): every pair of tokens that together are a token; ``pair`` has the first above bit 20.

    ``runs`` holds for a token joined to itself, unless a token of a lower
    rank contains the two: it could then form before the next pair of a run.
    """
    earliest: dict[bytes, int] = {}
    for token, rank in ranks.items():
        for half in range(1, len(token) // 2 + 1):
            for i in range(len(token) - 2 * half + 1):
                if token[i:i + half] == token[i + half:i + 2 * half]:
                    square = token[i:i + 2 * half]
                    earliest[square] = min(rank, earliest.get(square, rank))
    rows = [((ranks[t[:i]] << 20) + ranks[t[i:]], rank, t[:i] == t[i:] and earliest[t] >= rank)
            for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
    pair, merged, runs = zip(*rows) if rows else ((), (), ())
    return pa.table({"pair": pa.array(pair, pa.int64()), "merged": pa.array(merged, pa.int32()),
                     "runs": pa.array(runs, pa.bool_())})


class Tokenizer:
    """Encodes and decodes texts with one DuckDB connection, and remembers the pieces it has encoded."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, merges: pa.Table | None = None):
        self.split = regex.compile(pattern).findall
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.encode_long_words = ENCODE_LONG_WORDS.format(reach=max(map(len, ranks)) + 1)
        # Ids as bytes, by word and by what stands from one space to the next.
        self.words: dict[str, bytes] = {}
        # What follows a space but cannot be cut from the text there.
        self.uncut: set[str] = set()
        self.sql = duckdb.connect(config={"threads": 1, "memory_limit": "150MB", "temp_directory": ""})
        # Bytes stand as the characters of the same code, since text can be aggregated.
        vocabulary = pa.table({"token": pa.array(ranks.values(), pa.int32()),
                               "bytes": [t.decode("latin-1") for t in ranks]})
        for name, table in (("vocabulary", vocabulary), ("merges", merge_table(ranks) if merges is None else merges)):
            self.sql.register("given", table)
            self.sql.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
            self.sql.unregister("given")

    def _encode_words(self, words: list[str]) -> None:
        """Add words to those known; ``words`` are new."""
        raw = [w.encode("utf-8", "replace") for w in words]
        for query, chosen in ((ENCODE_WORDS, [i for i, r in enumerate(raw) if len(r) <= _LONG]),
                              (self.encode_long_words, [i for i, r in enumerate(raw) if len(r) > _LONG])):
            if not chosen:
                continue
            lengths = np.array([len(raw[i]) for i in chosen])
            word = np.repeat(np.arange(len(chosen)), lengths)
            place = np.arange(len(word)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            token = self.byte_ids[np.frombuffer(b"".join(raw[i] for i in chosen), np.uint8)]
            self.sql.register("letters", pa.table({"key": (word << 32) + place, "token": token}))
            ids = self.sql.sql(query).to_arrow_table()["ids"].combine_chunks()
            self.sql.unregister("letters")
            ends, values = (4 * ids.offsets.to_numpy()).tolist(), ids.values.to_numpy().tobytes()
            self.words.update((words[i], values[a:b]) for i, a, b in zip(chosen, ends, ends[1:]))

    def _ids(self, words: list[str]) -> bytes:
        return b"".join([self.words[w] for w in words])

    def encode_all(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; none for a null or empty one.

        A space between two other characters always begins a word, so texts
        are cut there first, and what lies between is split only once.
        """
        if len(self.words) + len(self.uncut) > _KEPT:
            self.words.clear()
            self.uncut.clear()
        parts = []
        for text in texts:
            head, *rest = (text or "").split(" ")
            parts.append((head, [" " + p for p in rest]))
        new = {p for _, rest in parts for p in rest}.difference(self.words)
        # Next to other white space, a space may belong to a longer run: such texts are split as a whole.
        self.uncut.update(p for p in new if p == " " or p[1].isspace() or p[-1].isspace())
        split = {p: self.split(p) for p in new.difference(self.uncut)}
        heads, whole = {}, {}
        for i, (text, (head, rest)) in enumerate(zip(texts, parts)):
            if rest and (head == "" or head[-1].isspace() or not self.uncut.isdisjoint(rest)):
                whole[i] = self.split(text)
            else:
                heads[i] = self.split(head)
        words = {w for group in (split.values(), heads.values(), whole.values()) for own in group for w in own}
        if words := list(words.difference(self.words)):
            self._encode_words(words)
        self.words.update((p, self._ids(own)) for p, own in split.items() if len(own) > 1)
        return [np.frombuffer(self._ids(whole[i] if i in whole else heads[i] + rest), np.int32)
                for i, (_, rest) in enumerate(parts)]

    def decode_all(self, ids: list[np.ndarray]) -> list[bytes]:
        """The bytes that each list of ids stands for."""
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        token = np.concatenate([np.empty(0, np.int32), *ids]).astype(np.int32)
        self.sql.register("ids", pa.table({"text": np.repeat(np.arange(len(ids)), lengths),
                                           "place": np.arange(len(token)), "token": token}))
        found = dict(self.sql.execute(DECODE_TEXTS).fetchall())
        self.sql.unregister("ids")
        return [found.get(i, "").encode("latin-1") for i in range(len(ids))]


def _per_task(df: DataFrame, ranks: dict[bytes, int], pattern: str, schema: str,
              compute: Callable[[Tokenizer, dict], dict]) -> DataFrame:
    shared = df.sparkSession.sparkContext.broadcast((ranks, merge_table(ranks)))
    name = hashlib.sha256(repr((sorted(ranks.items()), pattern)).encode()).hexdigest()

    def start():
        tokenizer = worker_tools(name, lambda: Tokenizer(shared.value[0], pattern, shared.value[1]))
        return lambda rows: compute(tokenizer, rows)

    return map_batches(df, start, schema)


def encode_texts(documents: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """(id, ids) for every row: the token ids of its whole text, none for null."""
    def compute(tokenizer, rows):
        return {"id": rows["id"], "ids": [i for g in text_groups(rows["text"], _CHARACTERS) for i in tokenizer.encode_all(g)]}

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return _per_task(rows, ranks, pattern, f"id {id_type}, ids array<int>", compute).withColumnRenamed("id", id_column)


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """(id, bytes) for every row: what its token ids stand for, nothing for null."""
    def compute(tokenizer, rows):
        return {"id": rows["id"], "bytes": tokenizer.decode_all([np.array(i or [], np.int32) for i in rows["ids"]])}

    rows = encoded.select(F.col(id_column).alias("id"), F.col(ids_column).alias("ids"))
    id_type = rows.schema["id"].dataType.simpleString()
    return _per_task(rows, ranks, SPLIT_PATTERN, f"id {id_type}, bytes binary", compute).withColumnRenamed("id", id_column)


def round_trip(documents: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text",
               pattern: str = SPLIT_PATTERN) -> DataFrame:
    """(id, n_tokens, ids_sha256, decoded_sha256) for every row: encode, decode again, and keep digests.

    ``ids_sha256`` is over the ids as little-endian unsigned 32-bit integers.
    """
    def compute(tokenizer, rows):
        out = {"id": rows["id"], "n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
        for group in text_groups(rows["text"], _CHARACTERS):
            encoded = tokenizer.encode_all(group)
            out["n_tokens"] += map(len, encoded)
            out["ids_sha256"] += (hashlib.sha256(i.astype("<u4").tobytes()).hexdigest() for i in encoded)
            out["decoded_sha256"] += (hashlib.sha256(b).hexdigest() for b in tokenizer.decode_all(encoded))
        return out

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return _per_task(rows, ranks, pattern, f"id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string",
                     compute).withColumnRenamed("id", id_column)
