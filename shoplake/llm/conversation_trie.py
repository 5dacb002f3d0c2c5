"""A trie of conversations by their turns, to show which openings many of them share.

Every prefix of a conversation has a digest that chains those of its turns.
Each batch of conversations builds a z-fast trie.  Its nodes are compacted:
each spans the depths between two branches, and a hash table finds it by its
digest at one of these depths, the one divisible by the highest power of two.
So a binary search over the depths finds where a conversation leaves the
trie, in as many lookups as its length has binary digits.  The batch's nodes
are then expanded to one row per depth, and Spark adds up the rows of all
batches, so that an opening that very many share is no burden.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import DataFrame, Window, functions as F

from .tables import map_batches, stored

_ROOT = bytes(16)


def two_fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that is divisible by the highest power of two."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class _Node:
    """The prefixes of ``path`` longer than ``above`` and up to ``depth``, which the same conversations share."""

    __slots__ = ("path", "above", "depth", "children", "ended", "first")

    def __init__(self, path: list[bytes], above: int, depth: int):
        self.path, self.above, self.depth = path, above, depth
        self.children: dict[bytes, _Node] = {}
        self.ended, self.first = 0, None


class ZFastTrie:
    """Paths are lists of prefix digests, from that of the empty prefix to that of the whole."""

    def __init__(self):
        self.root = _Node([_ROOT], -1, 0)
        self._handles: dict[bytes, _Node] = {}

    def _hash(self, node: _Node) -> None:
        self._handles[node.path[two_fattest(node.above, node.depth)]] = node

    def exit_node(self, path: list[bytes]) -> _Node:
        """The deepest node with a prefix in common with ``path``."""
        node, low, high = self.root, 0, len(path) - 1
        while low < high:
            middle = two_fattest(low, high)
            found = self._handles.get(path[middle])
            if found is None:
                high = middle - 1
            elif found.depth < len(path) and path[found.depth] == found.path[found.depth]:
                node, low = found, found.depth
            else:
                return found
        return node.children.get(path[node.depth + 1], node) if len(path) - 1 > node.depth else node

    def insert(self, batch: list[tuple[list[bytes], tuple]]) -> None:
        """Add (path, name) pairs; a node's ``first`` is the least name that ends there."""
        for path, name in batch:
            node = self.exit_node(path)
            last = min(len(path) - 1, node.depth)
            shared = bisect_left(range(node.above + 1, last + 1), True, key=lambda d: path[d] != node.path[d]) + node.above
            if shared < node.depth:
                node = self._split(node, shared)
            if len(path) - 1 > shared:
                leaf = node.children[path[shared + 1]] = _Node(path, shared, len(path) - 1)
                self._hash(leaf)
                node = leaf
            node.ended += 1
            node.first = name if node.first is None else min(node.first, name)

    def _split(self, node: _Node, depth: int) -> _Node:
        """End ``node`` at ``depth``; what lies below goes to a new child."""
        below = _Node(node.path, depth, node.depth)
        below.children, below.ended, below.first = node.children, node.ended, node.first
        del self._handles[node.path[two_fattest(node.above, node.depth)]]
        node.depth, node.children, node.ended, node.first = depth, {node.path[depth + 1]: below}, 0, None
        self._hash(node)
        self._hash(below)
        return node

    def expanded(self):
        """(path, depth, paths through it, least name) for every prefix."""
        order = [self.root]
        for node in order:
            order += node.children.values()
        totals = {}
        for node in reversed(order):
            below = [totals.pop(id(c)) for c in node.children.values()]
            count = node.ended + sum(n for n, _ in below)
            first = min((f for f in (node.first, *(f for _, f in below)) if f is not None), default=None)
            totals[id(node)] = count, first
            for depth in range(node.above + 1, node.depth + 1):
                yield node.path, depth, count, first


def prefix_digests(conversations: DataFrame, id_column: str = "conv_id", turns_column: str = "turns") -> DataFrame:
    """(id, path, sizes): digests of all prefixes of each conversation, and the characters of each turn.

    ``turns`` is an array of (role, text) in order; nulls in it count as ''.
    A conversation without turns has the path of the root only.
    """
    turn = lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text"))
    digest = lambda t: F.struct(F.sha2(F.concat(F.length(t["role"]).cast("string"), F.lit(" "), t["role"], t["text"]), 256)
                                 .alias("digest"), F.length(t["text"]).cast("long").alias("size"))
    turns = F.transform(F.transform(F.coalesce(turns_column, F.array()), turn), digest)
    rows = conversations.select(F.col(id_column).alias("id"), turns.alias("turns"))

    def start():
        def compute(rows):
            paths = []
            for turns in rows["turns"]:
                path = [_ROOT]
                for t in turns:
                    path.append(hashlib.blake2b(path[-1] + t["digest"].encode(), digest_size=16).digest())
                paths.append(path)
            return {"id": rows["id"], "path": paths, "sizes": [[0, *(t["size"] for t in turns)] for turns in rows["turns"]]}
        return compute

    return map_batches(rows, start, f"id {rows.schema['id'].dataType.simpleString()}, path array<binary>, sizes array<long>")


def conversation_trie(conversations: DataFrame, id_column: str = "conv_id", turns_column: str = "turns",
                      ) -> tuple[DataFrame, DataFrame]:
    """Nodes of the trie of all conversations, and the node (``key``) where each conversation ends.

    A node stands for a distinct sequence of first turns, the root for none.
    Nodes have ``key``, ``parent_key``, ``depth``, ``first_id`` (least id of
    the conversations that begin so, null only if none has an id),
    ``parent_first_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes
    without children at or below it) and ``saved_size``: characters that need
    not be repeated if all nodes at or below it are kept once.  Rows that
    repeat an id are conversations of their own.
    """
    paths = stored(prefix_digests(conversations, id_column, turns_column), "prefix_digests")
    id_type = paths.schema["id"].dataType.simpleString()

    def start():
        def compute(rows):
            trie = ZFastTrie()
            sizes = {_ROOT: [0]} | {p[-1]: s for p, s in zip(rows["path"], rows["sizes"])}
            trie.insert([(p, (i is None, i if i is not None else 0, p[-1])) for i, p in zip(rows["id"], rows["path"])])
            out = [(p[d], p[d - 1] if d else None, d, sizes[p[-1]][d], n, f[0], None if f[0] else f[1], f[2])
                   for p, d, n, f in trie.expanded()]
            return dict(zip(("key", "parent_key", "depth", "size", "n_convs", "unnamed", "first_id", "end"), map(list, zip(*out))))
        return compute

    parts = map_batches(paths, start, "key binary, parent_key binary, depth long, size long, n_convs long, "
                                      f"unnamed boolean, first_id {id_type}, end binary")
    nodes = stored(parts.groupBy("key").agg(
        F.first("parent_key").alias("parent_key"), F.first("depth").alias("depth"), F.first("size").alias("size"),
        F.sum("n_convs").alias("n_convs"), F.min(F.struct("unnamed", "first_id", "end")).alias("first")), "trie_nodes")
    children = nodes.groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "key", "left").fillna(0, ["n_children"])

    # A node's own share is booked on the path of its first conversation, and so on all prefixes of that path.
    own = nodes.select(F.col("first.end").alias("end"), "depth", ((F.col("n_convs") - 1) * F.col("size")).alias("saved"),
                       (F.col("n_children") == 0).cast("long").alias("leaf"))
    prefixes = (paths.select(F.element_at("path", -1).alias("end"), "path").dropDuplicates(["end"])
                     .select("end", F.posexplode("path").alias("depth", "key")))
    below = Window.partitionBy("end").orderBy(F.desc("depth"))
    sums = (prefixes.join(own, ["end", "depth"], "left")
                    .select("key", *(F.sum(F.coalesce(c, F.lit(0))).over(below).alias(c) for c in ("saved", "leaf")))
                    .groupBy("key").agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_size")))
    parents = nodes.select(F.col("key").alias("parent_key"), F.col("first.first_id").alias("parent_first_id"))
    whole = nodes.join(sums, "key").join(parents, "parent_key", "left").select(
        "key", "parent_key", "depth", F.col("first.first_id").alias("first_id"), "parent_first_id", "n_convs", "n_children",
        "n_leaves", "saved_size")
    return whole, paths.select(F.col("id").alias(id_column), F.element_at("path", -1).alias("key"))
