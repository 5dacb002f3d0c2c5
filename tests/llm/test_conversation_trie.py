"""The trie of conversations against plain dictionaries of all prefixes."""

from __future__ import annotations

import random
from collections import defaultdict

from shoplake.llm.conversation_trie import ZFastTrie, conversation_trie, two_fattest


def test_exit_nodes_by_binary_search():
    """Random words over two letters; digests are the prefixes themselves."""
    numbers = random.Random(3)
    words = ["".join(numbers.choices("ab", k=numbers.randrange(12))) for _ in range(300)]
    path = lambda w: [bytes(16) if d == 0 else w[:d].encode() for d in range(len(w) + 1)]
    trie = ZFastTrie()
    for i in range(0, 300, 50):
        trie.insert([(path(w), (w,)) for w in words[i:i + 50]])
    got = {p[d]: (n, f[0]) for p, d, n, f in trie.expanded()}
    expected = {path(w)[d]: None for w in words for d in range(len(w) + 1)}
    for key in expected:
        members = [w for w in words if key in path(w)]
        expected[key] = len(members), min(members)
    assert got == expected
    for probe in {"".join(numbers.choices("abc", k=numbers.randrange(14))) for _ in range(500)}:
        longest = max(d for d in range(len(probe) + 1) if path(probe)[d] in expected)
        node = trie.exit_node(path(probe))
        assert node.above < longest <= node.depth and node.path[longest] == path(probe)[longest]
    assert [two_fattest(a, b) for a, b in ((0, 7), (4, 7), (8, 9), (9, 17), (-1, 0))] == [4, 6, 9, 16, 0]


def _plain(conversations):
    members = defaultdict(list)
    for i, turns in conversations:
        turns = tuple((r or "", t or "") for r, t in turns or [])
        for d in range(len(turns) + 1):
            members[turns[:d]].append(i)
    first = lambda k: min((i for i in members[k] if i is not None), default=None)
    rows = []
    for key, ids in members.items():
        below = [k for k in members if k[:len(key)] == key]
        children = lambda k: sum(len(c) == len(k) + 1 and c[:len(k)] == k for c in members)
        rows.append((len(key), first(key), first(key[:-1]) if key else None, len(ids), children(key),
                     sum(children(k) == 0 for k in below),
                     sum((len(members[k]) - 1) * len(k[-1][1]) for k in below if k)))
    return sorted(rows, key=str)


def test_trie_equals_plain_version(spark):
    """Made-up turns: shared openings, equal and turnless conversations, repeated and null ids, nulls, in several batches."""
    numbers = random.Random(5)
    rows = [(i % 150, [(("user", "assistant")[d % 2], numbers.choice(["hi", "why?", "yes", None, ""]))
                       for d in range(numbers.randrange(7))]) for i in range(160)]
    rows += [(None, [("user", "only here")]), (None, []), (500, None), (501, [(None, None)]), (502, [("", "")])]
    schema = "conv_id long, turns array<struct<role string, text string>>, key string, depth string"
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], schema).repartition(7)
    nodes, ends = conversation_trie(table)
    got = nodes.select("depth", "first_id", "parent_first_id", "n_convs", "n_children", "n_leaves", "saved_size").collect()
    assert sorted(map(tuple, got), key=str) == _plain(rows)
    assert ends.count() == len(rows) and ends.join(nodes, "key").count() == len(rows)
    assert conversation_trie(spark.createDataFrame([], schema))[0].count() == 0
