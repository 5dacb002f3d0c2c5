"""Operators on tables, with small made-up rows: nulls, ties, repeated rows, empty tables and extra columns."""

from __future__ import annotations

import json
import os
import zlib

import numpy as np
import pytest

from shoplake.llm import byte_bpe, html_text, language, mixing, toxicity, url_rules, winnowing
from shoplake.llm.components import connected_components
from shoplake.llm.simhash import fingerprint, fingerprint_links, simhash_groups
from shoplake.llm.tool_calls import link_tool_calls
from shoplake.llm.vector_graph import build_layers, embedding_links

DOCUMENTS = "doc_id long, text string, id string, fingerprint string, component string"


def _documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in texts], DOCUMENTS)


def _groups(pairs):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        return x if parent[x] == x else root(parent[x])

    for a, b in pairs:
        x, y = sorted((root(a), root(b)))
        parent[y] = x
    return {x: root(x) for x in parent}


def test_components_of_long_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (5, 6)]
    got = connected_components(spark.createDataFrame(pairs, "a long, b long"), "a", "b").collect()
    expected = {x: r for x, r in _groups(pairs).items() if x != r}
    assert {r["node"]: r["component"] for r in got if r["node"] != r["component"]} == expected


@pytest.mark.parametrize("crowded", [10_000, 3])
def test_near_fingerprints_are_connected_at_any_crowding(spark, crowded):
    numbers = np.random.default_rng(4)
    base = numbers.integers(-2**63, 2**63 - 1, 12)
    prints = {int(b) for b in base} | {int(b) ^ sum(1 << int(k) for k in numbers.choice(63, n, False))
                                       for b in base for n in (2, 3, 4, 5)}
    links = fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 4, crowded).collect()
    true = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 4]
    assert _groups([(r["a"], r["b"]) for r in links]) == _groups(true)


def test_simhash_groups_of_odd_rows(spark):
    rows = [(4, "A b c d e"), (2, "a B c d e"), (2, "a B c d e"), (9, None), (3, ""), (8, "quite another text")]
    got = sorted((r["doc_id"], r["component_id"]) for r in simhash_groups(_documents(spark, rows)).collect())
    assert got == [(2, 2), (2, 2), (3, 3), (4, 2), (8, 8), (9, 3)]
    assert simhash_groups(_documents(spark, [])).count() == 0
    assert fingerprint("a b c d e", 4) != 0


def test_fingerprints_follow_descending_ids(spark):
    rows = [(1, "abcdef"), (5, "ghijkl"), (3, None), (2, "mnopqr")]
    got = {r["doc_id"]: r for r in winnowing.compare_with_edits(_documents(spark, rows)).collect()}
    import hashlib
    edited = {5: "ghij", 3: "", 2: "mnopab", 1: "abcdgh"}
    assert {i: r["edited_sha256"] for i, r in got.items()} == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in edited.items()}
    assert winnowing.compare_with_edits(_documents(spark, [])).count() == 0


def test_embedding_links_equal_brute_force(spark):
    numbers = np.random.default_rng(3)
    centres = numbers.normal(size=(12, 16))
    vectors = [c + numbers.normal(size=16) * 0.15 for c in centres for _ in range(12)]
    vectors = [v.astype(np.float32).tolist() for v in vectors] + [None, [0.0] * 16, [float("nan")] * 16, [None] * 16]
    vectors.append(vectors[0])
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    good = [i for i, v in enumerate(vectors) if v and all(x is not None and x == x for x in v) and any(v)]
    unit = np.array([vectors[i] for i in good], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    links = dict.fromkeys(range(len(vectors)), 0) | {i: int(n) - 1 for i, n in zip(good, near.sum(1))}
    for shard_size in (1000, 40):
        got = {r["vec_id"]: r["n_links"] for r in embedding_links(frame, shard_size=shard_size).collect()}
        assert all(got[i] <= n for i, n in links.items())
        assert sum(got.values()) >= 0.95 * sum(links.values())
    assert embedding_links(frame.limit(0)).count() == 0


def test_graphs_link_near_vectors_without_comparing_all():
    import tracemalloc
    random = np.random.default_rng(3)
    middles = np.repeat(random.normal(size=(4096, 16)), 4, 0)
    vectors = middles + random.normal(scale=0.02, size=middles.shape)
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    tracemalloc.start()
    members, links = build_layers(vectors)[0]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # One block of 256 vectors against all others would take as much for its cosines and their order.
    assert peak < 256 * len(vectors) * (4 + 8)
    same = (members[links] // 4 == members[:, None] // 4) & (links >= 0)
    assert (same.sum(1) > 0).mean() > 0.99


def test_mix_comes_near_its_quotas(spark):
    rows = [(i, 1 + i * 7 % 50, ["a"] if i % 3 else [None]) for i in range(900)] + [(5000, 0, None)]
    documents = spark.createDataFrame(rows, "id long, size long, sources array<string>")
    quotas = {"a": 21_000, None: 3_000}
    mixed = mixing.mix_sources(documents, quotas).collect()
    for source, quota in quotas.items():
        assert abs(sum(r["size"] * r["copies"] for r in mixed if r["sources"] == [source]) - quota) <= 50
    assert len(mixed) == 901 and {r["copies"] for r in mixed} <= {0, 1, 2}
    again = {r["id"]: r["copies"] for r in mixing.mix_sources(documents, quotas).collect()}
    assert again == {r["id"]: r["copies"] for r in mixed}


@pytest.mark.parametrize("seed", range(4))
def test_mix_fills_the_gap_of_a_document_that_does_not_fit(spark, seed):
    sizes = [(i, 1 + i * 7 % 50) for i in range(1500)] + [(i, 30_000) for i in range(5000, 5040)] + [(7, 9), (7, 60)]
    documents = spark.createDataFrame([(i, n, ["a"]) for i, n in sizes], "id long, size long, sources array<string>")
    mixed = mixing.mix_sources(documents, {"a": 59_000}, seed=seed).collect()
    taken = sum(r["size"] * r["copies"] for r in mixed)
    assert taken <= 59_000 and all(taken + r["size"] > 59_000 for r in mixed if not r["copies"] and r["id"] != 7)
    assert len({r["copies"] for r in mixed if r["id"] == 7}) == 1


def test_url_rules(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x", "block"), ("a.org", "/x", "allow")],
                                  "host string, path string, verdict string")
    urls = ["http://b.A.org/xy?q", "https://a.org/y#x", "https://a.org", "http://xa.org/x", "no url", None, "x://net/p"]
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == {0: ("b.a.org", "/xy", "a.org/x", "block"), 1: ("a.org", "/y", "org/", "allow"), 2: ("a.org", "", None, "allow"),
                   3: ("xa.org", "/x", "org/", "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
                   6: ("net", "/p", None, "allow")}
    assert url_rules.judge_urls(pages, rules.limit(0)).count() == len(urls)


def test_languages_and_toxicity_of_odd_rows(spark):
    rows = [(i, t, lang) for i, (t, lang) in enumerate([("the cat and the dog", "en"), ("der hund und die katze", "de")] * 4
                                                       + [(None, "en"), ("12 !", None)])]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.language_of(spark, language.learn_languages(documents))("text")
    assert [r[0] for r in documents.select(found["lang"]).collect()] == ["en", "de"] * 4 + ["und", "und"]
    assert language.learn_languages(documents.limit(0)) is None
    assert [r[0] for r in documents.select(language.language_of(spark, None)("text")["lang"]).collect()] == ["und"] * 10
    labels = spark.createDataFrame([(i, i % 2) for i in range(8)] + [(0, None)], "doc_id long, toxic int")
    scored = toxicity.add_toxicity(documents, toxicity.learn_toxic_words(documents, labels))
    assert all(0 <= r["score"] <= 1 for r in scored.collect())
    assert toxicity.learn_toxic_words(documents, labels.limit(0)).collect() == []


def test_words_with_the_same_checksum_have_their_own_evidence(spark):
    # Made-up words: the first stands for a toxic one, the second for an ordinary one.
    toxic, ordinary = "qafbwl", "qahaaa"
    assert zlib.crc32(toxic.encode()) % 2**20 == zlib.crc32(ordinary.encode()) % 2**20
    letters = "abcdefghijklmnopqrstuvwxyz"
    rows = [(i, f"{a}{b} {toxic if i % 8 == 0 else ordinary} " + " ".join(a + b + c for c in letters)) for i, (a, b) in enumerate(zip(letters * 8, sorted(letters * 8)))]
    documents = spark.createDataFrame([*rows, (998, None), (999, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i, _ in rows], "doc_id long, toxic int")
    evidence = toxicity.learn_toxic_words(documents, labels)
    assert {r["word"] for r in evidence.collect()} == {toxic}
    scores = {r["doc_id"]: r["score"] for r in toxicity.add_toxicity(documents, evidence).collect()}
    assert all((scores[i] > 0) == (i < 998 and i % 8 == 0) for i in scores)
    joined = {r["doc_id"]: r["score"] for r in toxicity.add_toxicity(documents, evidence, broadcast_bytes=0).collect()}
    assert joined == pytest.approx(scores)


def test_token_ids_decode_to_the_text(spark):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    documents = _documents(spark, [(1, "Hello  world"), (2, None), (2, "é\n")])
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(documents, ranks), ranks).collect()
    assert [(r["doc_id"], bytes(r["bytes"]).decode()) for r in decoded] == [(1, "Hello  world"), (2, ""), (2, "é\n")]


def test_tool_calls_are_ordered_and_linked(spark):
    calls = spark.createDataFrame(
        [(1, f"c{i}", i, "f", "{}", f"c{i - 1}" if i else None) for i in range(9)]
        + [(1, "p", 20, "f", "{}", "q"), (1, "q", 21, "f", "{}", "p"), (1, "c0", 30, "g", "{}", None), (1, None, 3, "f", "{}", None)],
        "conv_id long, call_id string, turn long, name string, arguments string, after string")
    results = spark.createDataFrame([(1, "c0", 1, "done"), (1, "lost", 2, "?")], "conv_id long, call_id string, turn long, content string")
    linked = link_tool_calls(calls, results, {"f": {"type": "object"}}).collect()
    assert [(r["depth"], r["status"]) for r in linked if r["turn"] == 30] == [(0, "unknown tool")]
    got = {r["call_id"]: (r["depth"], r["status"]) for r in linked if r["turn"] != 30}
    assert got == {f"c{i}": (i, "no result" if i else "ok") for i in range(9)} | {
        "p": (None, "circular"), "q": (None, "circular"), "lost": (None, "no call"), None: (None, "no identifier")}


def test_repeated_identifiers_keep_every_call_and_result(spark):
    # Made-up turns: both number their calls from "a" on, the first "a" has no result, and the last turn repeats "a".
    calls = spark.createDataFrame(
        [(1, "a", 1, "f", "1", None), (1, "b", 1, "f", "2", "a"), (1, "a", 5, "f", "3", "a"), (1, "b", 5, "f", "4", "a"),
         (1, "a", 9, "f", "5", None), (1, "a", 9, "f", "6", None)],
        "conv_id long, call_id string, turn long, name string, arguments string, after string")
    results = spark.createDataFrame([(1, "b", 2, "r2"), (1, "a", 6, "r3"), (1, "b", 6, "r4"), (1, "b", 7, "again"), (1, "a", 10, "r5"),
                                     (1, "a", 11, "r6")], "conv_id long, call_id string, turn long, content string")
    got = []
    for r in link_tool_calls(calls, results, {"f": {}}).collect():
        message = json.loads(r["message"] or "{}")
        got.append((r["turn"], r["call_id"], r["depth"] if r["depth"] is not None else -1, r["status"],
                    message.get("tool_call", {}).get("arguments", 0), message.get("tool_result", {}).get("content", "")))
    assert sorted(got) == [
        (1, "a", 0, "no result", 1, ""), (1, "b", 1, "ok", 2, "r2"), (5, "a", 1, "ok", 3, "r3"), (5, "b", 2, "ok", 4, "r4"),
        (7, "b", -1, "repeated result", 0, ""), (9, "a", 0, "ok", 5, "r5"), (9, "a", 0, "repeated identifier", 6, "r6")]


def test_page_text_keeps_every_row(spark):
    pages = spark.createDataFrame([(1, None, None), (1, "u", "<p>a</p>")], "page_id long, url string, html string")
    assert [(r["text"], r["n_chars"]) for r in html_text.extract_main_text(pages).collect()] == [("", 0), ("a", 1)]
