"""Token alignment against a plain version: both tokenizers on whole texts, all pairs of byte ranges compared."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from functools import reduce

import pytest
import sentencepiece
from tokenizers import Tokenizer

from shoplake.llm import token_alignment as alignment
from shoplake.llm.queries import ALIGNED_VOCABULARIES

# Texts made up for the test.
TEXTS = ["the cat sat on the mat", "", None, " leading  and   trailing ", "naïve façade — 東京都 🙂🙂", "a▁b is not spelled",
         "tab\tand\nline\r\n ends", "<|endoftext|> <s> x's they'll", "the cat sat on the mat", "x" * 300, "  ", "ab" * 40 + " c " + "é" * 90,
         "words of many lengths, unbelievably antidisestablishmentarian; numbers 12345 678 " * 5, "\x00\x1f a\x1fb"]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ALIGNED_VOCABULARIES]


def _plain(texts, paths):
    byte_level = Tokenizer.from_file(paths[0].replace(".tiktoken", ".json"))
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    spelled = {i: t for t, i in alignment.read_ranks(paths[0]).items()}

    def piece_bytes(i):
        p = pieces.id_to_piece(i)
        return bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()

    def spans(ids, to_bytes):
        place = 0
        for i in ids:
            yield i, place, place + len(to_bytes(i))
            place += len(to_bytes(i))

    found = []
    for text in texts:
        a = list(spans(byte_level.encode(" " + text, add_special_tokens=False).ids, spelled.get)) if text else []
        b = list(spans(pieces.encode(text), piece_bytes)) if text else []
        if any(b"".join(f(i) for i, *_ in s) != (" " + (text or "")).encode() for s, f in ((a, spelled.get), (b, piece_bytes))):
            a, b = [], []
        links = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
        groups, start = [], 0
        for end in sorted({x[2] for x in a} & {y[2] for y in b}):
            groups.append("|".join(",".join(str(i) for i, s, _ in side if start <= s < end) for side in (a, b)))
            start = end
        found.append((len(a), len(b), links, groups))
    counts = Counter(pair for *_, links, _ in found for pair in links)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(i, na, nb, len(groups), len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for i, (na, nb, links, groups) in enumerate(found)]


@pytest.mark.parametrize("long_text, pairs", [(1 << 16, 1 << 20), (7, 40)])
def test_alignment_equals_plain_version(spark, paths, monkeypatch, long_text, pairs):
    """Also with nearly every text cut within words, and with counts spread over several passes."""
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, row string, a int")
    aligned = alignment.align_texts(rows, *paths, long_text=long_text)
    digests = alignment.summarize_links(aligned, alignment.count_links(aligned, *paths), *paths, pairs=pairs)
    got = sorted(tuple(r) for r in digests.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                                                  "groups_sha256").collect())
    assert got == _plain(TEXTS, paths)
    assert {r["row"] for r in digests.collect()} == {"x"}


def test_fragments_join_in_any_grouping(paths):
    with open(paths[1], "rb") as file:
        tokens = alignment.TokenPair(alignment.read_ranks(paths[0]), file.read())
    text = TEXTS[12] + "日本語" * 20
    parts = [tokens.fragment(*p) for p in alignment.byte_ranges(text, 11)]
    assert any(p.head_a != p.head_b for p in parts) and any(p.tail_a for p in parts)
    whole = tokens.fragment(text, 0, None)
    assert reduce(lambda f, g: f + g, parts) == whole
    assert reduce(lambda g, f: f + g, reversed(parts)) == whole
    assert alignment.Fragment() + whole == whole == whole + alignment.Fragment()


def test_no_texts_give_no_rows(spark, paths):
    none = spark.createDataFrame([], "doc_id long, text string")
    aligned = alignment.align_texts(none, *paths)
    assert alignment.summarize_links(aligned, alignment.count_links(aligned, *paths), *paths).count() == 0
