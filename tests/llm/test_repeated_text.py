"""Removal of repeated text against a plain version that looks up every string."""

from __future__ import annotations

import random

import pytest

from shoplake.llm.repeated_text import _runs, maximal_repeats, merged, remove_repeated_text


def _plain(rows, length):
    """Rows in the order of their ids, nulls last, then of their bytes."""
    seen, out = set(), []
    for i, text in sorted(((i, (t or "").encode()) for i, t in rows), key=lambda r: (r[0] is None, r[0] or 0, r[1])):
        gone = set()
        for start in range(len(text) - length + 1):
            if text[start:start + length] in seen:
                gone |= set(range(start, start + length))
            seen.add(text[start:start + length])
        spans = sum(p not in gone or p - 1 not in gone for p in gone)
        out.append((i, len(text), spans, bytes(c for p, c in enumerate(text) if p not in gone)))
    return sorted(out, key=str)


def _texts(numbers):
    """Made-up texts with shared passages, exact and near copies, periods and odd characters."""
    word = lambda: "".join(numbers.choices("abcdeé", k=numbers.randrange(1, 6)))
    passages = [" ".join(word() for _ in range(20)) for _ in range(4)]
    texts = [None, "", "short", "ab" * 60, "xab" * 30, "ab" * 60]
    for _ in range(60):
        texts.append(" ".join(numbers.choice([word(), word(), passages[numbers.randrange(4)]]) for _ in range(numbers.randrange(12))))
    for _ in range(30):
        near = list(numbers.choice(texts[6:]))
        if near:
            near[numbers.randrange(len(near))] = "Z"
        texts.append("".join(near))
    return texts


@pytest.mark.parametrize("length, crowded", [(20, 4096), (20, 2), (7, 3), (3, 4096)])
def test_removal_equals_plain_version(spark, length, crowded):
    texts = _texts(random.Random(length))
    rows = list(zip(random.Random(1).sample(range(-500, 500), len(texts)), texts))
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, gram string, doc int").repartition(5)
    got = remove_repeated_text(table, length, crowded=crowded)
    assert sorted(map(tuple, ((r[0], r[1], r[2], bytes(r[3])) for r in got.collect())), key=str) == _plain(rows, length)


def test_repeated_and_null_ids(spark):
    texts = _texts(random.Random(9))[:40]
    rows = [(None if n % 7 == 0 else n % 5, t) for n, t in enumerate(texts)]
    got = remove_repeated_text(spark.createDataFrame(rows, "doc_id long, text string"), 20).collect()
    assert sorted(((r[0], r[1], r[2], bytes(r[3])) for r in got), key=str) == _plain(rows, 20)
    assert remove_repeated_text(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_run_travels_as_four_numbers(spark):
    text = bytes(random.Random(4).choices(b"abcdefgh", k=500))
    runs = _runs(spark.createDataFrame([(7, text), (9, text)], "doc long, text binary").coalesce(1), 100)
    assert [kind for _, kind in runs.dtypes] == ["bigint"] * 4
    places = {7: [], 9: []}
    for r in runs.collect():
        places[r.doc].append((r.place >> 8, r.place >> 1 & 127, r.place & 1))
    for doc, copy in ((7, 0), (9, 1)):
        found = sorted(places[doc])
        assert sum(windows for _, windows, _ in found) == 401 and {c for *_, c in found} == {copy}
        assert all(a + windows == b for (a, windows, _), (b, *_) in zip(found, found[1:]))


def test_maximal_repeats_list_all_places():
    """'banana' twice: 'anana' and 'nana' always follow the same byte, so only 'banana', 'ana' and 'a' are maximal."""
    runs = [(b"banana", 6), (b"xbanana", 7)]
    found = {(runs[places[0][0]][0][places[0][1]:][:size], len(places)) for size, places in maximal_repeats(runs, 1)}
    assert found == {(b"banana", 2), (b"ana", 4), (b"a", 6)}
    assert merged([(5, 9), (1, 3), (3, 4), (6, 7)]) == [(1, 4), (5, 9)]
