"""Operators on single texts, checked against plain versions and exact round trips."""

from __future__ import annotations

import os
import random
from itertools import combinations, product

import numpy as np
import pytest
import tiktoken

from shoplake.llm import byte_bpe, language, tool_calls, winnowing
from shoplake.llm.html_text import SURGE, WINDOW, main_text, text_stretch
from shoplake.llm.mixing import route_words, share_targets
from shoplake.llm.simhash import fingerprint, position_triples

ODD_TEXTS = [None, "", " ", "\n", "a", "a b", "x  y \n z", "tab\tend ", "é" * 90, "=" * 700, "ab" * 300, "中文字" * 60, "0" * 300 + "a"]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_tokens_equal_those_of_a_known_tokenizer(ranks):
    known = tiktoken.Encoding("known", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(5)
    texts = ODD_TEXTS + ["".join(draw.choice(letters) for _ in range(draw.randint(1, 400)))
                         for letters in ("ab", "the nd,. ", "ащитнко", "=-* \n") for _ in range(10)]
    tokenizer = byte_bpe.Tokenizer(ranks)
    ids = tokenizer.encode_all(texts)
    assert [i.tolist() for i in ids] == [known.encode_ordinary(t or "") for t in texts]
    assert [b.decode() for b in tokenizer.decode_all(ids)] == [t or "" for t in texts]


def test_any_four_positions_hold_a_triple():
    triples = [set(t) for t in position_triples()]
    assert all(any(t <= set(four) for t in triples) for four in combinations(range(8), 4))


def test_fingerprint_of_texts_with_few_words():
    assert fingerprint(None, 4) == fingerprint(" \t\n", 4) == 0
    assert fingerprint("One two", 4) == fingerprint("  one\ntwo ", 4) != fingerprint("two one", 4)


def test_winnowing_finds_shared_passages_and_positions():
    draw = random.Random(1)
    word = lambda n: "".join(draw.choice("abcdefgh ") for _ in range(n))
    shared = word(winnowing.GRAM + winnowing.WINDOW - 1)
    a, b = winnowing.winnow(word(200) + shared + word(90)), winnowing.winnow(word(57) + shared)
    assert set(a.hashes.tolist()) & set(b.hashes.tolist())
    text = word(500)
    hashes = winnowing._rolling_hashes(np.array([ord(c) for c in text], np.uint64)).tolist()
    chosen = set()
    for i in range(len(hashes) - winnowing.WINDOW + 1):
        window = hashes[i:i + winnowing.WINDOW]
        chosen.add(i + max(k for k, h in enumerate(window) if h == min(window)))
    assert winnowing.winnow(text).positions.tolist() == sorted(chosen)
    assert winnowing.winnow("aaaa" * 20).positions[-1] == 80 - winnowing.GRAM
    assert winnowing.likeness(winnowing.winnow(None), winnowing.winnow("")) == 1.0


def test_best_language_path_is_the_best_of_all():
    numbers = np.random.default_rng(2)
    for _ in range(30):
        scores = -numbers.exponential(2, (6, 3))
        value = lambda path: sum(scores[i, k] for i, k in enumerate(path)) - 2.5 * sum(a != b for a, b in zip(path, path[1:]))
        best = max(value(p) for p in product(range(3), repeat=6))
        assert value(language.best_path(scores, 2.5).tolist()) == pytest.approx(best)


def test_main_text_leaves_out_what_is_not_the_article():
    page = ("<html><head><title>T</title></head><body><nav><a href='/'>Home</a></nav><div class='ad'>Buy now</div>"
            "<article><h1>News &amp; more</h1><p>First <b>bold</b><br>line<script>var x='</p>'</script><p>Second"
            "<div class='comments'><p>A reader says much much more than the article does</p></div></article>"
            "<footer>Imprint</footer></body>")
    assert main_text(page) == "News & more First bold line Second"
    assert main_text("<ul><li><a>Menu</a><li><a>Other</a></ul><div></div><p>Some text</p><p>More</p>") == "Some text More"
    assert main_text(None) == main_text("") == main_text("<p") == ""


@pytest.mark.parametrize("box", ["<div class='ad'>Buy now</div>", "<form>Your name</form>", "<aside>News by mail</aside><nav>Top</nav>"])
def test_main_text_goes_on_after_what_is_taken_out(box):
    menu = "<div>A slogan</div><nav><a href='/'>Home</a></nav>"
    assert main_text(f"<body>{menu}<div><p>First part{box}<p>Second, longer part</div><footer>Imprint</footer>") == "First part Second, longer part"
    assert main_text(f"<body>{menu}<div><div>First part</div>{box}<ul><li>Second</ul></div>") == "First part Second"


@pytest.mark.parametrize("tag", ["main", "div"])
def test_a_teaser_is_not_the_main_text(tag):
    teasers = "<div><article>Read this</article><article>And that</article></div>"
    assert "The real text of this page" in main_text(f"<body><{tag}><p>The real text of this page</p></{tag}>{teasers}")
    assert main_text(f"<body><article>The real text</article>{teasers}") == "The real text"


@pytest.mark.parametrize("name", ["has-sidebar", "post comments-open", "with-banner", "content no-ads", "share-price-report", "sidebar"])
def test_names_of_boxes_do_not_take_the_article(name):
    article = "<h1>Title</h1><p>The text of the article</p>"
    assert main_text(f"<body><nav>Top</nav><div class='{name}'><article>{article}</article></div>") == "Title The text of the article"
    assert main_text(f"<body><nav>Top</nav><article class='{name}'>{article}</article>") == "Title The text of the article"
    assert main_text(f"<body><p>Intro</p><section id=\"{name}\">{article}</section>").endswith("Title The text of the article")


def test_menus_and_footers_without_telling_names_go():
    text = "A paragraph of some length, as articles have them. " * 4
    page = (f"<div>Home</div><div>Products</div><div><h1>Title</h1><p>{text}</p><p>Short.</p><div>{text}</div><p>End.</p></div>"
            "<div>© 2020 Example. All rights reserved.</div><p>Copyright Example</p><div><a href='/'>Imprint</a></div>")
    assert main_text(page) == " ".join(["Title", text.strip(), "Short.", text.strip(), "End."])


def test_stretch_of_most_text_equals_a_plain_search():
    draw = random.Random(8)
    for _ in range(500):
        weights = [draw.choice([-5, 0, 0, 0, 3, 20, 300]) for _ in range(draw.randint(0, 25))]
        firm = [draw.random() < 0.3 for _ in weights]
        held = [max(w, 0) for w in weights]
        fullest = max((sum(held[i:i + WINDOW]) for i in range(len(held))), default=0)
        # Every stretch between two lines with text that has no window without text.
        stretches = [(i, j) for i in range(len(held)) for j in range(i + 1, len(held) + 1) if held[i] and held[j - 1]
                     and all(any(held[k:k + WINDOW]) for k in range(i, j - WINDOW + 1))]
        stretches = [(i, j) for i, j in stretches if max(sum(held[k:k + WINDOW]) for k in range(i, j)) >= min(SURGE, fullest / 4)]
        i, j = max(stretches, key=lambda s: (sum(held[slice(*s)]), -s[0]), default=(0, 0))
        kept = [k for k in range(i, j) if held[k] and (firm[k] or held[k] >= min(SURGE, fullest / 4))]
        assert text_stretch(weights, firm) == ((kept[0], kept[-1] + 1) if kept else (i, j))


def test_mix_targets_and_routes():
    assert share_targets({"a": 10, "b": 100}, {"a": 3, "b": 1}, 80, 2) == {"a": 20.0, "b": 60.0}
    # Documents of both sources fill the quota that the others leave, before anything is repeated.
    taken = route_words({("a",): 10, ("a", "b"): 10, ("b",): 10}, {"a": 18, "b": 12}, 2)
    assert sum(taken.values()) == 30 and max(taken.values()) == 10


def test_arguments_are_checked_against_schemas():
    schema = {"type": "object", "required": ["n"], "properties": {"n": {"type": "integer"}}, "additionalProperties": False}
    call = lambda arguments: tool_calls.format_call("f", arguments, "1", "r", True, {"f": schema})
    assert call('{"n": 1}') == ("ok", '{"tool_call":{"arguments":{"n":1},"id":"1","name":"f"},"tool_result":{"content":"r","id":"1"}}')
    assert [call(a)[0] for a in ('{"n": true}', "{}", '{"n": 1, "m": 2}', "{", None, '{"n": NaN}')] == [
        "arguments.n is not of type integer", "arguments.n is missing", "arguments.m is unknown"] + ["arguments are not JSON"] * 3
