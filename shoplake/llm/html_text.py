"""Main text of web pages by the distribution of text over their lines.

Markup is stripped into lines, one per block.  The length of each line's text,
less that of its links, is summed over a sliding window of lines.  The sum
surges where an article begins and dives to zero where it ends; menus, link
lists and removed elements hold nothing that counts.  Of all such stretches the
one with the most text is kept.  Its edges are cut back to the first and last
line that belong to it: short lines there, such as menu entries without links
or a copyright notice, only share a window with the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame, functions as F

from .tables import map_batches

# Lines in the sliding window; as many empty lines in a row end a stretch.
WINDOW = 3
# Characters that a window holds at a surge, or a quarter of the fullest window if that is less.
SURGE = 80

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|textarea|title|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>"
    r"|</?[a-z!?][^>]*(?:>|\Z)", re.S | re.I)
_SPACE = re.compile(r"\s+")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)

# Elements that never hold main text.
_ASIDE_TAGS = frozenset("head nav footer aside form button select dialog menu".split())
# Classes, ids and roles of such elements, as whole names.
_ASIDE_NAMES = frozenset("""
    ad ads advert adverts advertisement advertising sponsored sponsor promo promotion
    nav navbar navigation menu breadcrumb breadcrumbs sidebar aside complementary
    footer contentinfo masthead notice notices cookie cookies consent banner popup modal
    comment comments discussion replies share sharing social related recommended newsletter subscribe
    login signup pagination site-header site-footer site-nav main-nav nav-menu cookie-notice cookie-banner
    ad-slot ad-container comment-list comments-area related-posts related-articles share-buttons social-links
    newsletter-signup""".split())
# Elements that a page's own text has, so that a box with most of the text and one of these is no aside.
_HEAD_TAGS = frozenset(["h1", "main"])
_VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCK_TAGS = frozenset("""
    address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6
    header hr html li main ol p pre section summary table tbody td tfoot th thead tr ul""".split())
# Blocks of running text and its headings.
_TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
_COPYRIGHT = re.compile(r"©|\(c\)|copyright\b", re.I)
# Blocks that hold other blocks; the rest are text blocks of the one around them.
_BOX_TAGS = frozenset("html body main article section div center td th".split())


def main_text(page: str | None) -> str:
    """The article of a page: its blocks in page order, joined by one space; empty if there is none.

    Character references are decoded, and white space within a block is one space.
    """
    lines = _lines(page or "")
    begin, end = text_stretch([len(text) - linked for text, linked, _ in lines], [firm for _, _, firm in lines])
    return " ".join(text for text, _, _ in lines[begin:end] if text)


def text_stretch(weights: list[int], firm: list[bool]) -> tuple[int, int]:
    """First line and end of the stretch with the most text.

    ``weights`` are text lengths; those below zero count as zero.  ``firm``
    lines, running text and headings, stay at the edges however short they are.
    Of equal stretches the first is chosen; without text it is empty.
    """
    weights = [max(w, 0) for w in weights]
    before = [0, *accumulate(weights)]
    # One sum for each place of a window that overlaps the lines.
    sums = [before[min(i + WINDOW, len(weights))] - before[max(i, 0)] for i in range(1 - WINDOW, len(weights) + 1)]
    surge = min(SURGE, max(sums, default=0) / 4)
    best, most, begin = (0, 0), 0, None
    for last, (total, following) in enumerate(zip(sums, sums[1:])):
        if total and begin is None:
            # The first window with text ends with its first line.
            begin, fullest = last, 0
        if begin is None:
            continue
        fullest = max(fullest, total)
        if not following:
            # The last window with text begins with its last line.
            first, end = begin, last - WINDOW + 2
            held, begin = before[end] - before[first], None
            if held > most and fullest >= surge:
                best, most = (first, end), held
    first, end = best
    kept = [i for i in range(first, end) if weights[i] and (firm[i] or weights[i] >= surge)]
    return (kept[0], kept[-1] + 1) if kept else best


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether the element never holds main text."""
    return tag in _ASIDE_TAGS or tag == "header" and not in_article or bool(attributes and _HIDDEN.search(attributes))


def _has_aside_name(tag: str, attributes: str) -> bool:
    if tag in ("html", "body", "main") or not attributes:
        return False
    return any(name in _ASIDE_NAMES for m in _NAMES.finditer(attributes) for name in m[1].strip("\"'").lower().split())


class _Layout:
    """Lengths and headings up to each token, to compare an element with its page."""

    def __init__(self, tokens: list[re.Match]):
        self.length = [0, *accumulate(b.start() - a.end() for a, b in pairwise(tokens))]
        self.heads = [0, *accumulate(not m[2] and (m[3] or "").lower() in _HEAD_TAGS for m in tokens)]

    def holds_main_text(self, begin: int, end: int) -> bool:
        """Whether the element after token ``begin - 1`` has most of the text, and a heading if the page has one."""
        inside = self.length[end - 1] - self.length[begin - 1]
        return 2 * inside > self.length[-1] and (not self.heads[-1] or self.heads[end] > self.heads[begin])


def _lines(page: str) -> list[tuple[str, int, bool]]:
    """(text, length of its links, whether it is running text or a heading) per block; ``WINDOW`` empty lines stand for what divides the text.

    If one article, or else one main part, has at least as much unlinked text
    as there is outside of such elements, only lines within them have text,
    and neither links nor what is taken out there divides it.
    """
    tokens = list(_TOKEN.finditer(page))
    layout = _Layout(tokens)
    opened = {m[3].lower() for m in tokens if m[3] and not m[2]}
    for root in ("article", "main"):
        if root in opened:
            lines, most, outside = _lines_within(page, tokens, layout, root)
            if most >= outside:
                return lines
    return _lines_within(page, tokens, layout, None)[0]


def _lines_within(page: str, tokens: list[re.Match], layout: _Layout,
                  root: str | None) -> tuple[list[tuple[str, int, bool]], int, int]:
    """The lines, and the unlinked text of the ``root`` element with the most of it and of all outside.

    Without a root, what is taken out divides the text, unless it lies between text blocks of one parent.
    """
    lines: list[tuple[str, int, bool]] = []
    parts: list[str] = []
    linked = depth = in_link = at = i = held = most = outside = 0
    # Open boxes by tag and place, how many of each tag, and whether a text block is open in the last.
    boxes, open_boxes, in_block, in_text = [("", -1)], Counter(), False, False
    # Parents of the last text, and of what was taken out since.
    parents: set[int] = set()
    removed: set[int] = set()

    def end_line():
        nonlocal linked, held, outside, parents
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        unlinked = len(text) - min(len(text), linked)
        if depth:
            held += unlinked
        else:
            outside += unlinked
        if text and not root:
            now = {place for _, place in boxes[-1 if in_block else -2:]}
            if not removed <= parents & now:
                lines.extend([("", 0, False)] * WINDOW)
            removed.clear()
            parents = now
        if text and (depth or not root):
            firm = depth > 0 or in_text and not _COPYRIGHT.match(text)
            lines.append((text, 0 if depth else min(len(text), linked), firm))
        elif text:
            lines.append(("", 0, False))
        parts.clear()
        linked = 0

    while i < len(tokens):
        m = tokens[i]
        piece = page[at:m.start()]
        parts.append(piece)
        linked += len(piece.strip()) if in_link else 0
        at, i = m.end(), i + 1
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if not m[2] and tag not in _VOID_TAGS and ((aside := _is_aside(tag, m[4], depth > 0)) or _has_aside_name(tag, m[4])):
            after = _after_element(tokens, i, tag, root, len(page))
            if aside or not layout.holds_main_text(i, after[0]):
                end_line()
                i, at = after
                removed.add(boxes[-1][1])
                continue
        if tag == "a":
            in_link = not m[2]
        elif tag == "br":
            parts.append(" ")
        elif tag == root:
            end_line()
            before, depth = depth, max(0, depth + (-1 if m[2] else 1))
            if not depth:
                most, held = max(most, held), 0
            if not before or not depth:
                lines.extend([("", 0, False)] * WINDOW)
        elif tag in _BLOCK_TAGS:
            end_line()
            in_block = not m[2] and tag not in _BOX_TAGS
            in_text = not m[2] and tag in _TEXT_TAGS
            if tag in _BOX_TAGS and not m[2]:
                boxes.append((tag, at))
                open_boxes[tag] += 1
            elif open_boxes[tag]:
                closed = ""
                while closed != tag:
                    closed = boxes.pop()[0]
                    open_boxes[closed] -= 1
    parts.append(page[at:])
    end_line()
    return lines, max(most, held), outside


def _after_element(tokens: list[re.Match], i: int, tag: str, root: str | None, length: int) -> tuple[int, int]:
    """Where to go on after the element that opened before token ``i``: a token and a place in the page.

    An element that is never closed ends before the next article, or with the page.
    """
    depth = 1
    for k in range(i, len(tokens)):
        if (tokens[k][3] or "").lower() == tag:
            depth += -1 if tokens[k][2] else 1
            if not depth:
                return k + 1, tokens[k].end()
    for k in range(i, len(tokens)):
        if root and not tokens[k][2] and (tokens[k][3] or "").lower() == root:
            return k, tokens[k].start()
    return len(tokens), length


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                      html_column: str = "html") -> DataFrame:
    """(id, url, text, n_chars) for every row of ``pages``; a null page has an empty text."""
    def start():
        def compute(rows):
            texts = [main_text(h) for h in rows["html"]]
            return {"id": rows["id"], "url": rows["url"], "text": texts, "n_chars": [len(t) for t in texts]}
        return compute

    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
    id_type = rows.schema["id"].dataType.simpleString()
    return (map_batches(rows, start, f"id {id_type}, url string, text string, n_chars long")
            .select(F.col("id").alias(id_column), F.col("url").alias(url_column), "text", "n_chars"))
