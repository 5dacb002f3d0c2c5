"""Languages of a text, word by word: script ranges, letter-group scores and a Viterbi path.

The script of a word leaves the languages that are written in it.  Each
language scores the word by its groups of three letters.  The best path over
all words, where each change of language costs a penalty, labels the spans of
a mixed text; the language with the most letters is the text's own.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from .tables import bound_batches, map_batches, release_memory, text_groups

UNKNOWN = "und"
BUCKETS = 1 << 16
# Cost of a change of language, in units of log-likelihood.
SWITCH = 12.0
# A language is written in a script if this share of its training words is.
SCRIPT_SHARE = 0.01
# Documents per language to learn from, about; the others change the letter statistics little.
SAMPLE = 2_000
# Distinct words whose scores a task keeps at a time, and characters it works on at a time.
_KEPT_WORDS = 300_000
_CHARACTERS = 2_000_000
_WORD = re.compile(r"[^\W\d_]+")

# First and last code point of the letters of each script.
SCRIPTS = {
    "latin": [(0x0041, 0x024F), (0x1E00, 0x1EFF)],
    "greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x052F)],
    "armenian": [(0x0530, 0x058F)],
    "hebrew": [(0x0590, 0x05FF)],
    "arabic": [(0x0600, 0x06FF), (0x0750, 0x077F)],
    "devanagari": [(0x0900, 0x097F)],
    "bengali": [(0x0980, 0x09FF)],
    "tamil": [(0x0B80, 0x0BFF)],
    "thai": [(0x0E00, 0x0E7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x9FFF)],
}


_RANGES = sorted((a, b, i) for i, ranges in enumerate(SCRIPTS.values()) for a, b in ranges)
_FIRST, _LAST, _SCRIPT = (np.array(x) for x in zip(*_RANGES))
OTHER = len(SCRIPTS)


def scripts_of(words: list[str]) -> np.ndarray:
    """Number of the script of each word's first letter; ``OTHER`` outside the listed ranges."""
    codes = np.fromiter((ord(w[0]) for w in words), np.int64, len(words))
    at = np.searchsorted(_FIRST, codes, "right") - 1
    return np.where((at >= 0) & (codes <= _LAST[at]), _SCRIPT[at], OTHER)


def letter_groups(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all groups of three letters, and where each word's begin.

    Each word has a space at either end, so one of n letters has n groups.
    """
    text = " " + " ".join(words) + " "
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    groups = (codes[:-2] * 1_000_003 + codes[1:-1] * 8_191 + codes[2:] * 131) % 2_147_483_647 % BUCKETS
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return groups[codes[1:-1] != 32], np.cumsum(lengths) - lengths


class LanguageModel:
    """Scores of words by language, from counts of letter groups and of the scripts of words."""

    def __init__(self, languages: list[str], groups: np.ndarray, scripts: np.ndarray):
        self.languages = languages
        self.scores = np.log((groups + 0.1) / (groups.sum(0) + 0.1 * BUCKETS)).astype(np.float32)
        self.written_in = (scripts > 0) & (scripts >= SCRIPT_SHARE * scripts.sum(0))

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-likelihood of each word in each language, less the best; out of reach in languages of other scripts."""
        groups, starts = letter_groups(words)
        scores = np.add.reduceat(self.scores[groups], starts, axis=0)
        fits = self.written_in[scripts_of(words)]
        scores = np.where(fits | ~fits.any(1, keepdims=True), scores, scores - 1e6)
        return scores - scores.max(1, keepdims=True)


def best_path(scores: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The language of each word on the path of greatest score, where each change costs ``switch``.

    First the best single language is tried.  If no stretch of words gains
    more than half of ``switch`` in another one, no path with changes is
    better: one of two or more stretches has at most twice as many as changes.
    """
    main = int(scores.sum(0).argmax())
    gains = np.cumsum(np.vstack([np.zeros(scores.shape[1]), scores - scores[:, [main]]]), 0)
    if (gains - np.minimum.accumulate(gains, 0)).max() <= switch / 2:
        return np.full(len(scores), main)
    # Plain numbers: with few languages, this is faster than an array step for each word.
    rows = scores.tolist()
    total, steps = rows[0], []
    for row in rows[1:]:
        best = max(total)
        top, moved = total.index(best), best - switch
        steps.append([top if moved > t else k for k, t in enumerate(total)])
        total = [(moved if moved > t else t) + s for t, s in zip(total, row)]
    path = [total.index(max(total))]
    for came_from in reversed(steps):
        path.append(came_from[path[-1]])
    return np.array(path[::-1])


def learn_languages(documents: DataFrame, text_column: str = "text", lang_column: str = "lang",
                    sample: int = SAMPLE) -> LanguageModel | None:
    """A model from about ``sample`` documents of each language, chosen by a hash of their text.

    Rows without a text or a language are left out; without any other, there is no model.
    """
    rows = documents.select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang")).filter(
        "text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.element_at(F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, sample / n))), F.col("lang"))
    chosen = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)

    languages = sorted(sizes)

    def start():
        def compute(batch):
            counts = np.zeros((len(languages), BUCKETS + OTHER + 1), np.int64)
            for lang, text in zip(batch["lang"], batch["text"]):
                if words := _WORD.findall(text.lower()):
                    row = counts[languages.index(lang)]
                    row[:BUCKETS] += np.bincount(letter_groups(words)[0], minlength=BUCKETS)
                    row[BUCKETS:] += np.bincount(scripts_of(words), minlength=OTHER + 1)
            lang, place = np.nonzero(counts)
            return {"lang": lang, "place": place, "n": counts[lang, place]}
        return compute

    counts = np.zeros((BUCKETS + OTHER + 1, len(languages)))
    for r in map_batches(chosen, start, "lang int, place int, n long").groupBy("lang", "place").agg(F.sum("n").alias("n")).collect():
        counts[r["place"], r["lang"]] = r["n"]
    return LanguageModel(languages, counts[:BUCKETS], counts[BUCKETS:])


def _words(text: str) -> list[str]:
    """The words of a text; none if all are number signs, such as those for one half, which the pattern takes for letters."""
    words = _WORD.findall(text.lower())
    return words if any(c.isalpha() for w in words for c in w) else []


class Identifier:
    """Labels texts with a model, and keeps the scores of the words it has met."""

    def __init__(self, model: LanguageModel | None):
        self.model, self.places = model, {}
        self.table = np.empty((0, len(model.languages) if model else 0), np.float32)

    def label_all(self, texts: list[str | None]) -> list[dict]:
        words = [_words(t or "") if self.model else [] for t in texts]
        if len(self.places) > _KEPT_WORDS:
            self.places, self.table = {}, self.table[:0]
        if new := list({w for own in words for w in own}.difference(self.places)):
            self.places.update(zip(new, range(len(self.table), len(self.table) + len(new))))
            self.table = np.vstack([self.table, self.model.word_scores(new)])
        return [self._label(own) for own in words]

    def _label(self, words: list[str]) -> dict:
        if not words:
            return {"lang": UNKNOWN, "score": 0.0, "spans": []}
        path = best_path(self.table[np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))])
        names = self.model.languages
        letters = np.bincount(path, np.fromiter(map(len, words), float, len(words)), len(names))
        best = int(letters.argmax())
        starts = np.flatnonzero(np.diff(path, prepend=-1)).tolist()
        spans = [{"lang": names[path[a]], "first_word": a, "n_words": b - a}
                 for a, b in zip(starts, [*starts[1:], len(path)])]
        return {"lang": names[best], "score": float(letters[best] / letters.sum()), "spans": spans}


def language_of(spark: SparkSession, model: LanguageModel | None) -> Callable[[Column], Column]:
    """A function of a text column that gives (lang, score, spans) of each text.

    ``spans`` lists (lang, first_word, n_words) in text order.  ``lang`` is
    the language with the most letters, ``score`` its share of them.  Null
    texts and texts without a letter are ``und`` with score 0 and no spans.
    """
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(model)
    result = "struct<lang: string, score: double, spans: array<struct<lang: string, first_word: int, n_words: int>>>"
    kind = to_arrow_type(DataType.fromDDL(result))

    @F.arrow_udf(result)
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()
        identifier = Identifier(shared.value)
        for texts in batches:
            yield pa.array([x for some in text_groups(texts.to_pylist(), _CHARACTERS) for x in identifier.label_all(some)], kind)
        del identifier
        release_memory()

    return identify
