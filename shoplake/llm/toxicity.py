"""Toxic text by the likelihoods of two Kneser-Ney word models, one of toxic and one of ordinary text.

As Kneser-Ney smoothing has it, a word counts by the number of different
words it follows, so a passage that is copied many times counts once.  A
discount is taken from each count, and what it frees is spread over the
shared counts of both classes; a rare word therefore says little about
either.  The likelihoods of the two models are compared word by word.

Every word is counted by itself in a Spark table, which grows with the text.
Scoring needs only the words that speak for toxicity: a small table of them is
broadcast, a large one joined.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .folds import BROADCAST_BYTES, small_if_measured
from .tables import bound_batches, map_batches, stored

DISCOUNT = 3.0
# Log-likelihood ratio a word must exceed to count; below it lies what chance does to ordinary words.
MARGIN = 2.0
# Evidence at which the score is one half.
HALF_SCORE = 0.45
_WORD = re.compile(r"[^\W\d_]+")


# Memory that a word of the broadcast table takes besides its letters.
_ENTRY_BYTES = 150


def words_of(text: str | None) -> list[str]:
    """The words of a text, in order: runs of letters, in lower case."""
    return _WORD.findall((text or "").lower())


def learn_toxic_words(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      label_column: str = "toxic") -> DataFrame:
    """(word, evidence): how far each word's log-likelihood ratio exceeds ``MARGIN``, if it does.

    Every labelled row with a text is counted.  Without rows of both classes
    there is no evidence, and every text scores 0.
    """
    known = labels.filter(F.col(label_column).isin(0, 1)).groupBy(F.col(id_column).alias("id")).agg(
        F.max(label_column).cast("int").alias("toxic"))
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).filter("text is not null")
    labelled = texts.join(small_if_measured(known), "id").select("toxic", "text")

    def start():
        def compute(rows):
            numbers, pairs = {"": 0}, []
            for toxic, text in zip(rows["toxic"], rows["text"]):
                found = words_of(text)
                words = np.fromiter((numbers.setdefault(w, len(numbers)) for w in found), np.int64, len(found))
                before = np.concatenate(([0], words[:-1]))[:len(words)]
                pairs.append(np.unique((before << 32 | words) * 2 + toxic))
            pairs = np.unique(np.concatenate(pairs))
            names = np.array(list(numbers), object)
            return {"toxic": pairs % 2, "word": names[pairs // 2 % (1 << 32)], "before": names[pairs >> 33]}
        return compute

    pairs = (map_batches(labelled, start, "toxic int, word string, before string")
             .select("toxic", "word", F.xxhash64("before").alias("before")).distinct())
    counts = stored(pairs.groupBy("word").agg(F.count_if(F.col("toxic") == 0).alias("ordinary"),
                                              F.count_if(F.col("toxic") == 1).alias("toxic")), "word_counts")
    freed = lambda name: F.sum(F.least(F.col(name), F.lit(DISCOUNT)))
    totals = counts.agg(F.count("*").alias("words"), F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"),
                        freed("ordinary").alias("freed_ordinary"), freed("toxic").alias("freed_toxic")).first()
    if not totals["ordinary"] or not totals["toxic"]:
        return counts.select("word", F.lit(0.0).alias("evidence")).limit(0)
    both = totals["ordinary"] + totals["toxic"]
    shared = (F.col("ordinary") + F.col("toxic") + 0.5) / (both + 0.5 * totals["words"])

    def likelihood(name):
        return (F.greatest(F.col(name) - DISCOUNT, F.lit(0.0)) + totals[f"freed_{name}"] * shared) / totals[name]

    evidence = F.log(likelihood("toxic") / likelihood("ordinary")) - MARGIN
    return stored(counts.select("word", evidence.alias("evidence")).filter("evidence > 0"), "toxic_words")


def _score(found: float, words: int) -> float:
    """What chance adds to a sum of words grows with the root of their number, so the sum is divided by it."""
    found /= max(1, words) ** 0.5
    return found / (found + HALF_SCORE)


def add_toxicity(documents: DataFrame, evidence: DataFrame, text_column: str = "text", name: str = "score",
                 broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Add the score of each text, from 0 to 1; only the text decides.

    It is the text's evidence over the square root of its number of words.
    One clear expression among some 250 words scores about 0.3.  Texts without
    words score 0.  Evidence above ``broadcast_bytes`` is joined word by word.
    """
    size = evidence.agg(F.sum(F.octet_length("word") + _ENTRY_BYTES)).first()[0] or 0
    if size > broadcast_bytes:
        return _join_toxicity(documents, evidence, text_column, name)
    bound_batches(documents.sparkSession)
    model = documents.sparkSession.sparkContext.broadcast({r["word"]: r["evidence"] for r in evidence.collect()})

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        known = model.value
        found = (words_of(t) for t in texts.to_pylist())
        return pa.array([_score(sum(known[w] for w in words if w in known), len(words)) for words in found], pa.float64())

    return documents.withColumn(name, score(text_column))


def _join_toxicity(documents: DataFrame, evidence: DataFrame, text_column: str, name: str) -> DataFrame:
    """The same scores by a join of each different text's words with their evidence."""
    key = F.sha2(F.col(text_column), 256)

    def start():
        def compute(rows):
            made = {"__text_key": [], "word": [], "times": [], "words": []}
            for text_key, text in zip(rows["__text_key"], rows["text"]):
                words = words_of(text)
                different, times = np.unique(np.array(words, object), return_counts=True)
                made["__text_key"] += [text_key] * len(different)
                made["word"] += different.tolist()
                made["times"] += times.tolist()
                made["words"] += [len(words)] * len(different)
            return made
        return compute

    texts = documents.select(key.alias("__text_key"), F.col(text_column).alias("text")).filter("text is not null")
    words = map_batches(texts, start, "__text_key string, word string, times long, words long").distinct()
    share = (words.join(evidence, "word").groupBy("__text_key")
             .agg((F.sum(F.col("times") * F.col("evidence")) / F.sqrt(F.max("words"))).alias("__found")))
    return (documents.withColumn("__text_key", key).join(share, "__text_key", "left")
                     .withColumn(name, F.coalesce(F.col("__found") / (F.col("__found") + HALF_SCORE), F.lit(0.0)))
                     .drop("__text_key", "__found"))
