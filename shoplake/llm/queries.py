"""One function per query: (spark, source_dir) -> DataFrame over the corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..sources.tables import table_path
from . import (byte_bpe, html_text, language, mixing, repeated_text, simhash, token_alignment, toxicity, url_rules,
               vector_graph, winnowing)
from .folds import held_out, small_if_measured
from .tables import stored

# Rank file of the multilingual byte-level vocabulary, in the tokenizer folder.
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Files of the two vocabularies that are aligned: ranks of byte-level tokens, and a SentencePiece model.
ALIGNED_VOCABULARIES = ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")
# A document counts as toxic from this score on.
TOXIC = 0.3
# Sources in the order of their names take these weights in turn; the mix has 1.5 times the corpus's words.
WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_COPIES = 2
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest id of its group of near duplicates."""
    return simhash.simhash_groups(_read(spark, source_dir, "documents"), shingle=4, max_bits=4)


def source_targets(documents: DataFrame) -> list[tuple[str | None, int, float]]:
    """(source, size, target): words each source has and should give, from (source, size) rows."""
    sizes = {r["source"]: r["size"] for r in documents.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: WEIGHTS[i % len(WEIGHTS)] for i, s in enumerate(order)}
    targets = mixing.share_targets(sizes, weights, MIX_SHARE * sum(sizes.values()), MAX_COPIES)
    return [(s, sizes[s], targets[s]) for s in order]


def mixed_documents(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """(id, size, source, source_size, target, copies) for every (id, size, source) row."""
    targets = source_targets(documents)
    mixed = mixing.mix_sources(documents.withColumn("sources", F.array("source")),
                               {s: target for s, _, target in targets}, MAX_COPIES)
    known = spark.createDataFrame(targets, "of string, source_size long, target double")
    return mixed.join(small_if_measured(known), F.col("source").eqNullSafe(F.col("of"))).drop("of", "sources")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words a mix of the sources takes of each document, whole documents up to twice."""
    sizes = stored(_read(spark, source_dir, "documents").select(
        F.col("doc_id").alias("id"), mixing.word_count(F.col("text")).alias("size"), "source"), "document_sizes")
    return mixed_documents(spark, sizes).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Winnowed fingerprints of every text and an edited copy, and how alike neighbouring texts are."""
    return winnowing.compare_with_edits(_read(spark, source_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every vector with its links at a cosine of 0.95 or more and the smallest id of its group."""
    return vector_graph.embedding_links(_read(spark, source_dir, "embeddings"), 0.95)


def tokenized_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of every text, and digests of its token ids and of what they decode to."""
    return tokenize(_read(spark, source_dir, "documents"), tokenizer_dir)


def tokenize(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    ranks = byte_bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
    return byte_bpe.round_trip(documents, ranks)


def aligned_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies align in every text, and how common the linked pairs are in all texts."""
    paths = [os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name) for name in ALIGNED_VOCABULARIES]
    texts = _read(spark, source_dir, "documents").select("doc_id", "text")
    aligned = stored(token_alignment.align_texts(texts, *paths), "aligned_tokens", compression="zstd")
    return token_alignment.summarize_links(aligned, token_alignment.count_links(aligned, *paths), *paths).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the passages of 100 bytes or more that occur earlier."""
    kept = repeated_text.remove_repeated_text(_read(spark, source_dir, "documents"), length=100)
    return kept.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_model(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What words say about toxicity, learned from the labelled documents that are not held out."""
    return toxicity.learn_toxic_words(documents, labels.filter(~held_out(F.col("doc_id"))))


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether it counts as toxic."""
    documents = _read(spark, source_dir, "documents")
    scored = toxicity.add_toxicity(documents.select("doc_id", "text"),
                                   toxicity_model(documents, _read(spark, source_dir, "labels")))
    return (scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score")
                     .withColumn("predicted", (F.col("score") >= TOXIC).cast("int")))


def language_model(documents: DataFrame) -> language.LanguageModel | None:
    """Letter statistics of the languages of the documents that are not held out."""
    return language.learn_languages(documents.filter(~held_out(F.col("doc_id"))))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, with the share of its letters and the spans of each language."""
    documents = _read(spark, source_dir, "documents")
    found = language.language_of(spark, language_model(documents))("text")
    return (documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found"))
                     .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans"))


def page_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article text of every web page."""
    return html_text.extract_main_text(_read(spark, source_dir, "pages"))


def page_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the rule list allows or blocks each page's URL, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_read(spark, source_dir, "pages"), rules)
