"""Prepare a training corpus: identify languages, drop toxic and duplicate documents, mix sources, tokenize.

Each stage takes the documents that the one before it kept and returns those
it keeps, with the same columns; the last returns token counts and digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplake.llm import language, mixing, queries, simhash, toxicity
from shoplake.llm.tables import stored
from shoplake.sources.tables import table_path


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: those that are null or have no letter."""
    found = language.language_of(spark, queries.language_model(docs))("text")
    return docs.filter(found["lang"] != language.UNKNOWN)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    scored = toxicity.add_toxicity(docs, queries.toxicity_model(docs, labels), name="__toxicity")
    return scored.filter(F.col("__toxicity") < queries.TOXIC).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows that repeat an id count as one document, of which one row stays.
    Rows without an id stay, since no group can name them.
    """
    groups = stored(simhash.simhash_groups(docs, shingle=4, max_bits=4).groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.min("component_id").alias("component_id")), "near_duplicates")
    dropped = groups.filter("doc_id != component_id").select("doc_id")
    repeated = groups.filter("doc_id = component_id and rows > 1").select("doc_id")
    kept = docs.join(dropped, "doc_id", "left_anti")
    if repeated.isEmpty():
        return kept.select(docs.columns)
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once.select(docs.columns))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of the sources does: not at all, once or twice."""
    sizes = stored(docs.select(F.col("doc_id").alias("id"), mixing.word_count(F.col("text")).alias("size"), "source"),
                   "document_sizes")
    copies = queries.mixed_documents(spark, sizes).groupBy(F.col("id").alias("__id")).agg(F.max("copies").alias("__copies"))
    return (docs.join(copies, docs["doc_id"].eqNullSafe(F.col("__id")))
                .withColumn("__copy", F.explode(F.sequence(F.lit(0), F.col("__copies").cast("int")))).filter("__copy > 0")
                .select(docs.columns))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the corpus into token ids, and decode them again."""
    return queries.tokenize(docs)


STAGES = [
    ("language", keep_identified),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written before the next stage reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
