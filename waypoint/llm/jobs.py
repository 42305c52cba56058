"""The operators applied to a folder of tables: (spark, folder) -> DataFrame.

A folder holds ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic) and ``conversations`` (conv_id, turn,
role, text) as Parquet.  Jobs that learn leave one fold of the documents
out, by a checksum of the id, and say which rows those are, so that their
results can be judged on unseen documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from waypoint.llm import dialogue, divergence, jaccard, language, mixing, packing, quality, rules, simhash, toxicity
from waypoint.llm.samples import fold_of

#: Target shares of the tokens by language.
LANGUAGE_TARGETS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def domain_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Rates and copies that bring the languages' tokens to their target shares."""
    docs = _table(spark, folder, "documents")
    return mixing.mix(docs, docs.select("doc_id", F.col("lang").alias("domain")), LANGUAGE_TARGETS)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; predicted good from 0.3 on."""
    docs, held_out = _table(spark, folder, "documents"), fold_of("doc_id", 5) == 0
    model = quality.train_quality(docs, _table(spark, folder, "labels").filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), model.column("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, with the share of belief in it."""
    docs, held_out = _table(spark, folder, "documents"), fold_of("doc_id", 4) == 2
    model = language.train_language(docs.filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), model.column("text").alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in windows of 4096 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def dialogue_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from the view of each of its speakers."""
    return dialogue.rotate_perspectives(_table(spark, folder, "conversations"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether base checks and learned rules keep it."""
    docs = _table(spark, folder, "documents")
    learned = rules.train_rules(docs, _table(spark, folder, "labels"))
    return (rules.judge(docs.select("doc_id", "text"), learned)
            .select("doc_id", *[f"verdict.{c}" for c in (*rules.COUNTS, "base_failed", "kept", "rule")]))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; predicted toxic from 0.7 on."""
    docs, held_out = _table(spark, folder, "documents"), fold_of("doc_id", 3) == 1
    model = toxicity.train_toxicity(docs.filter(~held_out), _table(spark, folder, "labels").filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), model.column("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs."""
    return jaccard.similar_groups(_table(spark, folder, "documents"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which terms each stands out."""
    return divergence.source_divergence(_table(spark, folder, "documents"))
