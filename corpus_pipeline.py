"""Corpus preparation from raw documents to training windows.

STAGES are applied in order.  Each takes (spark, docs, folder) and returns a
DataFrame, which is written and read again before the next one; ``folder``
holds the ``labels`` table that the quality rules learn from.  All but the
last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from waypoint.llm import language, mixing, packing, rules, simhash
from waypoint.llm.jobs import LANGUAGE_TARGETS
from waypoint.session import materialize

#: Below this certainty, a mean over its windows, a text is no running text of any languages we know.
MIN_LANGUAGE_CERTAINTY = 0.4


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the base checks and the learned quality rules."""
    learned = rules.train_rules(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    whole = docs.select("text", F.struct("*").alias("doc"))  # so that no column of the documents is replaced
    return rules.judge(whole, learned).filter("verdict.kept").select("doc.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one or more languages of the corpus; those without one are rejected."""
    found = language.train_language(docs).column("text")
    return docs.filter((found["language"] != language.UNDETERMINED) & (found["certainty"] >= MIN_LANGUAGE_CERTAINTY))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each near-duplicate group: that with the smallest id, or any if none has an id.

    Rows are told apart by numbers of their own, as ids may be missing or repeated.
    """
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered")
    groups = simhash.near_duplicates(rows.select("row", "doc.text"), doc_id="row").select(
        F.col("doc_id").alias("row"), "component_id")
    first = (rows.select("row", "doc.doc_id").join(groups, "row").groupBy("component_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")))
    return rows.join(first.select("first.row"), "row", "left_semi").select("doc.*")


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents left out or repeated so that languages get their target shares.

    Documents without an id get numbers of their own (below zero) for this, so each has its own rate and draw.
    """
    own = F.coalesce(F.col("doc_id").cast("long"), -1 - F.monotonically_increasing_id())
    rows = materialize(docs.select(own.alias("doc_id"), F.struct("*").alias("doc")), "numbered")
    mixed = mixing.mix(rows.select("doc_id", "doc.text"), rows.select("doc_id", F.col("doc.lang").alias("domain")),
                       LANGUAGE_TARGETS)
    return mixing.repeat_documents(rows, mixed).select("doc.*")


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in the training windows."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_quality),
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("mixing", mix_languages),
    ("packing", pack_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
