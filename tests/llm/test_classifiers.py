"""Held-out accuracy of the trained classifiers, and odd rows."""

import random

import pytest
from pyspark.sql import functions as F
from tests.llm.texts import sentence
from waypoint.llm import language, quality, rules, toxicity

ODD = [None, "", " \n\t", "x", "12 34 ... !!!", "ß" * 70_000, "word " * 30_000]


@pytest.fixture(scope="module")
def corpus(spark):
    """Invented documents: every third is junk, every fourth holds a made-up slur; odd rows have no label."""
    rng = random.Random(8)
    rows = []
    for i in range(480):
        lang = ("north", "south")[i % 2]
        words = sentence(rng, lang, rng.randint(60, 400)).split()
        good, toxic = i % 3 != 0, i % 4 == 0
        if toxic:
            for _ in range(3):
                words[rng.randrange(len(words))] = rng.choice(["grubnik", "grubniks", "blorfed"])
        text = " ".join(words) if good else "### ".join(words) + "$$$"
        rows.append((i, text, lang, int(good), int(toxic), "clash"))
    rows += [(1000 + i, text, None, None, None, None) for i, text in enumerate(ODD)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, quality int, toxic int, _id string").repartition(3).cache()


def _right(scored, threshold, label):
    rows = scored.filter(f"doc_id % 5 = 1 and {label} is not null").collect()
    return sum((r.score >= threshold) == bool(r[label]) for r in rows) / len(rows)


def test_quality_on_unseen_documents(corpus):
    model = quality.train_quality(corpus, corpus.filter("doc_id % 5 != 1"))
    scored = corpus.withColumn("score", model.column("text"))
    assert _right(scored, 0.3, "quality") > 0.95
    assert scored.filter("score between 0 and 1").count() == corpus.count()


def test_toxicity_on_unseen_documents(corpus):
    seen = corpus.filter("doc_id % 5 != 1")
    scored = corpus.withColumn("score", toxicity.train_toxicity(seen, seen).column("text"))
    assert _right(scored, 0.7, "toxic") > 0.95
    assert scored.filter("score between 0 and 1").count() == corpus.count()
    empty = scored.filter("doc_id in (1000, 1001)").select("score").distinct().collect()
    assert len(empty) == 1 and empty[0].score < 0.7


def test_language_on_unseen_documents(corpus):
    model = language.train_language(corpus.filter("doc_id % 5 != 1"))
    found = corpus.withColumn("found", model.column("text"))
    unseen = found.filter("doc_id % 5 = 1 and lang is not null")
    assert unseen.filter("found.language = lang").count() > 0.95 * unseen.count()
    odd = {r.doc_id: r.found for r in found.filter("doc_id >= 1000").collect()}
    assert [odd[1000 + i].language == "und" for i in range(len(ODD))] == [True, True, True, False, True, False, False]
    assert odd[1000].score == 0


def test_learned_rules_reject_junk_and_keep_the_rest(corpus):
    learned = rules.train_rules(corpus, corpus.filter("doc_id % 5 != 1"))
    judged = rules.judge(corpus.withColumn("verdict", F.lit("clash")), learned)
    unseen = judged.filter("doc_id % 5 = 1 and quality is not null")
    assert unseen.filter("(quality = 1) = verdict.kept").count() > 0.95 * unseen.count()
    odd = {r.doc_id: r.verdict for r in judged.filter("doc_id >= 1000").collect()}
    assert odd[1000].n_words == odd[1002].n_words == 0 and odd[1000].base_failed and not odd[1000].kept
    assert odd[1006].n_repeat_words == odd[1006].n_words == 30_000


def test_nothing_to_learn_from(corpus):
    none = corpus.limit(0)
    scored = corpus.select("doc_id", quality.train_quality(none, none).column("text").alias("q"),
                           toxicity.train_toxicity(none, none).column("text").alias("t"),
                           language.train_language(none).column("text").alias("l"))
    assert scored.filter("q between 0 and 1 and t between 0 and 1 and l.language = 'und'").count() == corpus.count()
    assert str(rules.train_rules(none, none)) == "keep all"
    assert none.select(quality.train_quality(corpus, corpus).column("text")).count() == 0
