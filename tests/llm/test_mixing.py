"""Mixing: soft memberships sum to one and expected tokens meet the targets."""

import random

import pytest
from pyspark.sql import functions as F
from tests.llm.texts import sentence
from waypoint.llm.mixing import domain_model, fit_rates, memberships, mix, repeat_documents


def test_expected_tokens_match_the_targets(spark, make_docs):
    rng = random.Random(12)
    texts, domains = [None, ""], [None, "north"]
    for i in range(400):
        lang = "north" if i % 5 else "south"
        text = sentence(rng, lang, rng.randint(5, 300))
        if i % 20 == 0:
            text += " " + sentence(rng, "north", 100)
        texts.append(text)
        domains.append(lang if i % 3 else None)
    docs = make_docs(texts, domain=domains, copies=["clash"] * len(texts))
    mixed = mix(docs, docs.select("doc_id", "domain"), {"north": 1, "south": 1}).cache()
    assert mixed.count() == len(texts) and mixed.filter("rate < 0").count() == 0
    sums = mixed.agg(F.sum("tokens"), *[F.sum(F.col("tokens") * F.col("rate") * F.col("membership")[d])
                                        for d in ("north", "south")]).first()
    assert sums[1] == pytest.approx(sums[0] / 2, rel=1e-3) and sums[2] == pytest.approx(sums[0] / 2, rel=1e-3)
    assert mixed.filter("abs(membership['north'] + membership['south'] - 1) > 1e-9").count() == 0
    again = repeat_documents(docs, mixed)
    assert again.columns == docs.columns
    assert again.count() == mixed.agg(F.sum("copies")).first()[0]
    assert mix(docs.limit(0), docs.select("doc_id", "domain").limit(0), {"north": 1}).count() == 0


def test_rates_stay_nonnegative_where_plain_least_squares_would_not(spark):
    rows = [(i, 100, 0.9, 0.1) for i in range(50)] + [(50 + i, 100, 0.4, 0.6) for i in range(50)]
    rated = fit_rates(spark.createDataFrame(rows, "doc_id long, tokens long, p0 double, p1 double"), [0.42, 0.58])
    found = rated.agg(F.min("rate"), F.sum(F.expr("tokens * rate * p0")), F.sum(F.expr("tokens * rate * p1"))).first()
    assert found[0] >= 0 and found[1] == pytest.approx(4200, rel=0.01) and found[2] == pytest.approx(5800, rel=0.01)


def test_words_end_at_any_white_space(spark, make_docs):
    rng = random.Random(4)
    words = sentence(rng, "north", 300).split()
    texts = [sentence(rng, "south", 300), " ".join(words), "\n".join(words), "\r\n\t".join(words), "\u00a0 ".join(words),
             " \n\t"]
    docs = make_docs(texts, domain=["south", "north", None, None, None, None])
    model = domain_model(docs, docs.select("doc_id", "domain"), ["north", "south"])
    found = {r.doc_id: r for r in memberships(docs, *model).collect()}
    assert [found[i].tokens for i in range(6)] == [300] * 5 + [0]
    assert all(found[i].p0 == pytest.approx(found[1].p0) for i in (2, 3, 4)) and found[1].p0 > 0.9
