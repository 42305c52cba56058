"""Phrase fingerprints: shared interiors at any offset, and likeness of related texts."""

import random

from tests.llm.texts import sentence
from waypoint.llm.phrases import fingerprint, likeness, phrase_names


def test_equal_substrings_share_phrases_at_any_offset():
    rng = random.Random(9)
    shared = sentence(rng, "north", 300).encode()
    for level in (1, 2, 3):
        names = [set(phrase_names([sentence(rng, "south", n).encode() + shared], level)[0]) for n in (3, 40)]
        alone = set(phrase_names([shared], level)[0])
        assert len(alone & names[0] & names[1]) > 0.9 * len(alone)


def test_fingerprints_of_columns(spark, make_docs):
    rng = random.Random(10)
    text = sentence(rng, "north", 400)
    docs = make_docs([text, text, text[:len(text) // 2] + sentence(rng, "south", 200), sentence(rng, "south", 400),
                      None, "", "x"])
    prints = [r.f for r in docs.select("doc_id", fingerprint("text").alias("f")).orderBy("doc_id").collect()]
    assert prints[0] == prints[1] and prints[4] == prints[5] and len(set(prints)) == 5
    pairs = [(prints[0], p) for p in prints] + [(prints[4], prints[5]), (None, prints[0])]
    near = [r.n for r in spark.createDataFrame(pairs, "a string, b string").coalesce(1)
            .select(likeness("a", "b").alias("n")).collect()]
    assert near[0] == near[1] == near[7] == 1 and near[8] is None
    assert 0.3 < near[2] < 0.8 and near[3] < 0.15
