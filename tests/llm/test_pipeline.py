"""Stages of the corpus pipeline on small invented documents."""

import random
from collections import Counter

import corpus_pipeline
from tests.llm.texts import SYLLABLES, sentence
from waypoint.llm import language


def test_one_row_of_each_near_duplicate_group_stays(spark):
    rng = random.Random(5)
    a, b, c, d = (sentence(rng, "north", 400) for _ in range(4))
    near = " ".join([*d.split()[:-1], "changed"])
    rows = [(7, a, "x"), (7, a, "x"), (7, a, "y"), (None, a, "x"), (3, a, "z"), (None, b, "x"), (None, c, "x"),
            (None, c, "x"), (None, d, "x"), (None, near, "x"), (9, "other words here now", "x"), (9, b + c, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    found = [tuple(r) for r in kept.collect()]
    assert len(found) == 6 and (3, a, "z") in found
    assert {t for _, t, _ in found} - {d, near} == {a, b, c, "other words here now", b + c}


def test_a_text_in_three_languages_stays(spark, make_docs):
    rng = random.Random(6)
    langs = [name for name in SYLLABLES for _ in range(80)]
    texts = [sentence(rng, name, 200) for name in langs]
    mixed = "".join(sentence(rng, name, 1000)[:10 * language.WINDOW] for name in SYLLABLES)
    docs = make_docs([*texts, mixed, "12 34 !"], lang=[*langs, None, None])
    found = language.train_language(docs).column("text")
    assert docs.filter(f"doc_id = {len(texts)}").select(found["score"]).first()[0] < 0.4
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert kept == set(range(len(texts) + 1))


def test_documents_without_an_id_are_mixed_one_by_one(spark):
    rng = random.Random(7)
    langs = ["en"] * 200 + ["de"] * 40 + ["es"] * 40
    speech = dict(zip(("en", "de", "es"), SYLLABLES, strict=True))
    docs = spark.createDataFrame([(None, sentence(rng, speech[x], 60), x) for x in langs],
                                 "doc_id long, text string, lang string")
    mixed = corpus_pipeline.mix_languages(spark, docs, "")
    assert mixed.columns == docs.columns
    times = Counter(r.text for r in mixed.filter("lang = 'en'").collect())
    assert 20 < len(times) < 180


def test_whole_pipeline(spark, scratch_dir):
    rng = random.Random(8)
    speech = dict(zip(("en", "de", "es"), SYLLABLES, strict=True))
    langs = [x for x in speech for _ in range(60)]
    texts = [sentence(rng, speech[x], 120) for x in langs]
    rows = [(i, t, x, "mine") for i, (t, x) in enumerate(zip(texts, langs, strict=True))]
    rows += [(1000, texts[0], "en", None), (1001, "too short", "en", None), (1002, None, None, None), (1003, "", "en", None)]
    rows += [(None, sentence(rng, "north", 120), "en", None) for _ in range(5)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, verdict string").write.parquet(
        f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, int(i != 1001), 0) for i in (*range(180), 1001)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{scratch_dir}/labels.parquet")
    judged = corpus_pipeline.keep_good_quality(spark, spark.read.parquet(f"{scratch_dir}/documents.parquet"), scratch_dir)
    assert {r.verdict for r in judged.collect()} == {"mine", None}

    pieces = corpus_pipeline.run(spark, scratch_dir).collect()
    found = {p.doc_id for p in pieces}
    assert not found & {1000, 1001, 1002, 1003} and len(found) > 60
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 4096
    for name in found - {None}:
        own = [p for p in pieces if p.doc_id == name]
        assert sum(p.length for p in own) % own[0].doc_tokens == 0
