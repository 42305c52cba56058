"""Samples hold the lowest ids by hash of every label value."""

from pyspark.sql import functions as F
from waypoint.llm.samples import sample_ids


def test_every_label_value_is_sampled(spark):
    rare = spark.range(1100).select(F.col("id").alias("doc_id"), F.format_string("l%04d", "id").alias("lang"))
    often = spark.range(5000, 25000).select("id", F.when(F.col("id") % 4 == 0, "en").otherwise("zh"))
    none = spark.createDataFrame([(None, "en"), (1, None)], "doc_id long, lang string")
    labels = rare.union(often).union(none)
    found = sample_ids(labels, "lang", 30, each=True).collect()
    assert len(found) == 1100 + 2 * 30
    for lang in ("en", "zh", "l1099"):
        want = (labels.filter((F.col("lang") == lang) & F.col("doc_id").isNotNull())
                .orderBy(F.xxhash64("doc_id")).limit(30).collect())
        assert {r.doc_id for r in found if r.label == lang} == {r.doc_id for r in want}
