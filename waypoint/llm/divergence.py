"""How far the sources of each language differ in the words they use.

Each language gets a CountVectorizer, which keeps the terms found in enough
of its documents and turns every document into an exact sparse vector.  The
vectors are summed by source, entry by entry.  From then on everything works
on those sums, whose size depends on vocabularies and sources only:

* every kept term has a smoothed share of a source's words, as a whole number;
* two sources differ by the absolute differences of all shares, added up;
* a source's typical terms are those whose share is above the language's.

Most sources lack most terms, and all terms that a source lacks have one
share.  So pairs of sources are compared through the terms that both have,
and through the histogram of each one's shares, instead of term by term.

The driver holds the vocabulary of one language at a time.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from waypoint.llm.words import lower_ascii
from waypoint.session import drop_stage, materialize, work_dir

#: What stands between terms: every ASCII character but letters.
NO_TERM = r"\x00-\x40\x5B-\x60\x7B-\x7F"
EVERY_INTEGER = 2 ** 31 - 1
SHARE_SCALE = 1_000_000_000
PSEUDO_COUNT = 5
GROUP = ("lang", "source")

# Every text is stored with a space in front, so its first term is empty, and no vectorizer lacks a vocabulary.
_ALWAYS = ""


def term_counts(docs: DataFrame, min_docs: int) -> tuple[DataFrame, DataFrame]:
    """((lang, source) of every group, (lang, source, term, n) of the terms kept in each language).

    A null text, lang or source counts as an empty string.
    """
    spark = docs.sparkSession
    read = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in GROUP],
                       F.concat(F.lit(" "), lower_ascii("text")).alias("text"))
    sizes = materialize(read.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("docs")), "sources")
    # A language with fewer documents cannot keep a term.
    langs = [r["lang"] for r in sizes.groupBy("lang").agg(F.sum("docs").alias("docs"))
             .filter(F.col("docs") >= min_docs).select("lang").orderBy("lang").collect()]
    numbers = spark.createDataFrame(list(enumerate(langs)), "number int, lang string")
    # One folder per language, so that each vectorizer reads its own documents only.
    staged = work_dir(spark, "texts")
    read.join(F.broadcast(numbers), "lang").select("number", "source", "text").write.partitionBy("number").parquet(staged)
    sums = work_dir(spark, "source_terms")
    vectorizer = CountVectorizer(inputCol="terms", outputCol="vector", minDF=min_docs, vocabSize=EVERY_INTEGER)
    for number, lang in enumerate(langs):
        rows = spark.read.schema("source string, text string").parquet(f"{staged}/number={number}").select(
            "source", F.split("text", f"[{NO_TERM}]+").alias("terms"))
        model = vectorizer.fit(rows)
        vocabulary = spark.createDataFrame(list(enumerate(model.vocabulary)), "index int, term string")
        vector = F.unwrap_udt("vector")
        entries = model.transform(rows).select("source", F.explode(F.arrays_zip(
            vector["indices"].alias("index"), vector["values"].alias("n"))).alias("entry"))
        summed = entries.groupBy("source", "entry.index").agg(F.sum(F.col("entry.n").cast("long")).alias("n"))
        (summed.join(vocabulary.filter(F.col("term") != _ALWAYS), "index")
         .select(F.lit(lang).alias("lang"), "source", "term", "n").write.mode("append").parquet(sums))
    drop_stage(spark, staged)
    schema = "lang string, source string, term string, n long"
    counts = spark.read.schema(schema).parquet(sums) if langs else spark.createDataFrame([], schema)
    return sizes.select(*GROUP), counts


def share(n: str | Column, total: str | Column, kept: str | Column) -> Column:
    """Smoothed share of a term that occurs ``n`` times among ``total`` words, with ``kept`` terms, in billionths.

    Null where no term is kept.
    """
    n, total, kept = (F.col(c) if isinstance(c, str) else c for c in (n, total, kept))
    above = (n + F.lit(PSEUDO_COUNT)).cast("decimal(20,0)") * F.lit(SHARE_SCALE).cast("decimal(10,0)")
    below = (total + F.lit(PSEUDO_COUNT) * kept).cast("decimal(20,0)")
    return F.when(kept > 0, F.lit(1) + F.call_function("div", above, below))


def pair_distances(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """(lang, source, item, value): summed share differences of every two sources of a language.

    ``groups`` has lang, source, kept (terms of the language) and absent (the
    share of a term that the source lacks); ``shares`` has lang, source, term
    and share for the terms that each source has.
    """
    own = shares.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("present"))
    sized = groups.join(own, [*GROUP], "left").select(*GROUP, "kept", "absent", F.coalesce("present", F.lit(0)).alias("present"))
    a, b = (sized.select("lang", *[F.col(c).alias(f"{c}_{side}") for c in ("source", "kept", "absent", "present")])
            for side in "ab")
    # As if no term were shared: first the terms that both lack, then each one's own terms against the other's lack.
    lacking = F.col("kept_a") - F.col("present_a") - F.col("present_b")
    neither = (a.join(b, "lang").filter(F.col("source_a") < F.col("source_b"))
               .select("lang", "source_a", "source_b",
                       F.coalesce(lacking * F.abs(F.col("absent_a") - F.col("absent_b")), F.lit(0)).alias("value")))
    histogram = shares.groupBy(*GROUP, "share").agg(F.count(F.lit(1)).alias("terms"))
    other = groups.select("lang", F.col("source").alias("other"), F.col("absent").alias("other_absent"))
    one_sided = (histogram.join(other, "lang").filter(F.col("source") != F.col("other"))
                 .select("lang", F.least("source", "other").alias("source_a"), F.greatest("source", "other").alias("source_b"),
                         (F.col("terms") * F.abs(F.col("share") - F.col("other_absent"))).alias("value")))
    # Then the terms of both, in place of what they were counted as above.
    held = shares.join(groups.select(*GROUP, "absent"), [*GROUP])
    c, d = (held.select("lang", "term", *[F.col(x).alias(f"{x}_{side}") for x in ("source", "share", "absent")])
            for side in "ab")
    both = (c.join(d, ["lang", "term"]).filter(F.col("source_a") < F.col("source_b"))
            .select("lang", "source_a", "source_b", (
                F.abs(F.col("share_a") - F.col("share_b")) - F.abs(F.col("share_a") - F.col("absent_b"))
                - F.abs(F.col("absent_a") - F.col("share_b")) + F.abs(F.col("absent_a") - F.col("absent_b"))).alias("value")))
    summed = (neither.unionByName(one_sided).unionByName(both)
              .groupBy("lang", "source_a", "source_b").agg(F.sum("value").alias("value")))
    return summed.select("lang", F.explode(F.array(
        F.struct(F.col("source_a").alias("source"), F.col("source_b").alias("item")),
        F.struct(F.col("source_b").alias("source"), F.col("source_a").alias("item")))).alias("pair"), "value").select(
        "lang", "pair.source", "pair.item", "value")


def source_divergence(docs: DataFrame, min_docs: int = 30, most_terms: int = 50) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    ``docs`` has text, lang and source; nulls count as empty strings, repeated
    rows count as often as they occur, and other columns are not read.  Terms
    are kept if at least ``min_docs`` documents of the language have them.

    * part ``pair``: ``item`` is each other source of the language, ``value``
      the sum of all share differences (0 if no term is kept);
    * part ``term``: the ``most_terms`` terms of the source whose share is
      furthest above the language's, ``value`` the difference.

    ``rank`` counts from 1 within each source and part, from the largest
    value; ties go by item.  An empty table gives no rows.
    """
    found, counts = term_counts(docs, min_docs)
    overall = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    langs = overall.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count(F.lit(1)).alias("kept"))
    totals = counts.groupBy(*GROUP).agg(F.sum("n").alias("total"))
    groups = materialize(
        found.join(langs, "lang", "left").join(totals, [*GROUP], "left")
        .select(*GROUP, F.coalesce("kept", F.lit(0)).alias("kept"), F.coalesce("total", F.lit(0)).alias("total"), "lang_total")
        .withColumn("absent", share(F.lit(0), "total", "kept")), "sources")
    shares = materialize(
        counts.join(groups, [*GROUP]).join(overall, ["lang", "term"])
        .select(*GROUP, "term", share("n", "total", "kept").alias("share"),
                share("lang_n", "lang_total", "kept").alias("lang_share")), "shares")
    pairs = pair_distances(groups, shares).select(*GROUP, F.lit("pair").alias("part"), "item", "value")
    terms = (shares.filter(F.col("share") > F.col("lang_share"))
             .select(*GROUP, F.lit("term").alias("part"), F.col("term").alias("item"),
                     (F.col("share") - F.col("lang_share")).alias("value")))
    nth = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.col("value").desc(), "item"))
    return (pairs.withColumn("rank", nth)
            .unionByName(terms.withColumn("rank", nth).filter(F.col("rank") <= most_terms)))
