"""Mixing documents so that domains get target shares of the tokens.

Documents rarely belong to one domain alone.  A naive Bayes classifier,
fitted on a labelled table, gives each document its soft membership in every
domain.  Then each document gets a nonnegative rate, so that the expected
tokens of each domain, rate x tokens x membership summed over all documents,
match the targets.  The rates solve a least-squares problem by projected
gradient: every step is one aggregation over the membership table, which
yields one number per domain, and a correction that each row works out for
itself.  Everything runs as DataFrame expressions; only sums by domain reach
the driver.

Rows with the same id count as one document and share a rate.  A null text
counts as empty; it has no tokens, its membership is the labelled table's
domain shares, and its rate follows from them.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from waypoint.llm.samples import sample_ids
from waypoint.session import drop_stage, materialize, write_stage

STEPS_BETWEEN_WRITES = 8


def _words(docs: DataFrame, buckets: int, *keep: Column) -> DataFrame:
    """One row per word with its hash bucket; a text without a word keeps a row with an empty word.

    Words end at white space of any kind, in runs of any length.
    """
    return (docs.select(*keep, F.explode(F.split(F.coalesce("text", F.lit("")), r"(?U)\s+")).alias("word"))
            .withColumn("bucket", F.pmod(F.xxhash64("word"), F.lit(buckets)).cast("int")))


def domain_model(docs: DataFrame, labels: DataFrame, domains: list[str], max_each: int = 2000,
                 buckets: int = 1 << 13) -> tuple[DataFrame, list[float]]:
    """(log-probabilities by word bucket, log of the domains' shares).

    ``labels`` has doc_id and domain.  Up to ``max_each`` documents of each
    domain, chosen by a hash of their ids, are read.  The model has one row
    per bucket, whatever the size of the data.
    """
    known = labels.filter(F.col("domain").isin(domains))
    sizes = {r["domain"]: r["count"] for r in known.groupBy("domain").count().collect()}
    ids = sample_ids(known, "domain", max_each, each=True).select(
        F.col("doc_id").alias("_id"), F.col("label").alias("_domain"))
    read = docs.select("doc_id", "text").join(F.broadcast(ids), F.col("doc_id") == F.col("_id")).select("text", "_domain")
    counts = materialize(_words(read, buckets, F.col("_domain")).filter("word != ''").groupBy("bucket").agg(
        *[F.count_if(F.col("_domain") == d).alias(f"w{i}") for i, d in enumerate(domains)]), "domain-words")
    totals = counts.agg(*[F.coalesce(F.sum(f"w{i}"), F.lit(0)) for i in range(len(domains))]).first()
    logs = [F.log((F.col(f"w{i}") + 1) / F.lit(float(n + buckets))) for i, n in enumerate(totals)]
    mean = sum(logs, F.lit(0.0)) / len(domains)
    priors = [float(np.log((sizes.get(d, 0) + 1) / (sum(sizes.values()) + len(domains)))) for d in domains]
    return counts.select("bucket", *[(x - mean).alias(f"w{i}") for i, x in enumerate(logs)]), priors


def memberships(docs: DataFrame, model: DataFrame, priors: list[float], buckets: int = 1 << 13,
                evidence_words: int = 10) -> DataFrame:
    """(doc_id, tokens, p0, p1, ...): words and domain posteriors of each id, from whole texts.

    Words are not independent, so a text counts as ``evidence_words`` words
    at most; else every posterior would be 0 or 1.
    """
    n = range(len(priors))
    scored = (_words(docs, buckets, F.col("doc_id")).join(F.broadcast(model), "bucket", "left")
              .groupBy("doc_id").agg(F.count_if(F.col("word") != "").alias("tokens"), *[
                  F.sum(F.when(F.col("word") != "", F.col(f"w{i}"))).alias(f"s{i}") for i in n]))
    weight = F.least(F.lit(1.0), F.lit(float(evidence_words)) / F.greatest("tokens", F.lit(1)))
    scored = scored.select("doc_id", "tokens", *[
        (F.coalesce(f"s{i}", F.lit(0.0)) * weight + F.lit(priors[i])).alias(f"s{i}") for i in n])
    top = F.greatest(*[F.col(f"s{i}") for i in n]) if len(priors) > 1 else F.col("s0")
    scored = scored.select("doc_id", "tokens", *[F.exp(F.col(f"s{i}") - top).alias(f"e{i}") for i in n])
    total = sum((F.col(f"e{i}") for i in n), F.lit(0.0))
    return scored.select("doc_id", "tokens", *[(F.col(f"e{i}") / total).alias(f"p{i}") for i in n])


def fit_rates(members: DataFrame, shares: list[float], total_tokens: float | None = None,
              tolerance: float = 1e-4, max_steps: int = 100) -> DataFrame:
    """``members`` with a column ``rate``, so that domain tokens match ``shares`` of ``total_tokens``.

    Steps start from equal rates and end when every domain is within
    ``tolerance`` of the total, or when a step no longer helps: targets may
    be out of reach, as for a domain that no document belongs to.  At most
    ``max_steps`` steps are taken; a target hard to reach may then be missed
    by more than the tolerance.
    """
    n = range(len(shares))
    spark = members.sparkSession
    pairs = [(i, j) for i in n for j in n if i <= j]
    row = members.agg(F.coalesce(F.sum("tokens"), F.lit(0)), *[
        F.coalesce(F.sum(F.col("tokens") * F.col(f"p{i}") * F.col(f"p{j}")), F.lit(0.0)) for i, j in pairs]).first()
    tokens = float(total_tokens if total_tokens is not None else row[0])
    overlap = np.zeros((len(shares), len(shares)))
    for (i, j), value in zip(pairs, row[1:], strict=True):
        overlap[i, j] = overlap[j, i] = value
    inverse = np.linalg.pinv(overlap, rcond=1e-9, hermitian=True)
    target = np.array(shares) / max(sum(shares), 1e-12) * tokens
    current, path = members.withColumn("rate", F.lit(tokens / max(float(row[0]), 1.0))), None
    best = np.inf
    for step in range(1, max_steps + 1):
        sums = current.agg(*[F.coalesce(F.sum(F.col("tokens") * F.col("rate") * F.col(f"p{i}")), F.lit(0.0))
                             for i in n]).first()
        off = np.array(sums) - target
        worst = np.abs(off).max()
        if worst <= tolerance * max(tokens, 1.0) or worst > best * 0.999:
            break
        best = worst
        push = inverse @ off
        move = sum((F.col(f"p{i}") * F.lit(float(push[i])) for i in n), F.lit(0.0))
        current = current.withColumn("rate", F.greatest(F.lit(0.0), F.col("rate") - move))
        if step % STEPS_BETWEEN_WRITES == 0:
            current, new_path = write_stage(current, "rates")
            if path:
                drop_stage(spark, path)
            path = new_path
    return current


def copies(rate: str = "rate", doc_id: str = "doc_id", seed: int = 17) -> Column:
    """Whole copies for a rate: its integer part, and one more with the chance of its fraction, by a hash of the id."""
    chance = F.pmod(F.xxhash64(F.col(doc_id), F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    whole = F.floor(rate)
    return (whole + F.when(chance < F.col(rate) - whole, 1).otherwise(0)).cast("int")


def mix(docs: DataFrame, labels: DataFrame, targets: Mapping[str, float],
        total_tokens: float | None = None) -> DataFrame:
    """(doc_id, tokens, membership, rate, copies) of every id in ``docs`` (doc_id, text).

    ``labels`` (doc_id, domain) names the domain of some documents;
    ``targets`` gives each domain's share of the tokens.  Domains without a
    target take no part.  ``membership`` maps domains to posteriors.
    """
    domains = list(targets)
    texts = docs.select("doc_id", "text")
    model, priors = domain_model(texts, labels, domains)
    members = materialize(memberships(texts, model, priors), "memberships")
    rated = fit_rates(members, [float(targets[d]) for d in domains], total_tokens)
    return rated.select("doc_id", "tokens", F.create_map(*[
        x for i, d in enumerate(domains) for x in (F.lit(d), F.col(f"p{i}"))]).alias("membership"),
        "rate", copies().alias("copies"))


def repeat_documents(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as ``mixed`` says, columns unchanged."""
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    wanted = mixed.filter("copies > 0").select(F.col("doc_id").alias("id"), "copies")
    return (rows.join(wanted, F.col("doc_id").eqNullSafe(F.col("id")))
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("row.*"))
