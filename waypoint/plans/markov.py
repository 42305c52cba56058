"""Data-driven attribution by removal effect in a first-order Markov chain.

Journeys are the credited conversions' paths (ending in ``conversion``)
and, per customer, the sessions after the last conversion (ending in
``null``); every journey starts at ``start``.  The transition counts are
computed in Spark straight from the ranked sessions, without building
path arrays:

* ``start -> first channel``: one per credited conversion and per
  non-converting tail;
* ``channel(r) -> channel(r+1)``: once for every credited conversion with
  at least r+1 earlier sessions (a running count over conversions sorted
  by their session count, so no conversion x session pairs), plus once
  inside a non-converting tail;
* ``last channel -> conversion`` / ``-> null``.

The transition table stays a table.  How often each channel is passed from
each other one is a sum over paths of every length; it is built by joins that
double the length, so a few dozen suffice for any journeys, and only the share
still under way is read on the driver.  With N(a, c) for the passages through c
after starting in a, and x(c) for the chance of converting from c, journeys
that convert only through c are the share N(start, c) / N(c, c) * x(c): no
chain has to be solved again for each removed channel.  The work grows with
the number of distinct channel labels, not with the number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypoint.functions.channel import channel_label
from waypoint.operators.sequence import running_sum
from waypoint.plans.attribution import Journeys
from waypoint.session import drop_stage, materialize, write_stage

#: Session ranks in one chunk of a customer's history.
CHUNK_RANKS = 100_000

START, CONVERSION, NULL = "start", "conversion", "null"

#: Passages are summed until at most this share of the journeys is still under way.
UNDER_WAY = 1e-13


def transition_counts(j: Journeys) -> DataFrame:
    """(src, dst, n) over all journeys."""
    sessions = j.sessions.select("customer", "rank", channel_label("source", "medium").alias("label"))
    nxt = sessions.select("customer", (F.col("rank") - 1).alias("rank"), F.col("label").alias("next_label"))
    steps = sessions.join(nxt, ["customer", "rank"], "left")

    credited = j.credited().select("customer", "n_before")
    # Conversions with at least r + 1 earlier sessions, for each session rank r.
    spine = credited.select("customer", F.col("n_before").alias("pos"), F.lit(0).alias("_kind"),
                            F.lit(1).alias("_conv")).unionByName(
        steps.select("customer", (F.col("rank") + 1).alias("pos"), F.lit(1).alias("_kind"),
                     F.lit(0).alias("_conv"), "rank", "label", "next_label"),
        allowMissingColumns=True)
    counted = running_sum(spine, ["customer"], [F.col("pos").desc(), F.col("_kind").asc(),
                                                F.col("rank").asc()], "_conv", "_ge",
                          bucket_on="pos", descending=True, chunk_span=CHUNK_RANKS)
    conv_steps = (counted.filter((F.col("_kind") == 1) & F.col("next_label").isNotNull() & (F.col("_ge") > 0))
                  .select(F.col("label").alias("src"), F.col("next_label").alias("dst"),
                          F.col("_ge").alias("n")))
    firsts = sessions.filter(F.col("rank") == 1).select("customer", F.col("label").alias("first"))
    conv_start = credited.join(firsts, "customer").select(
        F.lit(START).alias("src"), F.col("first").alias("dst"), F.lit(1).cast("long").alias("n"))
    lasts = sessions.select("customer", F.col("rank").alias("n_before"), F.col("label").alias("last"))
    conv_end = credited.join(lasts, ["customer", "n_before"]).select(
        F.col("last").alias("src"), F.lit(CONVERSION).alias("dst"), F.lit(1).cast("long").alias("n"))

    # Non-converting tails: sessions after each customer's last conversion.
    last_conv = j.conversions.groupBy("customer").agg(F.max("n_upto").alias("_after"))
    tail = (steps.join(last_conv, "customer", "left")
            .filter(F.col("rank") > F.coalesce("_after", F.lit(0))))
    tail_first = tail.filter(F.col("rank") == F.coalesce("_after", F.lit(0)) + 1).select(
        F.lit(START).alias("src"), F.col("label").alias("dst"), F.lit(1).cast("long").alias("n"))
    tail_steps = tail.select(F.col("label").alias("src"),
                             F.coalesce("next_label", F.lit(NULL)).alias("dst"),
                             F.lit(1).cast("long").alias("n"))
    allsteps = (conv_steps.unionByName(conv_start).unionByName(conv_end)
                .unionByName(tail_first).unionByName(tail_steps))
    return allsteps.groupBy("src", "dst").agg(F.sum("n").cast("long").alias("n"))


def passages(steps: DataFrame) -> DataFrame:
    """(src, dst, n): expected passages through ``dst`` after starting in ``src``, the start itself included.

    ``steps`` (src, dst, p) holds the chances of moving between states that
    are not final; every state must lead to a final one at last.
    """
    spark = steps.sparkSession
    states = steps.select("src").union(steps.select("dst")).distinct()
    # far: chances of being in dst after 1, 2, 4, ... steps; near: passages in fewer steps than that.
    current, path = write_stage(
        steps.select(F.lit("far").alias("kind"), "src", "dst", F.col("p").alias("n"))
        .unionByName(states.select(F.lit("near").alias("kind"), "src", F.col("src").alias("dst"), F.lit(1.0).alias("n"))),
        "passages")
    while True:
        far, near = current.filter("kind = 'far'"), current.filter("kind = 'near'")
        left = far.groupBy("src").agg(F.sum("n").alias("n")).agg(F.max("n")).first()[0]
        if (left or 0.0) <= UNDER_WAY:
            return near.drop("kind")
        onward = current.select("kind", F.col("src").alias("via"), "dst", F.col("n").alias("then"))
        longer = (far.select("src", F.col("dst").alias("via"), "n").join(onward, "via")
                  .select("kind", "src", "dst", (F.col("n") * F.col("then")).alias("n")))
        after, new_path = write_stage(
            longer.unionByName(near).groupBy("kind", "src", "dst").agg(F.sum("n").alias("n")), "passages")
        drop_stage(spark, path)
        current, path = after, new_path


def removal_effects(counts: DataFrame, conversions: int) -> DataFrame:
    """(channel, removal_effect, credit) from transition counts (src, dst, n).

    Empty if no journey converts.
    """
    # Staying in a channel changes no chance of getting anywhere, so only moves to other states count.
    moves = counts.filter(F.col("src") != F.col("dst"))
    leaving = moves.groupBy("src").agg(F.sum("n").alias("leaving"))
    chances = materialize(moves.join(leaving, "src").select("src", "dst", (F.col("n") / F.col("leaving")).alias("p")),
                          "chances")
    through = passages(chances.filter(~F.col("dst").isin(CONVERSION, NULL)))
    ends = chances.filter(F.col("dst") == CONVERSION).select(F.col("src").alias("dst"), "p")
    converts = through.join(ends, "dst").groupBy(F.col("src").alias("channel")).agg(
        F.sum(F.col("n") * F.col("p")).alias("converts"))
    from_start = through.filter(F.col("src") == START).select(F.col("dst").alias("channel"), F.col("n").alias("passed"))
    own = through.filter((F.col("src") == F.col("dst")) & (F.col("src") != START)).select(
        F.col("src").alias("channel"), F.col("n").alias("again"))
    lost = materialize(
        own.join(from_start, "channel", "left").join(converts, "channel", "left")
        .select("channel", F.coalesce(F.col("passed") / F.col("again") * F.col("converts"), F.lit(0.0)).alias("lost")),
        "removals")
    base = converts.filter(F.col("channel") == START).agg(F.sum("converts")).first()[0] or 0.0
    total = lost.agg(F.sum("lost")).first()[0] or 0.0
    return lost.filter(F.lit(base > 0)).select(
        "channel", (F.col("lost") / F.lit(base or 1.0)).alias("removal_effect"),
        (F.lit(float(conversions)) * F.col("lost") / F.lit(total or 1.0)).alias("credit"))


def markov_attribution(j: Journeys) -> DataFrame:
    """Channel credit by removal effect over all journeys of ``j``."""
    return removal_effects(transition_counts(j), j.credited().count())
