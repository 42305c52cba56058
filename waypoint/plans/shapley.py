"""Shapley-value channel attribution over the channel sets of journeys.

The coalition game: the value of a set of channels S is the number of
conversions whose journey's channel set lies within S.  For this game the
Shapley value has a closed form - each converting journey splits its one
conversion equally among the distinct channels it touched - so no subset
enumeration is needed and the credit of all channels sums to the number
of credited conversions.  Non-converting journeys (the sessions after a
customer's last conversion) enter as reach: how many journeys of either
kind touched the channel, and the share of those that converted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypoint.functions.channel import channel_label
from waypoint.operators.sequence import running_sum
from waypoint.plans.attribution import Journeys
from waypoint.plans.session_credit import CHUNK_RANKS, ranked_credit


def shapley_channels(j: Journeys) -> DataFrame:
    """channel, shapley_credit, converting_journeys, journeys, conversion_rate."""
    # A customer's channels in the order of their first session; a conversion reaches the first few of them.
    firsts = (j.sessions.groupBy("customer", channel_label("source", "medium").alias("channel"))
              .agg(F.min("rank").alias("pos")))
    spine = firsts.withColumn("_new", F.lit(1)).unionByName(
        j.credited().select("customer", F.col("n_before").alias("pos"), F.lit(0).alias("_new")), allowMissingColumns=True)
    counted = running_sum(spine, ["customer"], ["pos", F.col("_new").desc()], "_new", "_channels",
                          chunk_span=CHUNK_RANKS)
    channels = counted.filter("_new = 1").select("customer", "channel", F.col("_channels").alias("rank"))
    reached = counted.filter("_new = 0").select("customer", F.col("_channels").alias("n_before"), F.lit(1.0).alias("worth"))
    credit = ranked_credit(channels, reached).groupBy("channel").agg(
        F.sum("linear").alias("shapley_credit"), F.sum("reached").cast("long").alias("converting_journeys"))
    last_conv = j.conversions.groupBy("customer").agg(F.max("n_upto").alias("_after"))
    tails = (j.sessions.join(last_conv, "customer", "left")
             .filter(F.col("rank") > F.coalesce("_after", F.lit(0)))
             .select("customer", channel_label("source", "medium").alias("channel")).distinct()
             .groupBy("channel").agg(F.count(F.lit(1)).cast("long").alias("_open")))
    out = credit.join(tails, "channel", "full_outer")
    journeys = F.coalesce("converting_journeys", F.lit(0)) + F.coalesce("_open", F.lit(0))
    return out.select("channel", F.coalesce("shapley_credit", F.lit(0.0)).alias("shapley_credit"),
                      F.coalesce("converting_journeys", F.lit(0)).cast("long").alias("converting_journeys"),
                      journeys.cast("long").alias("journeys"),
                      (F.coalesce("converting_journeys", F.lit(0)) / journeys).alias("conversion_rate"))
