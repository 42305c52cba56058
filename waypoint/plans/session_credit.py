"""Credit per session and per channel, summed without listing (conversion, session) pairs.

A conversion with n earlier sessions credits the customer's sessions 1..n by
weights that depend only on n and the session's rank.  What a session earns
is therefore a sum over the conversions that end at its rank or later: one
running sum over the customer's ranks, from the last to the first.  The cost
grows with sessions plus conversions, where the pairs grow with their product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypoint.operators.sequence import running_sum
from waypoint.plans.attribution import Journeys
from waypoint.plans.staging import reporting_date

#: Session ranks of one customer in a chunk.
CHUNK_RANKS = 100_000

#: Measure prefix of each model.
MODELS = ("first_touch", "last_touch", "linear", "position_based")


def session_credit(j: Journeys, conversions: DataFrame | None = None) -> DataFrame:
    """Sessions that earn credit, with what each model gives them.

    Adds ``reached`` (conversions with this session before them), ``ended``
    (those whose last session it is) and one column per model.  ``conversions``
    may replace the credited conversions by rows with a ``worth`` column, which
    then scales the credit.
    """
    rows = j.credited().withColumn("worth", F.lit(1.0)) if conversions is None else conversions
    return ranked_credit(j.sessions, rows)


def ranked_credit(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """As :func:`session_credit`, for any rows that are ranked from 1 on within each customer.

    ``conversions`` has customer, n_before (the last rank before it) and worth.
    """
    ends = conversions.groupBy("customer", F.col("n_before").alias("rank")).agg(
        F.count(F.lit(1)).alias("ended"), F.sum("worth").alias("_worth"))
    marked = (sessions.join(ends, ["customer", "rank"], "left")
              .withColumn("ended", F.coalesce("ended", F.lit(0)).cast("long"))
              .withColumn("_worth", F.coalesce("_worth", F.lit(0.0))))
    rank, worth = F.col("rank"), F.col("_worth")
    # What a conversion ending at a rank gives to its first session, and to each one in between.
    opening = F.when(rank >= 3, 0.4 * worth).when(rank == 2, 0.5 * worth).otherwise(F.lit(0.0))
    middle = F.when(rank >= 3, 0.2 * worth / (rank - 2)).otherwise(F.lit(0.0))
    summed = running_sum(marked, ["customer"], [rank.desc()], {
        "reached": F.col("ended"), "_reached_worth": worth, "linear": worth / rank,
        "_opening": opening, "_middle": middle,
    }, None, bucket_on="rank", descending=True, chunk_span=CHUNK_RANKS)
    closing = F.when(rank == 1, worth).when(rank == 2, 0.5 * worth).otherwise(0.4 * worth)
    return (summed.filter(F.col("reached") > 0)
            .withColumn("first_touch", F.when(rank == 1, F.col("_reached_worth")).otherwise(F.lit(0.0)))
            .withColumn("last_touch", worth)
            .withColumn("position_based", closing + F.when(rank == 1, F.col("_opening"))
                        .otherwise(F.col("_middle") - middle))
            .drop("_worth", "_reached_worth", "_opening", "_middle"))


def daily_linear_credit(j: Journeys) -> DataFrame:
    """day, source, medium, linear_credit: linear credit by the conversions' reporting day.

    Every conversion of a day has all of the customer's sessions of earlier
    days before it, so those are counted by day and channel and meet each
    later day once.  Only sessions of the same day are credited one by one.
    """
    worth = F.lit(1.0) / F.col("n_before")
    conversions = j.credited().withColumn("day", reporting_date("conversion_at"))
    sessions = j.sessions.select("customer", "rank", "source", "medium", reporting_date("ts").alias("day"))
    days = conversions.groupBy("customer", "day").agg(F.sum(worth).alias("_each"))
    earlier = sessions.groupBy("customer", F.col("day").alias("_session_day"), "source", "medium").agg(
        F.count(F.lit(1)).alias("_sessions"))
    from_earlier = (earlier.join(days, "customer").filter(F.col("_session_day") < F.col("day"))
                    .select("day", "source", "medium", (F.col("_each") * F.col("_sessions")).alias("linear_credit")))
    ends = conversions.groupBy("customer", "day", F.col("n_before").alias("rank")).agg(F.sum(worth).alias("_worth"))
    same_day = running_sum(
        sessions.join(ends, ["customer", "day", "rank"], "left"), ["customer", "day"], [F.col("rank").desc()],
        F.coalesce("_worth", F.lit(0.0)), "linear_credit", bucket_on="rank", descending=True, chunk_span=CHUNK_RANKS)
    return (from_earlier.unionByName(same_day.select("day", "source", "medium", "linear_credit"))
            .groupBy("day", "source", "medium").agg(F.sum("linear_credit").alias("linear_credit")))


def customer_credit(credit: DataFrame, keys: Sequence[str] = ("source", "medium")) -> DataFrame:
    """Per customer and ``keys``: credit, and how many conversions each model credits there.

    A conversion reached from any session of a group is reached from its earliest,
    so the largest ``reached`` counts each conversion once.
    """
    is_first = F.col("rank") == 1
    return credit.groupBy("customer", *keys).agg(
        *[F.sum(m).alias(m) for m in MODELS],
        F.coalesce(F.sum(F.when(is_first, F.col("reached"))), F.lit(0)).alias("first_touch_count"),
        F.sum("ended").alias("last_touch_count"),
        F.max("reached").alias("linear_count"), F.max("reached").alias("position_based_count"))


def channel_credit(credit: DataFrame, keys: Sequence[str] = ("source", "medium")) -> DataFrame:
    """Per ``keys`` and model: ``<model>`` credit, ``_count`` of conversions, ``_customers``."""
    aggs = []
    for m in MODELS:
        aggs += [F.sum(m).alias(m), F.sum(f"{m}_count").cast("long").alias(f"{m}_count"),
                 F.count_if(F.col(f"{m}_count") > 0).cast("long").alias(f"{m}_customers")]
    return customer_credit(credit, keys).groupBy(*keys).agg(*aggs)
