"""Marts: one row per visitor, and one row per session channel.

The visitor mart joins aggregates onto the visitors.  The channel mart sums
what each customer adds to each channel.  All aggregations are combined
map-side.  Channel keys are matched NULL-safely, so a NULL channel and the
literal ``(direct)`` / ``(none)`` stay two rows unless ``merge_direct``
asks to fold NULLs into those sentinels before grouping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypoint.functions.channel import DIRECT_SOURCE, NONE_MEDIUM
from waypoint.plans.activity import FORM_SUBMITTED, SESSION_STARTED, with_features
from waypoint.plans.session_credit import MODELS, customer_credit

#: Credit summed exactly: whole conversions and 15 decimal places.
CREDIT = "decimal(38,15)"
CREDIT_MEASURES = tuple(f"{m}_conversions" for m in MODELS)
CHANNEL_MEASURES = ("total_sessions", "total_conversions", "total_unique_converters",
                    *[f"{m}_{what}" for m in MODELS for what in ("conversions", "unique_converters")])


def first_non_null(value: str, order=("ts", "session_uid")):
    """Value at the smallest ``order`` among rows where it is non-NULL."""
    return F.min_by(F.col(value), F.when(F.col(value).isNotNull(), F.struct(*order)))


def last_non_null(value: str, order=("ts", "session_uid")):
    """Value at the greatest ``order`` among rows where it is non-NULL."""
    return F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.struct(*order)))


def session_stats(stream: DataFrame, key: str = "customer") -> DataFrame:
    """Per customer: sessions, conversions and first/last non-NULL source and medium."""
    wide = with_features(stream).filter(F.col(key).isNotNull())
    is_session = F.col("activity") == SESSION_STARTED
    staged = wide.select(key, "activity", "ts", "session_uid",
                         F.when(is_session, F.col("source")).alias("s_source"),
                         F.when(is_session, F.col("medium")).alias("s_medium"))
    return staged.groupBy(key).agg(
        F.count_if(F.col("activity") == SESSION_STARTED).cast("long").alias("num_sessions"),
        F.count_if(F.col("activity") == FORM_SUBMITTED).cast("long").alias("total_conversions"),
        first_non_null("s_source").alias("first_touch_source"),
        first_non_null("s_medium").alias("first_touch_medium"),
        last_non_null("s_source").alias("last_touch_source"),
        last_non_null("s_medium").alias("last_touch_medium"),
    )


def latest_credit(credit: DataFrame, prefix: str) -> DataFrame:
    """Source and medium of each customer's latest credited conversion."""
    pick = F.max_by(F.struct("source", "medium"), F.struct("conversion_at", "conversion_id"))
    return credit.groupBy("customer").agg(pick.alias("_p")).select(
        "customer", F.col("_p.source").alias(f"{prefix}_source"),
        F.col("_p.medium").alias(f"{prefix}_medium"))


def user_summary(visitors: DataFrame, stream: DataFrame, first: DataFrame,
                 last: DataFrame) -> DataFrame:
    """One row per visitor (the NULL visitor included) with activity and credit summaries."""
    stats = session_stats(stream)
    ft = latest_credit(first, "first_touch_conversion")
    lt = latest_credit(last, "last_touch_conversion")
    out = visitors.select("anon_id", "first_seen_at", "last_seen_at")
    for side in (stats, ft, lt):
        out = out.join(side, out["anon_id"] == side["customer"], "left").drop("customer")
    return out.select(
        "anon_id", "first_seen_at", "last_seen_at",
        F.coalesce("num_sessions", F.lit(0)).cast("long").alias("num_sessions"),
        F.coalesce("total_conversions", F.lit(0)).cast("long").alias("total_conversions"),
        "first_touch_source", "first_touch_medium", "last_touch_source", "last_touch_medium",
        "first_touch_conversion_source", "first_touch_conversion_medium",
        "last_touch_conversion_source", "last_touch_conversion_medium")


def fold_direct(df: DataFrame) -> DataFrame:
    """Read a NULL source as ``(direct)`` and a NULL medium as ``(none)``, independently."""
    return (df.withColumn("source", F.coalesce("source", F.lit(DIRECT_SOURCE)))
            .withColumn("medium", F.coalesce("medium", F.lit(NONE_MEDIUM))))


def join_on_channel(left: DataFrame, right: DataFrame, keys=("source", "medium")) -> DataFrame:
    """Left join on NULL-safe channel keys."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, "left").drop(*[f"_r_{k}" for k in keys])


def customer_channels(stream: DataFrame, credit: DataFrame) -> DataFrame:
    """What each customer adds to the summary of each channel.

    A customer counts once per channel, so the distinct converters of a
    channel are the plain sum of these rows, and a customer's part can be
    taken out and put in again without the rest.  Credit is kept as exact
    decimals, so that this leaves no rounding behind.  ``credit`` comes from
    :func:`waypoint.plans.session_credit.session_credit`.
    """
    keys = ("customer", "source", "medium")
    counted = with_features(stream).groupBy(*keys).agg(
        F.count_if(F.col("activity") == SESSION_STARTED).alias("total_sessions"),
        F.count_if(F.col("activity") == FORM_SUBMITTED).alias("total_conversions"))
    converted = F.col("customer").isNotNull() & (F.col("total_conversions") > 0)
    counted = counted.withColumn("total_unique_converters", converted.cast("long"))
    credited = customer_credit(credit).select(*keys, *[column for m in MODELS for column in (
        F.col(m).cast(CREDIT).alias(f"{m}_conversions"),
        (F.col(f"{m}_count") > 0).cast("long").alias(f"{m}_unique_converters"))])
    return _summed(counted.unionByName(credited, allowMissingColumns=True), keys)


def channel_totals(parts: DataFrame) -> DataFrame:
    """The measures of :func:`customer_channels` summed per channel."""
    return _summed(parts, ("source", "medium"))


def _summed(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(*[
        F.coalesce(F.sum(m), F.lit(0)).cast(CREDIT if m in CREDIT_MEASURES else "long").alias(m)
        for m in CHANNEL_MEASURES])


def summary_of(totals: DataFrame, with_converters: bool = True) -> DataFrame:
    """The channel summary from its totals: channels that have a session, with credit as doubles."""
    left_out = () if with_converters else tuple(f"{m}_unique_converters" for m in MODELS)
    return totals.filter(F.col("total_sessions") > 0).select("source", "medium", *[
        F.col(m).cast("double").alias(m) if m in CREDIT_MEASURES else F.col(m)
        for m in CHANNEL_MEASURES if m not in left_out])


def channel_summary(stream: DataFrame, credit: DataFrame, merge_direct: bool = False,
                    with_converters: bool = True) -> DataFrame:
    """Per session channel: sessions, raw conversions and credit under each model.

    ``credit`` comes from :func:`waypoint.plans.session_credit.session_credit`.
    """
    fold = fold_direct if merge_direct else (lambda d: d)
    return summary_of(channel_totals(customer_channels(fold(with_features(stream)), fold(credit))), with_converters)


def approx_channel_converters(stream: DataFrame, credit: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Session channels with approximate distinct converters (HyperLogLog++ sketches).

    The sketches merge map-side, so the cost per channel stays fixed however
    many converters it has.  ``credit`` is the credit per session.
    """
    def converters(customer):
        return F.approx_count_distinct(customer, rsd).cast("double")

    wide = with_features(stream).select("activity", "customer", "source", "medium")
    counts = wide.groupBy("source", "medium").agg(
        F.count_if(F.col("activity") == SESSION_STARTED).cast("long").alias("total_sessions"),
        converters(F.when(F.col("activity") == FORM_SUBMITTED, F.col("customer"))).alias("approx_unique_converters"))
    credited = credit.groupBy("source", "medium").agg(
        converters("customer").alias("approx_linear_converters"),
        converters(F.when(F.col("ended") > 0, F.col("customer"))).alias("approx_last_touch_converters"))
    out = join_on_channel(counts.filter(F.col("total_sessions") > 0), credited)
    return out.select("source", "medium", "total_sessions", "approx_unique_converters",
                      *[F.coalesce(F.col(m), F.lit(0.0)).alias(m)
                        for m in ("approx_linear_converters", "approx_last_touch_converters")])
