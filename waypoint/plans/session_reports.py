"""Reports with one session as their unit: what happened in it, and how far it got."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypoint.functions.keys import session_key
from waypoint.functions.params import event_param
from waypoint.plans.marts import join_on_channel
from waypoint.plans.raw_reports import with_digest


def session_summary(raw: DataFrame, sessions: DataFrame, forms: DataFrame) -> DataFrame:
    """Per session key: span, events, page views, engagement, channel, landing page, conversions.

    Exact repeats of a raw row count once; they are found by digest, next to the
    few values that are summed up.  A session without a start has no channel.
    """
    events = with_digest(raw.filter(F.col("user_pseudo_id").isNotNull())).select(
        "row_digest", "user_pseudo_id", event_param("event_params", "ga_session_id", "int_value").alias("_session"),
        "event_timestamp", (F.col("event_name") == "page_view").alias("_is_view"),
        event_param("event_params", "engagement_time_msec", "int_value").alias("_msec")).distinct()
    spans = events.groupBy(session_key("user_pseudo_id", "_session").alias("session_uid")).agg(
        F.min("user_pseudo_id").alias("user_pseudo_id"),
        F.timestamp_micros(F.min("event_timestamp")).alias("started_at"),
        F.timestamp_micros(F.max("event_timestamp")).alias("ended_at"),
        F.count(F.lit(1)).alias("events"),
        F.count_if("_is_view").alias("page_views"),
        (F.coalesce(F.sum("_msec"), F.lit(0)) / 1000).alias("engagement_seconds"))
    starts = sessions.select("session_uid", "source", "medium", F.col("link").alias("landing_page"))
    submitted = forms.groupBy("session_uid").agg(F.count(F.lit(1)).alias("conversions"))
    return spans.join(starts, "session_uid", "left").join(submitted, "session_uid", "left").select(
        *spans.columns, "source", "medium", "landing_page",
        F.coalesce("conversions", F.lit(0)).alias("conversions"))


def form_funnel(clean: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per session channel: sessions, and those that then start a form, submit one, become a lead.

    Each step must come at or after the one before it, so every step is one
    grouped minimum over the session's events.
    """
    steps = {"form_starts": "form_start", "form_submits": "form_submit", "leads": "generated_lead"}
    reached = sessions.select("session_uid", "source", "medium", F.col("ts").alias("_at"))
    funnel = reached.groupBy("source", "medium").agg(F.count(F.lit(1)).alias("sessions"))
    for name, event in steps.items():
        times = clean.filter(F.col("event_name") == event).select("session_uid", "event_timestamp")
        reached = (reached.join(times, "session_uid").filter(F.col("event_timestamp") >= F.col("_at"))
                   .groupBy("session_uid", "source", "medium").agg(F.min("event_timestamp").alias("_at")))
        funnel = join_on_channel(funnel, reached.groupBy("source", "medium").agg(F.count(F.lit(1)).alias(name)))
    return funnel.select("source", "medium", "sessions",
                         *[F.coalesce(name, F.lit(0)).alias(name) for name in steps])
