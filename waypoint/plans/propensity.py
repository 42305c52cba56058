"""Chance of each visitor to convert soon, learned from what visitors did before.

A logistic regression is fitted on the past: a visitor's sessions, channels
and conversions up to a cut-off day, against whether the visitor converted in
the ``horizon_days`` after it.  It then scores every visitor by the same
features up to the last day.  Nothing after the cut-off is a feature of an
example, so the fit sees no more than a score would.
"""

from __future__ import annotations

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypoint.functions.channel import channel_label
from waypoint.plans.activity import FORM_SUBMITTED, SESSION_STARTED, with_features
from waypoint.plans.staging import reporting_date

FEATURES = ("log_sessions", "log_conversions", "log_days_since_session", "log_days_known", "first_channel",
            "last_channel")


def visitor_features(stream: DataFrame, before: datetime.date) -> DataFrame:
    """One row per known visitor with a session before the day ``before``: FEATURES and plain counts."""
    seen = (with_features(stream).filter(F.col("customer").isNotNull() & (reporting_date("ts") < F.lit(before)))
            .withColumn("_channel", channel_label("source", "medium")))
    is_session = F.col("activity") == SESSION_STARTED
    # Ties in time are broken by the session key, so a repeated run gives the same channels.
    order = F.when(is_session, F.struct("ts", "session_uid"))
    per = seen.groupBy("customer").agg(
        F.count_if(is_session).alias("sessions"), F.count_if(F.col("activity") == FORM_SUBMITTED).alias("conversions"),
        F.min_by("_channel", order).alias("first_channel"), F.max_by("_channel", order).alias("last_channel"),
        F.min(F.when(is_session, reporting_date("ts"))).alias("_first"),
        F.max(F.when(is_session, reporting_date("ts"))).alias("_last"))
    return per.filter("sessions > 0").select(
        "customer", "sessions", "conversions", "first_channel", "last_channel",
        F.log1p("sessions").alias("log_sessions"), F.log1p("conversions").alias("log_conversions"),
        F.log1p(F.datediff(F.lit(before), "_last")).alias("log_days_since_session"),
        F.log1p(F.datediff(F.lit(before), "_first")).alias("log_days_known"))


def examples(stream: DataFrame, cut_off: datetime.date, horizon_days: int) -> DataFrame:
    """Visitors' features before ``cut_off`` and ``label``: 1 if they converted in the days after it."""
    end = cut_off + datetime.timedelta(days=horizon_days)
    day = reporting_date("ts")
    converted = (stream.filter((F.col("activity") == FORM_SUBMITTED) & (day >= F.lit(cut_off)) & (day < F.lit(end)))
                 .select("customer").distinct().withColumn("label", F.lit(1.0)))
    return visitor_features(stream, cut_off).join(converted, "customer", "left").fillna(0.0, ["label"])


def score_visitors(train: DataFrame, visitors: DataFrame, buckets: int = 1 << 12) -> DataFrame:
    """``visitors`` with ``propensity``, 0 to 1, from a model fitted on ``train``; null if that is empty."""
    if train.isEmpty():
        return visitors.withColumn("propensity", F.lit(None).cast("double"))
    hasher = FeatureHasher(inputCols=list(FEATURES), outputCol="_features", numFeatures=buckets)
    model = LogisticRegression(featuresCol="_features", regParam=0.001, maxIter=50,
                               probabilityCol="_chance").fit(hasher.transform(train).select("_features", "label"))
    return (model.transform(hasher.transform(visitors))
            .select(*visitors.columns, vector_to_array("_chance")[1].alias("propensity")))


def visitor_propensity(stream: DataFrame, last_day: datetime.date | None, horizon_days: int = 14) -> DataFrame:
    """customer, sessions, conversions, first_channel, last_channel, propensity.

    ``last_day`` is the last day that the stream covers; null for an empty one.
    """
    end = (last_day or datetime.date(1970, 1, 1)) + datetime.timedelta(days=1)
    train = examples(stream, end - datetime.timedelta(days=horizon_days), horizon_days)
    return score_visitors(train, visitor_features(stream, end)).select(
        "customer", "sessions", "conversions", "first_channel", "last_channel", "propensity")
