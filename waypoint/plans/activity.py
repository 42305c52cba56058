"""Activity layer: one activity per session start and per form submission.

Each feeder deduplicates its events, looks up the visitor identity and
emits the ten canonical activity columns; activity-specific attributes
(session key, channel, click id, referrer or form) live in ``feature_json``.
The stream is the union of all feeders.  Adding an activity type means one
more feeder passed to :func:`activity_stream`.

Deduplication is a grouped ``min`` over a struct whose field order is the
survivor order (NULLs sort first), so it is combined map-side and a hot
session key never lands whole in one task.  Occurrence numbers use the
range-chunked numbering of :mod:`waypoint.operators.sequence`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypoint.functions.features import (ALL_FEATURES, FORM_FEATURES, SESSION_FEATURES,
                                         feature_json, parse_features)
from waypoint.functions.keys import activity_key
from waypoint.operators.sequence import DEFAULT_CHUNK_SPAN, running_sum

SESSION_STARTED = "session_started"
FORM_SUBMITTED = "form_submitted"
ACTIVITY_NAMES = (SESSION_STARTED, FORM_SUBMITTED)

CANONICAL = ("activity_id", "ts", "customer", "activity", "anonymous_customer_id",
             "revenue_impact", "link", "feature_json", "activity_occurrence",
             "activity_repeated_at")

KIND = "activity_kind"  # metadata key by which a feeder names its activity
FEATURES = "activity_features"  # metadata key by which it names the fields of its feature JSON

# Survivor order among events that collapse into one activity (after the grouping keys).
TIE_BREAK = ("source", "medium", "campaign", "gclid", "form_id", "page_location", "page_referrer")


def to_activity(events: DataFrame, visitors: DataFrame | None, activity: str, event_name: str,
                group_keys: Sequence[str], order: Sequence[str],
                features: Sequence[str]) -> DataFrame:
    """Deduplicate ``event_name`` rows per ``group_keys`` and shape them as activities.

    The survivor of each group is the row with the smallest ``order`` tuple
    (NULLs first).  The result keeps the feature fields as plain columns
    next to the canonical ones; occurrence columns are added by
    :func:`add_occurrences`.  Without ``visitors`` the customer is left
    NULL, for :func:`lookup_identity` to fill after several feeders are
    combined (one join instead of one per feeder).
    """
    carried = [c for c in dict.fromkeys([*order, "page_location", *features, "user_pseudo_id"])
               if c not in group_keys]
    survivor = F.min(F.struct(*[F.col(c) for c in carried])).alias("_s")
    deduped = (events.filter(F.col("event_name") == event_name)
               .groupBy(*group_keys).agg(survivor)
               .select(*group_keys, *[F.col(f"_s.{c}").alias(c) for c in carried]))
    shaped = deduped.select(
        activity_key("session_uid", "event_timestamp").alias("activity_id"),
        F.col("event_timestamp").alias("ts"),
        F.lit(None).cast("string").alias("customer"),
        F.lit(activity).alias("activity", metadata={KIND: activity, FEATURES: list(features)}),
        F.col("user_pseudo_id").alias("anonymous_customer_id"),
        F.lit(None).cast("double").alias("revenue_impact"),
        F.col("page_location").alias("link"),
        feature_json(features).alias("feature_json"),
        *[(F.col(f) if f in features else F.lit(None).cast("string")).alias(f) for f in ALL_FEATURES],
    )
    return shaped if visitors is None else lookup_identity(shaped, visitors)


def lookup_identity(activities: DataFrame, visitors: DataFrame) -> DataFrame:
    """Set ``customer`` to the visitor's anon_id, matched on the cookie (NULL if none)."""
    ids = visitors.select(F.col("user_pseudo_id").alias("_visitor"), F.col("anon_id").alias("_anon"))
    joined = activities.join(ids, activities["anonymous_customer_id"] == ids["_visitor"], "left")
    return (joined.withColumn("customer", F.col("_anon")).drop("_visitor", "_anon")
            .select(*activities.columns))


def session_feeder(events: DataFrame, visitors: DataFrame | None = None) -> DataFrame:
    """The earliest session_start of each session key as a session_started activity."""
    return to_activity(events, visitors, SESSION_STARTED, "session_start",
                       ["session_uid"], ["event_timestamp", *TIE_BREAK], SESSION_FEATURES)


def activity_feeder(events: DataFrame, activity: str, event_name: str,
                    visitors: DataFrame | None = None) -> DataFrame:
    """One activity per (session key, microsecond) of the events named ``event_name``."""
    return to_activity(events, visitors, activity, event_name,
                       ["session_uid", "event_timestamp"], list(TIE_BREAK), FORM_FEATURES)


def form_feeder(events: DataFrame, visitors: DataFrame | None = None) -> DataFrame:
    """Each form_submit as a form_submitted activity."""
    return activity_feeder(events, FORM_SUBMITTED, "form_submit", visitors)


# What a credit table says about a session.
TOUCH_COLUMNS = ("session_uid", "source", "medium", "campaign", "ts")

# Order of activity kinds at one microsecond in a customer's timeline: a conversion sorts
# before a session that starts at the same instant, which is therefore not "before" it.
TIMELINE_KINDS = (FORM_SUBMITTED, SESSION_STARTED)


def add_occurrences(feeders: DataFrame, chunk_span: int = DEFAULT_CHUNK_SPAN,
                    kinds=TIMELINE_KINDS) -> DataFrame:
    """Number each customer's activities of one kind by (ts, session key); add the next time.

    One chunked pass over each customer's timeline (all kinds together,
    ordered by ts, kind, session key) yields a running count per kind: a
    row's own count is its occurrence number, and a conversion's count of
    sessions is ``sessions_before``, the number of the customer's sessions
    strictly earlier - what every attribution model needs.  The same pass
    hands each conversion the customer's first session as ``first_session``,
    NULL if there is none before it, and each activity the time of the next
    one of its kind.  NULL customers form one group, as in a window.
    """
    kind = F.lit(len(kinds))
    for i, name in reversed(list(enumerate(kinds))):
        kind = F.when(F.col("activity") == name, F.lit(i)).otherwise(kind)
    staged = feeders.withColumn("_kind", kind)
    sums = {f"_upto{i}": (F.col("activity") == name).cast("int") for i, name in enumerate(kinds)}
    first = F.when(F.col("activity") == SESSION_STARTED, F.struct(*TOUCH_COLUMNS))
    times = {f"_next{i}": F.when(F.col("activity") == name, F.struct("ts")) for i, name in enumerate(kinds)}
    counted = running_sum(staged, ["customer"], ["ts", "_kind", "session_uid"], sums, None,
                          chunk_span=chunk_span, first_of=first, first_out="first_session", later=times)
    occurrence, repeated_at = F.lit(None).cast("long"), F.lit(None).cast("timestamp")
    for i, name in enumerate(kinds):
        occurrence = F.when(F.col("activity") == name, F.col(f"_upto{i}")).otherwise(occurrence)
        repeated_at = F.when(F.col("activity") == name, F.col(f"_next{i}.ts")).otherwise(repeated_at)
    session_count = f"_upto{kinds.index(SESSION_STARTED)}" if SESSION_STARTED in kinds else None
    numbered = counted.withColumn("activity_occurrence", occurrence).withColumn("activity_repeated_at", repeated_at)
    numbered = numbered.withColumn(
        "sessions_before", F.when(F.col("activity") == FORM_SUBMITTED, F.col(session_count))
        if session_count else F.lit(None).cast("long"))
    return numbered.withColumn(
        "first_session", F.when(F.col("activity") == FORM_SUBMITTED, F.col("first_session"))).drop("_kind", *sums, *times)


def activity_stream(*feeders: DataFrame, visitors: DataFrame | None = None,
                    chunk_span: int = DEFAULT_CHUNK_SPAN) -> DataFrame:
    """Union the feeders (duplicates kept), look up identities once, number occurrences in one pass.

    Pass ``visitors`` when the feeders were built without them.  A further
    activity type needs nothing but its feeder, made by :func:`to_activity`.
    """
    named = [f.schema["activity"].metadata.get(KIND) for f in feeders]
    kinds = (*TIMELINE_KINDS, *sorted({k for k in named if k} - set(TIMELINE_KINDS)))
    fields = {f.schema["activity"].metadata.get(KIND): f.schema["activity"].metadata.get(FEATURES) for f in feeders}
    # What follows from other columns is left out while rows are shuffled and derived again at the end.
    derived = ("activity_id", "feature_json") if len(fields) == len(feeders) and None not in fields else ()
    combined = reduce(DataFrame.unionByName, feeders).drop(*derived)
    if visitors is not None:
        combined = lookup_identity(combined, visitors)
    numbered = add_occurrences(combined, chunk_span, kinds)
    if derived:
        features = F.coalesce(*[F.when(F.col("activity") == k, feature_json(v)) for k, v in fields.items()])
        numbered = numbered.select(activity_key("session_uid", "ts").alias("activity_id"), "*",
                                   features.alias("feature_json"))
    return numbered


def canonical(activities: DataFrame) -> DataFrame:
    """Project the ten canonical activity columns."""
    return activities.select(*CANONICAL)


def with_features(stream: DataFrame) -> DataFrame:
    """The stream with its feature fields as columns (parsed once if only JSON is present)."""
    if all(f in stream.columns for f in ALL_FEATURES):
        return stream
    parsed = stream.withColumn("_f", parse_features("feature_json"))
    return parsed.select(*stream.columns, *[F.col(f"_f.{f}").alias(f) for f in ALL_FEATURES])
