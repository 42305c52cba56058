"""Attribution models: credit each conversion to the customer's earlier sessions.

A conversion is a ``form_submitted`` activity with a known customer; its
touches are the same customer's ``session_started`` activities strictly
before it, with no lookback limit unless one is asked for, and a touch can
serve many conversions.  Conversions without an earlier session get no
credit row.  All four models share one ranked timeline
(:class:`Journeys`), so the stream is scanned and shuffled once:

* first touch  - session rank 1, carried along the timeline;
* last touch   - session rank n (n = sessions strictly before);
* linear       - ranks 1..n, 1/n each;
* position     - ranks 1..n, 0.4 to the first and last, 0.2/(n-2) to each
  middle one (1.0 for n=1, 0.5 each for n=2); ties in time still get
  distinct positions, so the weights always sum to 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypoint.operators.sequence import DEFAULT_CHUNK_SPAN
from waypoint.operators.temporal import (DEFAULT_BLOCK, INCLUSIVE, STRICT, session_at_rank,
                                         session_timeline, touches_in_range)
from waypoint.plans.activity import FORM_SUBMITTED, SESSION_STARTED, TOUCH_COLUMNS, with_features
from waypoint.session import materialize

CREDIT_COLUMNS = ("conversion_id", "session_uid", "customer", "source", "medium", "campaign",
                  "activity_at", "conversion_at", "credit_weight")

SESSION_COLUMNS = ("customer", "ts", "session_uid", "source", "medium", "campaign", "gclid",
                   "page_referrer", "link")

MICROS_PER_DAY = 86_400_000_000


class Journeys:
    """Known customers' sessions ranked by (ts, session key) and conversions with counts.

    ``sessions``: the session columns plus ``rank`` (1-based per customer).
    ``conversions``: conversion_id, customer, conversion_at, the conversion's
    own features, occurrence, and
    ``n_before`` (sessions strictly before), optionally ``n_upto`` (sessions
    at or before) and ``n_window`` (sessions strictly before conversion_at
    minus the lookback).  Both are checkpointed: every model reads them.
    """

    def __init__(self, stream: DataFrame, inclusive: bool = False,
                 lookback_days: float | None = None, block: int = DEFAULT_BLOCK,
                 chunk_span: int = DEFAULT_CHUNK_SPAN):
        self.block = block
        self.chunk_span = chunk_span
        wide = with_features(stream).filter(F.col("customer").isNotNull())
        sessions = (wide.filter(F.col("activity") == SESSION_STARTED)
                    .select(*SESSION_COLUMNS))
        conversions = (wide.filter(F.col("activity") == FORM_SUBMITTED)
                       .select(F.col("activity_id").alias("conversion_id"), "customer",
                               F.col("ts").alias("conversion_at"),
                               F.col("activity_occurrence").alias("occurrence"),
                               F.col("activity_repeated_at").alias("next_conversion_at"),
                               *[F.col(c).alias(f"conv_{c}") for c in
                                 ("session_uid", "source", "medium", "campaign", "gclid", "form_id")],
                               *[F.col(c).alias("n_before") for c in wide.columns if c == "sessions_before"],
                               *[c for c in wide.columns if c == "first_session"]))
        if "n_before" in conversions.columns:
            self._from_stream(wide, sessions, conversions, inclusive, lookback_days)
        else:
            self._from_timeline(sessions, conversions, inclusive, lookback_days)

    def _from_stream(self, wide, sessions, conversions, inclusive, lookback_days):
        """Ranks and strict counts come with the stream (one pass built them); add the rest."""
        ranked = (wide.filter(F.col("activity") == SESSION_STARTED)
                  .select(*SESSION_COLUMNS, F.col("activity_occurrence").alias("rank")))
        conv = conversions
        if inclusive:
            same = ranked.groupBy("customer", F.col("ts").alias("conversion_at")).agg(
                F.count(F.lit(1)).alias("_same"))
            conv = (conv.join(same, ["customer", "conversion_at"], "left")
                    .withColumn("n_upto", F.col("n_before") + F.coalesce("_same", F.lit(0))).drop("_same"))
        else:
            conv = conv.withColumn("n_upto", F.lit(None).cast("long"))
        if lookback_days is not None:
            _, counts = session_timeline(sessions, self._lookback_probes(conversions, lookback_days),
                                         self.chunk_span)
            conv = conv.join(counts.select(F.col("probe_id").alias("conversion_id"),
                                           F.col("sessions_before").alias("n_window")), "conversion_id")
        else:
            conv = conv.withColumn("n_window", F.lit(None).cast("long"))
        self.sessions = ranked
        self.conversions = conv

    @staticmethod
    def _lookback_probes(conversions, lookback_days):
        micros = int(round(lookback_days * MICROS_PER_DAY))
        return conversions.select(
            "customer", F.timestamp_micros(F.unix_micros("conversion_at") - F.lit(micros)).alias("probe_ts"),
            F.col("conversion_id").alias("probe_id"), F.lit(STRICT).alias("kind"))

    def _from_timeline(self, sessions, conversions, inclusive, lookback_days):
        """Rank sessions and count sessions before each probe in one timeline pass."""
        probe = conversions.select("customer", "conversion_id", "conversion_at")
        probes = probe.select("customer", F.col("conversion_at").alias("probe_ts"),
                              F.concat("conversion_id", F.lit("|lt")).alias("probe_id"),
                              F.lit(STRICT).alias("kind"))
        if inclusive:
            probes = probes.unionByName(probe.select(
                "customer", F.col("conversion_at").alias("probe_ts"),
                F.concat("conversion_id", F.lit("|le")).alias("probe_id"),
                F.lit(INCLUSIVE).alias("kind")))
        if lookback_days is not None:
            probes = probes.unionByName(self._lookback_probes(probe, lookback_days).withColumn(
                "probe_id", F.concat("probe_id", F.lit("|lb"))))
        ranked, counts = session_timeline(sessions, probes, self.chunk_span)
        per_conversion = (counts
                          .withColumn("_cid", F.substring_index("probe_id", "|", 1))
                          .withColumn("_k", F.substring_index("probe_id", "|", -1))
                          .groupBy("_cid")
                          .agg(F.max(F.when(F.col("_k") == "lt", F.col("sessions_before"))).alias("n_before"),
                               F.max(F.when(F.col("_k") == "le", F.col("sessions_before"))).alias("n_upto"),
                               F.max(F.when(F.col("_k") == "lb", F.col("sessions_before"))).alias("n_window")))
        joined = conversions.join(per_conversion, conversions["conversion_id"] == per_conversion["_cid"],
                                  "inner").drop("_cid")
        self.sessions = ranked.transform(materialize)
        self.conversions = joined.transform(materialize)

    def credited(self) -> DataFrame:
        return self.conversions.filter(F.col("n_before") >= 1)


def _credit(rows: DataFrame, weight) -> DataFrame:
    return rows.select(
        "conversion_id", F.col("touch_session_uid").alias("session_uid"), "customer",
        F.col("touch_source").alias("source"), F.col("touch_medium").alias("medium"),
        F.col("touch_campaign").alias("campaign"), F.col("touch_ts").alias("activity_at"),
        "conversion_at", weight.cast("double").alias("credit_weight"))


def first_touch(j: Journeys) -> DataFrame:
    """Full credit to the customer's earliest session strictly before the conversion.

    Conversions of a stream built in one pass carry that session with them;
    others look it up by its rank.
    """
    if "first_session" in j.conversions.columns:
        rows = j.credited().select("*", *[F.col(f"first_session.{c}").alias(f"touch_{c}") for c in TOUCH_COLUMNS])
    else:
        rows = session_at_rank(j.credited().withColumn("_first", F.lit(1).cast("long")), j.sessions, "_first")
    return _credit(rows, F.lit(1.0))


def last_touch(j: Journeys) -> DataFrame:
    """Full credit to the latest session strictly before the conversion (a strict as-of join)."""
    return _credit(session_at_rank(j.credited(), j.sessions, "n_before"), F.lit(1.0))


def _all_before(j: Journeys) -> DataFrame:
    return touches_in_range(j.credited().withColumn("_none", F.lit(0).cast("long")), j.sessions,
                            "_none", "n_before", j.block)


def linear(j: Journeys) -> DataFrame:
    """Equal credit 1/n to each of the n sessions strictly before the conversion."""
    return _credit(_all_before(j), F.lit(1.0) / F.col("n_before"))


def position_weight(position, touches):
    """40/20/40 weight of the touch at 1-based ``position`` out of ``touches``."""
    return (F.when(touches == 1, F.lit(1.0))
            .when(touches == 2, F.lit(0.5))
            .when((position == 1) | (position == touches), F.lit(0.4))
            .otherwise(F.lit(0.2) / (touches - 2)))


def position_based(j: Journeys) -> DataFrame:
    """First and last touch 0.4 each, the middle touches share 0.2."""
    return _credit(_all_before(j), position_weight(F.col("touch_rank"), F.col("n_before")))


def lookback_linear(j: Journeys) -> DataFrame:
    """Linear credit over touches with conversion_at - L <= ts < conversion_at."""
    rows = touches_in_range(j.credited(), j.sessions, "n_window", "n_before", j.block)
    return _credit(rows, F.lit(1.0) / (F.col("n_before") - F.col("n_window"))).drop("campaign")


def lookback_last_touch(j: Journeys) -> DataFrame:
    """Last touch, ignoring sessions older than the lookback window."""
    rows = session_at_rank(j.credited().filter(F.col("n_before") > F.col("n_window")),
                           j.sessions, "n_before")
    return _credit(rows, F.lit(1.0)).drop("campaign")


MODELS = {
    "first_touch": first_touch,
    "last_touch": last_touch,
    "linear_attribution": linear,
    "position_based_attribution": position_based,
}
