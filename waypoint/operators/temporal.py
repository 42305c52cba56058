"""Temporal relationships between activities of one customer.

Every relationship here ("first before", "last before", "all before",
"first after", "in between", "aggregate before/after") is answered from one
pass over a customer timeline instead of a self-join on the customer key:

* sessions are numbered 1..S per customer by (ts, session key);
* each probe (a conversion, or a conversion shifted by a lookback window)
  gets the number of the customer's sessions strictly before it (or at or
  before it, for an inclusive probe).

Both come from a single range-chunked running sum
(:func:`waypoint.operators.sequence.running_sum`), so a customer with a
huge history is split across tasks.  The sessions before a probe are then
exactly ranks 1..n, the last one before it is rank n, the first after it
rank n+1 and so on, and each answer becomes an equi-join on
(customer, rank) whose keys are unique on the session side.

When a relationship must list all earlier sessions (multi-touch credit),
the pairs are the result and cannot be avoided; :func:`touches_in_range`
produces them through a join on (customer, block of ranks), so each join
key holds at most ``block`` sessions and a hot customer's pairs spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypoint.operators.sequence import DEFAULT_CHUNK_SPAN, running_sum

STRICT = 0      # probe sorts before sessions at the same microsecond: counts ts < probe
SESSION = 1
INCLUSIVE = 2   # probe sorts after sessions at the same microsecond: counts ts <= probe

DEFAULT_BLOCK = 1024


def session_timeline(sessions: DataFrame, probes: DataFrame | None = None,
                     chunk_span: int = DEFAULT_CHUNK_SPAN) -> tuple[DataFrame, DataFrame | None]:
    """Rank sessions per customer and count sessions before each probe.

    ``sessions``: customer, ts, session_uid (plus any feature columns).
    ``probes``: customer, probe_ts, probe_id, kind (STRICT or INCLUSIVE).
    Returns (sessions with ``rank``, probes with ``sessions_before``).
    """
    spine = sessions.select("*", F.lit(SESSION).alias("_kind"),
                            F.col("session_uid").alias("_uid"), F.lit(1).alias("_is_session"))
    if probes is not None:
        spine = spine.unionByName(probes.select(
            "customer", F.col("probe_ts").alias("ts"), F.col("kind").alias("_kind"),
            F.col("probe_id").alias("_uid"), F.lit(0).alias("_is_session")),
            allowMissingColumns=True)
    counted = running_sum(spine, ["customer"], ["ts", "_kind", "_uid"], "_is_session", "_n",
                          chunk_span=chunk_span)
    ranked = (counted.filter(F.col("_kind") == SESSION)
              .select(*sessions.columns, F.col("_n").alias("rank")))
    counts = None
    if probes is not None:
        counts = (counted.filter(F.col("_kind") != SESSION)
                  .select(F.col("_uid").alias("probe_id"), F.col("_n").alias("sessions_before")))
    return ranked, counts


def session_at_rank(rows: DataFrame, ranked: DataFrame, rank_col: str,
                    prefix: str = "touch_", how: str = "inner") -> DataFrame:
    """Attach the customer's session numbered ``rows[rank_col]`` (an equi-join)."""
    picked = ranked.select(*[F.col(c).alias(prefix + c) for c in ranked.columns])
    cond = (rows["customer"] == picked[prefix + "customer"]) & (rows[rank_col] == picked[prefix + "rank"])
    return rows.join(picked, cond, how).drop(prefix + "customer")


def touches_in_range(rows: DataFrame, ranked: DataFrame, lo_excl: str, hi: str,
                     block: int = DEFAULT_BLOCK, prefix: str = "touch_") -> DataFrame:
    """All sessions of the row's customer with lo_excl < rank <= hi, one output row each.

    Each row is copied once per block of ``block`` ranks it needs; sessions
    carry their block, and the join key (customer, block) holds at most
    ``block`` sessions, so even a customer with millions of sessions and
    conversions yields many balanced join keys.
    """
    need = rows.filter(F.col(hi) > F.col(lo_excl)).withColumn(
        "_block", F.explode(F.sequence(F.floor(F.col(lo_excl) / block).cast("long"),
                                       F.floor((F.col(hi) - 1) / block).cast("long"))))
    picked = ranked.select(*[F.col(c).alias(prefix + c) for c in ranked.columns],
                           F.floor((F.col("rank") - 1) / block).cast("long").alias("_t_block"))
    cond = ((need["customer"] == picked[prefix + "customer"]) & (need["_block"] == picked["_t_block"])
            & (picked[prefix + "rank"] > need[lo_excl]) & (picked[prefix + "rank"] <= need[hi]))
    return need.join(picked, cond, "inner").drop("_block", "_t_block", prefix + "customer")
