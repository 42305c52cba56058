"""Reports on customer journeys: temporal relationships, paths and breakdowns.

They all start from :class:`waypoint.plans.attribution.Journeys` (sessions
ranked per customer, conversions with session counts) and the credit
tables, so each is a handful of equi-joins on (customer, rank) and
aggregations - no conversion x session self-join except where the pairs
are the answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waypoint.functions.channel import channel_label
from waypoint.operators.temporal import session_at_rank, touches_in_range
from waypoint.plans.activity import FORM_SUBMITTED, SESSION_STARTED, with_features
from waypoint.functions.features import parse_features
from waypoint.plans.attribution import Journeys, _credit
from waypoint.plans.marts import join_on_channel
from waypoint.plans.staging import reporting_date, week_start

def _seconds_between(later, earlier):
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1e6)


def session_counts(j: Journeys) -> DataFrame:
    """Sessions per customer (combined map-side)."""
    return j.sessions.groupBy("customer").agg(F.count(F.lit(1)).cast("long").alias("total_sessions"))


# ---- temporal relationships ---------------------------------------------------

def first_ever_session(j: Journeys) -> DataFrame:
    """Each conversion with the customer's first session ever, before or after it."""
    rows = session_at_rank(j.conversions.withColumn("_one", F.lit(1).cast("long")), j.sessions, "_one")
    return rows.select("customer", "conversion_at", F.col("touch_session_uid").alias("session_uid"),
                       F.col("touch_source").alias("source"), F.col("touch_medium").alias("medium"),
                       F.col("touch_ts").alias("activity_at"),
                       (F.col("touch_ts") < F.col("conversion_at")).alias("is_before"))


def last_ever_session(j: Journeys) -> DataFrame:
    """Per customer, the latest session by (ts, session key), features as they are."""
    last = F.max_by(F.struct("session_uid", "source", "medium", "campaign", "ts"),
                    F.struct("ts", "session_uid"))
    return j.sessions.groupBy("customer").agg(last.alias("_l")).select(
        "customer", F.col("_l.session_uid").alias("session_uid"), F.col("_l.source").alias("source"),
        F.col("_l.medium").alias("medium"), F.col("_l.campaign").alias("campaign"),
        F.col("_l.ts").alias("activity_at"))


def first_session_after(j: Journeys) -> DataFrame:
    """Each conversion with the first session strictly after it (rank n_upto + 1)."""
    rows = session_at_rank(j.conversions.withColumn("_next", F.col("n_upto") + 1), j.sessions, "_next")
    gap = F.floor(_seconds_between(F.col("touch_ts"), F.col("conversion_at"))).cast("long")
    return rows.select("customer", "conversion_at", F.col("touch_session_uid").alias("session_uid"),
                       F.col("touch_source").alias("source"), F.col("touch_medium").alias("medium"),
                       F.col("touch_ts").alias("activity_at"), gap.alias("gap_seconds"))


def _with_previous(j: Journeys) -> DataFrame:
    """Conversions with the time and inclusive session count of the previous conversion time.

    The previous conversion is the latest one strictly earlier; conversions
    sharing a timestamp share it.  Found through occurrence numbers: the
    first occurrence at this timestamp minus one.
    """
    conv = j.conversions
    first_at_ts = conv.groupBy("customer", "conversion_at").agg(F.min("occurrence").alias("_first_occ"))
    conv = conv.join(first_at_ts, ["customer", "conversion_at"], "inner")
    prev = conv.select(F.col("customer").alias("_p_customer"), F.col("occurrence").alias("_p_occ"),
                       F.col("conversion_at").alias("previous_conversion_at"),
                       F.col("n_upto").alias("_p_upto"))
    out = conv.join(prev, (conv["customer"] == prev["_p_customer"])
                    & (conv["_first_occ"] - 1 == prev["_p_occ"]), "left")
    return out.drop("_p_customer", "_p_occ", "_first_occ").withColumn(
        "n_previous", F.coalesce(F.col("_p_upto"), F.lit(0)).cast("long")).drop("_p_upto")


def first_touch_since_previous(j: Journeys) -> DataFrame:
    """Full credit to the first session after the previous conversion and before this one."""
    conv = _with_previous(j).withColumn("_rank", F.col("n_previous") + 1) \
        .filter(F.col("_rank") <= F.col("n_before"))
    rows = session_at_rank(conv, j.sessions, "_rank")
    return _credit(rows, F.lit(1.0)).drop("conversion_id")


def sessions_between(j: Journeys) -> DataFrame:
    """Per conversion: sessions since the previous conversion and their distinct channels."""
    conv = _with_previous(j)
    gaps = (conv.filter(F.col("n_before") > F.col("n_previous"))
            .select("customer", "n_previous", "n_before").distinct())
    in_gap = touches_in_range(gaps, j.sessions, "n_previous", "n_before", j.block)
    channels = in_gap.groupBy("customer", "n_previous", "n_before").agg(
        F.count_distinct(F.struct("touch_source", "touch_medium")).cast("long").alias("distinct_channels"))
    out = conv.join(channels, ["customer", "n_previous", "n_before"], "left")
    return out.select("customer", "conversion_at", "occurrence", "previous_conversion_at",
                      (F.col("n_before") - F.col("n_previous")).cast("long").alias("sessions"),
                      F.coalesce("distinct_channels", F.lit(0)).cast("long").alias("distinct_channels"))


def sessions_before(j: Journeys, stream: DataFrame) -> DataFrame:
    """Every conversion (NULL customers included) with the count of earlier sessions."""
    rows = session_at_rank(j.conversions.withColumn("_one", F.lit(1).cast("long")), j.sessions,
                           "_one", how="left")
    known = rows.select("customer", "conversion_at", F.col("conv_session_uid").alias("session_uid"),
                        F.col("n_before").alias("sessions_before"),
                        F.when(F.col("n_before") >= 1, F.col("touch_ts")).alias("first_session_at"))
    unknown = (with_features(stream)
               .filter((F.col("activity") == FORM_SUBMITTED) & F.col("customer").isNull())
               .select("customer", F.col("ts").alias("conversion_at"), "session_uid",
                       F.lit(0).cast("long").alias("sessions_before"),
                       F.lit(None).cast("timestamp").alias("first_session_at")))
    return known.unionByName(unknown)


def sessions_after(j: Journeys) -> DataFrame:
    """Per conversion: the customer's later sessions and later conversions."""
    conv = j.conversions
    upto_ts = conv.groupBy("customer", "conversion_at").agg(F.max("occurrence").alias("_conv_upto"))
    totals = conv.groupBy("customer").agg(F.max("occurrence").alias("_conv_total"))
    out = (conv.join(upto_ts, ["customer", "conversion_at"]).join(totals, "customer")
           .join(session_counts(j), "customer", "left"))
    return out.select(
        "customer", "conversion_at", F.col("conv_session_uid").alias("session_uid"),
        (F.coalesce("total_sessions", F.lit(0)) - F.col("n_upto")).cast("long").alias("sessions_after"),
        (F.col("_conv_total") - F.col("_conv_upto")).cast("long").alias("conversions_after"))


# ---- distributions ----------------------------------------------------------------

def _share(df: DataFrame, count_col: str) -> DataFrame:
    # The window covers the small aggregated result only.
    return df.withColumn("share", F.col(count_col) / F.sum(count_col).over(Window.partitionBy()))


def path_length_distribution(j: Journeys) -> DataFrame:
    """Conversions by number of earlier sessions (0 included), with shares."""
    counts = j.conversions.groupBy(F.col("n_before").alias("touches")).agg(
        F.count(F.lit(1)).cast("long").alias("conversions"))
    return _share(counts, "conversions")


def time_to_convert(j: Journeys, first: DataFrame) -> DataFrame:
    """Days from first touch to conversion, with the mean number of touches."""
    rows = first.join(j.conversions.select("conversion_id", "n_before"), "conversion_id")
    days = F.floor(_seconds_between(F.col("conversion_at"), F.col("activity_at")) / 86400).cast("long")
    return rows.groupBy(days.alias("days")).agg(
        F.count(F.lit(1)).cast("long").alias("conversions"),
        F.avg(F.col("n_before").cast("double")).alias("avg_touches"))


def approx_time_to_convert_quantiles(first: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 seconds from first touch to conversion per first-touch channel."""
    x = _seconds_between(F.col("conversion_at"), F.col("activity_at"))
    q = F.percentile_approx(x, [0.5, 0.9, 0.99], accuracy)
    return first.groupBy("source", "medium").agg(
        F.count(F.lit(1)).cast("long").alias("conversions"), q.alias("_q")).select(
        "source", "medium", "conversions", F.col("_q")[0].alias("p50_seconds"),
        F.col("_q")[1].alias("p90_seconds"), F.col("_q")[2].alias("p99_seconds"))


def touch_pair_counts_topk(j: Journeys, k: int = 100) -> DataFrame:
    """The customers producing the most conversion x earlier-session pairs."""
    conv = j.conversions.groupBy("customer").agg(
        F.count(F.lit(1)).cast("long").alias("conversions"),
        F.sum("n_before").cast("long").alias("pairs"))
    per = conv.join(session_counts(j), "customer", "left").filter(F.col("pairs") > 0)
    top = per.orderBy(F.col("pairs").desc(), F.col("customer").asc()).limit(k)
    # Ranks k rows at most: the window sees only the top-k result.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("pairs").desc(), F.col("customer").asc())).cast("int"))
    return ranked.select("rank", "customer", "conversions",
                         F.coalesce("total_sessions", F.lit(0)).cast("long").alias("sessions"), "pairs")


def conversion_repeat_intervals(stream: DataFrame, cap: int = 5) -> DataFrame:
    """Days from a conversion to the customer's next one, by occurrence (capped)."""
    conv = stream.filter((F.col("activity") == FORM_SUBMITTED) & F.col("customer").isNotNull()
                         & F.col("activity_repeated_at").isNotNull())
    gap = F.floor(_seconds_between(F.col("activity_repeated_at"), F.col("ts")) / 86400).cast("long")
    occ = F.least(F.col("activity_occurrence"), F.lit(cap)).cast("long")
    return conv.groupBy(occ.alias("occurrence"), gap.alias("gap_days")).agg(
        F.count(F.lit(1)).cast("long").alias("conversions"),
        F.count_distinct("customer").cast("long").alias("customers"))


# ---- paths --------------------------------------------------------------------

def conversion_paths(j: Journeys) -> DataFrame:
    """Per credited conversion, the channels of all earlier sessions in order.

    The path is the answer, so its length follows the customer's history;
    it is assembled from the (conversion, touch) pairs grouped by
    conversion, never from a customer's whole history in one row.
    """
    pairs = touches_in_range(j.credited().withColumn("_none", F.lit(0).cast("long")), j.sessions,
                             "_none", "n_before", j.block)
    labelled = pairs.select("conversion_id", "customer", "conversion_at",
                            F.struct("touch_rank", channel_label("touch_source", "touch_medium")
                                     .alias("label")).alias("_step"))
    grouped = labelled.groupBy("conversion_id", "customer", "conversion_at").agg(
        F.sort_array(F.collect_list("_step")).alias("_steps"))
    return grouped.select("conversion_id", "customer", "conversion_at",
                          F.size("_steps").cast("long").alias("touches"),
                          F.transform("_steps", lambda s: s["label"]).alias("path"))


def top_conversion_paths(paths: DataFrame, k: int = 20) -> DataFrame:
    """The most frequent paths with their conversion and customer counts."""
    text = paths.withColumn("path_text", F.array_join("path", " > "))
    counts = text.groupBy("path_text").agg(
        F.max("touches").cast("long").alias("touches"),
        F.count(F.lit(1)).cast("long").alias("conversions"),
        F.count_distinct("customer").cast("long").alias("customers"))
    top = counts.orderBy(F.col("conversions").desc(), F.col("path_text").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("conversions").desc(), F.col("path_text").asc())).cast("int"))
    return ranked.select("rank", "path_text", "touches", "conversions", "customers")


# ---- channel, campaign, page and form breakdowns -----------------------------------

def _sessions(stream: DataFrame) -> DataFrame:
    return with_features(stream).filter(F.col("activity") == SESSION_STARTED)


def _forms(stream: DataFrame) -> DataFrame:
    return with_features(stream).filter(F.col("activity") == FORM_SUBMITTED)


def _sum_measures(parts: list[DataFrame], keys: list[str], measures: dict[str, object]) -> DataFrame:
    """Union tagged measure rows and add them up per key (NULL keys group together)."""
    unioned = parts[0]
    for p in parts[1:]:
        unioned = unioned.unionByName(p, allowMissingColumns=True)
    return unioned.groupBy(*keys).agg(*[
        F.coalesce(F.sum(m), zero).alias(m) for m, zero in measures.items()])


def campaign_summary(stream: DataFrame, credit: DataFrame) -> DataFrame:
    """Per session (source, medium, campaign): sessions, conversions, last-touch and linear credit."""
    keys = ["source", "medium", "campaign"]
    counts = with_features(stream).groupBy(*keys).agg(
        F.count_if(F.col("activity") == SESSION_STARTED).cast("long").alias("sessions"),
        F.count_if(F.col("activity") == FORM_SUBMITTED).cast("long").alias("conversions"))
    earned = credit.groupBy(*keys).agg(F.sum("last_touch").alias("last_touch_credit"),
                                       F.sum("linear").alias("linear_credit"))
    out = join_on_channel(counts.filter(F.col("sessions") > 0), earned, keys)
    return out.select(*keys, "sessions", "conversions",
                      F.coalesce("last_touch_credit", F.lit(0.0)).alias("last_touch_credit"),
                      F.coalesce("linear_credit", F.lit(0.0)).alias("linear_credit"))


def channel_summary_daily(stream: DataFrame, credit: DataFrame) -> DataFrame:
    """Per reporting day and channel: sessions, conversions and linear credit (non-zero rows).

    ``credit`` is the linear credit by day, source and medium.
    """
    keys = ["day", "source", "medium"]
    sess = _sessions(stream).select(reporting_date("ts").alias("day"), "source", "medium",
                                    F.lit(1).cast("long").alias("sessions"))
    conv = _forms(stream).select(reporting_date("ts").alias("day"), "source", "medium",
                                 F.lit(1).cast("long").alias("conversions"))
    out = _sum_measures([sess, conv, credit], keys, {
        "sessions": F.lit(0).cast("long"), "conversions": F.lit(0).cast("long"),
        "linear_credit": F.lit(0.0)})
    return out.filter((F.col("sessions") != 0) | (F.col("conversions") != 0)
                      | (F.col("linear_credit") != 0)) \
        .select(*keys, F.col("sessions").cast("long"), F.col("conversions").cast("long"), "linear_credit")


def landing_page_summary(stream: DataFrame, credit: DataFrame) -> DataFrame:
    """Per landing page (link of a session): sessions, customers, linear and last-touch credit."""
    per = _sessions(stream).groupBy("link").agg(F.count(F.lit(1)).cast("long").alias("sessions"),
                                                F.count_distinct("customer").cast("long").alias("customers"))
    earned = credit.groupBy("link").agg(F.sum("linear").alias("linear_credit"),
                                        F.sum("ended").alias("last_touch_conversions"))
    return join_on_key(per, earned, "link").select(
        "link", "sessions", "customers", F.coalesce("linear_credit", F.lit(0.0)).alias("linear_credit"),
        F.coalesce("last_touch_conversions", F.lit(0)).cast("long").alias("last_touch_conversions"))


def join_on_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    r = right.withColumnRenamed(key, "_rk")
    return left.join(r, left[key].eqNullSafe(r["_rk"]), "left").drop("_rk")


def form_summary(stream: DataFrame) -> DataFrame:
    """Per form: conversions, distinct converters and conversions with an earlier session to credit."""
    return _forms(stream).groupBy("form_id").agg(
        F.count(F.lit(1)).cast("long").alias("conversions"),
        F.count_distinct("customer").cast("long").alias("converters"),
        F.count_if(_is_credited()).cast("long").alias("credited"))


def _is_credited():
    return F.col("customer").isNotNull() & (F.col("sessions_before") >= 1)


def assisted_conversions(channels: DataFrame) -> DataFrame:
    """Per channel: conversions it assisted (not last) and conversions where it was last.

    ``channels`` is the credit per channel.
    """
    last = F.col("last_touch_count")
    assisted = F.col("linear_count") - last
    return channels.select("source", "medium", assisted.alias("assisted"), last.alias("last_click"),
                           F.when(last > 0, assisted / last).alias("assist_ratio"))


def model_channel_shares(channels: DataFrame) -> DataFrame:
    """Per model and channel: credit, share of the model's total, distinct conversions."""
    tables = {"first_touch": "first_touch", "last_touch": "last_touch", "linear_attribution": "linear",
              "position_based_attribution": "position_based"}
    models = F.array(*[F.struct(F.lit(name).alias("model"), F.col(m).alias("credit"),
                                F.col(f"{m}_count").alias("conversions")) for name, m in tables.items()])
    per = channels.select("source", "medium", F.inline(models)).filter(F.col("conversions") > 0)
    # Window over the aggregated rows of each model only.
    share = F.col("credit") / F.sum("credit").over(Window.partitionBy("model"))
    return per.select("model", "source", "medium", "credit", share.alias("share"), "conversions")


def unattributed_conversions(stream: DataFrame) -> DataFrame:
    """Conversions no model credits, with the reason."""
    missing = _forms(stream).filter(~F.coalesce(_is_credited(), F.lit(False)))
    return missing.select("session_uid", F.col("ts").alias("conversion_at"), "customer", "source",
                          "medium", F.when(F.col("customer").isNull(), F.lit("no_customer"))
                          .otherwise(F.lit("no_prior_session")).alias("reason"))


def orphan_conversions(stream: DataFrame) -> DataFrame:
    """Conversions whose session key has no session_started activity."""
    sess = _sessions(stream).filter(F.col("session_uid").isNotNull()).select("session_uid").distinct()
    forms = _forms(stream)
    orphans = forms.join(sess, "session_uid", "left_anti")
    return orphans.select("session_uid", "ts", "customer", "source", "medium")


def activity_id_collisions(stream: DataFrame) -> DataFrame:
    """(session key, ts) present in both feeders: these share one activity id."""
    sess = _sessions(stream).select("session_uid", "ts", "customer")
    forms = _forms(stream).select(F.col("session_uid").alias("_fs"), F.col("ts").alias("_ft")).distinct()
    both = sess.join(forms, sess["session_uid"].eqNullSafe(forms["_fs"]) & (sess["ts"] == forms["_ft"]),
                     "left_semi")
    return both.select("session_uid", "ts", "customer")


def activity_features(stream: DataFrame) -> DataFrame:
    """The stream with its feature fields parsed into typed columns."""
    parsed = stream.select("activity_id", "ts", "customer", "activity",
                           parse_features("feature_json").alias("_f"))
    is_session = F.col("activity") == SESSION_STARTED
    is_form = F.col("activity") == FORM_SUBMITTED
    return parsed.select("activity_id", "ts", "customer", "activity",
                         *[F.col(f"_f.{c}").alias(c) for c in ("session_uid", "source", "medium",
                                                               "campaign", "gclid")],
                         F.when(is_session, F.col("_f.page_referrer")).alias("page_referrer"),
                         F.when(is_form, F.col("_f.form_id")).alias("form_id"))


def visitor_retention_cohorts(visitors: DataFrame, stream: DataFrame) -> DataFrame:
    """Weekly first-seen cohorts and the share of each cohort starting sessions in later weeks."""
    def week(ts):
        return week_start(reporting_date(ts))

    cohorts = (visitors.filter(F.col("anon_id").isNotNull())
               .select(F.col("anon_id").alias("customer"), week("first_seen_at").alias("cohort_week")))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).cast("long").alias("cohort_size"))
    active = (_sessions(stream).filter(F.col("customer").isNotNull())
              .select("customer", week("ts").alias("active_week")).distinct())
    joined = active.join(cohorts, "customer").withColumn(
        "weeks_since", (F.datediff("active_week", "cohort_week") / 7).cast("int")) \
        .filter(F.col("weeks_since") >= 0)
    counts = joined.groupBy("cohort_week", "weeks_since").agg(
        F.count_distinct("customer").cast("long").alias("active_visitors"))
    return counts.join(sizes, "cohort_week").select(
        "cohort_week", "weeks_since", "cohort_size", "active_visitors",
        (F.col("active_visitors") / F.col("cohort_size")).alias("retention"))


def first_channel_conversion_summary(users: DataFrame) -> DataFrame:
    """Visitors and conversions grouped by the channel that first acquired them."""
    return users.groupBy("first_touch_source", "first_touch_medium").agg(
        F.count(F.lit(1)).cast("long").alias("visitors"),
        F.count_if(F.col("total_conversions") > 0).cast("long").alias("converting_visitors"),
        F.sum("total_conversions").cast("long").alias("conversions"),
        F.sum("num_sessions").cast("long").alias("sessions"))


def sessions_per_visitor_distribution(users: DataFrame) -> DataFrame:
    """Visitors by number of sessions (0 included) and how many of them converted."""
    return (users.filter(F.col("anon_id").isNotNull()).groupBy("num_sessions").agg(
        F.count(F.lit(1)).cast("long").alias("visitors"),
        F.count_if(F.col("total_conversions") > 0).cast("long").alias("converting")))
