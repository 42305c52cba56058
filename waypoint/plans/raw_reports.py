"""Reports over the raw export and clean events: validation, repeats, profiles.

All of these are single aggregations (combined map-side) or narrow
projections; none needs the activity layer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waypoint.functions.channel import source_tier
from waypoint.functions.keys import row_digest
from waypoint.functions.params import param_element
from waypoint.plans.staging import KEPT_EVENTS, reporting_date

RAW_COLUMNS = ("event_date", "event_timestamp", "event_name", "user_pseudo_id", "user_id",
               "event_params", "event_value_in_usd", "session_traffic_source_last_click",
               "collected_traffic_source", "traffic_source", "device", "geo")


def event_shards(raw: DataFrame) -> DataFrame:
    """The six leading raw columns, rows exactly as stored."""
    return raw.select("event_date", "event_timestamp", "event_name", "user_pseudo_id",
                      "event_params", "session_traffic_source_last_click")


def validation_reasons(raw: DataFrame) -> DataFrame:
    """Raw rows with an array of the rules they break (empty when none)."""
    params = F.col("event_params")
    session_param = param_element(params, "ga_session_id")
    keys = F.transform(params, lambda p: p["key"])
    own_date = reporting_date(F.timestamp_micros("event_timestamp"))
    parsed = F.try_to_date(F.col("event_date"), "yyyyMMdd")
    non_empty = params.isNotNull() & (F.size(params) > 0)
    rules = [
        ("null_user_pseudo_id", F.col("user_pseudo_id").isNull()),
        ("null_params", ~non_empty),
        ("missing_session_id", non_empty & session_param["value"]["int_value"].isNull()),
        ("session_id_in_string_slot", non_empty & session_param.isNotNull()
         & session_param["value"]["int_value"].isNull()
         & session_param["value"]["string_value"].isNotNull()),
        ("repeated_param_key", non_empty & (F.size(F.array_distinct(keys)) < F.size(keys))),
        ("bad_event_date", parsed.isNull()),
        ("date_mismatch", parsed.isNotNull() & (parsed != own_date)),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]),
                       lambda r: r.isNotNull())
    return raw.withColumn("reasons", reasons)


def validation_counts(checked: DataFrame) -> DataFrame:
    """Failing rows per (event_date, reason)."""
    return (checked.select("event_date", F.explode("reasons").alias("reason"))
            .groupBy("event_date", "reason").agg(F.count(F.lit(1)).cast("long").alias("num_rows")))


def with_digest(raw: DataFrame) -> DataFrame:
    """Raw rows with ``row_digest``, which exact repeats, compared on every column, share."""
    return raw.withColumn("row_digest", row_digest(raw.select(*RAW_COLUMNS).schema))


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Per date shard: stored rows, distinct rows, and extra copies.

    Rows are grouped by a digest of every column (nested lists compared in
    order), so only the digests are shuffled.  The first aggregation is
    combined map-side: a heavily repeated row costs one partial row per task.
    """
    copies = with_digest(raw).groupBy("event_date", "row_digest").agg(F.count(F.lit(1)).alias("_copies"))
    return (copies.groupBy("event_date")
            .agg(F.sum("_copies").cast("long").alias("num_rows"),
                 F.count(F.lit(1)).cast("long").alias("distinct_rows"))
            .withColumn("extra_copies", F.col("num_rows") - F.col("distinct_rows")))


def params_long(raw: DataFrame) -> DataFrame:
    """One row per parameter element, with its 0-based position."""
    return raw.select("event_date", "event_timestamp", "event_name", "user_pseudo_id",
                      F.posexplode("event_params").alias("position", "p")).select(
        "event_date", "event_timestamp", "event_name", "user_pseudo_id",
        F.col("position").cast("int").alias("position"),
        F.col("p.key").alias("param_key"), F.col("p.value.string_value").alias("string_value"),
        F.col("p.value.int_value").alias("int_value"), F.col("p.value.double_value").alias("double_value"))


def param_key_profile(raw: DataFrame) -> DataFrame:
    """Per (event name, key): rows holding it, rows repeating it, filled slots."""
    params = F.col("event_params")

    def per_key(k):
        same = F.filter(params, lambda p: p["key"].eqNullSafe(k))
        return F.struct(
            k.alias("param_key"), F.size(same).alias("n"),
            F.size(F.filter(same, lambda p: p["value"]["string_value"].isNotNull())).alias("s"),
            F.size(F.filter(same, lambda p: p["value"]["int_value"].isNotNull())).alias("i"),
            F.size(F.filter(same, lambda p: p["value"]["double_value"].isNotNull())).alias("d"))

    keyed = raw.select("event_name", F.explode(
        F.transform(F.array_distinct(F.transform(params, lambda p: p["key"])), per_key)).alias("k"))
    return keyed.groupBy("event_name", F.col("k.param_key").alias("param_key")).agg(
        F.count(F.lit(1)).cast("long").alias("rows_with_key"),
        F.count_if(F.col("k.n") > 1).cast("long").alias("rows_repeating_key"),
        F.sum("k.s").cast("long").alias("string_values"),
        F.sum("k.i").cast("long").alias("int_values"),
        F.sum("k.d").cast("long").alias("double_values"))


def channel_resolution_tiers(raw: DataFrame) -> DataFrame:
    """Clean events counted by the tier that supplied their source, with shares."""
    kept = raw.filter(F.col("event_name").isin(list(KEPT_EVENTS)))
    counts = kept.groupBy(source_tier().alias("tier")).agg(F.count(F.lit(1)).cast("long").alias("num_events"))
    # The window runs over the handful of aggregated tier rows only.
    return counts.withColumn("share", F.col("num_events") / F.sum("num_events").over(Window.partitionBy()))


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Rows per (shard date, lag in days) with lags outside 0..3 folded to -1 and 4."""
    parsed = F.try_to_date(F.col("event_date"), "yyyyMMdd")
    lag = F.datediff(parsed, reporting_date(F.timestamp_micros("event_timestamp")))
    bucket = F.when(lag < 0, F.lit(-1)).when(lag > 3, F.lit(4)).otherwise(lag).cast("int")
    return (raw.filter(parsed.isNotNull()).groupBy("event_date", bucket.alias("lag_days"))
            .agg(F.count(F.lit(1)).cast("long").alias("num_rows")))


def duplicate_session_starts(clean: DataFrame) -> DataFrame:
    """Session keys with more than one session_start row and the spread of their times."""
    starts = clean.filter(F.col("event_name") == "session_start")
    micros = F.unix_micros("event_timestamp")
    return (starts.groupBy("session_uid")
            .agg(F.count(F.lit(1)).cast("long").alias("starts"),
                 F.count_distinct("event_timestamp").cast("long").alias("distinct_times"),
                 ((F.max(micros) - F.min(micros)) / F.lit(1e6)).alias("spread_seconds"))
            .filter(F.col("starts") > 1))


def daily_active_visitors(clean: DataFrame, approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """Visitors, sessions and events per reporting date (exact or approximate)."""
    if approx:
        return clean.groupBy("event_date").agg(
            F.approx_count_distinct("user_pseudo_id", rsd).cast("double").alias("approx_visitors"),
            F.approx_count_distinct("session_uid", rsd).cast("double").alias("approx_sessions"),
            F.count(F.lit(1)).cast("long").alias("events"))
    return clean.groupBy("event_date").agg(
        F.count_distinct("user_pseudo_id").cast("long").alias("visitors"),
        F.count_distinct("session_uid").cast("long").alias("sessions"),
        F.count(F.lit(1)).cast("long").alias("events"))


def device_country_summary(clean: DataFrame) -> DataFrame:
    """Session starts, form submits and distinct visitors per (device, country)."""
    return clean.groupBy("device_category", "country").agg(
        F.count_if(F.col("event_name") == "session_start").cast("long").alias("session_starts"),
        F.count_if(F.col("event_name") == "form_submit").cast("long").alias("form_submits"),
        F.count_distinct("user_pseudo_id").cast("long").alias("visitors"))
