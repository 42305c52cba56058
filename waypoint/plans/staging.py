"""Staging: filter the raw export to the events the project uses and flatten it.

Staging stays thin on purpose: no deduplication and no business rules
beyond flattening, so every later layer can see the rows as collected.
It is one narrow stage in Spark (filter + projection, no shuffle); the
event-name filter and the projected columns reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypoint.functions.channel import resolve_channel_field, resolve_click_id
from waypoint.functions.keys import session_key
from waypoint.functions.params import event_param

# The five event names the project keeps.
KEPT_EVENTS = ("session_start", "form_submit", "form_start", "generated_lead", "file_download")

# Hours the reporting zone of the property lies behind UTC (it reports in UTC-5).
REPORTING_OFFSET_HOURS = -5


MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def utc_offset_date(ts, offset_hours: int = 0) -> F.Column:
    """Calendar date of a timestamp at a fixed UTC offset, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    shifted = F.unix_micros(ts) + F.lit(offset_hours * MICROS_PER_HOUR)
    return F.date_from_unix_date(F.floor(shifted / F.lit(MICROS_PER_DAY)).cast("int"))


def reporting_date(ts) -> F.Column:
    """Calendar date of a timestamp in the property's fixed UTC-5 reporting zone."""
    return utc_offset_date(ts, REPORTING_OFFSET_HOURS)


def week_start(date) -> F.Column:
    """Monday of the ISO week holding ``date``."""
    date = F.col(date) if isinstance(date, str) else date
    return F.date_sub(date, (F.dayofweek(date) + 5) % 7)


def clean_events(raw: DataFrame, event_names: Sequence[str] = KEPT_EVENTS,
                 carry: Sequence[str] = ()) -> DataFrame:
    """Keep the listed events, flatten parameters, resolve the channel, add the session key.

    ``carry`` names extra input columns to pass through unchanged (after the
    standard columns), e.g. the raw shard date.
    """
    kept = raw.filter(F.col("event_name").isin(list(event_names)))
    flat = kept.select(
        F.try_to_date(F.col("event_date"), "yyyyMMdd").alias("event_date"),
        F.timestamp_micros("event_timestamp").alias("event_timestamp"),
        "event_name",
        "user_pseudo_id",
        event_param("event_params", "ga_session_id", "int_value").alias("ga_session_id"),
        event_param("event_params", "page_location").alias("page_location"),
        event_param("event_params", "page_referrer").alias("page_referrer"),
        event_param("event_params", "form_id").alias("form_id"),
        resolve_channel_field("source").alias("source"),
        resolve_channel_field("medium").alias("medium"),
        resolve_channel_field("campaign").alias("campaign"),
        resolve_click_id().alias("gclid"),
        F.col("device.category").alias("device_category"),
        F.col("geo.country").alias("country"),
        *carry,
    )
    out = flat.withColumn("session_uid", session_key("user_pseudo_id", "ga_session_id"))
    return out.select(*[c for c in out.columns if c not in carry], *carry)
