"""Traffic-source resolution and channel labels.

Source, medium and campaign each fall back independently through three
tiers: the session's last-click value unless it is the ``(not set)``
sentinel, then the value collected on the event, then the UTM parameter.
The user-level first-acquisition source is left out on purpose: it never
changes, so it would credit every return visit to the first campaign.
Empty strings count as values; nothing is trimmed or case-folded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from waypoint.functions.params import event_param

NOT_SET = "(not set)"
# Sentinels the channel summary uses for a missing source and medium.
DIRECT_SOURCE = "(direct)"
NONE_MEDIUM = "(none)"
NULL_PART = "(null)"

# field of the last-click struct, field of the collected struct, parameter key
CHANNEL_FIELDS = {
    "source": ("source", "manual_source", "source"),
    "medium": ("medium", "manual_medium", "medium"),
    "campaign": ("campaign", "manual_campaign_name", "campaign"),
}


def resolve_channel_field(name: str, params: str = "event_params",
                          last_click: str = "session_traffic_source_last_click",
                          collected: str = "collected_traffic_source") -> Column:
    tier1, tier2, tier3 = CHANNEL_FIELDS[name]
    return F.coalesce(
        F.nullif(F.col(f"{last_click}.{tier1}"), F.lit(NOT_SET)),
        F.col(f"{collected}.{tier2}"),
        event_param(params, tier3),
    )


def resolve_click_id(params: str = "event_params",
                     collected: str = "collected_traffic_source") -> Column:
    return F.coalesce(F.col(f"{collected}.gclid"), event_param(params, "gclid"))


def source_tier(params: str = "event_params",
                last_click: str = "session_traffic_source_last_click",
                collected: str = "collected_traffic_source") -> Column:
    """Name of the tier that supplied the resolved source."""
    t1 = F.col(f"{last_click}.source")
    return (F.when(t1.isNotNull() & (t1 != F.lit(NOT_SET)), F.lit("last_click"))
            .when(F.col(f"{collected}.manual_source").isNotNull(), F.lit("collected"))
            .when(event_param(params, "source").isNotNull(), F.lit("param"))
            .otherwise(F.lit("none")))


def channel_label(source: Column | str, medium: Column | str) -> Column:
    """``source / medium`` with a missing part written ``(null)``."""
    source = F.col(source) if isinstance(source, str) else source
    medium = F.col(medium) if isinstance(medium, str) else medium
    return F.concat(F.coalesce(source, F.lit(NULL_PART)), F.lit(" / "),
                    F.coalesce(medium, F.lit(NULL_PART)))
