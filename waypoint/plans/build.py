"""The whole job: raw export to marts, every layer published and tested.

Staging and activity layers are published as views; identity, attribution
and marts are written as Parquet tables, one folder per layer below the
output root, each replaced on every run (a rerun never appends).  The
quality report runs over the published tables afterwards; its failures
are reported, not fatal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypoint.plans import identity
from waypoint.plans.checks import quality_report
from waypoint.plans.marts import user_summary
from waypoint.plans.project import Project
from waypoint.sources.tables import publish_view, stored
from waypoint.session import materialize

VIEWS = {"staging": ("clean_events",),
         "activity": ("session_activities", "form_activities", "activity_stream")}
TABLES = {"identity": ("visitors", "people", "accounts"),
          "attribution": ("first_touch", "last_touch", "linear_attribution",
                          "position_based_attribution"),
          "marts": ("user_summary", "channel_summary")}
ORDER = ("clean_events", "session_activities", "form_activities", "activity_stream", "visitors",
         "people", "accounts", "first_touch", "last_touch", "linear_attribution",
         "position_based_attribution", "user_summary", "channel_summary")


def build_relations(p: Project) -> dict[str, DataFrame]:
    """Every relation but the visitor summary, which is built upon stored tables."""
    return {
        "clean_events": p.clean,
        # Each feeder's rows and occurrence numbers are exactly its kind's rows of the stream.
        "session_activities": p.stream.filter(F.col("activity") == "session_started"),
        "form_activities": p.stream.filter(F.col("activity") == "form_submitted"),
        "activity_stream": p.stream,
        "visitors": p.visitors,
        "people": identity.people(p.spark),
        "accounts": identity.accounts(p.spark),
        "first_touch": p.first_touch,
        "last_touch": p.last_touch,
        "linear_attribution": p.linear,
        "position_based_attribution": p.position_based,
        "channel_summary": p.channel_summary(),
    }


def full_build(p: Project, out_root: str) -> tuple[DataFrame, DataFrame]:
    """Publish every layer under ``out_root``; return (relation sizes, quality report)."""
    relations = build_relations(p)
    published: dict[str, DataFrame] = {}
    for layer, names in VIEWS.items():
        for name in names:
            published[name] = publish_view(relations[name], f"{layer}_{name}")
    for layer, names in TABLES.items():
        if layer == "marts":
            # Summed up from the stored tables, which would be computed again otherwise.
            relations["user_summary"] = user_summary(published["visitors"], p.activities, published["first_touch"],
                                                     published["last_touch"])
        for name in names:
            published[name] = stored(relations[name], out_root, layer, name)
    report = quality_report(published).transform(materialize)
    sizes = [published[n].agg(F.count(F.lit(1)).cast("long").alias("num_rows"))
             .select(F.lit(n).alias("relation"), "num_rows") for n in ORDER]
    out = sizes[0]
    for s in sizes[1:]:
        out = out.unionByName(s)
    return out, report
