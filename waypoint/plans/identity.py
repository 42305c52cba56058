"""Identity layer: anonymous visitors, and the person and account tables.

A visitor is the browser cookie; ``anon_id`` equals ``user_pseudo_id``.
People and accounts are placeholders with a fixed schema and no rows in the
base project; :mod:`waypoint.plans.contacts` fills them from form contacts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypoint.schemas import ACCOUNTS, PEOPLE


def visitors(events: DataFrame) -> DataFrame:
    """One row per user_pseudo_id (NULL is one row) with first and last seen time.

    A grouped min/max is combined map-side, so a hot cookie costs one
    partial row per task before the shuffle.
    """
    return (events.groupBy("user_pseudo_id")
            .agg(F.min("event_timestamp").alias("first_seen_at"),
                 F.max("event_timestamp").alias("last_seen_at"))
            .select(F.col("user_pseudo_id").alias("anon_id"), "user_pseudo_id",
                    "first_seen_at", "last_seen_at"))


def people(spark: SparkSession) -> DataFrame:
    """Placeholder person table: fixed schema, no rows."""
    return spark.createDataFrame([], PEOPLE)


def accounts(spark: SparkSession) -> DataFrame:
    """Placeholder account table: fixed schema, no rows."""
    return spark.createDataFrame([], ACCOUNTS)
