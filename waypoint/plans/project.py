"""Wiring of the layers from the raw tables to the marts.

:class:`Project` builds each layer lazily from a folder of tables and
remembers it, so one job that needs several layers shares their plans.
The activity stream, which ranks each customer's sessions, is written when
first built: every attribution model and mart reads them, and writing them once
is cheaper than re-running the deduplication and numbering per reader.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypoint.operators.sequence import DEFAULT_CHUNK_SPAN
from waypoint.plans import attribution as attr
from waypoint.plans import identity, marts
from waypoint.plans.activity import (activity_stream, add_occurrences, canonical, form_feeder,
                                     session_feeder)
from waypoint.plans.session_credit import session_credit
from waypoint.plans.staging import clean_events
from waypoint.sources.events import read_accounts, read_contacts, read_events, table_path
from waypoint.session import materialize


class Project:
    """All layers of the attribution project over one folder of input tables."""

    def __init__(self, spark: SparkSession, root: str, events_table: str = "web_events",
                 validate_schema: bool = False, raw: DataFrame | None = None,
                 chunk_span: int = DEFAULT_CHUNK_SPAN):
        self.chunk_span = chunk_span
        self.spark = spark
        self.root = root
        self.events_table = events_table
        self.validate_schema = validate_schema
        self._raw = raw

    # ---- inputs -------------------------------------------------------
    @cached_property
    def raw(self) -> DataFrame:
        if self._raw is not None:
            return self._raw
        return read_events(self.spark, table_path(self.root, self.events_table),
                           validate=self.validate_schema)

    @cached_property
    def contacts(self) -> DataFrame:
        return read_contacts(self.spark, table_path(self.root, "lead_contacts"))

    @cached_property
    def crm_accounts(self) -> DataFrame:
        return read_accounts(self.spark, table_path(self.root, "crm_accounts"))

    # ---- staging and identity -------------------------------------------
    @cached_property
    def clean(self) -> DataFrame:
        return clean_events(self.raw)

    @cached_property
    def visitors(self) -> DataFrame:
        return identity.visitors(self.clean)

    # ---- activity -------------------------------------------------------
    @cached_property
    def activities(self) -> DataFrame:
        """Wide stream: canonical columns plus parsed feature columns, materialised."""
        return self.computed_activities().transform(materialize)

    def computed_activities(self) -> DataFrame:
        """The same stream, not stored, for a single reader."""
        return activity_stream(session_feeder(self.clean), form_feeder(self.clean),
                               visitors=self.visitors, chunk_span=self.chunk_span)

    @cached_property
    def stream(self) -> DataFrame:
        return canonical(self.activities)

    def session_activities(self) -> DataFrame:
        return canonical(add_occurrences(session_feeder(self.clean, self.visitors), self.chunk_span))

    def form_activities(self) -> DataFrame:
        return canonical(add_occurrences(form_feeder(self.clean, self.visitors), self.chunk_span))

    def sessions(self) -> DataFrame:
        return self.activities.filter(F.col("activity") == "session_started")

    def conversions(self) -> DataFrame:
        return self.activities.filter(F.col("activity") == "form_submitted")

    # ---- attribution ----------------------------------------------------
    @cached_property
    def journeys(self) -> attr.Journeys:
        return attr.Journeys(self.activities, inclusive=True, chunk_span=self.chunk_span)

    def journeys_with_lookback(self, days: float) -> attr.Journeys:
        return attr.Journeys(self.activities, lookback_days=days, chunk_span=self.chunk_span)

    @cached_property
    def first_touch(self) -> DataFrame:
        return attr.first_touch(self.journeys)

    @cached_property
    def last_touch(self) -> DataFrame:
        return attr.last_touch(self.journeys)

    @cached_property
    def linear(self) -> DataFrame:
        return attr.linear(self.journeys)

    @cached_property
    def position_based(self) -> DataFrame:
        return attr.position_based(self.journeys)

    @cached_property
    def session_credit(self) -> DataFrame:
        return session_credit(self.journeys)

    def credit_tables(self) -> dict[str, DataFrame]:
        return {"first_touch": self.first_touch, "last_touch": self.last_touch,
                "linear_attribution": self.linear,
                "position_based_attribution": self.position_based}

    # ---- marts ----------------------------------------------------------
    @cached_property
    def user_summary(self) -> DataFrame:
        return marts.user_summary(self.visitors, self.activities, self.first_touch, self.last_touch)

    def channel_summary(self, merge_direct: bool = False) -> DataFrame:
        return marts.channel_summary(self.activities, self.session_credit, merge_direct=merge_direct,
                                     with_converters=not merge_direct)
