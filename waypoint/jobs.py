"""Runnable jobs: each takes a session and the folder holding the input tables.

Every function here reads ``<root>/web_events.parquet`` (and, where named,
``web_events_intraday``, ``lead_contacts`` and ``crm_accounts``) and
returns the job's result as a DataFrame; nothing is collected.  Jobs that
publish, quarantine or export files write below a fresh folder under the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypoint.plans import (checks, contacts, journey_reports as jr, markov, marts, raw_reports,
                            session_reports, stitching)
from waypoint.plans import value as val
from waypoint.plans.activity import activity_feeder, canonical, form_feeder, session_feeder
from waypoint.plans.activity import activity_stream as _activity_stream
from waypoint.plans.attribution import Journeys
from waypoint.plans.attribution import last_touch as _last_touch
from waypoint.plans.attribution import lookback_last_touch as _lookback_last
from waypoint.plans.attribution import lookback_linear as _lookback_linear
from waypoint.plans.build import full_build as _full_build
from waypoint.plans.project import Project
from waypoint.plans.session_credit import channel_credit, customer_credit, daily_linear_credit, session_credit
from waypoint.session import work_dir, materialize
from waypoint.sources.tables import stored

DEFAULT_LOOKBACK_DAYS = 30


def _stored(df: DataFrame, out: str | None, layer: str, name: str) -> DataFrame:
    """Publish a table below ``out``, or below a fresh work folder, and return what was stored."""
    return stored(df, out or work_dir(df.sparkSession, name), layer, name)


# ---- layers -----------------------------------------------------------------------

def clean_events(spark: SparkSession, root: str) -> DataFrame:
    """The five kept events, flattened, with resolved channel and session key."""
    return Project(spark, root).clean


def visitors(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One identity row per anonymous visitor with first and last seen time."""
    return _stored(Project(spark, root).visitors, out, "identity", "visitors")


def session_activities(spark: SparkSession, root: str) -> DataFrame:
    """Earliest session_start per session key as session_started activities."""
    return Project(spark, root).session_activities()


def form_activities(spark: SparkSession, root: str) -> DataFrame:
    """One form_submit per session key and microsecond as form_submitted activities."""
    return Project(spark, root).form_activities()


def activity_stream(spark: SparkSession, root: str) -> DataFrame:
    """Both feeders in the ten-column activity stream."""
    return canonical(Project(spark, root).activities)


def extended_activity_stream(spark: SparkSession, root: str) -> DataFrame:
    """The activity stream with form starts, generated leads and file downloads as further activities."""
    p = Project(spark, root)
    further = {"form_started": "form_start", "lead_generated": "generated_lead", "file_downloaded": "file_download"}
    return canonical(_activity_stream(
        session_feeder(p.clean), form_feeder(p.clean),
        *[activity_feeder(p.clean, activity, event) for activity, event in further.items()], visitors=p.visitors))


def activity_features(spark: SparkSession, root: str) -> DataFrame:
    """The stream with feature fields parsed from JSON into typed columns."""
    return jr.activity_features(Project(spark, root).stream)


def first_touch(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """First-touch credit per conversion."""
    return _stored(Project(spark, root).first_touch, out, "attribution", "first_touch")


def last_touch(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Last-touch credit per conversion."""
    return _stored(Project(spark, root).last_touch, out, "attribution", "last_touch")


def linear_attribution(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Linear credit per (conversion, earlier session)."""
    return _stored(Project(spark, root).linear, out, "attribution", "linear_attribution")


def position_based_attribution(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """40/20/40 credit per (conversion, earlier session)."""
    return _stored(Project(spark, root).position_based, out, "attribution", "position_based_attribution")


def user_summary(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per visitor with activity counts and first/last channels."""
    return _stored(Project(spark, root).user_summary, out, "marts", "user_summary")


def channel_summary(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per session channel with raw and attributed conversions."""
    return _stored(Project(spark, root).channel_summary(), out, "marts", "channel_summary")


def channel_summary_merged_direct(spark: SparkSession, root: str) -> DataFrame:
    """Channel summary with NULL source/medium folded into (direct)/(none)."""
    return Project(spark, root).channel_summary(merge_direct=True)


def people(spark: SparkSession, root: str) -> DataFrame:
    """The base project's person table: fixed schema, no rows."""
    from waypoint.plans.identity import people as empty_people
    return empty_people(spark)


def accounts(spark: SparkSession, root: str) -> DataFrame:
    """The base project's account table: fixed schema, no rows."""
    from waypoint.plans.identity import accounts as empty_accounts
    return empty_accounts(spark)


# ---- raw export -------------------------------------------------------------------

def read_event_shards(spark: SparkSession, root: str) -> DataFrame:
    """All daily shards as one table with the declared schema (non-conforming files fail)."""
    return raw_reports.event_shards(Project(spark, root, validate_schema=True).raw)


def raw_event_validation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fault counts per shard date and rule; faulty rows are stored in ``<out>/quarantine/raw_events``."""
    faulty = raw_reports.validation_reasons(Project(spark, root).raw).filter(F.size("reasons") > 0)
    return raw_reports.validation_counts(_stored(faulty, out, "quarantine", "raw_events"))


def duplicate_raw_events(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated rows per date shard."""
    return raw_reports.duplicate_rows(Project(spark, root).raw)


def event_params_long(spark: SparkSession, root: str) -> DataFrame:
    """One row per parameter element of every raw row."""
    return raw_reports.params_long(Project(spark, root).raw)


def param_key_profile(spark: SparkSession, root: str) -> DataFrame:
    """Which parameter keys each event name carries, repeats and filled slots."""
    return raw_reports.param_key_profile(Project(spark, root).raw)


def channel_resolution_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Clean events by the tier that supplied their source."""
    return raw_reports.channel_resolution_tiers(Project(spark, root).raw)


def late_arrivals_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Rows per shard date by days between shard date and event date."""
    return raw_reports.late_arrivals(Project(spark, root).raw)


def duplicate_session_starts(spark: SparkSession, root: str) -> DataFrame:
    """Session keys with several session_start rows."""
    return raw_reports.duplicate_session_starts(Project(spark, root).clean)


def daily_active_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct visitors and sessions per reporting date."""
    return raw_reports.daily_active_visitors(Project(spark, root).clean)


def approx_daily_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct visitors and sessions per reporting date."""
    return raw_reports.daily_active_visitors(Project(spark, root).clean, approx=True)


def device_country_summary(spark: SparkSession, root: str) -> DataFrame:
    """Session starts, form submits and visitors per device and country."""
    return raw_reports.device_country_summary(Project(spark, root).clean)


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per session: span, events, page views, engagement, channel and conversions."""
    p = Project(spark, root)
    return session_reports.session_summary(p.raw, session_feeder(p.clean), form_feeder(p.clean))


def form_funnel_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Sessions per channel that start a form, then submit one, then become a lead."""
    p = Project(spark, root)
    return session_reports.form_funnel(p.clean, session_feeder(p.clean))


# ---- journeys ---------------------------------------------------------------------

def first_ever_session(spark: SparkSession, root: str) -> DataFrame:
    """Each conversion with the customer's first session ever."""
    return jr.first_ever_session(Project(spark, root).journeys)


def last_ever_session(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's latest session ever."""
    return jr.last_ever_session(Project(spark, root).journeys)


def first_session_after_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Each conversion with the customer's first later session."""
    return jr.first_session_after(Project(spark, root).journeys)


def first_touch_since_previous_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Credit to the first session since the customer's previous conversion."""
    return jr.first_touch_since_previous(Project(spark, root).journeys).select(
        "customer", "session_uid", "source", "medium", "campaign", "activity_at", "conversion_at",
        "credit_weight")


def sessions_between_conversions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions and distinct channels between consecutive conversions."""
    return jr.sessions_between(Project(spark, root).journeys)


def sessions_before_conversion(spark: SparkSession, root: str) -> DataFrame:
    """All sessions before each conversion, zero included."""
    p = Project(spark, root)
    return jr.sessions_before(p.journeys, p.activities)


def sessions_after_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Sessions and conversions after each conversion."""
    return jr.sessions_after(Project(spark, root).journeys)


def path_length_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Conversions by number of earlier sessions."""
    return jr.path_length_distribution(Project(spark, root).journeys)


def time_to_convert(spark: SparkSession, root: str) -> DataFrame:
    """Days from first touch to conversion."""
    p = Project(spark, root)
    return jr.time_to_convert(p.journeys, p.first_touch)


def approx_time_to_convert_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of seconds from first touch to conversion per channel."""
    return jr.approx_time_to_convert_quantiles(Project(spark, root).first_touch)


def touch_pair_counts_topk(spark: SparkSession, root: str) -> DataFrame:
    """The 100 customers with the most conversion x session pairs."""
    return jr.touch_pair_counts_topk(Project(spark, root).journeys)


def conversion_repeat_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Days between a customer's consecutive conversions."""
    return jr.conversion_repeat_intervals(Project(spark, root).stream)


def conversion_paths(spark: SparkSession, root: str) -> DataFrame:
    """Ordered channels of all earlier sessions per credited conversion."""
    return jr.conversion_paths(Project(spark, root).journeys)


def top_conversion_paths(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most frequent conversion paths."""
    return jr.top_conversion_paths(jr.conversion_paths(Project(spark, root).journeys))


def lookback_linear_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Linear credit over sessions within 30 days before each conversion."""
    return _lookback_linear(Project(spark, root).journeys_with_lookback(DEFAULT_LOOKBACK_DAYS))


def lookback_last_touch(spark: SparkSession, root: str) -> DataFrame:
    """Last touch within 30 days before each conversion."""
    return _lookback_last(Project(spark, root).journeys_with_lookback(DEFAULT_LOOKBACK_DAYS))


# ---- channel breakdowns -----------------------------------------------------------

def campaign_summary(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, conversions and credit per (source, medium, campaign)."""
    p = Project(spark, root)
    return jr.campaign_summary(p.activities, p.session_credit)


def channel_summary_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily sessions, conversions and linear credit per channel (UTC-5 days)."""
    p = Project(spark, root)
    return jr.channel_summary_daily(p.activities, daily_linear_credit(p.journeys))


def landing_page_summary(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, visitors and credit per landing page."""
    p = Project(spark, root)
    return jr.landing_page_summary(p.activities, p.session_credit)


def form_summary(spark: SparkSession, root: str) -> DataFrame:
    """Conversions, converters and credited conversions per form."""
    return jr.form_summary(Project(spark, root).activities)


def assisted_conversions(spark: SparkSession, root: str) -> DataFrame:
    """Assisted versus last-click conversions per channel."""
    return jr.assisted_conversions(channel_credit(Project(spark, root).session_credit))


def model_channel_shares(spark: SparkSession, root: str) -> DataFrame:
    """Credit and share per model and channel."""
    return jr.model_channel_shares(channel_credit(Project(spark, root).session_credit))


def unattributed_conversions(spark: SparkSession, root: str) -> DataFrame:
    """Conversions without credit, with the reason."""
    return jr.unattributed_conversions(Project(spark, root).activities)


def orphan_conversions(spark: SparkSession, root: str) -> DataFrame:
    """Conversions whose session has no session_started activity."""
    return jr.orphan_conversions(Project(spark, root).activities)


def activity_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Session and form activities sharing an activity id."""
    return jr.activity_id_collisions(Project(spark, root).activities)


def visitor_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Weekly first-seen cohorts and their later session activity."""
    p = Project(spark, root)
    return jr.visitor_retention_cohorts(p.visitors, p.activities)


def first_channel_conversion_summary(spark: SparkSession, root: str) -> DataFrame:
    """Visitors and conversions by first acquisition channel."""
    return jr.first_channel_conversion_summary(Project(spark, root).user_summary)


def sessions_per_visitor_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Visitors by number of sessions."""
    return jr.sessions_per_visitor_distribution(Project(spark, root).user_summary)


def approx_channel_converters(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct converters per session channel."""
    p = Project(spark, root)
    return marts.approx_channel_converters(p.activities, p.session_credit)


def revenue_weighted_channel_credit(spark: SparkSession, root: str) -> DataFrame:
    """Credit times conversion value per model and channel."""
    p = Project(spark, root)
    return val.revenue_weighted_credit(p.journeys, val.conversion_values(p.raw))


def gclid_conversion_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Paid-click last-touch conversions, also exported to ``<out>/export`` as files per conversion date."""
    p = Project(spark, root)
    rows = val.gclid_conversions(p.journeys, val.conversion_values(p.raw)).transform(materialize)
    val.export_by_date(rows, f"{out or work_dir(spark, 'gclid_export')}/export")
    return rows


def markov_removal_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Channel credit by removal effect in a first-order Markov chain."""
    return markov.markov_attribution(Project(spark, root).journeys)


# ---- quality ----------------------------------------------------------------------

def _published(p: Project) -> dict[str, DataFrame]:
    stream = p.stream
    return {"session_activities": stream.filter(F.col("activity") == "session_started"),
            "form_activities": stream.filter(F.col("activity") == "form_submitted"),
            "activity_stream": stream, "visitors": p.visitors, "first_touch": p.first_touch,
            "last_touch": p.last_touch, "linear_attribution": p.linear,
            "position_based_attribution": p.position_based, "user_summary": p.user_summary}


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The 23 column tests and the credit-sum rule, one row per check."""
    return checks.quality_report(_published(Project(spark, root)))


def unique_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Repeated values in columns declared unique."""
    return checks.unique_key_violations(_published(Project(spark, root)))


def credit_sum_violations(spark: SparkSession, root: str) -> DataFrame:
    """Conversions whose credit does not sum to one, per model."""
    return checks.credit_sum_violations(Project(spark, root).credit_tables())


def attribution_coverage_check(spark: SparkSession, root: str) -> DataFrame:
    """Conversions, credit and coverage per model compared with first touch."""
    return checks.attribution_coverage(Project(spark, root).credit_tables())


def full_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build and publish every layer and the quality report below ``out``; return relation sizes.

    A further run with the same ``out`` replaces the tables.
    """
    out = out or work_dir(spark, "full_build")
    sizes, report = _full_build(Project(spark, root), out)
    stored(report, out, "quality", "quality_report")
    return sizes


# ---- identity from contacts -----------------------------------------------------------

def contact_email_validation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Normalised and validated contact e-mails; other contacts are stored in ``<out>/quarantine/contacts``."""
    p = Project(spark, root)
    checked = contacts.validate_contacts(p.contacts).transform(materialize)
    _stored(checked.filter(F.col("status") != "valid"), out, "quarantine", "contacts")
    return checked.select("contact_id", "email_normalized", "domain", "status")


def _persons(p: Project) -> DataFrame:
    return contacts.people_from_contacts(contacts.validate_contacts(p.contacts), p.visitors)


def _account_links(p: Project) -> DataFrame:
    persons = _persons(p).transform(materialize)
    return contacts.account_links(persons, contacts.accounts_from_contacts(persons, p.crm_accounts))


def people_from_contacts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One person per valid e-mail, matched to the visitors who used it."""
    return _stored(_persons(Project(spark, root)), out, "identity", "people_from_contacts")


def accounts_from_contacts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Accounts matched to persons by e-mail domain."""
    p = Project(spark, root)
    return _stored(contacts.accounts_from_contacts(_persons(p), p.crm_accounts), out, "identity", "accounts_from_contacts")


def account_credit_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Linear credit rolled up from visitors to company accounts."""
    p = Project(spark, root)
    return contacts.account_credit_rollup(p.journeys.credited(), _account_links(p), p.crm_accounts)


def account_linear_credit_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Which channels bring each company account's conversions, by linear credit."""
    p = Project(spark, root)
    return contacts.account_credit_by_channel(customer_credit(p.session_credit), _account_links(p), p.crm_accounts)


def lead_source_enrichment(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every contact with its form conversion and that conversion's first and last channel."""
    p = Project(spark, root)
    rows = contacts.enrich_contacts(p.contacts, p.journeys.conversions, p.first_touch, p.last_touch)
    return _stored(rows, out, "marts", "lead_source_enrichment")


def _stitched(p: Project) -> DataFrame:
    return stitching.stitch(p.visitors, p.raw, contacts.validate_contacts(p.contacts)).transform(materialize)


def identity_stitching(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Visitors grouped into persons by shared member id or contact e-mail."""
    return _stored(_stitched(Project(spark, root)), out, "identity", "identity_stitching")


def stitched_user_summary(spark: SparkSession, root: str) -> DataFrame:
    """User summary per stitched person."""
    p = Project(spark, root)
    return stitching.stitched_user_summary(p.visitors, p.activities, _stitched(p))


def stitched_last_touch(spark: SparkSession, root: str) -> DataFrame:
    """Last touch across all browsers of a person."""
    p = Project(spark, root)
    persons = _stitched(p)
    restitched = stitching.restitch_stream(p.activities, persons)
    credit = _last_touch(Journeys(restitched))
    anon = (p.activities.filter(F.col("activity") == "form_submitted")
            .select(F.col("activity_id").alias("conversion_id"), F.col("customer").alias("_anon")))
    return credit.join(anon, "conversion_id").select(
        "conversion_id", F.col("customer").alias("person_key"), F.col("_anon").alias("customer"),
        "session_uid", "source", "medium", "activity_at", "conversion_at", "credit_weight")


def stitched_channel_summary(spark: SparkSession, root: str) -> DataFrame:
    """Channel summary in which a conversion's touches come from all browsers of the person."""
    p = Project(spark, root)
    restitched = stitching.restitch_stream(p.activities, _stitched(p))
    return marts.channel_summary(restitched, session_credit(Journeys(restitched)))


# ---- incremental ------------------------------------------------------------------------

def daily_intraday_merge(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The daily export with intraday rows for dates that have no daily shard yet."""
    from waypoint.plans.incremental import MERGED_COLUMNS, merge_intraday
    from waypoint.sources.events import read_events, table_path
    daily = read_events(spark, table_path(root, "web_events"), validate=False)
    intraday = read_events(spark, table_path(root, "web_events_intraday"), validate=False)
    stored = merge_intraday(daily, intraday, f"{out or work_dir(spark, 'merged_export')}/events")
    return stored.select(*MERGED_COLUMNS, "origin")


def incremental_clean_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean events maintained shard by shard; a further run with the same ``out`` resumes there."""
    from waypoint.plans.incremental import clean_by_shard, read_clean_shards
    out = f"{out or work_dir(spark, 'incremental_clean')}/clean_events"
    clean_by_shard(Project(spark, root).raw, out)
    return read_clean_shards(spark, out)


def _exports(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The daily export, and the same with intraday rows of dates that it lacks."""
    from waypoint.plans.incremental import merged_export
    from waypoint.sources.events import read_events, table_path
    daily, intraday = (read_events(spark, table_path(root, t), validate=False)
                       for t in ("web_events", "web_events_intraday"))
    return daily, merged_export(daily, intraday).drop("origin")


def incremental_activity_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The activity stream kept in ``out``, brought up to date with the daily and intraday exports.

    A further run with the same ``out`` builds again only what changed since.
    """
    from waypoint.plans.refresh import refresh_stream
    stream = refresh_stream(*_exports(spark, root), out or work_dir(spark, "incremental_stream"))
    return stream.select("activity_id", "ts", "customer", "activity", "feature_json",
                         "activity_occurrence", "activity_repeated_at")


def incremental_mart_refresh(spark: SparkSession, root: str, out: str | None = None,
                             strict: bool = False) -> DataFrame:
    """Bring the tables kept in ``out`` up to date with the exports; rows added and removed per table."""
    from waypoint.plans.refresh import refresh
    return refresh(*_exports(spark, root), out or work_dir(spark, "refreshed_tables"), strict)


# ---- streaming --------------------------------------------------------------------------

# Each job keeps its table and its progress below ``out``: a further run with the same folder
# takes up only what has arrived since.

def _stream_dirs(spark: SparkSession, out: str | None, name: str) -> tuple[str, str]:
    base = f"{out.rstrip('/')}/{name}" if out else work_dir(spark, name)
    return f"{base}/sink", f"{base}/checkpoint"


def _events_stream(spark: SparkSession, root: str):
    from waypoint.sources.events import table_path
    from waypoint.streaming.jobs import event_stream
    return event_stream(spark, table_path(root, "web_events"))


def streaming_clean_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean events appended continuously from arriving shard files."""
    from waypoint.streaming.jobs import read_sink, stream_clean_events
    sink, ck = _stream_dirs(spark, out, "streaming_clean_events")
    stream_clean_events(_events_stream(spark, root), sink, ck)
    return read_sink(spark, sink, ["event_date", "event_timestamp", "event_name", "user_pseudo_id",
                                   "ga_session_id", "source", "medium", "campaign", "session_uid"])


def streaming_visitors(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Visitors kept current from the event stream."""
    from waypoint.streaming.jobs import read_sink, stream_visitors
    sink, ck = _stream_dirs(spark, out, "streaming_visitors")
    stream_visitors(_events_stream(spark, root), sink, ck)
    return read_sink(spark, sink, ["anon_id", "user_pseudo_id", "first_seen_at", "last_seen_at"])


def streaming_session_activities(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Session activities upserted by session key from the stream."""
    from waypoint.streaming.jobs import read_sink, stream_session_activities
    sink, ck = _stream_dirs(spark, out, "streaming_session_activities")
    stream_session_activities(_events_stream(spark, root), sink, ck)
    return read_sink(spark, sink, ["activity_id", "ts", "customer", "link", "feature_json"])


def streaming_hourly_channel_sessions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Session starts per channel and UTC hour, updated by late rows."""
    from waypoint.streaming.jobs import read_sink, stream_hourly_channel_sessions
    sink, ck = _stream_dirs(spark, out, "streaming_hourly_sessions")
    stream_hourly_channel_sessions(_events_stream(spark, root), sink, ck)
    return read_sink(spark, sink, ["window_start", "window_end", "source", "medium", "sessions"])


def streaming_last_touch(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Last-touch credit maintained from the stream."""
    from waypoint.streaming.jobs import read_sink, stream_last_touch
    sink, ck = _stream_dirs(spark, out, "streaming_last_touch")
    stream_last_touch(_events_stream(spark, root), sink, ck)
    return read_sink(spark, sink, ["conversion_id", "session_uid", "customer", "source", "medium",
                                             "campaign", "activity_at", "conversion_at", "credit_weight"])


def shapley_channel_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Shapley credit per channel label over converting journeys' channel sets, with reach."""
    from waypoint.plans.shapley import shapley_channels
    return shapley_channels(Project(spark, root).journeys)


def visitor_conversion_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Every known visitor's chance of converting in the two weeks after the last export day."""
    from waypoint.plans.propensity import visitor_propensity
    p = Project(spark, root)
    # Export days, not event times: a few device clocks are years off.
    last_day = p.raw.agg(F.max(F.try_to_date("event_date", "yyyyMMdd"))).first()[0]
    return visitor_propensity(p.activities, last_day)
