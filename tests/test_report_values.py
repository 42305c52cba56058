"""Reports worked out by hand for four sessions and two conversions (all made up for the test).

ann comes by mail, two days later by an ad, and converts a minute after that;
bob comes by an ad and converts forty days later; cat comes by mail and never
converts.
"""

import datetime
import tempfile

import pytest

from tests.rawrows import event, frame, ts
from waypoint import jobs
from waypoint.schemas import CRM_ACCOUNTS, LEAD_CONTACTS

DAY = 86_400
MAIL, AD = ("news", "mail", "spring"), ("ads", "cpc", None)


@pytest.fixture(scope="module")
def root(spark):
    folder = tempfile.mkdtemp(prefix="waypoint-case-", dir="/tmp")
    # ann's conversion is stored twice, with two values.
    frame(spark, [
        event("ann", 0, "session_start", 1, *MAIL, page="/a"),
        event("ann", 2 * DAY, "session_start", 2, *AD, page="/b"),
        event("ann", 2 * DAY + 60, "form_submit", 2, *AD, form="f", value=10.0),
        event("ann", 2 * DAY + 60, "form_submit", 2, *AD, form="f", value=30.0),
        event("bob", DAY, "session_start", 3, *AD, page="/a"),
        event("bob", 41 * DAY, "form_submit", 3, *AD, form="f"),
        event("cat", 0, "session_start", 4, *MAIL, page="/b"),
    ]).write.parquet(f"{folder}/web_events.parquet")

    def table(schema, rows):
        return spark.createDataFrame([tuple(r.get(f) for f in schema.names) for r in rows], schema)

    seen = ts(3 * DAY)
    table(LEAD_CONTACTS, [
        {"contact_id": 1, "user_pseudo_id": "ann", "email": "Ann@firm.example ", "captured_at": seen},
        {"contact_id": 2, "user_pseudo_id": "ann", "email": "ann@shop.example", "captured_at": seen},
        {"contact_id": 3, "user_pseudo_id": "cat", "email": "cat@firm.example", "captured_at": seen},
    ]).write.parquet(f"{folder}/lead_contacts.parquet")
    table(CRM_ACCOUNTS, [
        {"account_id": 7, "account_name": "Firm", "email_domain": "Firm.example", "created_at": seen},
        {"account_id": 8, "account_name": "Shop", "email_domain": "shop.example", "created_at": seen},
        {"account_id": 9, "account_name": "None", "email_domain": None, "created_at": seen},
    ]).write.parquet(f"{folder}/crm_accounts.parquet")
    return folder


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_credit_weighted_by_value(spark, root):
    found = rows(jobs.revenue_weighted_channel_credit(spark, root),
                 "model", "source", "medium", "value_credit", "conversions")
    assert [(*r[1:],) for r in found if "last" in r[0]] == [("ads", "cpc", 30.0, 2)]
    assert [(*r[1:],) for r in found if "linear" in r[0]] == [("ads", "cpc", 15.0, 2), ("news", "mail", 15.0, 1)]


def test_lookback_leaves_out_old_sessions(spark, root):
    assert rows(jobs.lookback_last_touch(spark, root), "customer", "source", "activity_at", "conversion_at", "credit_weight") \
        == [("ann", "ads", ts(2 * DAY), ts(2 * DAY + 60), 1.0)]


def test_landing_pages(spark, root):
    assert rows(jobs.landing_page_summary(spark, root), "link", "sessions", "customers", "linear_credit",
                "last_touch_conversions") == [("/a", 2, 2, 1.5, 1), ("/b", 2, 2, 0.5, 1)]


def test_campaigns(spark, root):
    assert rows(jobs.campaign_summary(spark, root), "source", "medium", "campaign", "sessions", "conversions",
                "last_touch_credit", "linear_credit") == [(*AD, 2, 2, 2.0, 1.5), (*MAIL, 2, 0, 0.0, 0.5)]


def test_sessions_per_visitor(spark, root):
    assert rows(jobs.sessions_per_visitor_distribution(spark, root), "num_sessions", "visitors", "converting") == [
        (1, 2, 1), (2, 1, 1)]


def test_first_channels(spark, root):
    assert rows(jobs.first_channel_conversion_summary(spark, root), "first_touch_source", "first_touch_medium", "visitors",
                "converting_visitors", "conversions", "sessions") == [("ads", "cpc", 1, 1, 1, 1), ("news", "mail", 2, 1, 1, 3)]


def test_weekly_retention(spark, root):
    # All three are first seen on the weekend of 9 March 2024; ann comes back on Monday.
    week = datetime.date(2024, 3, 4)
    assert rows(jobs.visitor_retention_cohorts(spark, root), "cohort_week", "weeks_since", "cohort_size",
                "active_visitors", "retention") == [(week, 0, 3, 3, 1.0), (week, 1, 3, 1, pytest.approx(1 / 3))]


def test_frequent_paths(spark, root):
    assert rows(jobs.top_conversion_paths(spark, root), "rank", "path_text", "touches", "conversions", "customers") == [
        (1, "ads / cpc", 1, 1, 1), (2, "news / mail > ads / cpc", 2, 1, 1)]


def test_account_credit(spark, root):
    # ann belongs to two accounts, which share the credit; cat has none.
    assert rows(jobs.account_credit_rollup(spark, root), "account_id", "account_name", "linear_credit", "conversions",
                "converters") == [(7, "Firm", 0.5, 1, 1), (8, "Shop", 0.5, 1, 1)]
