"""A small journey worked out by hand, and one case per known edge."""

import pytest

from tests.rawrows import event, frame, param, ts
from waypoint.plans import attribution as attr
from waypoint.plans.project import Project


def golden_rows():
    rows = []
    for second, sid, src, med in [(10, 10, "google", "cpc"), (20, 20, "newsletter", "email"),
                                  (30, 30, None, None), (40, 40, "google", "organic")]:
        rows.append(event("A", second, "session_start", sid, src, med))
    for second, sid, src, med in [(15, 10, "google", "cpc"), (25, 20, "newsletter", "email"),
                                  (45, 40, "google", "organic")]:
        rows.append(event("A", second, "form_submit", sid, src, med, form="demo"))
    rows.append(event("B", 50, "session_start", 50, "google", "cpc"))
    rows.append(event("B", 50, "form_submit", 50, "google", "cpc", form="demo"))
    rows.append(event("C", 60, "file_download", 60))
    rows.append(event("D", 70, "page_view", 70))
    return rows


@pytest.fixture(scope="module")
def golden(spark):
    return Project(spark, "unused", raw=frame(spark, golden_rows()))


def by_conversion_second(df):
    out = {}
    for r in df.collect():
        key = int(r["conversion_at"].timestamp()) % 1000
        out.setdefault(key, []).append((int(r["activity_at"].timestamp()) % 1000, round(r["credit_weight"], 9)))
    return {k: sorted(v) for k, v in out.items()}


def test_first_and_last_touch(golden):
    assert by_conversion_second(golden.first_touch) == {15: [(10, 1.0)], 25: [(10, 1.0)], 45: [(10, 1.0)]}
    assert by_conversion_second(golden.last_touch) == {15: [(10, 1.0)], 25: [(20, 1.0)], 45: [(40, 1.0)]}


def test_linear_and_position(golden):
    assert by_conversion_second(golden.linear) == {
        15: [(10, 1.0)], 25: [(10, 0.5), (20, 0.5)], 45: [(10, 0.25), (20, 0.25), (30, 0.25), (40, 0.25)]}
    assert by_conversion_second(golden.position_based) == {
        15: [(10, 1.0)], 25: [(10, 0.5), (20, 0.5)], 45: [(10, 0.4), (20, 0.1), (30, 0.1), (40, 0.4)]}


def test_channel_summary(golden):
    rows = {(r["source"], r["medium"]): r for r in golden.channel_summary().collect()}
    assert set(rows) == {("google", "cpc"), ("newsletter", "email"), (None, None), ("google", "organic")}
    cpc = rows[("google", "cpc")]
    assert (cpc.total_sessions, cpc.total_conversions, cpc.total_unique_converters) == (2, 2, 2)
    assert (cpc.first_touch_conversions, cpc.first_touch_unique_converters) == (3.0, 1)
    assert cpc.last_touch_conversions == 1.0
    assert cpc.linear_conversions == pytest.approx(1.75)
    assert cpc.position_based_conversions == pytest.approx(1.9)
    null = rows[(None, None)]
    assert (null.total_sessions, null.total_conversions, null.first_touch_conversions) == (1, 0, 0.0)
    assert null.linear_conversions == pytest.approx(0.25)
    assert null.position_based_conversions == pytest.approx(0.1)
    assert rows[("newsletter", "email")].position_based_conversions == pytest.approx(0.6)


def test_user_summary(golden):
    rows = {r["anon_id"]: r for r in golden.user_summary.collect()}
    assert set(rows) == {"A", "B", "C"}
    a = rows["A"]
    assert (a.num_sessions, a.total_conversions) == (4, 3)
    assert (a.first_seen_at, a.last_seen_at) == (ts(10), ts(45))
    assert (a.first_touch_source, a.first_touch_medium) == ("google", "cpc")
    assert (a.last_touch_source, a.last_touch_medium) == ("google", "organic")
    assert (a.first_touch_conversion_medium, a.last_touch_conversion_medium) == ("cpc", "organic")
    b = rows["B"]
    assert (b.num_sessions, b.total_conversions, b.first_touch_conversion_source) == (1, 1, None)
    c = rows["C"]
    assert (c.num_sessions, c.total_conversions, c.first_touch_source) == (0, 0, None)


def test_form_dedupe_keeps_smallest_form(spark):
    rows = [event("U", 5, "session_start", 1, "google", "cpc"),
            event("U", 9, "form_submit", 1, "google", "cpc", form="b"),
            event("U", 9, "form_submit", 1, "google", "cpc", form="a")]
    for order in (rows, list(reversed(rows))):
        forms = Project(spark, "unused", raw=frame(spark, order)).form_activities().collect()
        assert len(forms) == 1 and '"form_id":"a"' in forms[0]["feature_json"]


def test_three_tied_sessions_get_forty_twenty_forty(spark):
    rows = [event("U", 5, "session_start", s, "google", "cpc") for s in (1, 2, 3)]
    rows.append(event("U", 9, "form_submit", 3, "google", "cpc"))
    p = Project(spark, "unused", raw=frame(spark, rows))
    weights = sorted(r["credit_weight"] for r in p.position_based.collect())
    assert weights == pytest.approx([0.2, 0.4, 0.4])


def test_cookieless_sessions_collapse_and_get_no_credit(spark):
    rows = [event(None, 5, "session_start", 1), event(None, 7, "session_start", 2),
            event(None, 9, "form_submit", 2)]
    p = Project(spark, "unused", raw=frame(spark, rows))
    sessions = p.session_activities().collect()
    assert len(sessions) == 1 and sessions[0]["customer"] is None
    assert p.linear.count() == 0


def test_missing_session_id_collapses_to_earlier_start(spark):
    rows = [event("U", 8, "session_start", None), event("U", 3, "session_start", None)]
    sessions = Project(spark, "unused", raw=frame(spark, rows)).session_activities().collect()
    assert len(sessions) == 1
    assert sessions[0]["ts"] == ts(3) and '"session_uid":"U-no-session"' in sessions[0]["feature_json"]


def test_null_channel_and_direct_literal(spark):
    rows = [event("U", 1, "session_start", 1, None, None),
            event("V", 2, "session_start", 2, "(direct)", "(none)"),
            event("U", 5, "form_submit", 1, None, None)]
    p = Project(spark, "unused", raw=frame(spark, rows))
    assert p.channel_summary().count() == 2
    merged = p.channel_summary(merge_direct=True).collect()
    assert len(merged) == 1 and merged[0]["total_sessions"] == 2


def test_channel_tiers_and_sentinels(spark):
    not_set = {"manual_source": "(not set)", "manual_medium": None, "manual_campaign_name": None,
               "gclid": None}
    rows = [event("U", 1, "session_start", 1, "(not set)", "cpc", collected=not_set),
            event("V", 2, "session_start", 2, "", "email")]
    got = {r["user_pseudo_id"]: r["source"] for r in Project(spark, "unused", raw=frame(spark, rows)).clean.collect()}
    assert got == {"U": "(not set)", "V": ""}


def test_parameter_lookup_edges(spark):
    rows = [event("U", 1, "session_start", params=[param("ga_session_id", integer=7),
                                                  param("ga_session_id", integer=9)]),
            event("V", 2, "session_start", params=None),
            event("W", 3, "session_start", params=[]),
            event("X", 4, "session_start", params=[param("ga_session_id", string="11")])]
    got = {r["user_pseudo_id"]: r["ga_session_id"]
           for r in Project(spark, "unused", raw=frame(spark, rows)).clean.collect()}
    assert got == {"U": 7, "V": None, "W": None, "X": None}


def test_last_touch_does_not_fill_from_older_sessions(spark):
    rows = [event("U", 1, "session_start", 1, "google", "cpc"),
            event("U", 2, "session_start", 2, None, None),
            event("U", 5, "form_submit", 2, None, None)]
    last = Project(spark, "unused", raw=frame(spark, rows)).last_touch.collect()
    assert [(r["source"], r["medium"]) for r in last] == [(None, None)]


def test_session_at_conversion_microsecond_is_not_a_touch(spark):
    rows = [event("U", 5, "session_start", 1, "google", "cpc"),
            event("U", 5, "form_submit", 1, "google", "cpc")]
    assert Project(spark, "unused", raw=frame(spark, rows)).first_touch.count() == 0


def test_empty_input_keeps_schemas(spark):
    p = Project(spark, "unused", raw=frame(spark, []))
    for df in (p.clean, p.visitors, p.stream, p.first_touch, p.linear, p.user_summary, p.channel_summary()):
        assert df.count() == 0
    assert p.linear.columns == list(attr.CREDIT_COLUMNS)
    assert dict(p.linear.dtypes)["credit_weight"] == "double"


def test_shapley_splits_each_conversion_over_its_distinct_channels(spark):
    from waypoint.plans.shapley import shapley_channels

    rows = [event("U", 1, "session_start", 1, "google", "cpc"),
            event("U", 2, "session_start", 2, "google", "cpc"),
            event("U", 3, "session_start", 3, "news", "email"),
            event("U", 5, "form_submit", 3, "news", "email"),
            event("U", 7, "session_start", 4, "bing", "cpc")]
    p = Project(spark, "unused", raw=frame(spark, rows))
    got = {r["channel"]: (r["shapley_credit"], r["journeys"]) for r in shapley_channels(p.journeys).collect()}
    assert got == {"google / cpc": (0.5, 1), "news / email": (0.5, 1), "bing / cpc": (0.0, 1)}
