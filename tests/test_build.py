"""The full build stores every table as its own job gives it, and a rerun replaces them."""

from collections import Counter

from tests.rawrows import event, frame
from waypoint import jobs


def _visit(user, second, source, form=False):
    """A session with a channel, and a form if asked for (made up for the test)."""
    session = [event(user, second, "session_start", session=second, source=source, medium="m")]
    return session + ([event(user, second + 60, "form_submit", session=second, source=source, medium="m", form="f")]
                      if form else [])


def test_full_build_stores_every_layer_and_replaces_it(spark, scratch_dir):
    rows = _visit("a", 0, "ads") + _visit("a", 5000, "mail", form=True) + _visit("b", 100, "ads", form=True) + _visit(None, 50, "ads")
    frame(spark, rows).write.parquet(f"{scratch_dir}/web_events.parquet")
    out = f"{scratch_dir}/out"
    want = {"clean_events": 6, "session_activities": 4, "form_activities": 2, "activity_stream": 6, "visitors": 3,
            "people": 0, "accounts": 0, "first_touch": 2, "last_touch": 2, "linear_attribution": 3,
            "position_based_attribution": 3, "user_summary": 3, "channel_summary": 2}
    for _ in range(2):
        assert {r.relation: r.num_rows for r in jobs.full_build(spark, scratch_dir, out).collect()} == want
    summary = spark.read.parquet(f"{out}/marts/user_summary")
    assert Counter(summary.collect()) == Counter(jobs.user_summary(spark, scratch_dir).select(*summary.columns).collect())
    a = summary.filter("anon_id = 'a'").first()
    assert (a.first_touch_conversion_source, a.last_touch_conversion_source, a.num_sessions) == ("ads", "mail", 2)
    report = spark.read.parquet(f"{out}/quality/quality_report")
    assert report.count() == 27
    # Only the visitor without an id breaks a rule.
    assert {(r.table_name, r.column_name, r.check_name, r.failures) for r in report.filter("not passed").collect()} == {
        ("visitors", "anon_id", "not_null", 1), ("visitors", "user_pseudo_id", "not_null", 1),
        ("user_summary", "anon_id", "not_null", 1)}
