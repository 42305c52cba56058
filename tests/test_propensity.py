"""Conversion propensity finds a planted pattern on visitors that it did not learn from."""

import datetime
import random

from waypoint.plans.propensity import examples, score_visitors, visitor_propensity

START = datetime.datetime(2024, 3, 1, 12)
SESSION, FORM = "session_started", "form_submitted"


def _stream(spark, rows):
    """Activities from (customer, day, activity, source); all made up for the tests."""
    return spark.createDataFrame(
        [(who, START + datetime.timedelta(days=day), what, f"{who}-{i}", source, "web")
         for i, (who, day, what, source) in enumerate(rows)],
        "customer string, ts timestamp, activity string, session_uid string, source string, medium string").selectExpr(
        "*", *[f"cast(null as string) {c}" for c in ("campaign", "gclid", "page_referrer", "form_id")]).coalesce(2)


def test_held_out_visitors_are_ranked(spark):
    rng = random.Random(4)
    rows = []
    for i in range(400):
        likely = i % 2 == 0
        rows.append((f"u{i}", rng.random() * 5, SESSION, "news" if likely else "ads"))
        if rng.random() < (0.8 if likely else 0.1):
            rows.append((f"u{i}", rng.uniform(10, 14), FORM, None))
    found = examples(_stream(spark, rows), datetime.date(2024, 3, 9), 14)
    held_out = "crc32(customer) % 4 = 0"
    scored = score_visitors(found.filter(f"not {held_out}"), found.filter(held_out)).collect()
    yes, no = ([r.propensity for r in scored if r.label == k] for k in (1, 0))
    assert sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no)) > 0.75


def test_what_comes_after_the_cut_off_is_no_feature(spark):
    rows = [("a", 0, SESSION, "x"), ("a", 5, SESSION, "y"), ("a", 5.1, FORM, "y"), ("b", 0, SESSION, "x"),
            (None, 0, SESSION, "x"), ("late", 5, SESSION, "x")]
    got = {r.customer: (r.sessions, r.conversions, r.last_channel, r.label)
           for r in examples(_stream(spark, rows), datetime.date(2024, 3, 4), 7).collect()}
    assert got == {"a": (1, 0, "x / web", 1.0), "b": (1, 0, "x / web", 0.0)}


def test_nothing_to_learn_from(spark):
    stream = _stream(spark, [("a", 0, SESSION, "x")])
    assert visitor_propensity(stream.limit(0), None).count() == 0
    (row,) = visitor_propensity(stream, START.date()).collect()
    assert row.sessions == 1 and row.propensity is None
