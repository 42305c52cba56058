"""Jobs on inputs that are stored, spread or timed in unusual but valid ways."""

import os
from collections import Counter

import pytest
from tests.rawrows import event, frame
from waypoint import jobs
from waypoint.plans.activity import activity_stream, form_feeder, session_feeder, to_activity
from waypoint.plans.project import Project
from waypoint.plans.staging import clean_events
from waypoint.sources.tables import read_bucketed, upsert_buckets

STREAMS = [jobs.streaming_clean_events, jobs.streaming_visitors, jobs.streaming_session_activities,
           jobs.streaming_hourly_channel_sessions, jobs.streaming_last_touch]


def _rows(df):
    return Counter(map(str, df.collect()))


def _events():
    return [event("a", 0, "session_start", 1, "x", "cpc"), event("a", 50, "form_submit", 1, form="f"),
            event("b", 10, "session_start", 2, "y", "web"), event("b", 7200, "session_start", 3, "y", "web"),
            event("b", 7300, "form_submit", 3, form="f"),
            # Arrives in a later shard than its own day.
            event("c", 20, "session_start", 4, "x", "cpc", date="20240401")]


def test_streams_read_a_table_of_many_files_and_resume(spark, scratch_dir):
    raw = frame(spark, _events())
    raw.coalesce(1).write.parquet(f"{scratch_dir}/one/web_events.parquet")
    raw.repartition(3).write.parquet(f"{scratch_dir}/many/web_events.parquet")
    for job in STREAMS:
        one = job(spark, f"{scratch_dir}/one")
        many = job(spark, f"{scratch_dir}/many", out=f"{scratch_dir}/out")
        assert one.count() > 0 and _rows(one) == _rows(many)
        assert _rows(job(spark, f"{scratch_dir}/many", out=f"{scratch_dir}/out")) == _rows(one)
    hours = {(r.source, r.window_start.hour): r.sessions for r in STREAMS[3](spark, f"{scratch_dir}/many").collect()}
    assert sum(hours.values()) == 4 and sorted(hours.values()) == [1, 1, 2]


def test_streams_of_an_empty_table(spark, scratch_dir):
    frame(spark, []).write.parquet(f"{scratch_dir}/web_events.parquet")
    assert [job(spark, scratch_dir).count() for job in STREAMS] == [0] * 5


def test_a_further_activity_type_is_numbered(spark):
    clean = clean_events(frame(spark, [event("a", 0, "session_start", 1), event("a", 5, "file_download", 1),
                                       event("a", 9, "file_download", 1)]))
    views = to_activity(clean, None, "file_downloaded", "file_download", ["session_uid", "event_timestamp"],
                        ["source"], ["source"])
    stream = activity_stream(session_feeder(clean), form_feeder(clean), views,
                             visitors=Project(spark, "unused", raw=frame(spark, [event("a", 0, "session_start", 1)]))
                             .visitors)
    rows = stream.filter("activity = 'file_downloaded'").orderBy("ts").collect()
    assert [r.activity_occurrence for r in rows] == [1, 2]
    assert rows[0].activity_repeated_at == rows[1].ts and rows[1].activity_repeated_at is None


def test_markov_when_a_session_starts_with_the_conversion(spark, scratch_dir):
    frame(spark, [event("a", 0, "session_start", 1, "x", "m"), event("a", 10, "session_start", 2, "only", "m"),
                  event("a", 10, "form_submit", 2, form="f"), event("a", 20, "session_start", 3, "x", "m")]) \
        .write.parquet(f"{scratch_dir}/web_events.parquet")
    rows = jobs.markov_removal_attribution(spark, scratch_dir).collect()
    assert sum(r.credit for r in rows) == pytest.approx(1)


def test_deleting_the_last_row_of_a_bucket(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    upsert_buckets(spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string"), path, ["k"], 64)
    upsert_buckets(spark.createDataFrame([(3, "c")], "k long, v string"), path, ["k"], 64,
                   deletes=spark.createDataFrame([(1,)], "k long"))
    assert {r.k for r in read_bucketed(spark, path).collect()} == {2, 3}


def test_dates_stay_text_and_tables_are_replaced(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.001")
    assert dict(jobs.daily_intraday_merge(spark, root).dtypes)["event_date"] == "string"
    assert dict(jobs.incremental_clean_events(spark, root).dtypes)["shard_date"] == "string"
    assert "campaign" not in jobs.lookback_linear_attribution(spark, root).columns
    first = jobs.first_touch(spark, root, out=scratch_dir).count()
    assert jobs.first_touch(spark, root, out=scratch_dir).count() == first
    assert spark.read.parquet(f"{scratch_dir}/attribution/first_touch").count() == first
