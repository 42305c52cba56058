"""Incremental and streaming jobs survive stops and replays and end equal to the batch jobs."""

import os

import pytest
from pyspark.sql import functions as F

from tests.rawrows import event, frame
from waypoint.plans.project import Project
from waypoint.sources.events import SchemaMismatch, check_shard_schemas, read_events, table_path
from waypoint.streaming import jobs as sj


def _multiset(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def raw(spark, root):
    return read_events(spark, table_path(root, "web_events"))


def _shards(spark, raw, folder, dates):
    for d in dates:
        raw.filter(F.col("event_date") == d).coalesce(1).write.mode("overwrite").parquet(f"{folder}/tmp_{d}")
        part = [f for f in os.listdir(f"{folder}/tmp_{d}") if f.endswith(".parquet")][0]
        os.replace(f"{folder}/tmp_{d}/{part}", f"{folder}/src/events_{d}.parquet")


def test_streams_survive_restarts_and_match_batch(spark, raw, scratch_dir):
    os.makedirs(f"{scratch_dir}/src")
    dates = sorted(r[0] for r in raw.select("event_date").distinct().collect())
    # Deliver the shards out of order, in three arrivals, restarting every query each time.
    waves = [dates[10:30], dates[:10], dates[30:]]
    project = Project(spark, "unused", raw=raw)
    for wave in waves:
        _shards(spark, raw, scratch_dir, wave)
        stream = sj.event_stream(spark, f"{scratch_dir}/src", max_files_per_trigger=7)
        sj.stream_clean_events(stream, f"{scratch_dir}/clean", f"{scratch_dir}/ck_clean")
        sj.stream_visitors(stream, f"{scratch_dir}/vis", f"{scratch_dir}/ck_vis", buckets=4)
        sj.stream_session_activities(stream, f"{scratch_dir}/sess", f"{scratch_dir}/ck_sess", buckets=4)
        sj.stream_last_touch(stream, f"{scratch_dir}/lt", f"{scratch_dir}/ck_lt",
                             buckets=4)
    cols = ["event_timestamp", "event_name", "user_pseudo_id", "session_uid", "source", "medium"]
    assert (_multiset(spark.read.parquet(f"{scratch_dir}/clean").select(*cols).collect())
            == _multiset(project.clean.select(*cols).collect()))
    vcols = ["anon_id", "user_pseudo_id", "first_seen_at", "last_seen_at"]
    assert (_multiset(sj.read_sink(spark, f"{scratch_dir}/vis", vcols).collect())
            == _multiset(project.visitors.select(*vcols).collect()))
    scols = ["activity_id", "ts", "customer", "link", "feature_json"]
    assert (_multiset(sj.read_sink(spark, f"{scratch_dir}/sess", scols).collect())
            == _multiset(project.session_activities().select(*scols).collect()))
    lcols = ["conversion_id", "session_uid", "customer", "source", "medium", "activity_at", "conversion_at"]
    assert (_multiset(sj.read_sink(spark, f"{scratch_dir}/lt", lcols).collect())
            == _multiset(project.last_touch.select(*lcols).collect()))


def test_non_conforming_shard_is_rejected(spark, raw, scratch_dir):
    good = f"{scratch_dir}/shards"
    raw.limit(5).write.parquet(f"{good}/a")
    raw.limit(5).withColumn("event_timestamp", F.col("event_timestamp").cast("string")) \
        .write.parquet(f"{good}/b")
    assert read_events(spark, f"{good}/a").count() == 5
    with pytest.raises(SchemaMismatch):
        read_events(spark, f"{good}/*")
    raw.limit(5).drop("geo").write.parquet(f"{good}/c")
    with pytest.raises(SchemaMismatch):
        read_events(spark, f"{good}/c")


def test_schema_check_reads_any_file_name_and_names_the_bad_shard(spark, scratch_dir):
    good = frame(spark, [event("a", 0, "session_start")])
    shards = {"day 1": good, "day[2]": good, "day%203": good.drop("geo"),
              "day4": good.withColumn("event_timestamp", F.lit(1))}
    files = {}
    for name, rows in shards.items():
        rows.coalesce(1).write.parquet(f"{scratch_dir}/{name}")
        files[name], = spark.read.option("recursiveFileLookup", True).parquet(
            f"{scratch_dir}/{name}".replace("[", "\\[").replace("]", "\\]")).inputFiles()
    assert check_shard_schemas(spark, list(files.values()), good.schema) == [
        (files["day%203"], "missing column geo"),
        (files["day4"], "column event_timestamp is int, declared bigint")]
