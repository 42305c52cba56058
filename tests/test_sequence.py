"""Chunked numbering and timeline counts equal the plain per-key window."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from waypoint.operators.sequence import number_rows, running_sum


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))
from waypoint.operators.temporal import INCLUSIVE, STRICT, session_timeline


def _rows():
    rows = []
    # A hot key with ties in time, a few ordinary keys, and a NULL key.
    for i in range(60):
        rows.append(("hot", i // 3, f"s{i:03d}", i % 2))
    for key in ("a", "b"):
        for i in range(5):
            rows.append((key, 100 - i, f"{key}{i}", 1))
    rows += [(None, 7, "n1", 1), (None, 3, "n2", 0)]
    return rows


def test_number_rows_matches_window_when_hot_key_is_chunked(spark):
    df = spark.createDataFrame(_rows(), "k string, t long, u string, v int")
    expected = df.withColumn("seq", F.row_number().over(Window.partitionBy("k").orderBy("t", "u")).cast("long")) \
        .withColumn("nxt", F.lead("t").over(Window.partitionBy("k").orderBy("t", "u")))
    for chunk_span in (4, 7, 1000):
        got = number_rows(df, ["k"], ["t", "u"], "seq", chunk_span=chunk_span, next_of="t", next_out="nxt")
        assert _sorted(got.collect()) == _sorted(expected.collect())


def test_running_sum_descending(spark):
    df = spark.createDataFrame(_rows(), "k string, t long, u string, v int")
    w = Window.partitionBy("k").orderBy(F.col("t").desc(), "u").rowsBetween(Window.unboundedPreceding, 0)
    expected = df.withColumn("s", F.sum("v").over(w).cast("long"))
    got = running_sum(df, ["k"], [F.col("t").desc(), F.col("u")], "v", "s", bucket_on="t",
                      descending=True, chunk_span=5)
    assert _sorted(got.collect()) == _sorted(expected.collect())


def test_session_timeline_counts_strict_and_inclusive(spark):
    import datetime

    def at(sec):
        return datetime.datetime(2024, 3, 1) + datetime.timedelta(seconds=sec)

    sessions = spark.createDataFrame(
        [("c", at(s), f"s{i}") for i, s in enumerate([1, 2, 2, 5, 9, 9, 9, 12])],
        "customer string, ts timestamp, session_uid string")
    probes = spark.createDataFrame(
        [("c", at(2), "p2", STRICT), ("c", at(2), "q2", INCLUSIVE), ("c", at(9), "p9", STRICT),
         ("c", at(0), "p0", STRICT), ("c", at(20), "q20", INCLUSIVE)],
        "customer string, probe_ts timestamp, probe_id string, kind int")
    for chunk_span in (2, 100):
        ranked, counts = session_timeline(sessions, probes, chunk_span)
        got = {r["probe_id"]: r["sessions_before"] for r in counts.collect()}
        assert got == {"p2": 1, "q2": 3, "p9": 4, "p0": 0, "q20": 8}
        assert sorted(r["rank"] for r in ranked.collect()) == list(range(1, 9))


def test_running_sum_finds_the_next_value_of_some_rows(spark):
    df = spark.createDataFrame(_rows(), "k string, t long, u string, v int")
    rows = [tuple(r) for r in df.collect()]
    want = {(k, t, u): min((y for x, y, z, v in rows if x == k and v == 1 and (y, z) > (t, u)), default=None)
            for k, t, u, _ in rows}
    for chunk_span in (4, 1000):
        got = running_sum(df, ["k"], ["t", "u"], "v", "s", chunk_span=chunk_span, later={"n": F.when(F.col("v") == 1, F.col("t"))})
        assert {(r.k, r.t, r.u): r.n for r in got.collect()} == want
