"""Journey reports against brute force over the collected stream (small tables)."""

import json
import os
from collections import defaultdict

import pytest

from waypoint import jobs
from waypoint.plans.project import Project


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def history(spark, root):
    """Per customer: sorted sessions (ts, uid, source, medium) and conversions (ts, id, uid)."""
    sessions, conversions = defaultdict(list), defaultdict(list)
    for r in Project(spark, root).stream.collect():
        f = json.loads(r["feature_json"])
        if r["customer"] is None:
            continue
        if r["activity"] == "session_started":
            sessions[r["customer"]].append((r["ts"], f["session_uid"], f["source"], f["medium"]))
        else:
            conversions[r["customer"]].append((r["ts"], r["activity_id"], f["session_uid"]))
    for v in sessions.values():
        v.sort(key=lambda s: (s[0], s[1]))
    return sessions, conversions


def test_sessions_between_conversions(spark, root, history):
    sessions, conversions = history
    want = []
    for c, convs in conversions.items():
        for ts, _, _ in convs:
            earlier = [t for t, _, _ in convs if t < ts]
            p = max(earlier) if earlier else None
            picked = [s for s in sessions.get(c, []) if s[0] < ts and (p is None or s[0] > p)]
            want.append((c, ts, p, len(picked), len({(s[2], s[3]) for s in picked})))
    got = [(r["customer"], r["conversion_at"], r["previous_conversion_at"], r["sessions"], r["distinct_channels"])
           for r in jobs.sessions_between_conversions(spark, root).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_first_touch_since_previous_conversion(spark, root, history):
    sessions, conversions = history
    want = []
    for c, convs in conversions.items():
        for ts, _, _ in convs:
            earlier = [t for t, _, _ in convs if t < ts]
            p = max(earlier) if earlier else None
            picked = [s for s in sessions.get(c, []) if s[0] < ts and (p is None or s[0] > p)]
            if picked:
                want.append((c, picked[0][1], ts))
    got = [(r["customer"], r["session_uid"], r["conversion_at"])
           for r in jobs.first_touch_since_previous_conversion(spark, root).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_first_after_and_counts_after(spark, root, history):
    sessions, conversions = history
    want_first, want_after = [], []
    for c, convs in conversions.items():
        for ts, _, sid in convs:
            later = [s for s in sessions.get(c, []) if s[0] > ts]
            if later:
                want_first.append((c, ts, later[0][1], int((later[0][0] - ts).total_seconds())))
            want_after.append((c, ts, len(later), sum(1 for t, _, _ in convs if t > ts)))
    got_first = [(r["customer"], r["conversion_at"], r["session_uid"], r["gap_seconds"])
                 for r in jobs.first_session_after_conversion(spark, root).collect()]
    got_after = [(r["customer"], r["conversion_at"], r["sessions_after"], r["conversions_after"])
                 for r in jobs.sessions_after_conversion(spark, root).collect()]
    assert sorted(got_first, key=str) == sorted(want_first, key=str)
    assert sorted(got_after, key=str) == sorted(want_after, key=str)


def test_conversion_paths_and_pair_counts(spark, root, history):
    sessions, conversions = history
    want_paths, pairs = {}, defaultdict(int)
    for c, convs in conversions.items():
        for ts, cid, _ in convs:
            before = [s for s in sessions.get(c, []) if s[0] < ts]
            pairs[c] += len(before)
            if before:
                want_paths[cid] = [f"{s[2] or '(null)'} / {s[3] or '(null)'}" for s in before]
    got = {r["conversion_id"]: list(r["path"]) for r in jobs.conversion_paths(spark, root).collect()}
    assert got == want_paths
    top = jobs.touch_pair_counts_topk(spark, root).collect()
    want_top = sorted(((-n, c) for c, n in pairs.items() if n > 0))[:100]
    assert [(r["customer"], r["pairs"]) for r in top] == [(c, -n) for n, c in want_top]
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))


def test_quality_report_shape_and_known_failures(spark, root):
    rows = {(r["table_name"], r["column_name"], r["check_name"]): r for r in jobs.quality_report(spark, root).collect()}
    assert len(rows) == 27
    assert all(r["passed"] for k, r in rows.items() if k[2] == "credit_sum")
    assert rows[("visitors", "anon_id", "not_null")]["failures"] == 1
    collisions = jobs.activity_id_collisions(spark, root).count()
    assert rows[("activity_stream", "activity_id", "unique")]["failures"] == collisions


def test_identity_components_match_union_find(spark, data_dir):
    import duckdb

    root = os.path.join(data_dir, "sf0.01")
    got = {r["anon_id"]: (r["person_key"], r["component_size"]) for r in jobs.identity_stitching(spark, root).collect()}
    con = duckdb.connect()
    edges = con.execute(f"""
        select distinct user_pseudo_id, 'member:' || user_id from '{root}/web_events.parquet'
        where user_pseudo_id is not null and user_id is not null""").fetchall()
    checked = jobs.contact_email_validation(spark, root).collect()
    by_id = {r["contact_id"]: r for r in checked}
    contacts = con.execute(f"select contact_id, user_pseudo_id from '{root}/lead_contacts.parquet'").fetchall()
    for cid, uid in contacts:
        if uid is not None and by_id[cid]["status"] == "valid":
            edges.append((uid, "email:" + by_id[cid]["email_normalized"]))
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent[find(a)] = find(b)
    members = defaultdict(list)
    nodes = {a for a, _ in edges} | set(got)
    for n in nodes:
        members[find(n)].append(n)
    for anon, (key, size) in got.items():
        comp = [n for n in members[find(anon)] if not n.startswith(("member:", "email:"))]
        assert key == min(comp)
        assert size == len(set(comp))
