"""Physical plans stay distributed: no cartesian products, no Python in the hot path, pruned scans."""

import os

import pytest

from waypoint.plans.project import Project


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def project(spark, data_dir):
    return Project(spark, os.path.join(data_dir, "sf0.001"))


def test_attribution_plans_have_no_pair_explosion_operators(project):
    for df in (project.first_touch, project.last_touch, project.linear, project.position_based,
               project.user_summary, project.channel_summary()):
        plan = _plan(df)
        assert "CartesianProduct" not in plan
        assert "BroadcastNestedLoopJoin" not in plan
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_clean_events_scan_is_pruned_and_filtered(project):
    plan = _plan(project.clean)
    assert "PushedFilters: [In(event_name" in plan
    assert "user_id" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "traffic_source:struct<name" not in plan


def test_first_touch_needs_no_join(project):
    assert "Join" not in _plan(project.first_touch)


def test_activities_are_joined_with_the_visitors_and_the_chunk_offsets_only(project):
    plan = _plan(project.computed_activities()).split("== Initial Plan ==")[0]
    assert sum("Join" in line for line in plan.splitlines()) <= 3  # the visitors also stand below the offsets
