"""Credit summed without pairs agrees with credit listed pair by pair."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from waypoint.functions.channel import channel_label
from waypoint.plans.project import Project
from waypoint.plans.session_credit import daily_linear_credit
from waypoint.plans.shapley import shapley_channels
from waypoint.plans.staging import reporting_date


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def project(request, spark, data_dir):
    return Project(spark, os.path.join(data_dir, request.param))


def test_daily_linear_credit(project):
    listed = project.linear.groupBy(reporting_date("conversion_at").alias("day"), "source", "medium").agg(
        F.sum("credit_weight").alias("linear_credit"))
    want = {(r.day, r.source, r.medium): r.linear_credit for r in listed.collect()}
    got = {(r.day, r.source, r.medium): r.linear_credit for r in daily_linear_credit(project.journeys).collect()
           if r.linear_credit}
    assert want and got == pytest.approx(want)


def test_shapley_credit(project):
    channels = defaultdict(set)
    for row in project.linear.select("conversion_id", channel_label("source", "medium").alias("channel")).collect():
        channels[row.conversion_id].add(row.channel)
    credit, reached = defaultdict(float), defaultdict(int)
    for found in channels.values():
        for channel in found:
            credit[channel] += 1 / len(found)
            reached[channel] += 1
    rows = [r for r in shapley_channels(project.journeys).collect() if r.converting_journeys]
    assert {r.channel: r.shapley_credit for r in rows} == pytest.approx(dict(credit))
    assert {r.channel: r.converting_journeys for r in rows} == dict(reached)
