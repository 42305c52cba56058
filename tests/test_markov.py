"""Removal effects of chains that can be solved by hand."""

import pytest

from waypoint.plans.markov import removal_effects


def effects(spark, steps, conversions):
    counts = spark.createDataFrame(steps, "src string, dst string, n long")
    return {r.channel: (r.removal_effect, r.credit) for r in removal_effects(counts, conversions).collect()}


def test_two_channels(spark):
    # P = 3/4 * (1/3 + 1/3 * 1/2) + 1/4 * 1/2 = 1/2; without a: 1/8; without b: 1/4.
    found = effects(spark, [("start", "a", 3), ("start", "b", 1), ("a", "a", 2), ("a", "b", 1), ("a", "conversion", 1),
                            ("a", "null", 1), ("b", "conversion", 1), ("b", "null", 1)], 5)
    assert found == {"a": pytest.approx((3 / 4, 3)), "b": pytest.approx((1 / 2, 2))}


def test_a_loop_between_channels(spark):
    # From a: x = 1/2 + 1/2 * 1/2 * x, so P = 2/3; without a: 0; without b: 1/2.
    found = effects(spark, [("start", "a", 1), ("a", "b", 1), ("a", "conversion", 1), ("b", "a", 1), ("b", "null", 1)], 5)
    assert found == {"a": pytest.approx((1, 4)), "b": pytest.approx((1 / 4, 1))}


def test_long_journeys_and_none_that_convert(spark):
    # One move in 100,000 ends a journey, so paths are very long.
    n = 100_000
    long = effects(spark, [("start", "a", 1), ("a", "b", n - 1), ("a", "conversion", 1), ("b", "a", n - 1), ("b", "null", 1)], 1)
    # From b only a leads on: x(a) = 1/n + q * q * x(a), with q = 1 - 1/n; without b: 1/n.
    q = 1 - 1 / n
    reach = 1 / n / (1 - q * q)
    without_b = 1 - 1 / n / reach
    assert long["b"][0] == pytest.approx(without_b) and long["a"][0] == pytest.approx(1)
    assert effects(spark, [("start", "a", 2), ("a", "null", 2)], 0) == {}
    assert effects(spark, [], 0) == {}
