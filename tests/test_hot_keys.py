"""The width of the chunks that split customers, and the timeline fallback, change no result."""

import os

import pytest

from waypoint.plans import attribution as attr
from waypoint.plans.activity import canonical
from waypoint.plans.project import Project


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def pair(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    # One chunk for each customer's whole history, and one for each microsecond.
    return Project(spark, root, chunk_span=10 ** 18), Project(spark, root, chunk_span=1)


def test_stream_and_credit_equal_with_forced_chunks(pair):
    plain, chunked = pair
    assert _rows(plain.stream) == _rows(chunked.stream)
    assert _rows(plain.linear) == _rows(chunked.linear)
    assert _rows(plain.last_touch) == _rows(chunked.last_touch)
    assert _rows(plain.first_touch) == _rows(chunked.first_touch)


def test_timeline_fallback_equals_stream_counts(pair):
    plain, _ = pair
    fallback = attr.Journeys(canonical(plain.activities), inclusive=True, chunk_span=3_600_000_000)
    assert _rows(attr.position_based(fallback)) == _rows(plain.position_based)
    assert _rows(attr.first_touch(fallback)) == _rows(plain.first_touch)
    cols = ["conversion_id", "n_before", "n_upto"]
    assert _rows(fallback.conversions.select(*cols)) == _rows(plain.journeys.conversions.select(*cols))
