"""Rows have equal digests exactly when all their columns are equal, nested ones included."""

from tests.rawrows import event, frame, param
from waypoint.plans.raw_reports import duplicate_rows, with_digest


def test_digest_tells_apart_what_differs_and_nothing_else(spark):
    row = event("a", 0, "form_submit", params=[param("value", double=0.0), param("source", "x")], value=0.0)
    same = [row, row | {"event_value_in_usd": -0.0, "event_params": [param("value", double=-0.0), param("source", "x")]}]
    other = [row | change for change in (
        {"event_value_in_usd": None}, {"event_params": None}, {"event_params": []},
        {"event_params": [param("source", "x"), param("value", double=0.0)]},
        {"event_params": [param("value", double=0.0), param("source", None)]},
        {"collected_traffic_source": {"manual_source": None, "manual_medium": None, "manual_campaign_name": None, "gclid": None}},
        {"session_traffic_source_last_click": {"source": "x", "medium": None, "campaign": None}},
        {"session_traffic_source_last_click": {"source": None, "medium": "x", "campaign": None}})]
    digests = [bytes(r.row_digest) for r in with_digest(frame(spark, same + other)).collect()]
    assert digests[0] == digests[1] and len(set(digests)) == 1 + len(other)
    assert [tuple(r)[1:] for r in duplicate_rows(frame(spark, same + other)).collect()] == [(10, 9, 1)]


def test_only_digests_are_shuffled_to_find_repeats(spark):
    plan = duplicate_rows(frame(spark, [event("a", 0, "page_view")]))._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("event_params" in line for line in shuffles)
