"""The first event and last purchase of each session, taken without sorting the events."""

from datetime import datetime

from tidymart.operators.sessions import session_parts

_EVENTS = "user_id long, session_id string, sequence_number long, created_at timestamp_ntz, event_type string, traffic_source string"


def test_session_parts_do_not_sort_events(spark):
    events = spark.createDataFrame([], _EVENTS)
    plan = session_parts(events)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Sort" not in plan


def test_session_parts_order_numbers_then_times_with_missing_ones_first(spark):
    low, high = datetime(1, 1, 1), datetime(9999, 12, 31, 23, 59, 59, 999999)
    rows = [
        (1, "a", 3, datetime(2024, 1, 1, 2, 3, 4, 5), "home", "Email"),
        (1, "a", 3, datetime(2024, 1, 1, 2, 3, 4, 4), "purchase", "Search"),
        (1, "a", 9, low, "purchase", None),
        (1, "a", 9, high, "Purchase", None),
        (None, "b", None, low, "home", None),
        (None, "b", 2**63 - 1, None, "purchase", "Email"),
        (None, "b", -(2**63), high, "purchase", "Email"),
        (2, "c", 5, None, None, None),
        (2, "c", 5, high, "cart", "Email"),
    ]
    parts = session_parts(spark.createDataFrame(rows, _EVENTS), source="traffic_source")
    found = {r.session_id: (tuple(r.first), r.last_purchase and tuple(r.last_purchase), r.first_source.v) for r in parts.collect()}
    assert found == {
        "a": ((3, datetime(2024, 1, 1, 2, 3, 4, 4)), (9, high), "Email"),
        "b": ((None, low), (2**63 - 1, None), None),
        "c": ((5, None), None, "Email"),
    }
