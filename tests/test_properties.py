"""Randomized laws of the duplicate operators against a brute-force computation."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidymart.operators.duplicates import collapse_duplicates, find_duplicates

lines = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(1, 4)), st.one_of(st.none(), st.integers(1, 3))),
    min_size=1,
    max_size=60,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=lines)
def test_collapse_and_listing_match_brute_force(spark, pairs):
    rows = [(i * 7 % 101 + i * 1000, o, p) for i, (o, p) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "id long, order_id long, product_id long").repartition(3)
    groups = defaultdict(list)
    for rid, o, p in rows:
        groups[(o, p)].append(rid)
    collapsed = {(r.order_id, r.product_id): (r.id, r.quantity) for r in collapse_duplicates(df, ["order_id", "product_id"]).collect()}
    assert collapsed == {k: (min(v), len(v)) for k, v in groups.items()}
    listed = {(r.id, r.row_num) for r in find_duplicates(df, ["order_id", "product_id"]).collect()}
    expected = {(rid, n) for v in groups.values() for n, rid in enumerate(sorted(v), 1) if n > 1}
    assert listed == expected
    assert sum(q for _, q in collapsed.values()) == len(rows)
