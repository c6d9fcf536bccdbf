"""Members of dimensions, and that finding them doesn't sort whole tables."""

from tidymart.operators.dimensions import dimension_members, staged_members


def first_aggregate(df) -> str:
    """The aggregate that meets the input rows, the last one in the printed plan."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return [line for line in plan.splitlines() if "Aggregate" in line][-1]


def test_input_rows_are_hashed_not_sorted(spark):
    rows = spark.createDataFrame([("d", 1, "Ab "), ("d", 0, "ab"), ("d", 1, "AB"), ("d", 2, "c"), ("e", 0, None)], "dimension string, stage int, value string")
    staged, plain = staged_members(rows), dimension_members(rows, "value")
    assert "HashAggregate" in first_aggregate(staged) and "HashAggregate" in first_aggregate(plain)
    assert sorted((r.dimension, r.order.stage, r.order.key, r.name) for r in staged.collect()) == [("d", 0, "ab", "ab"), ("d", 2, "c", "c")]
    assert sorted(map(tuple, plain.collect())) == [("ab", "AB"), ("c", "c")]
