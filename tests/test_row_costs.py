"""Steps over whole tables do their costly work once per row."""

import re

from tidymart.functions.times import parse_utc_text
from tidymart.operators.audits import Relationship, check_foreign_keys
from tidymart.operators.upserts import compare_versions
from tidymart.plans.sales import regional_sales_job


def _plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def test_a_time_is_parsed_once(spark):
    plan = _plan(spark.createDataFrame([("2024-01-01 00:00:00 UTC",)], "t string").repartition(2).select(parse_utc_text("t").alias("t")))
    assert plan.count("RLIKE") == 1


def test_versions_are_compared_without_sorting_copies_away(spark):
    old = spark.createDataFrame([(1, "a", 1.0), (1, "a", 1.0), (2, "b", None), (3, "c", 3.0)], "id long, name string, price double")
    new = spark.createDataFrame([(1, "a", 1.0 + 1e-12), (2, "b", 2.0), (4, None, None), (4, None, None)], "id long, name string, price double")
    changes = compare_versions(old, new, ["id"])
    assert "SortAggregate" not in _plan(changes)
    assert tuple(changes.first()) == (4, 1, 1, 1)


def test_keys_are_checked_without_sorting_them(spark):
    parents = spark.createDataFrame([(1,), (2,), (2,), (3,), (None,)], "id long")
    children = spark.createDataFrame([(1, 2), (1, 9), (7, 9), (None, 3), (8, None), (7, 2)], "a long, b long")
    links = [Relationship("children", "a", "parents"), Relationship("children", "b", "parents")]
    report = check_foreign_keys({"parents": parents, "children": children}, links)
    assert len(re.findall(r"\w+Join ", _plan(report))) == 1  # with the names of the relationships
    assert [tuple(r)[4:] for r in report.collect()] == [(5, 3, 2, False), (5, 2, 1, False)]


def test_sales_are_reduced_to_one_row_per_order_before_the_orders_are_joined(spark, tmp_path):
    tables = {
        "order_items": ([(1, 5), (1, 5), (1, 6), (2, 5), (3, 404), (4, 5), (None, 5), (9, 5)], "order_id long, product_id long"),
        "shop_orders": ([(1, 7, "Complete"), (2, 7, "Shipped"), (2, 7, "Shipped"), (3, None, "Shipped"), (4, 7, "Cancelled")], "id long, user_id long, status string"),
        "shop_users": ([(7, "US", "Ohio")], "id long, country string, state string"),
        "products": ([(5, 2.5), (6, None)], "id long, retail_price double"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    sales = regional_sales_job(spark, str(tmp_path))
    after_orders = sales._jdf.queryExecution().optimizedPlan().toString().split("Join Inner")[0]
    assert after_orders.count("Aggregate [") == 2  # per user, then per region
    assert {tuple(r) for r in sales.collect()} == {("US", "Ohio", 2, 5, 10.0), (None, None, 1, 1, 0.0)}
