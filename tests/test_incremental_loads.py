"""Later loads end with the tables of a full load, and readers never see half of one."""

from __future__ import annotations

import os
import random
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tests.test_plans import plan
from tidymart.operators import lookups
from tidymart.operators.asof import latest_before
from tidymart.operators.upserts import compare_versions
from tidymart.plans import cities, cleaning, normalization, sessions, upkeep
from tidymart.sources.sinks import IncompleteTables, read_tables, write_tables
from tidymart.sources.tables import load_postal_lookup, load_table, table_path
from tidymart.sources.versions import publish, published


def new_folder() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="loads-"), "store")


def failing(df):
    return df.select(F.raise_error(F.lit("made to fail by the test")).cast("long").alias("id"))


def test_half_written_versions_stay_unseen(spark):
    folder, one, two = new_folder(), spark.range(1), spark.range(2)
    assert published(spark, folder) == {}
    publish(spark, folder, {"a": one, "b": one})
    with pytest.raises(Exception, match="made to fail"):
        publish(spark, folder, {"a": two, "b": failing(two)})
    assert [df.count() for df in published(spark, folder).values()] == [1, 1]
    assert publish(spark, folder, {"b": two}) == 2
    assert {n: df.count() for n, df in published(spark, folder).items()} == {"a": 1, "b": 2}
    assert published(spark, folder, 1)["b"].count() == 1


def test_added_rows_leave_written_ones_alone(spark):
    folder, rows = new_folder(), spark.range(3)
    publish(spark, folder, {"a": rows, "b": rows})
    files = set(published(spark, folder)["a"].inputFiles())
    with pytest.raises(Exception, match="made to fail"):
        publish(spark, folder, {}, {"a": rows, "b": failing(rows)})
    assert set(published(spark, folder)["a"].inputFiles()) == files
    publish(spark, folder, {"b": rows}, {"a": spark.range(3, 5), "new": rows})
    assert {n: sorted(r.id for r in df.collect()) for n, df in published(spark, folder).items()} == {"a": [0, 1, 2, 3, 4], "b": [0, 1, 2], "new": [0, 1, 2]}
    assert files < set(published(spark, folder)["a"].inputFiles())
    publish(spark, folder, {"a": spark.range(1)})
    assert published(spark, folder)["a"].count() == 1 and published(spark, folder, 2)["a"].count() == 5


def test_half_written_folders_are_refused(spark):
    folder = new_folder()
    with pytest.raises(Exception, match="made to fail"):
        write_tables({"a": spark.range(1), "b": failing(spark.range(1))}, folder)
    with pytest.raises(IncompleteTables):
        read_tables(spark, folder, ["a"])


def test_changes_between_versions(spark):
    old = spark.createDataFrame([(1, "a", 1.0), (2, None, 2.0), (3, "c", None), (4, "d", 4.0), (None, "e", 0.0)], "id long, name string, price double")
    new = spark.createDataFrame([(1, "a", 1.0 + 1e-12), (1, "a", 1.0), (2, "", 2.0), (3, "c", 3.0), (5, "d", 4.0), (None, "e", 0.0)], old.schema)
    assert tuple(compare_versions(old, new, ["id"]).first()) == (6, 1, 1, 2)


def test_order_load_ends_like_a_full_one_and_repeats(spark, small_dir):
    folder = new_folder()
    upkeep.incremental_order_load_job(spark, small_dir, out_dir=folder)
    model = published(spark, folder)
    raw = {n: load_table(spark, small_dir, n) for n in ("shop_users", "shop_orders", "order_items")}
    lookup = load_postal_lookup(spark, table_path(small_dir, "postal_lookup"), named=False)
    full = {"shop_orders": cleaning.clean_orders(raw["shop_orders"]).drop("num_of_item"), "order_items": normalization.collapse_order_items(raw["order_items"])}
    for name, df in full.items():
        assert_same_rows(model[name].select(df.columns).collect(), df.collect())
    assert model["shop_users"].count() == raw["shop_users"].count() and model["shop_users"].where("traffic_source_id is null").count() == 0
    upkeep.load_order_batch(spark, folder, *raw.values(), lookup)  # all rows again, old and new
    for name, df in published(spark, folder).items():
        assert_same_rows(df.collect(), model[name].collect())


def test_session_load_ends_like_a_full_one_and_repeats(spark, small_dir):
    folder, events = new_folder(), sessions.timed_events(spark, small_dir)
    upkeep.incremental_session_load_job(spark, small_dir, out_dir=folder)
    expected = sessions.purchase_sessions_job(spark, small_dir).collect()
    assert_same_rows(published(spark, folder)[upkeep.SESSION_TABLE].collect(), expected)
    assert upkeep.load_session_batch(spark, folder, events.where("id % 3 = 0")).count() == 0
    assert_same_rows(published(spark, folder)[upkeep.SESSION_TABLE].collect(), expected)


def test_product_load_keeps_ids_and_repeats(spark):
    # Products made up for the test.
    schema = "id long, cost double, category string, name string, brand string, retail_price double, department string"
    first = [(1, 1.0, "Hats", "Cap", "Zed", 2.0, "Men"), (2, 1.0, "Hats", None, "Abe", 3.0, "Men"), (3, 1.0, "Socks", "Sock", None, 2.0, "Men")]
    later = [first[0], (2, 1.0, "Hats", None, "Bea", 3.0, "Men"), (4, None, "Belts", "Belt", "zed ", 4.0, "Women")]
    folder = new_folder()
    assert [r.change for r in upkeep.load_products(spark, folder, spark.createDataFrame(first, schema)).collect()] == ["added"] * 3
    found = upkeep.load_products(spark, folder, spark.createDataFrame(later, schema)).orderBy("id").collect()
    # Brands were Abe, Unbranded and Zed; Bea comes next, and "zed " is Zed.
    assert [tuple(r) for r in found] == [(2, "updated", "Unnamed", 3.0, 1, 4, 1), (4, "added", "Belt", 4.0, 3, 3, 2)]
    assert sorted(r.id for r in published(spark, folder)["products"].collect()) == [1, 2, 3, 4]
    assert upkeep.load_products(spark, folder, spark.createDataFrame(later, schema)).count() == 0


def test_profiles_of_a_year_loaded_again_are_replaced(spark, small_dir):
    folder = new_folder()
    orders = load_table(spark, small_dir, "shop_orders")
    for rows in (orders, orders.where("created_at like '2022%'")):
        upkeep.store_profiles(spark, folder, {"shop_orders": rows})
        last = upkeep.merged_profiles(spark, folder).where("column_name = 'id'").orderBy(F.desc("load_year")).first()
        assert last.rows == orders.count() and abs(last.approx_distinct_values - last.rows) <= 0.05 * last.rows


def test_latest_before_equals_brute_force(spark):
    rng, start = random.Random(8), datetime(2024, 1, 1)
    at = lambda: start + timedelta(hours=rng.randint(0, 60))
    states = [(rng.choice([1, 1, 1, 2, 3, None]), at(), f"s{i}") for i in range(300)]  # user 1 fills several ranges
    events = [(rng.choice([1, 1, 2, 4, None]), at(), i) for i in range(300)] + [(1, None, 300)]
    expected = []
    for user, time, event in events:
        found = [s for s in states if user is not None and time and s[0] == user and s[1] <= time]
        expected.append((event, min(found, key=lambda s: (-s[1].timestamp(), s[2]))[2] if found else None))
    frames = [spark.createDataFrame(rows, f"user long, at timestamp_ntz, {c}").repartition(4) for rows, c in ((events, "event long"), (states, "state string"))]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else few rows share one range
    try:
        found = latest_before(*frames, "user", "at", "state").select("event", "latest.state").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert_same_rows(found, expected)


def test_city_repair_shuffles_no_whole_table(spark, small_dir, monkeypatch):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with a postal file over Spark's limit
    try:
        text = plan(cleaning.clean_web_events_job(spark, small_dir))
        assert "Exchange hashpartitioning" not in text and "BroadcastHashJoin" in text, text
        expected = cleaning.clean_web_events_job(spark, small_dir).collect()
        monkeypatch.setattr(lookups, "BROADCAST_KEYS", 0)
        assert_same_rows(cleaning.clean_web_events_job(spark, small_dir).collect(), expected)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_inferred_cities_fill_only_unknown_ones(spark, small_dir):
    folder = new_folder()
    report = {(r.table_name, r.id): r.city for r in cities.infer_unknown_cities_job(spark, small_dir, folder).collect()}
    assert any(report.values()) and not all(report.values())
    cleaned = {"shop_users": cleaning.clean_users_job(spark, small_dir), "web_events": cleaning.clean_web_events_job(spark, small_dir)}
    for name, df in read_tables(spark, folder, cleaned).items():
        expected = [(r.id, (report.get((name, r.id)) or r.city) if r.city == "Unknown" else r.city) for r in cleaned[name].collect()]
        assert_same_rows(df.select("id", "city").collect(), expected)
