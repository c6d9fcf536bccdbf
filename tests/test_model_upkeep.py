"""Late files, changed sources, refused inputs, time zones and sales over the written model."""

import datetime as dt
import os
import shutil
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import SHOP_TABLES, assert_same_rows
from tidymart.functions.times import micros_between, parse_utc_text, seconds_between
from tidymart.operators.brands import brands_in_names
from tidymart.plans import build, cleaning, model_sales, normalization, sessions
from tidymart.streaming.clean_events import start_clean_events
from tidymart.streaming.purchase_sessions import read_purchase_sessions, start_purchase_sessions


@pytest.fixture()
def raw_copy(small_dir):
    data = tempfile.mkdtemp(prefix="raw-copy-")
    for t in SHOP_TABLES:
        shutil.copyfile(os.path.join(small_dir, f"{t}.parquet"), os.path.join(data, f"{t}.parquet"))
    return data


def test_streams_read_files_that_are_old_on_arrival(spark, small_dir):
    events = pq.read_table(os.path.join(small_dir, "web_events.parquet"))
    source, out = tempfile.mkdtemp(prefix="late-"), tempfile.mkdtemp(prefix="late-out-")
    half = events.num_rows // 2
    for name, part, age_days in (("a", events.slice(0, half), 0), ("b", events.slice(half), 30)):
        path = os.path.join(source, f"{name}.parquet")
        pq.write_table(part, path)
        os.utime(path, (time.time() - age_days * 86400,) * 2)
        start_clean_events(spark, source, os.path.join(small_dir, "postal_lookup.parquet"), f"{out}/events", f"{out}/c1").awaitTermination()
        start_purchase_sessions(spark, source, f"{out}/log", f"{out}/c2").awaitTermination()
    assert spark.read.parquet(f"{out}/events").count() == events.num_rows
    expected = sessions.purchase_sessions_job(spark, small_dir)
    assert_same_rows(read_purchase_sessions(spark, f"{out}/log").collect(), expected.collect())


def test_dimensions_follow_a_changed_source(spark, raw_copy):
    normalization.encode_products_job(spark, raw_copy)
    path = os.path.join(raw_copy, "products.parquet")
    products = pq.read_table(path)
    brands = ["Quite New Brand", *products.column("brand").to_pylist()[1:]]
    pq.write_table(products.set_column(products.schema.get_field_index("brand"), "brand", pa.array(brands)), path)
    spark.catalog.refreshByPath(path)
    dimension = normalization.brand_dimension_job(spark, raw_copy)
    assert dimension.where("name = 'Quite New Brand'").count() == 1
    assert normalization.encode_products_job(spark, raw_copy).where("brand_id is null").count() == 0


def test_collapsed_order_items_are_refused(spark, raw_copy):
    path = os.path.join(raw_copy, "order_items.parquet")
    items = pq.read_table(path)
    pq.write_table(items.append_column("quantity", pa.array([5] * items.num_rows)), path)
    out = os.path.join(tempfile.mkdtemp(prefix="refused-"), "out")
    for job in (
        lambda: normalization.collapse_duplicate_order_items_job(spark, raw_copy),
        lambda: normalization.normalize_shop_tables_job(spark, raw_copy, out),
        lambda: build.build_shop_model_job(spark, raw_copy, out),
    ):
        with pytest.raises(ValueError, match="quantity"):
            job()
    assert not os.path.exists(out)


def test_durations_ignore_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        day = "2024-03-10 "  # clocks go forward at 02:00 in New York
        rows = spark.createDataFrame([(day + a, day + b) for a, b in (("01:59:00", "02:30:00"), ("02:59:00", "03:01:00"), ("03:00:01.5", "03:00:00"))], "a string, b string")
        times = rows.select(parse_utc_text("a").alias("a"), parse_utc_text("b").alias("b"))
        found = times.select(seconds_between("a", "b"), micros_between("a", "b")).collect()
        assert [tuple(r) for r in found] == [(1860, 1_860_000_000), (120, 120_000_000), (-1, -1_500_000)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_brands_at_the_start_of_names(spark):
    rows = [(1, "x", " Acme "), (2, "x", "acme bold new co"), (3, "ACME Bold New Co shirt", None), (4, "Acme", None), (5, "Acmeist", None), (6, None, None), (7, "x", " ")]
    found = brands_in_names(spark.createDataFrame(rows, "id long, name string, brand string")).collect()
    assert {tuple(r) for r in found} == {(3, "ACME Bold New Co"), (4, "Acme")}


def test_inferred_brands_reach_the_written_model(spark, small_dir):
    missing = spark.read.parquet(os.path.join(small_dir, "products.parquet")).where("brand is null")
    first = missing.agg(F.min("id")).first()[0]
    out = os.path.join(tempfile.mkdtemp(prefix="brands-"), "out")
    rows = build.build_model_with_inferred_brands_job(spark, small_dir, {first: "Given Brand"}, out).collect()
    names = {r.id: r.name for r in spark.read.parquet(f"{out}/model/brands").collect()}
    assert len(rows) == missing.count()
    assert all(names[r.brand_id].strip().lower() == r.brand.strip().lower() for r in rows)
    assert next(r for r in rows if r.id == first).origin == "override"


def test_model_sales_on_a_small_example(spark):
    at = dt.datetime(2024, 5, 17, 9)
    model = {
        "products": spark.createDataFrame([(1, 10.0), (2, 2.5)], "id long, retail_price double"),
        "order_items": spark.createDataFrame([(1, 1, 2), (1, 2, 1), (2, 2, 4), (3, 1, 9), (4, 99, 1), (5, 1, 1)], "order_id long, product_id long, quantity long"),
        "shop_orders": spark.createDataFrame([(1, 7, "Complete", at), (2, 8, "Returned", at), (3, 7, "Cancelled", at), (4, 404, "Shipped", at)], "id long, user_id long, status string, created_at timestamp_ntz"),
        "shop_users": spark.createDataFrame([(7, 1, "US", "Ohio"), (8, 2, "US", None)], "id long, traffic_source_id long, country string, state string"),
        "traffic_sources": spark.createDataFrame([(1, "Search"), (2, "Email")], "id long, name string"),
    }
    month = dt.date(2024, 5, 1)
    expected = [(1, "Search", month, 3, 22.5), (2, "Email", month, 4, 10.0), (None, None, month, 1, 0.0)]
    assert_same_rows(model_sales.sales_by_traffic_source(model).collect(), expected)
    raw = spark.createDataFrame([("US", "Ohio", 1, 3, 22.5), ("US", None, 1, 5, 10.0), ("DE", "X", 1, 1, 1.0)], "country string, state string, orders long, units long, revenue double")
    found = {(r.country, r.state): r.matches for r in model_sales.compare_regional_sales(raw, model).collect()}
    assert found == {("US", "Ohio"): True, ("US", None): False, ("DE", "X"): False, (None, None): False}


def test_model_sales_equal_raw_sales(spark, small_dir):
    found = model_sales.reconcile_model_sales_job(spark, small_dir)
    assert found.count() > 0 and found.where("not matches").count() == 0


def test_cleaned_times_need_the_whole_format(spark):
    rows = spark.createDataFrame([("2023 UTC",), ("2023-01-02 03:04:05+09:00 UTC",), ("2023-01-02 03:04:05.5 UTC",)], "t string")
    assert [r[0] is None for r in rows.select(parse_utc_text("t", strict=False)).collect()] == [True, True, False]
