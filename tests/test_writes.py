"""Jobs that write: gates, new locations, reruns and the final model's laws."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import SHOP_TABLES, assert_same_rows
from tidymart.plans import build, cleaning, normalization
from tidymart.plans.model import CLEANED_TABLES, DIMENSION_TABLES, FINAL_TABLES
from tidymart.sources.sinks import ChecksFailed


@pytest.fixture(scope="module")
def model_dir(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="model-test-"), "run")
    build.build_shop_model_job(spark, small_dir, out)
    return out


def test_bad_timestamp_writes_nothing(spark, small_dir):
    data = tempfile.mkdtemp(prefix="bad-ts-")
    for t in SHOP_TABLES:
        shutil.copyfile(os.path.join(small_dir, f"{t}.parquet"), os.path.join(data, f"{t}.parquet"))
    orders = pq.read_table(os.path.join(small_dir, "shop_orders.parquet"))
    # A made-up malformed time for the test: the first order's shipped_at becomes junk text.
    shipped = orders.column("shipped_at").to_pylist()
    shipped[0] = "not a time UTC"
    orders = orders.set_column(orders.schema.get_field_index("shipped_at"), "shipped_at", pa.array(shipped, pa.string()))
    pq.write_table(orders, os.path.join(data, "shop_orders.parquet"))
    out = os.path.join(tempfile.mkdtemp(prefix="bad-ts-out-"), "cleaned")
    with pytest.raises(ChecksFailed):
        cleaning.clean_shop_tables_job(spark, data, out)
    assert not os.path.exists(out)


def test_cleaning_rows_in_equal_rows_out_and_rerun_is_identical(spark, small_dir):
    a = os.path.join(tempfile.mkdtemp(), "a")
    b = os.path.join(tempfile.mkdtemp(), "b")
    summary = cleaning.clean_shop_tables_job(spark, small_dir, a).collect()
    assert len(summary) == 7 and all(r.rows_in == r.rows_out for r in summary)
    cleaning.write_cleaned_layer(spark, small_dir, b)
    for t in CLEANED_TABLES:
        assert_same_rows(spark.read.parquet(f"{a}/{t}").collect(), spark.read.parquet(f"{b}/{t}").collect())


def test_model_has_13_tables_and_dimension_keys_hold(spark, model_dir):
    model = os.path.join(model_dir, "model")
    for t in FINAL_TABLES:
        assert os.path.isdir(os.path.join(model, t)), t
    keys = spark.read.parquet(os.path.join(model, "_foreign_key_report")).collect()
    assert len(keys) == 12
    assert all(r.passed for r in keys if r.parent_table in DIMENSION_TABLES)
    constraints = spark.read.parquet(os.path.join(model, "_dimension_constraints")).collect()
    assert {r.table_name for r in constraints} == set(DIMENSION_TABLES)
    assert all(r.duplicate_ids == 0 and r.null_ids == 0 and r.null_names == 0 for r in constraints)
    items = spark.read.parquet(os.path.join(model, "order_items"))
    assert "inventory_item_id" not in items.columns and "inventory_items" not in os.listdir(model)
    raw_items = spark.read.parquet(os.path.join(model_dir, "cleaned", "order_items")).count()
    assert items.agg(F.sum("quantity")).first()[0] == raw_items
    assert items.groupBy("order_id", "product_id").count().where("count > 1").count() == 0


def test_audit_report_figures(spark, model_dir):
    report = {(r.step, r.measure): r.value for r in spark.read.parquet(os.path.join(model_dir, "model", "_audit_report")).collect()}
    total = report[("unsold_inventory_counts", "werent_sold_in_total")]
    ordered = report[("unsold_inventory_counts", "werent_sold_but_were_ordered_in_total")]
    shipped = report[("unsold_inventory_counts", "werent_sold_but_were_ordered_and_shipped_in_total")]
    assert total >= ordered >= shipped
    assert report[("sold_at_inconsistency_pct", "pct_of_wrong_data")] == pytest.approx(100 * shipped / ordered)
    assert ("order_item_count_mismatches", "mismatched_orders") in report


def same(x, y):
    return F.rtrim(F.lower(x)) == F.rtrim(F.lower(y))


def test_round_trip_restores_text(spark, small_dir):
    details = normalization.order_items_with_details_job(spark, small_dir)
    products = cleaning.clean_products_job(spark, small_dir).select(
        F.col("id").alias("product_id"), F.col("category").alias("c"), F.col("brand").alias("b"), F.col("department").alias("d")
    )
    joined = details.join(products, "product_id", "inner")
    bad = joined.where(~(same("category", "c") & same("brand", "b") & same("department", "d"))).count()
    assert bad == 0
    assert details.count() == normalization.collapse_duplicate_order_items_job(spark, small_dir).count()


def test_refuses_collapsed_order_items(spark, small_dir):
    items = normalization.collapse_duplicate_order_items_job(spark, small_dir)
    with pytest.raises(ValueError):
        normalization.collapse_order_items(items)


def test_incremental_load_keeps_ids_and_is_repeatable(spark, small_dir):
    from tidymart.functions.times import parse_utc_text
    from tidymart.sources.tables import load_postal_lookup, load_table, table_path
    from tidymart.sources.versions import published
    from tidymart.streaming import incremental

    model = os.path.join(tempfile.mkdtemp(prefix="incr-"), "model")
    events = load_table(spark, small_dir, "web_events")
    users = load_table(spark, small_dir, "shop_users")
    lookup = load_postal_lookup(spark, table_path(small_dir, "postal_lookup"), named=False)
    early = parse_utc_text("created_at") < F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")
    incremental.build_event_model(spark, users, events.where(early), lookup, model)
    before = {tuple(r) for r in incremental.dimension_members(spark, model).collect()}
    incremental.load_event_batch(spark, model, events.where(~early), lookup)
    after = {tuple(r) for r in incremental.dimension_members(spark, model).collect()}
    assert before <= after
    for dim in ("browsers", "traffic_sources", "event_types"):
        ids = sorted(r[1] for r in after if r[0] == dim)
        assert ids == list(range(1, len(ids) + 1))
    incremental.load_event_batch(spark, model, events.where(~early), lookup)
    again = {tuple(r) for r in incremental.dimension_members(spark, model).collect()}
    assert again == after
    assert published(spark, model)["web_events"].count() == events.count()
    assert published(spark, model, 1)["web_events"].count() == events.where(early).count()


def test_command_line_clean(spark, small_dir, capsys):
    from tidymart.__main__ import main

    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "cleaned")
    assert main(["clean", "--data", small_dir, "--out", out]) == 0
    assert "web_events" in capsys.readouterr().out
    assert sorted(os.listdir(out)) == sorted(["_complete", "_foreign_key_report", *CLEANED_TABLES])
