"""Physical plans: built-in expressions only, one shuffle where one suffices, lookups broadcast,
filters pushed to the scan, and results independent of partitioning."""

from __future__ import annotations

import contextlib
import io

import pytest

from tests.conftest import assert_same_rows
from tidymart.operators.audits import check_primary_key
from tidymart.operators.sessions import purchase_sessions
from tidymart.plans import audits, cleaning, normalization, sales, sessions
from tidymart.sources.tables import load_postal_lookup, load_table, table_path

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    """The physical plan text as ``explain`` prints it."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize(
    "job",
    [
        lambda spark, data: cleaning.clean_products(load_table(spark, data, "products")),
        cleaning.clean_users_job,
        cleaning.clean_web_events_job,
        audits.check_foreign_keys_job,
        audits.profile_raw_columns_job,
        sales.regional_sales_job,
        lambda spark, data: purchase_sessions(sessions.timed_events(spark, data)),
        lambda spark, data: normalization.collapse_order_items(load_table(spark, data, "order_items")),
    ],
)
def test_no_python_evaluation(spark, small_dir, job):
    text = plan(job(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES), text


def test_collapse_is_one_shuffle(spark, small_dir):
    text = plan(normalization.collapse_order_items(load_table(spark, small_dir, "order_items")))
    assert text.count("Exchange hashpartitioning") == 1, text


def test_event_repair_reads_the_events_once(spark, small_dir):
    text = plan(cleaning.clean_web_events_job(spark, small_dir))
    assert text.count("web_events.parquet") == 1, text


def test_key_check_shuffles_no_whole_rows(spark, small_dir):
    text = plan(check_primary_key(load_table(spark, small_dir, "web_events")))
    exchanges = [line for line in text.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and text.count("web_events.parquet") == 1 and not any("uri" in line for line in exchanges), text


def test_city_lookup_is_broadcast(spark, small_dir):
    df = cleaning.clean_users_job(spark, small_dir)
    text = plan(df)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text, text


def test_lookup_filter_reaches_scan(spark, small_dir):
    df = audits.inventory_for_product_job(spark, small_dir)
    text = plan(df)
    assert "PushedFilters: [IsNotNull(product_id), EqualTo(product_id," in text, text


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    lookup = load_postal_lookup(spark, table_path(small_dir, "postal_lookup"), named=False)
    events = load_table(spark, small_dir, "web_events")
    a = cleaning.clean_web_events(events, lookup).collect()
    b = cleaning.clean_web_events(events.repartition(13, "id"), lookup.repartition(3)).collect()
    assert_same_rows(a, b)


def test_products_cleaning_is_idempotent(spark, small_dir):
    once = cleaning.clean_products_job(spark, small_dir)
    twice = cleaning.clean_products(once)
    assert_same_rows(once.collect(), twice.collect())
