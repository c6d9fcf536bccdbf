"""Queries without reference SQL, checked against brute force or held-out data."""

from __future__ import annotations

import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidymart.operators.brands import infer_brands, learn_brand_rules
from tidymart.plans import audits, sessions
from tidymart.sources.tables import load_table

PATTERN = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})? UTC$")


def brute_force_profile(data_dir: str) -> dict:
    out = {}
    for t in audits.PROFILED_TABLES:
        df = pd.read_parquet(os.path.join(data_dir, f"{t}.parquet"))
        for c in df.columns:
            col = df[c]
            present = col.dropna()
            is_text = col.dtype == object
            out[(t, c)] = (
                len(df),
                int(col.isna().sum()),
                int(sum("null" in v.lower() for v in present)) if is_text else 0,
                int(sum(bool(PATTERN.match(v)) for v in present)) if is_text else 0,
                int(present.nunique()),
            )
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_profile_matches_brute_force(spark, test_data_root, folder):
    data_dir = os.path.join(test_data_root, folder)
    expected = brute_force_profile(data_dir)
    got = audits.profile_raw_columns_job(spark, data_dir).collect()
    assert len(got) == len(expected)
    for r in got:
        assert (r.rows, r.nulls, r.sentinels, r.text_timestamps, r.distinct_values) == expected[(r.table_name, r.column_name)], r
    types = {(r.table_name, r.column_name): r.data_type for r in got}
    assert types[("products", "id")] == "bigint" and types[("products", "cost")] == "double"
    assert types[("web_events", "created_at")] == "string"


def test_approx_profile_within_bounds(spark, medium_dir):
    exact = {(r.table_name, r.column_name): r for r in audits.profile_raw_columns_job(spark, medium_dir).collect()}
    approx = audits.approx_profile_columns_job(spark, medium_dir).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r.table_name, r.column_name)]
        assert (r.rows, r.nulls, r.sentinels, r.text_timestamps) == (e.rows, e.nulls, e.sentinels, e.text_timestamps)
        if e.distinct_values <= 100:
            assert r.approx_distinct_values == e.distinct_values, r
        else:
            assert abs(r.approx_distinct_values - e.distinct_values) <= 0.05 * e.distinct_values, r


def test_quantiles_rank_error(spark, medium_dir):
    q = sessions.time_to_purchase_quantiles_job(spark, medium_dir).first()
    values = sorted(r.time_taken for r in sessions.purchase_sessions_job(spark, medium_dir).select("time_taken").collect())
    n = len(values)
    assert q.sessions == n and q.p50 <= q.p90 <= q.p99
    for p, v in ((0.5, q.p50), (0.9, q.p90), (0.99, q.p99)):
        assert v in values
        assert sum(x < v for x in values) <= (p + 0.01) * n
        assert sum(x <= v for x in values) >= (p - 0.01) * n


def test_brand_inference_held_out_accuracy(spark, medium_dir):
    products = load_table(spark, medium_dir, "products").where(F.col("brand").isNotNull())
    held = F.abs(F.xxhash64("id")) % 5 == 0
    train = products.withColumn("brand", F.when(held, F.lit(None)).otherwise(F.col("brand")))
    guesses = infer_brands(train, learn_brand_rules(train)).join(
        products.select("id", F.col("brand").alias("truth")), "id"
    )
    rows = guesses.collect()
    assert rows, "no held-out products"
    answered = [r for r in rows if r.inferred_brand is not None]
    coverage = len(answered) / len(rows)
    accuracy = sum(r.inferred_brand.strip().lower() == r.truth.strip().lower() for r in answered) / max(len(answered), 1)
    assert coverage >= 0.5 and accuracy >= 0.8, (coverage, accuracy)


def test_event_type_reach_counts_copies_once(spark, small_dir):
    events = load_table(spark, small_dir, "web_events")
    doubled = events.unionByName(events)
    a = sorted(tuple(r) for r in sessions.event_type_reach_job(spark, small_dir).collect())
    b = sorted(
        tuple(r)
        for r in doubled.groupBy("event_type")
        .agg(F.count_distinct("id"), F.count_distinct("session_id"), F.count_distinct("user_id"))
        .collect()
    )
    assert a == b
