"""Hand-built tables for the semantic decisions: rates, overrides, lookups, sentinels,
dimensions, timestamps, duplicates, extension, funnels, percentages, sessions and keys."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tidymart.operators import aggregates, audits, dimensions, duplicates, lookups, repair, sessions
from tidymart.operators.audits import Relationship


def srt(items):
    """Sort rows that may hold nulls: nulls first, then by text form."""
    return sorted((tuple(r) for r in items), key=lambda r: [(v is not None, str(v)) for v in r])


def rows(df, *cols):
    return srt((df.select(*cols) if cols else df).collect())


def test_rate_uses_all_retail_over_present_costs(spark):
    df = spark.createDataFrame([(1, 10.0, 5.0), (2, 30.0, 15.0), (3, 20.0, None)], "id long, retail double, cost double")
    assert repair.ratio_of_sums(df, "retail", "cost").first().rate == pytest.approx(3.0)
    assert repair.ratio_of_sums(df, "retail", "cost", paired=True).first().rate == pytest.approx(2.0)
    filled = dict(rows(repair.impute_by_ratio(df, "cost", "retail"), "id", "cost"))
    assert filled == {1: 5.0, 2: 15.0, 3: pytest.approx(20 / 3)}
    paired = dict(rows(repair.impute_by_ratio(df, "cost", "retail", paired=True), "id", "cost"))
    assert paired[3] == pytest.approx(10.0)


@pytest.mark.parametrize("costs", [[None, None], [0.0, None]])
def test_no_rate_leaves_costs_null(spark, costs):
    df = spark.createDataFrame([(1, 10.0, costs[0]), (2, 20.0, costs[1])], "id long, retail double, cost double")
    out = dict(rows(repair.impute_by_ratio(df, "cost", "retail"), "id", "cost"))
    assert out[2] is None and out[1] == costs[0]


def test_overrides_keep_existing_brand_and_apostrophes(spark):
    df = spark.createDataFrame([(1, "Acme"), (2, None), (3, None)], "id long, brand string")
    out = dict(rows(repair.fill_by_overrides(df, "brand", "id", {1: "Other", 2: "O'Neill"}, "Unbranded"), "id", "brand"))
    assert out == {1: "Acme", 2: "O'Neill", 3: "Unbranded"}
    table = spark.createDataFrame([(2, "O'Neill"), (2, "Zed")], "k long, v string")
    out = dict(rows(repair.fill_by_overrides(df, "brand", "id", table, "Unbranded"), "id", "brand"))
    assert out == {1: "Acme", 2: "O'Neill", 3: "Unbranded"}


def test_city_lookup_country_ambiguity_and_no_match(spark):
    users = spark.createDataFrame(
        [(1, "null", "01000", "Spain"), (2, "NULL", "02000", "Germany"), (3, "null", "03000", "Spain"), (4, "null", "01000", "Japan")],
        "id long, city string, postal_code string, country string",
    )
    lookup = spark.createDataFrame(
        [("ES", "01000", "Madrid", "M"), ("DE", "01000", "Berlin", "B"), ("DE", "02000", "Zell", "B"),
         ("DE", "02000", "Aachen", "B"), ("DE", "02000", None, "B")],
        "column1 string, column2 string, column3 string, column4 string",
    )
    fixed = repair.replace_sentinel(lookups.repair_city_by_country(users, lookup), "city")
    assert dict(rows(fixed, "id", "city")) == {1: "Madrid", 2: "Aachen", 3: "Unknown", 4: "Unknown"}
    assert fixed.count() == 4


def test_city_lookup_by_state(spark):
    events = spark.createDataFrame(
        [(1, "null", "01000", "M"), (1, "null", "01000", "M"), (2, "ok", "01000", "M"), (3, "null", "01000", "X")],
        "id long, city string, postal_code string, state string",
    )
    lookup = spark.createDataFrame([("ES", "01000", "Madrid", "M")], "column1 string, column2 string, column3 string, column4 string")
    fixed = repair.replace_sentinel(lookups.repair_city_by_state(events, lookup), "city")
    assert rows(fixed, "id", "city") == [(1, "Madrid"), (1, "Madrid"), (2, "ok"), (3, "Unknown")]


def test_sentinel_substring_and_exact(spark):
    df = spark.createDataFrame([(1, "null"), (2, "NULL "), (3, "Annullo"), (4, None), (5, "Paris")], "id long, city string")
    sub = dict(rows(repair.replace_sentinel(df, "city"), "id", "city"))
    assert sub == {1: "Unknown", 2: "Unknown", 3: "Unknown", 4: None, 5: "Paris"}
    exact = dict(rows(repair.replace_sentinel(df, "city", match="exact"), "id", "city"))
    assert exact == {1: "Unknown", 2: "Unknown", 3: "Annullo", 4: None, 5: "Paris"}


def test_dimension_members_and_null(spark):
    df = spark.createDataFrame([("Acme",), ("ACME ",), (None,), (" acme",), ("Zed",)], "brand string")
    dim = dimensions.build_dimension(df, "brand")
    assert rows(dim) == [(1, " acme"), (2, "ACME "), (3, "Zed")]
    encoded = dimensions.encode_foreign_key(df, "brand", dim, "brand_id")
    assert rows(encoded, "brand", "brand_id") == srt([("Acme", 2), ("ACME ", 2), (None, None), (" acme", 1), ("Zed", 3)])


def test_dense_ids_across_many_partitions(spark):
    keys = spark.range(0, 5000, numPartitions=7).select(F.format_string("k%05d", "id").alias("k"))
    ids = dimensions.dense_ids(keys.repartition(11), "k")
    got = rows(ids, "k", "id")
    assert got == [(f"k{i:05d}", i + 1) for i in range(5000)]


def test_timestamps_strict_and_lenient(spark):
    df = spark.createDataFrame(
        [("2023-01-02 03:04:05 UTC",), ("2023-01-02 03:04:05.1234567 UTC",), (None,)], "t string"
    )
    got = [r.t for r in repair.parse_utc_timestamps(df, ["t"]).collect()]
    assert got == [dt.datetime(2023, 1, 2, 3, 4, 5), dt.datetime(2023, 1, 2, 3, 4, 5, 123456), None]
    bad = spark.createDataFrame([("",), ("2023-01-02 03:04:05 UTC",)], "t string")
    with pytest.raises(PySparkException):
        repair.parse_utc_timestamps(bad, ["t"]).collect()
    lenient = [r.t for r in repair.parse_utc_timestamps(bad, ["t"], strict=False).collect()]
    assert lenient[0] is None


def test_duplicates_keep_lowest_id_and_group_nulls(spark):
    df = spark.createDataFrame([(7, 1, 10), (3, 1, 10), (5, 1, 10), (8, 2, None), (9, 2, None), (4, 3, 30)],
                               "id long, order_id long, product_id long")
    out = duplicates.collapse_duplicates(df, ["order_id", "product_id"])
    assert rows(out) == [(3, 1, 10, 3), (4, 3, 30, 1), (8, 2, None, 2)]
    listed = duplicates.find_duplicates(df, ["order_id", "product_id"])
    assert rows(listed, "id", "row_num") == [(5, 2), (7, 3), (9, 2)]
    with pytest.raises(ValueError):
        duplicates.collapse_duplicates(out, ["order_id", "product_id"])


def test_extension_keeps_ids_and_skips_present(spark):
    dim = spark.createDataFrame([(1, "Email"), (2, "Search")], "id long, name string")
    out = dimensions.extend_dimension(dim, ["YouTube", "email ", "Adwords"])
    assert rows(out) == [(1, "Email"), (2, "Search"), (3, "YouTube"), (4, "Adwords")]
    again = dimensions.extend_dimension(out, ["YouTube", "Adwords"])
    assert rows(again) == rows(out)
    events = spark.createDataFrame([("Partner",), ("partner",), ("Email",), (None,)], "traffic_source string")
    assert rows(dimensions.extend_dimension(out, events, col="traffic_source"))[-1] == (5, "Partner")


def test_funnel_counts(spark):
    inventory = spark.createDataFrame([(1, None), (2, None), (3, None), (4, "x")], "id long, sold_at string")
    items = spark.createDataFrame([(10, 1, 100), (11, 2, 101), (12, 4, 100)], "id long, inventory_item_id long, order_id long")
    orders = spark.createDataFrame([(100, "t", "s"), (101, None, None)], "id long, created_at string, shipped_at string")
    counts = aggregates.unsold_counts(inventory, items, orders).first()
    assert tuple(counts) == (2, 1, 1)
    assert aggregates.inconsistency_pct(aggregates.unsold_counts(inventory, items, orders)).first()[0] == pytest.approx(100.0)
    empty = aggregates.unsold_counts(inventory.where("false"), items, orders)
    assert aggregates.inconsistency_pct(empty).first()[0] is None


def test_redundancy_percentage(spark):
    items = spark.createDataFrame([(i, 1, 1.0 if i < 29 else 2.0) for i in range(100)] + [(100, 2, None)],
                                  "id long, product_id long, sale_price double")
    products = spark.createDataFrame([(1, 1.0), (2, None)], "id long, retail_price double")
    r = aggregates.redundancy_pct(items, products, "product_id", "id", "sale_price", "retail_price").first()
    assert tuple(r) == (101, 29, 28)
    none = aggregates.redundancy_pct(items.where("false"), products, "product_id", "id", "sale_price", "retail_price").first()
    assert tuple(none) == (0, 0, None)


def test_sessions_edge_cases(spark):
    t0 = dt.datetime(2024, 1, 1, 0, 0, 0, 900000)
    ev = spark.createDataFrame(
        [
            (1, "a", 1, t0, "home"),  # no purchase: left out
            (2, "b", 1, t0, "home"),
            (2, "b", 2, t0 + dt.timedelta(seconds=5), "purchase"),
            (2, "b", 3, t0 + dt.timedelta(seconds=9), "Purchase"),
            (2, "b", 4, t0 + dt.timedelta(seconds=20), "product"),
            (3, "c", 1, t0, "purchase"),  # opens with its only purchase
            (4, "d", 1, t0, "home"),
            (4, "d", 2, t0 + dt.timedelta(milliseconds=200), "purchase"),  # across a second boundary
            (None, "g", 1, t0, "purchase"),
            (5, None, 1, t0, "purchase"),  # no session: dropped
        ],
        "user_id long, session_id string, sequence_number long, created_at timestamp_ntz, event_type string",
    )
    out = {(r.user_id, r.session_id): (r.start_seq_number, r.end_seq_number, r.time_taken) for r in sessions.purchase_sessions(ev).collect()}
    assert out == {(2, "b"): (1, 3, 9), (3, "c"): (1, 1, 0), (4, "d"): (1, 2, 0), (None, "g"): (1, 1, 0)}
    doubled = sessions.purchase_sessions(ev.unionByName(ev))
    assert rows(doubled) == rows(sessions.purchase_sessions(ev))


def test_foreign_keys_null_valid_unknown_orphan(spark):
    parent = spark.createDataFrame([(1,), (1,), (2,)], "id long")
    child = spark.createDataFrame([(10, None), (11, 1), (12, 3), (13, 3)], "id long, pid long")
    rep = audits.check_foreign_keys({"c": child, "p": parent}, [Relationship("c", "pid", "p")]).first()
    assert (rep.child_rows, rep.orphan_rows, rep.orphan_keys, rep.passed) == (3, 2, 1, False)


def test_dependency_null_counts_as_value(spark):
    df = spark.createDataFrame([(1, "a"), (1, None), (2, "b"), (2, "b"), (3, None)], "pid long, name string")
    r = audits.check_dependency(df, "pid", ["name"]).first()
    assert (r.determinant_values, r.violating_values, r.holds) == (3, 1, False)


def test_child_count_mismatch(spark):
    orders = spark.createDataFrame([(1, 2), (2, 1), (3, None), (4, 0)], "id long, num_of_item long")
    items = spark.createDataFrame([(1,), (1,), (2,), (2,), (9,)], "order_id long")
    out = rows(audits.check_child_count(orders, items, "id", "order_id", "num_of_item"))
    assert out == [(2, 1, 2), (3, None, 0)]


def test_retire_table_drops_table_keys_and_pointing_columns(spark):
    from tidymart.operators.rows import retire_table

    inv = spark.createDataFrame([(1, 10)], "id long, product_id long")
    items = spark.createDataFrame([(5, 1, 10)], "id long, inventory_item_id long, product_id long")
    products = spark.createDataFrame([(10,)], "id long")
    rels = [Relationship("inventory_items", "product_id", "products"), Relationship("order_items", "inventory_item_id", "inventory_items"),
            Relationship("order_items", "product_id", "products")]
    tables, kept = retire_table({"inventory_items": inv, "order_items": items, "products": products}, rels, "inventory_items")
    assert set(tables) == {"order_items", "products"}
    assert tables["order_items"].columns == ["id", "product_id"] and tables["order_items"].count() == 1
    assert kept == [rels[2]]


def test_numbering_splits_a_hot_group(spark):
    from tidymart.operators.duplicates import number_within_groups

    hot = spark.range(0, 3000, numPartitions=6).select(
        (F.col("id") * 7 % 3001).alias("id"), F.lit(1).cast("long").alias("order_id"), F.lit(9).cast("long").alias("product_id")
    )
    cold = spark.createDataFrame([(5000, 2, 1), (5001, 2, 1), (5002, 3, None)], "id long, order_id long, product_id long")
    numbered = number_within_groups(hot.unionByName(cold).repartition(5), ["order_id", "product_id"])
    got = {(r.order_id, r.product_id, r.id): r.row_num for r in numbered.collect()}
    hot_ids = sorted(r.id for r in hot.collect())
    assert all(got[(1, 9, i)] == n for n, i in enumerate(hot_ids, 1))
    assert got[(2, 1, 5000)] == 1 and got[(2, 1, 5001)] == 2 and got[(3, None, 5002)] == 1


def test_deduplicate_and_group_counts(spark):
    df = spark.createDataFrame([(7, 1, "c"), (3, 1, "a"), (5, 1, "b"), (8, None, "x"), (9, None, "y")], "id long, k long, v string")
    assert rows(duplicates.deduplicate(df, ["k"])) == srt([(3, 1, "a"), (8, None, "x")])
    counted = duplicates.attach_group_count(df, ["k"])
    assert rows(counted, "id", "quantity") == [(3, 3), (5, 3), (7, 3), (8, 2), (9, 2)]


def test_constraints_find_planted_violations(spark):
    dim = spark.createDataFrame([(1, "Acme"), (1, "acme "), (2, None), (None, "x" * 300)], "id long, name string")
    r = audits.check_constraints(dim).first()
    assert (r.rows, r.duplicate_ids, r.null_ids, r.null_names, r.duplicate_names, r.long_names, r.passed) == (4, 1, 1, 1, 2, 1, False)
    clean = spark.createDataFrame([(1, "Acme"), (2, "Zed")], "id long, name string")
    assert audits.check_constraints(clean).first().passed


def test_foreign_key_impact_directions(spark):
    products = spark.createDataFrame([(10,)], "id long")
    inv = spark.createDataFrame([(1, 10), (2, 99), (3, None)], "id long, product_id long")
    items = spark.createDataFrame([(5, 1), (6, 1), (7, 4)], "id long, inventory_item_id long")
    rels = [Relationship("inventory_items", "product_id", "products"), Relationship("order_items", "inventory_item_id", "inventory_items")]
    tables = {"products": products, "inventory_items": inv, "order_items": items}
    both = {r.foreign_key_name: r.rows_using for r in audits.foreign_key_impact(tables, rels, "inventory_items").collect()}
    assert both == {"FK_inventory_items_products": 1, "FK_order_items_inventory_items": 2}
    child = audits.foreign_key_impact(tables, rels, "inventory_items", direction="child").collect()
    assert [r.foreign_key_name for r in child] == ["FK_inventory_items_products"]
    parent = audits.foreign_key_impact(tables, rels, "inventory_items", direction="parent").collect()
    assert [r.foreign_key_name for r in parent] == ["FK_order_items_inventory_items"]


def test_constraints_extra_not_null_columns(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "b", "x")], "id long, name string, note string")
    r = audits.check_constraints(df, not_null=["note"]).first()
    assert r.nulls_note == 1 and not r.passed


def test_primary_key_measures_tell_nulls_apart(spark):
    rows = [(1, "a", None), (1, None, "a"), (1, "a", None), (2, "b", "b"), (None, None, None), (None, None, None), (None, "c", None)]
    found = audits.check_primary_key(spark.createDataFrame(rows, "id long, x string, y string"))
    assert tuple(found.first()) == (7, 3, 1, 2, 2, False)
    assert tuple(audits.check_primary_key(spark.createDataFrame([], "id long, x string")).first()) == (0, 0, 0, 0, 0, True)
