"""Quarantined rows, dependent columns, foreign keys and similar texts against brute force on small made-up tables."""

from __future__ import annotations

import os
import random
import tempfile
from collections import Counter, defaultdict

import pytest

from tests.conftest import assert_same_rows
from tidymart.operators.audits import Relationship, check_foreign_keys, profile_columns
from tidymart.operators import dependencies
from tidymart.operators.dependencies import find_foreign_keys, redundant_columns
from tidymart.operators.quarantine import mark_orphans, parents_first
from tidymart.operators.similar_texts import similar_texts
from tidymart.plans.model import ID_TABLES, RAW_RELATIONSHIPS
from tidymart.plans.quarantine import quarantine_orphan_rows_job
from tidymart.sources.sinks import read_tables
from tidymart.sources.tables import load_tables


def test_kept_and_quarantined_rows_are_the_raw_ones(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(), "split")
    report = quarantine_orphan_rows_job(spark, small_dir, out)
    raw = load_tables(spark, small_dir, ID_TABLES)
    kept = read_tables(spark, f"{out}/kept", ID_TABLES)
    assert all(r.passed for r in check_foreign_keys(kept, RAW_RELATIONSHIPS).collect())
    for name in {r.child for r in RAW_RELATIONSHIPS}:
        gone = spark.read.parquet(f"{out}/quarantined/{name}")
        assert_same_rows(kept[name].unionByName(gone.select(raw[name].columns)).collect(), raw[name].collect())
        assert gone.select("id").distinct().count() == report.where(f"table_name = '{name}'").count()


def test_rows_fall_with_their_parents_in_a_circle(spark):
    staff = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, 9), (5, 4), (6, 5), (7, 7)], "id long, boss long")
    rooms = spark.createDataFrame([(10, 6), (11, 3), (11, 6), (12, None)], "id long, owner long")  # one of the two rooms 11 stays
    desks = spark.createDataFrame([(20, 10, 3), (21, 11, 5), (22, 12, 1), (23, 99, 6)], "id long, room long, user long")
    links = [Relationship("desks", "room", "rooms"), Relationship("desks", "user", "staff"), Relationship("rooms", "owner", "staff"), Relationship("staff", "boss", "staff")]
    assert parents_first(["desks", "rooms", "staff"], links) == ["staff", "rooms", "desks"]
    found = mark_orphans({"desks": desks, "rooms": rooms, "staff": staff}, links)
    broken = {n: [(r.id, r.broken_columns, r.inherited) for r in df.where("size(broken_columns) > 0").collect()] for n, df in found.items()}
    assert sorted(broken["staff"]) == [(4, ["boss"], False), (5, ["boss"], True), (6, ["boss"], True)]
    assert sorted(broken["rooms"]) == [(10, ["owner"], True), (11, ["owner"], True)]
    assert sorted(broken["desks"]) == [(20, ["room"], True), (21, ["user"], True), (23, ["room", "user"], False)]


def exceptions(rows, a, b):
    groups = defaultdict(Counter)
    for r in set(rows):
        if r[a] is not None:
            groups[r[a]][r[b]] += 1
    return sum(g.total() for g in groups.values()) - len(groups), sum(g.total() - max(g.values()) for g in groups.values())


@pytest.mark.parametrize("max_share", [0.0, 0.05, 0.3])
def test_redundant_columns_equal_brute_force(spark, max_share):
    rng = random.Random(5)
    rows = []
    for i in range(300):
        city = rng.choice([None, *range(20)])
        rows.append((i, city, None if city is None else str(city % 7 if rng.random() < 0.97 else rng.randint(0, 9)), rng.choice([None, 1.5]), rng.choice("ab")))
    rows += rows[:40]
    found = redundant_columns(spark.createDataFrame(rows, "id long, city long, state string, price double, kind string"), max_share).collect()
    expected = []
    for a, x in enumerate(names := ["id", "city", "state", "price", "kind"]):
        for b, y in enumerate(names):
            surplus, wrong = exceptions(rows, a, b)
            if a != b and surplus and wrong <= max_share * surplus:
                expected.append((x, y, surplus, wrong))
    assert sorted(map(tuple, found)) == sorted(expected) and (expected or not max_share)
    assert redundant_columns(spark.createDataFrame([], "a long, b long")).collect() == []


def test_only_pairs_close_to_a_dependency_are_counted_by_value(spark, monkeypatch):
    counted, count = [], dependencies._exceptions
    monkeypatch.setattr(dependencies, "_exceptions", lambda rows, a, close: counted.append((a, close)) or count(rows, a, close))
    rng = random.Random(8)
    rows = [(i, town := rng.randrange(40), town % 9, rng.randrange(10**6), rng.randrange(200)) for i in range(2000)]
    found = redundant_columns(spark.createDataFrame(rows, "id long, town long, region long, price long, hour long")).collect()
    assert counted == [("town", ["region"])] and [(r.determinant, r.dependent, r.surplus_rows, r.exception_rows) for r in found] == [("town", "region", 1960, 0)]


def test_foreign_keys_are_found_by_the_values_in_use(spark):
    shops = spark.createDataFrame([(i, f"s{i}") for i in range(1, 11)], "id long, code string")
    wide = spark.createDataFrame([(i,) for i in range(1, 1001)], "id long")  # holds all shop ids too
    sales = [(i, i % 10 + 1, f"s{i % 12}", None if i % 2 else 5.0) for i in range(100)] + [(0, 1, "s0", 5.0)]
    tables = {"sales": spark.createDataFrame(sales, "id long, shop long, code string, price double"), "shops": shops, "wide": wide}
    orphans = sum(i % 12 in (0, 11) for i in range(100))
    found = sorted(map(tuple, find_foreign_keys(tables, 0.2).collect()))
    assert found == [("sales", "code", "shops", "code", 100, orphans, 10), ("sales", "shop", "shops", "id", 100, 0, 10)]
    assert [r.child_column for r in find_foreign_keys(tables).collect()] == ["shop"]


def test_foreign_keys_are_found_without_holding_all_values_at_once(spark, monkeypatch):
    counted, store = [], dependencies.stored
    monkeypatch.setattr(dependencies, "stored", lambda df, name: counted.append((name, out := store(df, name))) or out)
    monkeypatch.setattr(dependencies, "_ROWS_A_PASS", 500, raising=False)
    users = spark.createDataFrame([(i, f"u{i}") for i in range(1000)], "id long, name string")
    visits = [(i, None if i % 50 == 0 else i * 7 % 1020, f"page {i}", "ab"[i % 2]) for i in range(3000)]
    tables = {"users": users, "visits": spark.createDataFrame(visits, "id long, user long, page string, kind string")}
    keys = [u for _, u, _, _ in visits if u is not None]
    found = [tuple(r) for r in find_foreign_keys(tables).collect()]
    assert found == [("visits", "user", "users", "id", len(keys), sum(u >= 1000 for u in keys), len({u for u in keys if u < 1000}))]
    sizes = [df.count() for name, df in counted if name == "column-values"]
    assert max(sizes) < 1500 and sum(sizes) < 7000  # of about 9,000 values


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_texts_equal_brute_force(spark):
    rng = random.Random(6)
    texts = ["", "a", "ab", "abc", "abd"]
    for size in (4, 5, 8, 9, 39, 40, 41, 42, 43, 120):  # around where the index changes
        for _ in range(3):
            texts.append("".join(rng.choices("abé🙂", k=size)))
            for _ in range(3):
                changed = list(texts[-1])
                for _ in range(rng.randint(0, 3)):
                    at = rng.randrange(len(changed))
                    changed[at : at + rng.randint(0, 1)] = rng.choices("abé", k=rng.randint(0, 1))
                texts.append("".join(changed))
    rows = list(enumerate(texts))
    expected = [(i, j, d) for i, a in rows for j, b in rows if i < j and abs(len(a) - len(b)) < 3 and (d := edits(a, b)) < 3 and 4 * d <= max(len(a), len(b))]
    assert_same_rows(similar_texts(spark.createDataFrame(rows, "id long, text string")).collect(), expected)


def test_profile_counts_exported_times_only(spark):
    # Texts made up for the test: the first three hold a time as the exports write it.
    texts = ["2023-01-01 00:00:00 UTC", "2023-01-01 00:00:00.1 UTC", "2023-01-01 00:00:00.123456 UTC", "2023-01-01 00:00:00",
             "2023-01-01 00:00:00.1234567 UTC", "2023-01-01 00:00:00. UTC", "2023-01-01 00:00:00 UTC\n", "2023-01-01 UTC", None]
    frame = spark.createDataFrame([(t,) for t in texts], "at string")
    for approx in (False, True):
        assert profile_columns(frame, "t", approx).first().text_timestamps == 3
