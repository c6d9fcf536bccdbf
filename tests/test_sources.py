"""Readers and writers: explicit schemas, text kept as text, writes only to new places."""

from __future__ import annotations

import os
import tempfile

import pytest

from tests.conftest import assert_same_rows
from tidymart.sources.sinks import ChecksFailed, read_tables, write_tables
from tidymart.sources.tables import load_postal_lookup, load_table, load_tables


def test_csv_tables_round_trip_with_explicit_schemas(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="csv-")
    for name in ("shop_users", "products"):
        src = load_table(spark, small_dir, name)
        writer = src.coalesce(1).write.options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        writer.csv(os.path.join(folder, f"{name}.csv"))
    back = load_tables(spark, folder, ["shop_users", "products"], fmt="csv")
    for name, df in back.items():
        original = load_table(spark, small_dir, name)
        assert df.schema == original.schema
        assert_same_rows(df.collect(), original.collect())
    zeros = back["shop_users"].where("postal_code like '0%'").count()
    assert zeros == load_table(spark, small_dir, "shop_users").where("postal_code like '0%'").count()


def test_tab_separated_lookup_keeps_text(spark):
    folder = tempfile.mkdtemp(prefix="tsv-")
    path = os.path.join(folder, "lookup.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("US\t01234\tAgawam\tMA\nBR\t00474-768\tSão Paulo\tSP\nDE\t01067\t Dresden \tSN\n")
    df = load_postal_lookup(spark, path, fmt="tsv")
    assert df.columns == ["country_code", "postal_code", "place", "state"]
    assert sorted(tuple(r) for r in df.collect()) == [
        ("BR", "00474-768", "São Paulo", "SP"),
        ("DE", "01067", " Dresden ", "SN"),
        ("US", "01234", "Agawam", "MA"),
    ]


def test_write_tables_runs_checks_first(spark, small_dir):
    tables = {"products": load_table(spark, small_dir, "products"), "distribution_centers": load_table(spark, small_dir, "distribution_centers")}
    out = os.path.join(tempfile.mkdtemp(prefix="sink-"), "layer")

    def failing():
        raise ChecksFailed("planted failure")

    with pytest.raises(ChecksFailed):
        write_tables(tables, out, [failing])
    assert not os.path.exists(out)
    paths = write_tables(tables, out, [lambda: None])
    assert set(paths) == set(tables)
    back = read_tables(spark, out, tables)
    assert back["products"].count() == tables["products"].count()
    with pytest.raises(Exception):
        write_tables(tables, out)
