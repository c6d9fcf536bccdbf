"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB connection."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

SHOP_TABLES = (
    "distribution_centers",
    "postal_lookup",
    "products",
    "shop_users",
    "shop_orders",
    "order_items",
    "inventory_items",
    "web_events",
)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tidymart-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tidymart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "shared"))
    yield session


@pytest.fixture(scope="session")
def test_data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def small_dir(test_data_root) -> str:
    return os.path.join(test_data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(test_data_root) -> str:
    return os.path.join(test_data_root, "sf0.01")


def duck_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each shop table of ``data_dir`` as a view of its name."""
    con = duckdb.connect()
    for t in SHOP_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _key(row):
    return tuple((v is None, type(v).__name__, str(v)) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    """Rows equal as multisets (or in order), doubles to a relative 1e-9."""
    actual, expected = [tuple(r) for r in actual], [tuple(r) for r in expected]
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual, expected = sorted(actual, key=_key), sorted(expected, key=_key)
    for a, e in zip(actual, expected):
        assert len(a) == len(e) and all(_close(x, y) for x, y in zip(a, e)), f"{a} != {e}"
