"""Each job equals its reference SQL, run by DuckDB over the same raw tables."""

from __future__ import annotations

import os

import pytest

from tests.conftest import assert_same_rows, duck_over
from tidymart.plans import (
    audits, brands, build, cities, cleaning, normalization, quarantine, reference_sql, reference_sql_names, sales, sessions, upkeep,
)
from tidymart.streaming import clean_events, purchase_sessions

_MODULES = (cleaning, audits, normalization, build, sales, sessions, brands, clean_events, purchase_sessions, quarantine, cities, upkeep)


def job_for(name: str):
    for module in _MODULES:
        fn = getattr(module, f"{name}_job", None)
        if fn is not None:
            return fn
    raise LookupError(name)


# Ordered outputs: the rows must also come in the SQL's order.
ORDERED = {"items_for_order_list", "preview_item_order_comparison"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, test_data_root, folder, name):
    data_dir = os.path.join(test_data_root, folder)
    if not os.path.isdir(data_dir):
        data_dir = os.path.join(os.path.dirname(test_data_root.rstrip("/")), folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    df = job_for(name)(spark, data_dir)
    res = duck_over(data_dir).execute(reference_sql(name))
    assert df.columns == [c[0] for c in res.description]
    assert_same_rows(df.collect(), res.fetchall(), ordered=name in ORDERED)
