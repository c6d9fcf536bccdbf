"""Row selection, column changes, ordering and reading attributes back through keys."""

from __future__ import annotations

import pytest

from tidymart.operators import dimensions, lookups, rows


@pytest.fixture()
def people(spark):
    return spark.createDataFrame(
        [(1, "null", "01000"), (2, None, "02000"), (3, "Annullo", None), (4, "Paris", "01000")],
        "id long, city string, postal_code string",
    )


def test_selection_and_columns(spark, people):
    assert [r.id for r in rows.lookup_rows(people, "postal_code", "01000", ["id"]).collect()] in ([1, 4], [4, 1])
    assert [r.id for r in rows.null_rows(people, "city").collect()] == [2]
    assert sorted(r.id for r in rows.sentinel_rows(people, "city").collect()) == [1, 3]
    assert [r.id for r in rows.sentinel_rows(people, "city", match="exact").collect()] == [1]
    with pytest.raises(ValueError):
        rows.drop_columns(people, ["city", "nope"])
    assert rows.drop_columns(people, ["city"]).columns == ["id", "postal_code"]
    added = rows.add_columns(people, {"quantity": "bigint"})
    assert dict(added.dtypes)["quantity"] == "bigint" and added.where("quantity is not null").count() == 0
    with pytest.raises(ValueError):
        rows.add_columns(people, {"id": "bigint"})


def test_sort_puts_nulls_first_and_preview_is_top_k(spark, people):
    assert [r.postal_code for r in rows.sort_rows(people, ["postal_code", "id"]).collect()] == [None, "01000", "01000", "02000"]
    assert [r.id for r in rows.preview(people, ["id"], n=2).collect()] == [1, 2]
    with pytest.raises(ValueError):
        rows.preview(people, [])


def test_restore_attributes_never_loses_rows(spark):
    lines = spark.createDataFrame([(10, 1), (11, 2), (12, 9)], "id long, product_id long")
    products = spark.createDataFrame([(1, "Socks"), (2, "Hat")], "id long, name string")
    out = lookups.restore_attributes(lines, products, "product_id", "id", {"product_name": "name"})
    assert sorted((r.id, r.product_name) for r in out.collect()) == [(10, "Socks"), (11, "Hat"), (12, None)]


def test_extract_dimensions_round_trip(spark):
    products = spark.createDataFrame([(1, "Acme", "Men"), (2, "acme ", "Women"), (3, None, "Men")], "id long, brand string, department string")
    encoded, dims = dimensions.extract_dimensions(products, {"brand": "brand_id", "department": "department_id"})
    assert encoded.columns == ["id", "brand_id", "department_id"]
    back = lookups.restore_attributes(
        encoded, dims["brand"], "brand_id", "id", {"brand": "name"}
    )
    got = {r.id: r.brand for r in back.collect()}
    assert got == {1: "Acme", 2: "Acme", 3: None}
