"""The cleaning job: repair and retype the raw shop tables, keeping every row.

Order of work, per table: products (cost, name, brand); inventory (own cost rate, name and
brand back-filled from the cleaned products, times); users and web events (sentinel cities
repaired from the postal lookup, the rest marked Unknown, times); orders and order lines
(times). ``clean_shop_tables_job`` writes the cleaned layer, gated by a timestamp check so a
bad time fails the job before the first table is written.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart.functions.times import parse_utc_text
from tidymart.operators import lookups, repair
from tidymart.operators.audits import check_foreign_keys
from tidymart.plans.model import (
    CLEANED_TABLES,
    RAW_RELATIONSHIPS,
    TIME_COLUMNS,
    UNBRANDED_PRODUCT,
    UNKNOWN_CITY,
    UNNAMED_PRODUCT,
)
from tidymart.session import join_path, new_location, stored
from tidymart.sources.sinks import ChecksFailed, mark_complete, write_table
from tidymart.sources.tables import load_postal_lookup, load_table, load_tables, table_path


def clean_products(products: DataFrame, brand_overrides: Mapping[int, str] | DataFrame | None = None) -> DataFrame:
    """Fill a null cost from the table's retail-to-cost rate, a null name with ``Unnamed`` and
    a null brand from ``brand_overrides`` (id -> brand) or ``Unbranded``."""
    out = repair.impute_by_ratio(products, "cost", "retail_price")
    out = repair.fill_constant(out, "name", UNNAMED_PRODUCT)
    return repair.fill_by_overrides(out, "brand", "id", brand_overrides, UNBRANDED_PRODUCT)


def clean_inventory_items(inventory: DataFrame, cleaned_products: DataFrame, strict: bool = True) -> DataFrame:
    """Fill a null cost from the inventory's own rate, back-fill product name and brand from
    the cleaned products, and parse created_at and sold_at."""
    out = repair.impute_by_ratio(inventory, "cost", "product_retail_price")
    out = lookups.backfill_from_parent(
        out, cleaned_products, "product_id", "id", {"product_name": "name", "product_brand": "brand"}
    )
    return repair.parse_utc_timestamps(out, TIME_COLUMNS["inventory_items"], strict).select(*inventory.columns)


def clean_users(users: DataFrame, lookup: DataFrame, strict: bool = True) -> DataFrame:
    """Repair sentinel cities by (country code, postal code), mark the rest Unknown, parse created_at.

    ``lookup`` is the postal lookup with its positional columns.
    """
    out = lookups.repair_city_by_country(users, lookup)
    out = repair.replace_sentinel(out, "city", value=UNKNOWN_CITY)
    return repair.parse_utc_timestamps(out, TIME_COLUMNS["shop_users"], strict).select(*users.columns)


def clean_web_events(events: DataFrame, lookup: DataFrame, strict: bool = True) -> DataFrame:
    """Repair sentinel cities by (postal code, state), mark the rest Unknown, parse created_at."""
    out = lookups.repair_city_by_state(events, lookup)
    out = repair.replace_sentinel(out, "city", value=UNKNOWN_CITY)
    return repair.parse_utc_timestamps(out, TIME_COLUMNS["web_events"], strict).select(*events.columns)


def clean_orders(orders: DataFrame, strict: bool = True) -> DataFrame:
    """Parse the four text times of orders; every other column is unchanged."""
    return repair.parse_utc_timestamps(orders, TIME_COLUMNS["shop_orders"], strict)


def clean_order_items(items: DataFrame, strict: bool = True) -> DataFrame:
    """Parse the four text times of order lines; repeated lines are kept."""
    return repair.parse_utc_timestamps(items, TIME_COLUMNS["order_items"], strict)


def clean_tables(
    raw: Mapping[str, DataFrame],
    lookup: DataFrame,
    brand_overrides: Mapping[int, str] | DataFrame | None = None,
    cleaned_products: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """The whole cleaning pass as lazy DataFrames (the retiring of inventory comes later).

    ``cleaned_products`` lets a caller pass the already written products, so the inventory
    back-fill reads them instead of recomputing them.
    """
    products = clean_products(raw["products"], brand_overrides)
    return {
        "distribution_centers": raw["distribution_centers"],
        "products": products,
        "inventory_items": clean_inventory_items(
            raw["inventory_items"], products if cleaned_products is None else cleaned_products
        ),
        "shop_users": clean_users(raw["shop_users"], lookup),
        "shop_orders": clean_orders(raw["shop_orders"]),
        "order_items": clean_order_items(raw["order_items"]),
        "web_events": clean_web_events(raw["web_events"], lookup),
    }


def unparseable_times(raw: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, bad_rows) for every text time column; one job over all tables."""
    frames = []
    for table, cols in TIME_COLUMNS.items():
        df = raw[table]
        aggs = [
            F.count_if(F.col(c).isNotNull() & parse_utc_text(c, strict=False).isNull()).alias(c) for c in cols
        ]
        stacked = ", ".join(f"'{c}', `{c}`" for c in cols)
        frames.append(
            df.agg(*aggs).selectExpr(f"'{table}' as table_name", f"stack({len(cols)}, {stacked}) as (column_name, bad_rows)")
        )
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_times_parse(raw: Mapping[str, DataFrame]) -> None:
    """Raise ``ChecksFailed`` when any text time does not parse."""
    bad = [r for r in unparseable_times(raw).where("bad_rows > 0").collect()]
    if bad:
        listed = ", ".join(f"{r.table_name}.{r.column_name} ({r.bad_rows} rows)" for r in bad)
        raise ChecksFailed(f"unparseable timestamp text in {listed}; nothing was written")


# Jobs over a folder of raw tables ----------------------------------------------------------


def _lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_postal_lookup(spark, table_path(data_dir, "postal_lookup"), named=False)


def clean_products_job(spark: SparkSession, data_dir: str, brand_overrides=None) -> DataFrame:
    """Cleaned products (see ``clean_products``), written to a new table and read back."""
    return stored(clean_products(load_table(spark, data_dir, "products"), brand_overrides), "products")


def clean_inventory_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned inventory, back-filled from the cleaned products."""
    return clean_inventory_items(load_table(spark, data_dir, "inventory_items"), clean_products_job(spark, data_dir))


def clean_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned users: sentinel cities repaired within the user's country, times parsed."""
    return clean_users(load_table(spark, data_dir, "shop_users"), _lookup(spark, data_dir))


def clean_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned orders: text times parsed."""
    return clean_orders(load_table(spark, data_dir, "shop_orders"))


def clean_order_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned order lines: text times parsed."""
    return clean_order_items(load_table(spark, data_dir, "order_items"))


def clean_web_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned web events: sentinel cities repaired by postal code and state, times parsed."""
    return clean_web_events(load_table(spark, data_dir, "web_events"), _lookup(spark, data_dir))


def write_cleaned_layer(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    brand_overrides=None,
    raw: Mapping[str, DataFrame] | None = None,
) -> str:
    """Read the raw tables, gate on the time check, and write the cleaned layer and the
    key report under a new folder; returns the folder. ``raw`` gives the tables, if not all
    of their rows are wanted.

    Products are written first and read back, so the inventory back-fill and every later
    step read files rather than recomputing the repairs.
    """
    out_dir = out_dir or new_location(spark, "cleaned")
    raw = raw or load_tables(spark, data_dir, CLEANED_TABLES)
    check_times_parse(raw)
    lookup = _lookup(spark, data_dir)
    write_table(check_foreign_keys(raw, RAW_RELATIONSHIPS).coalesce(1), join_path(out_dir, "_foreign_key_report"))
    write_table(clean_products(raw["products"], brand_overrides), join_path(out_dir, "products"))
    products = spark.read.parquet(join_path(out_dir, "products"))
    tables = clean_tables(raw, lookup, brand_overrides, cleaned_products=products)
    for name in CLEANED_TABLES:
        if name != "products":
            write_table(tables[name], join_path(out_dir, name))
    mark_complete(spark, out_dir, CLEANED_TABLES)
    return out_dir


def clean_shop_tables_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, brand_overrides=None) -> DataFrame:
    """The whole cleaning job. Writes seven cleaned tables and the raw key report to a new
    folder and returns (table_name, rows_in, rows_out), read from the raw and written files."""
    out_dir = write_cleaned_layer(spark, data_dir, out_dir, brand_overrides)
    return cleaned_layer_summary(spark, data_dir, out_dir)


def cleaned_layer_summary(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """(table_name, rows_in, rows_out) of a written cleaned layer, counted from the raw and written files."""
    frames = []
    for name in CLEANED_TABLES:
        rows_in = load_table(spark, data_dir, name).select(F.count(F.lit(1)).alias("rows_in"))
        rows_out = spark.read.parquet(join_path(out_dir, name)).select(F.count(F.lit(1)).alias("n")).scalar()
        frames.append(rows_in.select(F.lit(name).alias("table_name"), "rows_in", rows_out.alias("rows_out")))
    return reduce(lambda a, b: a.unionByName(b), frames)


def load_postal_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The postal lookup with named columns, every value kept as text."""
    return load_postal_lookup(spark, table_path(data_dir, "postal_lookup"))


def postal_code_across_countries_job(spark: SparkSession, data_dir: str, postal_code: str = "13246") -> DataFrame:
    """Every lookup row of one postal code, in all countries."""
    return load_postal_lookup_job(spark, data_dir).where(F.col("postal_code") == F.lit(postal_code))
