"""The normalization job: cleaned layer -> the final 13-table model.

Six dimensions replace repeated text (categories, brands and departments from products,
traffic sources shared by users and web events, browsers and event types from events),
repeated order lines collapse into a quantity, columns copied from parents are dropped,
the untrusted inventory table is retired, and the start-to-purchase session table is built
from the events before their event type is encoded. Dimension keys, names and orphans are
checked before anything is written.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart.operators import dimensions as dims
from tidymart.operators.audits import check_constraints, check_foreign_keys
from tidymart.operators.duplicates import collapse_duplicates, find_duplicates
from tidymart.operators.lookups import restore_attributes
from tidymart.operators.rows import drop_columns, retire_table
from tidymart.operators.sessions import purchase_sessions
from tidymart.plans.cleaning import (
    clean_orders,
    clean_products_job,
    clean_users_job,
    clean_web_events_job,
    write_cleaned_layer,
)
from tidymart.plans.model import (
    ADDED_TRAFFIC_SOURCES,
    RAW_RELATIONSHIPS,
    CLEANED_TABLES,
    DIMENSION_TABLES,
    FINAL_RELATIONSHIPS,
    FINAL_TABLES,
)
from tidymart.session import join_path, new_location, stored
from tidymart.sources.sinks import ChecksFailed, read_tables, write_tables
from tidymart.sources.tables import load_table, table_path

ORDER_LINE_KEYS = ("order_id", "product_id")


def traffic_source_dimension(users: DataFrame, events: DataFrame) -> DataFrame:
    """Users' sources numbered first, then the two added names in their order, then any other
    event source in key order; existing ids never move."""
    dim = dims.build_dimension(users, "traffic_source")
    dim = dims.extend_dimension(dim, list(ADDED_TRAFFIC_SOURCES))
    return dims.extend_dimension(dim, events, col="traffic_source")


PRODUCT_TEXTS = {"category": "categories", "brand": "brands", "department": "departments"}
USER_TEXTS = {"traffic_source": "traffic_sources"}
EVENT_TEXTS = {"browser": "browsers", "traffic_source": "traffic_sources", "event_type": "event_types"}


def build_dimensions(products: DataFrame, users: DataFrame, events: DataFrame) -> dict[str, DataFrame]:
    """All six dimensions, numbered together. Each table is scanned once; the traffic sources are those of
    ``traffic_source_dimension``."""
    values = []
    for df, texts, stage in ((products, PRODUCT_TEXTS, 0), (users, USER_TEXTS, 0), (events, EVENT_TEXTS, len(ADDED_TRAFFIC_SOURCES) + 1)):
        each = F.array(*[F.struct(F.lit(name).alias("dimension"), F.lit(stage).alias("stage"), F.col(c).alias("value")) for c, name in texts.items()])
        values.append(df.select(F.explode(each).alias("v")).select("v.*"))
    added = [("traffic_sources", stage, name) for stage, name in enumerate(ADDED_TRAFFIC_SOURCES, 1)]
    values.append(products.sparkSession.createDataFrame(added, "dimension string, stage int, value string"))
    found = dims.build_dimensions(reduce(DataFrame.unionByName, values))
    return {name: found.where(F.col("dimension") == name).select("id", "name") for name in DIMENSION_TABLES}


def _encode(df: DataFrame, texts: Mapping[str, str], d: Mapping[str, DataFrame]) -> DataFrame:
    """``df`` with each text column replaced by its id in the dimension named for it."""
    return dims.extract_dimensions(df, {c: f"{c}_id" for c in texts}, {c: d[n] for c, n in texts.items()})[0]


def encode_products(products: DataFrame, d: Mapping[str, DataFrame]) -> DataFrame:
    """Products with category, brand and department replaced by dimension ids."""
    return _encode(products, PRODUCT_TEXTS, d)


def encode_users(users: DataFrame, d: Mapping[str, DataFrame]) -> DataFrame:
    """Users with the traffic source replaced by its dimension id."""
    return _encode(users, USER_TEXTS, d)


def encode_web_events(events: DataFrame, d: Mapping[str, DataFrame]) -> DataFrame:
    """Web events with browser, traffic source and event type replaced by dimension ids."""
    return _encode(events, EVENT_TEXTS, d)


def collapse_order_items(items: DataFrame) -> DataFrame:
    """One line per (order, product) with the lowest id and a quantity; other columns dropped."""
    return collapse_duplicates(items, ORDER_LINE_KEYS, order_by="id")


def final_relationships() -> list:
    """The relationships of the normalized model: the raw ones that survive retiring the stock
    table and dropping order_items.user_id, plus the seven dimension references."""
    return list(FINAL_RELATIONSHIPS)


def normalize_tables(cleaned: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The 13 final tables as DataFrames over the cleaned layer (dimensions materialized);
    ``final_relationships`` lists the keys between them."""
    if "quantity" in cleaned["order_items"].columns:
        raise ValueError("order_items already has a quantity column; it has been collapsed before")
    cleaned, _ = retire_table(cleaned, RAW_RELATIONSHIPS, "inventory_items")
    d = build_dimensions(cleaned["products"], cleaned["shop_users"], cleaned["web_events"])
    return {
        "distribution_centers": cleaned["distribution_centers"],
        "products": encode_products(cleaned["products"], d),
        **{name: d[name] for name in ("categories", "brands", "departments")},
        "shop_users": encode_users(cleaned["shop_users"], d),
        "traffic_sources": d["traffic_sources"],
        "shop_orders": drop_columns(cleaned["shop_orders"], ["num_of_item"]),
        "order_items": collapse_order_items(cleaned["order_items"]),
        "web_events": encode_web_events(cleaned["web_events"], d),
        "browsers": d["browsers"],
        "event_types": d["event_types"],
        "start_to_end_purchase_events": purchase_sessions(cleaned["web_events"]),
    }


def dimension_constraints(d: Mapping[str, DataFrame]) -> DataFrame:
    """check_constraints for each dimension, one row per dimension table."""
    members = [d[n].select(F.lit(n).alias("table_name"), "id", "name") for n in DIMENSION_TABLES]
    union = members[0]
    for m in members[1:]:
        union = union.unionByName(m)
    report = check_constraints(union, table="table_name")
    names = union.sparkSession.createDataFrame([(n,) for n in DIMENSION_TABLES], "table_name string")
    zero = F.lit(0).cast("bigint")
    filled = names.join(report, "table_name", "left").select(
        "table_name",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("rows", "duplicate_ids", "null_ids", "null_names", "duplicate_names", "long_names")],
        F.coalesce(F.col("passed"), F.lit(True)).alias("passed"),
    )
    return filled


def gate_final_model(tables: Mapping[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Run the dimension and key checks; raise ``ChecksFailed`` on a blocking failure.

    Blocking: a duplicate or null dimension id, a null dimension name, or an orphan on a
    dimension relationship. Orphans inherited from the raw data and long names are reported.
    The two reports have one row per dimension and per relationship; they are collected once
    and returned as small DataFrames for writing beside the model.
    """
    constraints_df = dimension_constraints(tables)
    keys_df = check_foreign_keys(tables, FINAL_RELATIONSHIPS)
    constraints = constraints_df.collect()
    keys = keys_df.collect()
    blocking = [r for r in constraints if r.duplicate_ids or r.null_ids or r.null_names]
    dim_orphans = [r for r in keys if r.parent_table in DIMENSION_TABLES and not r.passed]
    if blocking or dim_orphans:
        raise ChecksFailed(f"dimension checks failed: {blocking + dim_orphans}")
    spark = constraints_df.sparkSession
    return spark.createDataFrame(constraints, constraints_df.schema), spark.createDataFrame(keys, keys_df.schema)


def write_final_model(spark: SparkSession, cleaned_dir: str, out_dir: str | None = None) -> str:
    """Normalize the cleaned layer under ``cleaned_dir`` and write the 13 tables and the two
    check reports to a new folder, only after the checks pass; returns the folder."""
    out_dir = out_dir or new_location(spark, "model")
    cleaned = read_tables(spark, cleaned_dir, CLEANED_TABLES)
    tables = normalize_tables(cleaned)
    constraints, keys = gate_final_model(tables)
    reports = {"_dimension_constraints": constraints.coalesce(1), "_foreign_key_report": keys.coalesce(1)}
    write_tables(tables | reports, out_dir)
    return out_dir


def model_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """(table_name, rows, column_names) of the written model, read from its files."""
    frames = []
    for name in FINAL_TABLES:
        df = spark.read.parquet(join_path(out_dir, name))
        cols = F.array(*[F.lit(c) for c in sorted(df.columns)])
        frames.append(df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows", cols.alias("column_names")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Jobs over a folder of raw tables ----------------------------------------------------------


def _dims_from_raw(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return build_dimensions(
        clean_products_job(spark, data_dir),
        load_table(spark, data_dir, "shop_users"),
        load_table(spark, data_dir, "web_events"),
    )


def _one_dimension(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    if name in ("categories", "brands", "departments"):
        col = {"categories": "category", "brands": "brand", "departments": "department"}[name]
        return dims.build_dimension(clean_products_job(spark, data_dir), col)
    events = load_table(spark, data_dir, "web_events")
    if name == "traffic_sources":
        return traffic_source_dimension(load_table(spark, data_dir, "shop_users"), events)
    return dims.build_dimension(events, {"browsers": "browser", "event_types": "event_type"}[name])


def brand_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The brands dimension of the cleaned products."""
    return _one_dimension(spark, data_dir, "brands")


def category_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The categories dimension of the cleaned products."""
    return _one_dimension(spark, data_dir, "categories")


def department_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The departments dimension of the cleaned products."""
    return _one_dimension(spark, data_dir, "departments")


def traffic_source_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The traffic source dimension shared by users and web events."""
    return _one_dimension(spark, data_dir, "traffic_sources")


def browser_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The browsers dimension of the web events."""
    return _one_dimension(spark, data_dir, "browsers")


def event_type_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event types dimension of the web events."""
    return _one_dimension(spark, data_dir, "event_types")


def encode_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned products with their text attributes replaced by dimension ids."""
    products = clean_products_job(spark, data_dir)
    d = {
        "categories": dims.build_dimension(products, "category"),
        "brands": dims.build_dimension(products, "brand"),
        "departments": dims.build_dimension(products, "department"),
    }
    return stored(encode_products(products, d), "products")


def encode_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned users with the traffic source replaced by its dimension id."""
    d = {"traffic_sources": _one_dimension(spark, data_dir, "traffic_sources")}
    return stored(encode_users(clean_users_job(spark, data_dir), d), "shop_users")


def encode_web_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned web events with browser, traffic source and event type replaced by ids."""
    d = {n: _one_dimension(spark, data_dir, n) for n in ("traffic_sources", "browsers", "event_types")}
    return stored(encode_web_events(clean_web_events_job(spark, data_dir), d), "web_events")


def refuse_collapsed_items(spark: SparkSession, data_dir: str) -> None:
    """Raise ValueError if the stored order lines already have a quantity, whatever schema they are read with."""
    if "quantity" in spark.read.parquet(table_path(data_dir, "order_items")).columns:
        raise ValueError("order_items already has a quantity column; it has been collapsed before")


def collapse_duplicate_order_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final order lines: one per (order, product), lowest id, with a quantity."""
    refuse_collapsed_items(spark, data_dir)
    return stored(collapse_order_items(load_table(spark, data_dir, "order_items")), "order_items")


def list_duplicate_order_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each surplus line of an (order, product) pair with its position by id, before collapsing."""
    items = load_table(spark, data_dir, "order_items")
    return find_duplicates(items, ORDER_LINE_KEYS, order_by="id").select("id", *ORDER_LINE_KEYS, "row_num")


def check_dimension_constraints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary key, unique, not-null and length checks of the six dimensions."""
    return dimension_constraints(_dims_from_raw(spark, data_dir))


def normalize_shop_tables_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, brand_overrides=None) -> DataFrame:
    """Clean the raw tables, normalize the written cleaned layer and write the final model;
    returns (table_name, rows, column_names) of the 13 written tables. ``brand_overrides``
    (id to brand, or a DataFrame of both) names brands that products lack."""
    refuse_collapsed_items(spark, data_dir)
    cleaned_dir = write_cleaned_layer(spark, data_dir, brand_overrides=brand_overrides)
    out_dir = write_final_model(spark, cleaned_dir, out_dir)
    return model_summary(spark, out_dir)


def check_final_foreign_keys_job(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Orphans of the twelve final relationships over the model under ``model_dir``, or a new one of the raw tables."""
    if model_dir is None:
        refuse_collapsed_items(spark, data_dir)
        model_dir = write_final_model(spark, write_cleaned_layer(spark, data_dir))
    return check_foreign_keys(read_tables(spark, model_dir, FINAL_TABLES), FINAL_RELATIONSHIPS)


def order_items_with_details(final: Mapping[str, DataFrame]) -> DataFrame:
    """Final order lines with product and order details read back through their keys."""
    named = final["products"]
    for text, name in PRODUCT_TEXTS.items():
        named = restore_attributes(named, final[name], f"{text}_id", "id", {text: "name"})
    product = {"product_name": "name", "retail_price": "retail_price", "category": "category", "brand": "brand", "department": "department"}
    order = {"order_status": "status", "user_id": "user_id", "order_created_at": "created_at"}
    out = restore_attributes(final["order_items"], named, "product_id", "id", product)
    return restore_attributes(out, final["shop_orders"], "order_id", "id", order)


def order_items_with_details_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final order lines with product and order details read back through their keys."""
    products = clean_products_job(spark, data_dir)
    d = {
        "categories": dims.build_dimension(products, "category"),
        "brands": dims.build_dimension(products, "brand"),
        "departments": dims.build_dimension(products, "department"),
    }
    final = {
        **d,
        "products": encode_products(products, d),
        "shop_orders": clean_orders(load_table(spark, data_dir, "shop_orders")),
        "order_items": collapse_order_items(load_table(spark, data_dir, "order_items")),
    }
    return order_items_with_details(final)
