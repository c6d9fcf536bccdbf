"""Keep the final model current: load later orders, users and web events, and publish new versions as a whole."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidymart.functions.text import is_sentinel
from tidymart.functions.times import parse_utc_text
from tidymart.operators import dimensions as dims, sessions, upserts
from tidymart.operators.duplicates import deduplicate
from tidymart.operators.rows import drop_columns
from tidymart.plans.cleaning import clean_orders, clean_products, clean_users, write_cleaned_layer
from tidymart.plans.model import CLEANED_TABLES, FINAL_TABLES, TIME_COLUMNS
from tidymart.plans.normalization import (
    ORDER_LINE_KEYS, collapse_order_items, encode_products, encode_users, gate_final_model, normalize_tables, traffic_source_dimension,
)
from tidymart.plans.sessions import timed_events
from tidymart.session import new_location, stored
from tidymart.sources.sinks import read_tables
from tidymart.sources.tables import load_postal_lookup, load_tables, table_path
from tidymart.sources.versions import publish, published

CUTOFF = "2024-01-01 00:00:00"
#: Registers of a distinct-value sketch, as a power of two: a standard error of 0.8 %, and exact counts of few values.
SKETCH_BITS = 14
#: Ids of the raw order lines that the final lines already count, so that none is counted twice.
COUNTED_LINES = "counted_order_lines"
SESSION_TABLE, SESSION_PARTS = "start_to_end_purchase_events", "session_parts"


def _from(cutoff: str, *columns: str):
    """Rows with one of the text times at or after ``cutoff``."""
    late = [F.coalesce(parse_utc_text(c) >= F.lit(cutoff).cast("timestamp_ntz"), F.lit(False)) for c in columns]
    return reduce(lambda a, b: a | b, late)


# Orders ------------------------------------------------------------------------------------


def start_order_model(spark: SparkSession, folder: str, users: DataFrame, orders: DataFrame, items: DataFrame, events: DataFrame, lookup: DataFrame) -> None:
    """Publish the order part of the final model from raw tables: users with their sources, orders and order lines."""
    sources = traffic_source_dimension(users, events)
    tables = {
        "traffic_sources": sources,
        "shop_users": encode_users(clean_users(users, lookup), {"traffic_sources": sources}),
        "shop_orders": drop_columns(clean_orders(orders), ["num_of_item"]),
        "order_items": collapse_order_items(items),
        COUNTED_LINES: items.select("id"),
    }
    publish(spark, folder, tables)


def load_order_batch(spark: SparkSession, folder: str, users: DataFrame, orders: DataFrame, items: DataFrame, lookup: DataFrame) -> None:
    """Bring the published orders, order lines and users up to date with a batch of raw rows, in one new version.

    Batch orders replace their former version. New lines of a known order and product add to its quantity,
    and the lowest id stays. New users are added; known traffic sources keep their ids. Rows may come twice, in a
    batch or in several, without changing anything.
    """
    now = published(spark, folder)
    users, orders, items = (deduplicate(df, ["id"], "created_at") for df in (users, orders, items))
    users = upserts.with_keys_of(users, now["shop_users"], ["id"], present=False)
    sources = dims.extend_dimension(now["traffic_sources"], users, col="traffic_source")
    lines = stored(upserts.with_keys_of(items, now[COUNTED_LINES], ["id"], present=False), "new-order-lines")
    sums = {"id": F.min("id"), "quantity": F.sum("quantity")}
    tables = {
        "traffic_sources": sources,
        "shop_orders": upserts.replace_rows(now["shop_orders"], drop_columns(clean_orders(orders), ["num_of_item"]), ["id"]),
        "order_items": upserts.merge_rows(now["order_items"], collapse_order_items(lines), ORDER_LINE_KEYS, sums),
    }
    added = {"shop_users": encode_users(clean_users(users, lookup), {"traffic_sources": sources}), COUNTED_LINES: lines.select("id")}
    publish(spark, folder, tables, added)


def incremental_order_load_job(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, out_dir: str | None = None) -> DataFrame:
    """Model the rows created before ``cutoff``, then load the others and all orders that changed since.

    Returns (order_id, status, change, lines, units) per order that the batch touches.
    """
    folder = out_dir or new_location(spark, "order-model")
    raw = load_tables(spark, data_dir, ("shop_users", "shop_orders", "order_items", "web_events"))
    lookup = load_postal_lookup(spark, table_path(data_dir, "postal_lookup"), named=False)
    new = _from(cutoff, "created_at")
    before, after = ({n: raw[n].where(c) for n in ("shop_users", "shop_orders", "order_items")} for c in (~new, new))
    after["shop_orders"] = raw["shop_orders"].where(_from(cutoff, *TIME_COLUMNS["shop_orders"]))
    start_order_model(spark, folder, *before.values(), raw["web_events"], lookup)
    load_order_batch(spark, folder, *after.values(), lookup)
    touched = after["shop_orders"].select(F.col("id").alias("order_id")).unionByName(after["order_items"].select("order_id")).distinct()
    model = published(spark, folder)
    lines = upserts.with_keys_of(model["order_items"], touched, ["order_id"])
    units = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"))
    change = F.when(F.col("created_at") >= F.lit(cutoff).cast("timestamp_ntz"), "added").otherwise("updated")
    orders = model["shop_orders"].select(F.col("id").alias("order_id"), "status", change.alias("change"))
    found = upserts.with_keys_of(orders, touched, ["order_id"]).join(units, "order_id", "left")
    return found.select("order_id", "status", "change", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("lines", "units")])


# Sessions ----------------------------------------------------------------------------------


def load_session_batch(spark: SparkSession, folder: str, events: DataFrame) -> DataFrame:
    """Bring the published session table up to date with a batch of events; returns the sessions that it adds or alters.

    Beside the table, each session's first event and last purchase are kept, also of sessions without a purchase.
    These merge with those of the batch, so loaded events aren't read again, and events that come twice,
    late or out of order do no harm. The first batch starts the table.
    """
    batch = stored(sessions.session_parts(events), "session-parts")
    now = published(spark, folder) or {SESSION_PARTS: batch.limit(0), SESSION_TABLE: sessions.sessions_from_parts(batch).limit(0)}
    latest = {"first": F.min("first"), "last_purchase": F.max("last_purchase")}
    keys = sessions.SESSION_KEYS
    parts = upserts.with_keys_of(now[SESSION_PARTS], batch, keys).unionByName(batch).groupBy(*keys).agg(*[c.alias(n) for n, c in latest.items()])
    parts = stored(parts, "merged-session-parts")
    rows = sessions.sessions_from_parts(parts)
    old = upserts.with_keys_of(now[SESSION_TABLE], batch, keys).select(F.struct("*").alias("old"))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"old.{k}")) for k in keys])
    change = F.when(F.col("old").isNull(), "added").when(~F.struct(*sessions.SESSION_COLUMNS).eqNullSafe(F.col("old")), "updated")
    changes = stored(rows.join(old, same, "left").withColumn("change", change).where("change is not null").drop("old"), "session-changes")
    publish(spark, folder, {
        SESSION_PARTS: upserts.replace_rows(now[SESSION_PARTS], parts, keys),
        SESSION_TABLE: upserts.replace_rows(now[SESSION_TABLE], changes.drop("change"), keys),
    })
    return changes


def incremental_session_load_job(spark: SparkSession, data_dir: str, last_loaded_id: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Build the session table from events with ids up to ``last_loaded_id`` and load the others; returns the sessions this changes.

    By default, the ids of the first nine tenths of their range are loaded already.
    """
    folder = out_dir or new_location(spark, "sessions")
    events = timed_events(spark, data_dir)
    if last_loaded_id is None:
        low, high = events.agg(F.min("id"), F.max("id")).first()
        last_loaded_id = low + (high - low) * 9 // 10 if high is not None else 0
    load_session_batch(spark, folder, events.where(F.col("id") <= last_loaded_id))
    return load_session_batch(spark, folder, events.where(F.col("id") > last_loaded_id))


# Products ----------------------------------------------------------------------------------

PRODUCT_DIMENSIONS = {"categories": "category", "brands": "brand", "departments": "department"}
#: A digest of each product as it was last exported.
EXPORTED = "exported_products"


def load_products(spark: SparkSession, folder: str, export: DataFrame) -> DataFrame:
    """Bring the published products and their dimensions up to date with an export; returns the products that it adds or alters.

    Only products with another value than in their last export are cleaned and encoded anew. New categories,
    brands and departments get the next ids; others keep theirs. Products that the export lacks stay. The first
    export starts the tables.
    """
    content = F.sha2(F.to_json(F.struct(*export.columns), {"ignoreNullFields": "false"}), 256)
    digests = stored(export.select("id", content.alias("digest")), "product-digests")
    now = published(spark, folder)
    known = now.get(EXPORTED, digests.limit(0))
    news = stored(upserts.with_keys_of(digests, known, ["id", "digest"], present=False), "new-products")
    cleaned = stored(upserts.with_keys_of(clean_products(export), news, ["id"]), "cleaned-products")
    extended = {n: dims.extend_dimension(now[n], cleaned, col=c) if now else dims.build_dimension(cleaned, c) for n, c in PRODUCT_DIMENSIONS.items()}
    encoded = stored(encode_products(cleaned, extended), "encoded-products")
    products = upserts.replace_rows(now["products"], encoded, ["id"]) if now else encoded
    publish(spark, folder, {**extended, "products": products, EXPORTED: upserts.replace_rows(known, news, ["id"])})
    updated = known.select("id").withColumn("known", F.lit(True))
    change = F.when(F.col("known"), "updated").otherwise("added").alias("change")
    return encoded.join(updated, "id", "left").select("id", change, "name", "retail_price", "category_id", "brand_id", "department_id")


# Column profiles ---------------------------------------------------------------------------

PROFILES = "column_profiles"
PROFILED_TABLES = ("shop_users", "shop_orders", "order_items", "inventory_items", "web_events")


def profile_loads(df: DataFrame, table: str) -> DataFrame:
    """(load_year, table_name, column_name, rows, nulls, sentinels, sketch) per year of ``created_at`` and column, in one pass."""
    year = F.year(parse_utc_text("created_at")).alias("load_year")
    text = {c for c, kind in df.dtypes if kind == "string"}
    each = [
        F.struct(
            F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).alias("nulls"),
            (F.count_if(is_sentinel(c)) if c in text else F.lit(0).cast("long")).alias("sentinels"),
            F.hll_sketch_agg(F.col(c).cast("string"), F.lit(SKETCH_BITS)).alias("sketch"),
        ).alias(f"c{i}")
        for i, c in enumerate(df.columns)
    ]
    wide = df.groupBy(year).agg(F.count(F.lit(1)).alias("rows"), *each)
    columns = F.explode(F.array(*[f"c{i}" for i in range(len(each))])).alias("c")
    return wide.select("load_year", F.lit(table).alias("table_name"), "rows", columns).select("load_year", "table_name", "c.column_name", "rows", "c.nulls", "c.sentinels", "c.sketch")


def store_profiles(spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]) -> None:
    """Profile the rows of whole years and keep the profiles; those of a year that is loaded again are replaced."""
    new = stored(reduce(DataFrame.unionByName, [profile_loads(df, n) for n, df in tables.items()]), "column-profiles")
    known = published(spark, folder).get(PROFILES, new.limit(0))
    publish(spark, folder, {PROFILES: upserts.replace_rows(known, new, ["load_year", "table_name", "column_name"])})


def merged_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored load beside the table up to and including it, merged from the stored profiles alone."""
    profiles = published(spark, folder)[PROFILES]
    column = ["table_name", "column_name"]
    loads = profiles.select("load_year", *column, *[F.col(c).alias(f"load_{c}") for c in ("rows", "nulls", "sentinels")])
    until = loads.join(profiles.withColumnRenamed("load_year", "year"), column).where("year <= load_year")
    sums = [F.sum(c).alias(c) for c in ("rows", "nulls", "sentinels")]
    distinct = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct_values")
    return until.groupBy("load_year", *column, "load_rows", "load_nulls", "load_sentinels").agg(*sums, distinct)


def profile_columns_by_load_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store a profile of each year's rows and merge them, to follow missing and distinct values over the years."""
    folder = out_dir or new_location(spark, "profiles")
    store_profiles(spark, folder, load_tables(spark, data_dir, PROFILED_TABLES))
    return merged_profiles(spark, folder)


# The whole model ---------------------------------------------------------------------------


def publish_model(spark: SparkSession, folder: str, data_dir: str, raw: Mapping[str, DataFrame] | None = None) -> int:
    """Clean and normalize the raw tables and publish the 13 final ones as a new version, if the checks pass."""
    tables = normalize_tables(read_tables(spark, write_cleaned_layer(spark, data_dir, raw=raw), CLEANED_TABLES))
    gate_final_model(tables)
    return publish(spark, folder, tables)


def version_changes(spark: SparkSession, folder: str, old: int, new: int) -> DataFrame:
    """Per final table: its rows in version ``new``, and the keys added, removed and changed since version ``old``."""
    before, after = (published(spark, folder, v) for v in (old, new))
    found = []
    for name in FINAL_TABLES:
        keys = sessions.SESSION_KEYS if name == SESSION_TABLE else ["id"]
        found.append(upserts.compare_versions(before[name], after[name], keys).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, found)


def publish_shop_model_job(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, out_dir: str | None = None) -> DataFrame:
    """Publish the model of the rows created before ``cutoff``, then that of all rows; returns what the second version changes."""
    folder = out_dir or new_location(spark, "published-model")
    raw = load_tables(spark, data_dir, CLEANED_TABLES)
    early = {n: df.where(~_from(cutoff, "created_at")) if "created_at" in df.columns else df for n, df in raw.items()}
    first = publish_model(spark, folder, data_dir, early)
    return version_changes(spark, folder, first, publish_model(spark, folder, data_dir))
