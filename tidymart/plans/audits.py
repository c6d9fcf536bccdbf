"""Audit jobs over the raw and cleaned shop tables: keys, dependencies, redundancy, quality.

These are the measurements behind the project's decisions: which relationships hold,
which copied columns are redundant and may be dropped, why inventory sold_at is not
trusted, how many sentinel cities the lookup repairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart.functions.text import is_sentinel
from tidymart.operators import aggregates, audits, lookups, repair, rows
from tidymart.operators.dependencies import find_foreign_keys, redundant_columns
from tidymart.plans.cleaning import clean_orders, clean_users_job, clean_web_events_job
from tidymart.plans.model import ID_TABLES, RAW_RELATIONSHIPS, TIME_COLUMNS
from tidymart.sources.tables import load_table, load_tables


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_foreign_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphans of the eight declared relationships of the raw tables."""
    names = {t for r in RAW_RELATIONSHIPS for t in (r.child, r.parent)}
    return audits.check_foreign_keys(load_tables(spark, data_dir, names), RAW_RELATIONSHIPS)


def check_raw_primary_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, repeated and exactly repeated ids per raw table, in one aggregation over the
    partial measures of all seven tables."""
    parts = _union([audits.primary_key_parts(load_table(spark, data_dir, t), "id", t) for t in ID_TABLES])
    return audits.sum_primary_key_parts(parts)


INVENTORY_COPIES = (
    "product_category",
    "product_name",
    "product_brand",
    "product_retail_price",
    "product_department",
    "product_sku",
    "product_distribution_center_id",
    "cost",
)


def check_inventory_product_dependency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does product_id fix each product copy (and cost) in the stock table? The case for dropping the copies."""
    return audits.check_dependency(load_table(spark, data_dir, "inventory_items"), "product_id", INVENTORY_COPIES)


ORDER_COPIES = ("user_id", "status", "shipped_at", "delivered_at", "returned_at", "created_at")


def check_order_item_dependency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does order_id fix each order field copied into order lines? The case for dropping the copies."""
    return audits.check_dependency(load_table(spark, data_dir, "order_items"), "order_id", ORDER_COPIES)


def items_created_after_shipping_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines whose creation time is later than their ship time, among lines with both times."""
    items = repair.parse_utc_timestamps(load_table(spark, data_dir, "order_items"), ["created_at", "shipped_at"])
    return audits.check_time_order(items, "created_at", "shipped_at").select(
        "with_both", F.col("violations").alias("created_after_shipped")
    )


def order_item_count_mismatches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose stored num_of_item differs from their number of order lines (0 when none)."""
    orders = load_table(spark, data_dir, "shop_orders")
    items = load_table(spark, data_dir, "order_items")
    return audits.check_child_count(orders, items, "id", "order_id", "num_of_item").select(
        F.col("id").alias("order_id"), "num_of_item", "item_rows"
    )


def foreign_key_impact_job(spark: SparkSession, data_dir: str, table: str = "inventory_items") -> DataFrame:
    """The declared relationships touching ``table`` and the child rows using each, before it is retired."""
    names = {t for r in RAW_RELATIONSHIPS for t in (r.child, r.parent) if table in (r.child, r.parent)}
    return audits.foreign_key_impact(load_tables(spark, data_dir, names), RAW_RELATIONSHIPS, table)


PROFILED_TABLES = (
    "distribution_centers",
    "postal_lookup",
    "products",
    "shop_users",
    "shop_orders",
    "order_items",
    "inventory_items",
    "web_events",
)


def profile_raw_columns_job(spark: SparkSession, data_dir: str, approx: bool = False) -> DataFrame:
    """Type, rows, nulls, sentinels, text timestamps and distinct values of every raw column."""
    return _union([audits.profile_columns(load_table(spark, data_dir, t), t, approx) for t in PROFILED_TABLES])


def approx_profile_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw column profile with sketch-based distinct counts, for tables too large to count exactly."""
    return profile_raw_columns_job(spark, data_dir, approx=True)


def sale_price_redundancy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a line's sale price equals its product's retail price: the case for dropping sale_price."""
    return aggregates.redundancy_pct(
        load_table(spark, data_dir, "order_items"),
        load_table(spark, data_dir, "products"),
        "product_id",
        "id",
        "sale_price",
        "retail_price",
    )


def unsold_inventory_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock units with no sold time that were ordered, and ordered and shipped: can sold_at be trusted?"""
    return aggregates.unsold_counts(
        load_table(spark, data_dir, "inventory_items"),
        load_table(spark, data_dir, "order_items"),
        load_table(spark, data_dir, "shop_orders"),
    )


def sold_at_inconsistency_pct_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shipped share, in percent, of stock units ordered but not marked sold."""
    return aggregates.inconsistency_pct(unsold_inventory_counts_job(spark, data_dir))


def cost_imputation_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The retail-to-cost rate per table, by the project's formula and over complete pairs."""
    frames = []
    for table, retail in (("products", "retail_price"), ("inventory_items", "product_retail_price")):
        df = load_table(spark, data_dir, table)
        rate = repair.ratio_of_sums(df, retail, "cost")
        paired = repair.ratio_of_sums(df, retail, "cost", paired=True)
        frames.append(rate.select(F.lit(table).alias("table_name"), "rate", paired.select("rate").scalar().alias("paired_rate")))
    return _union(frames)


def null_cost_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw stock units whose cost is missing, before repair."""
    return rows.null_rows(load_table(spark, data_dir, "inventory_items"), "cost")


# The best-selling product of the shop, the default subject of the inventory probe.
BEST_SELLER_ID = 10000000001


def inventory_for_product_job(spark: SparkSession, data_dir: str, product_id: int = BEST_SELLER_ID) -> DataFrame:
    """Every raw stock unit of one product, showing that its copies repeat the product row."""
    return rows.lookup_rows(load_table(spark, data_dir, "inventory_items"), "product_id", product_id)


def sentinel_postal_keys_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (postal code, city, country) of users whose city is a sentinel text, before repair."""
    return aggregates.distinct_sentinel_keys(
        load_table(spark, data_dir, "shop_users"), "city", ["postal_code", "city", "country"]
    )


def sentinel_postal_keys_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (postal code, city, state) of web events whose city is a sentinel text, before repair."""
    return aggregates.distinct_sentinel_keys(
        load_table(spark, data_dir, "web_events"), "city", ["postal_code", "city", "state"]
    )


def city_repair_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and user country: sentinel cities, repaired ones and those marked Unknown.

    The raw sentinel flag is carried through the same repair the cleaning job applies, so
    each row's outcome is read off the row itself.
    """
    from tidymart.plans.cleaning import _lookup, clean_users, clean_web_events

    lookup = _lookup(spark, data_dir)
    frames = []
    for table, clean, country in (
        ("shop_users", clean_users, "country"),
        ("web_events", clean_web_events, None),
    ):
        raw = load_table(spark, data_dir, table).withColumn("__was_sentinel", is_sentinel("city"))
        cleaned = clean(raw, lookup)
        group = F.col(country) if country else F.lit(None).cast("string")
        frames.append(
            cleaned.where("__was_sentinel")
            .groupBy(group.alias("country"))
            .agg(
                F.count(F.lit(1)).cast("bigint").alias("sentinel_rows"),
                F.count_if(F.col("city") != F.lit("Unknown")).cast("bigint").alias("repaired_rows"),
                F.count_if(F.col("city") == F.lit("Unknown")).cast("bigint").alias("unknown_rows"),
            )
            .select(F.lit(table).alias("table_name"), "*")
        )
    return _union(frames)


def remaining_sentinel_cities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities still holding the sentinel after repair, exact and by substring; both should be 0."""
    frames = []
    for table, cleaned in (("shop_users", clean_users_job(spark, data_dir)), ("web_events", clean_web_events_job(spark, data_dir))):
        frames.append(
            cleaned.agg(
                F.count_if(is_sentinel("city", match="exact")).cast("bigint").alias("exact_sentinels"),
                F.count_if(is_sentinel("city")).cast("bigint").alias("substring_sentinels"),
            ).select(F.lit(table).alias("table_name"), "*")
        )
    return _union(frames)


ORDER_FIELDS = ("user_id", "status", "created_at", "shipped_at", "delivered_at", "returned_at")


def compare_items_with_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Each line's copies of order fields next to the order's values (inner join, times parsed)."""
    times = TIME_COLUMNS["order_items"]
    return lookups.compare_with_parent(
        repair.parse_utc_timestamps(items, times),
        clean_orders(orders),
        "order_id",
        "id",
        ORDER_FIELDS,
        keep={"item_id": "id"},
    )


def compare_items_with_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order line's copies of order fields next to its order's values."""
    return compare_items_with_orders(load_table(spark, data_dir, "order_items"), load_table(spark, data_dir, "shop_orders"))


def preview_item_order_comparison_job(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` lines with the smallest ids of the line-versus-order comparison, in id order."""
    return rows.preview(compare_items_with_orders_job(spark, data_dir), ["item_id"], n)


def items_for_order_list_job(spark: SparkSession, data_dir: str, order_ids=None) -> DataFrame:
    """Lines of a list of orders with the order's status and time.

    Without a list, the eight orders with the most lines are checked; they are found by a
    top-k over per-order line counts.
    """
    items = load_table(spark, data_dir, "order_items")
    orders = load_table(spark, data_dir, "shop_orders")
    if order_ids is None:
        top = items.groupBy("order_id").count().orderBy(F.desc("count"), F.asc("order_id")).limit(8)
        order_ids = [r.order_id for r in top.collect()]
    out = lookups.items_for_orders(
        items.select("order_id", "product_id", F.col("id").alias("item_id")),
        clean_orders(orders),
        order_ids,
        order_columns={"order_status": "status", "order_created_at": "created_at"},
    )
    return out.select("order_id", "product_id", "item_id", "order_status", "order_created_at")


COPY_PAIRS = (
    ("product_category", "category"),
    ("product_name", "name"),
    ("product_brand", "brand"),
    ("product_retail_price", "retail_price"),
    ("product_department", "department"),
    ("product_sku", "sku"),
    ("product_distribution_center_id", "distribution_center_id"),
)


def inventory_copy_mismatches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per copied column: joined units, units whose copy differs from the product, null copies."""
    inv = load_table(spark, data_dir, "inventory_items")
    prod = load_table(spark, data_dir, "products")
    p = prod.select(F.col("id").alias("__pid"), *[F.col(pc).alias(f"__p_{pc}") for _, pc in COPY_PAIRS])
    joined = inv.join(p, F.col("product_id") == F.col("__pid"), "inner")
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, (cc, pc) in enumerate(COPY_PAIRS):
        aggs.append(F.count_if(~F.col(cc).eqNullSafe(F.col(f"__p_{pc}"))).alias(f"__d{i}"))
        aggs.append(F.count_if(F.col(cc).isNull() & F.col(f"__p_{pc}").isNotNull()).alias(f"__z{i}"))
    wide = joined.agg(*aggs)
    stacked = ", ".join(f"'{cc}', '{pc}', __d{i}, __z{i}" for i, (cc, pc) in enumerate(COPY_PAIRS))
    long = wide.selectExpr("__n", f"stack({len(COPY_PAIRS)}, {stacked}) as (copy_column, product_column, d, z)")
    return long.select(
        "copy_column",
        "product_column",
        F.col("__n").cast("bigint").alias("joined_rows"),
        F.col("d").cast("bigint").alias("differing_rows"),
        F.col("z").cast("bigint").alias("null_copies"),
    )


def order_timeline_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose times are out of order or disagree with their status."""
    o = clean_orders(load_table(spark, data_dir, "shop_orders"))

    def before(a: str, b: str):
        return F.count_if(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) < F.col(b))).cast("bigint")

    return o.agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        before("shipped_at", "created_at").alias("shipped_before_created"),
        before("delivered_at", "shipped_at").alias("delivered_before_shipped"),
        before("returned_at", "delivered_at").alias("returned_before_delivered"),
        F.count_if((F.col("status") == "Returned") & F.col("returned_at").isNull()).cast("bigint").alias("returned_without_time"),
        F.count_if(F.col("status").isin("Shipped", "Complete", "Returned") & F.col("shipped_at").isNull())
        .cast("bigint")
        .alias("shipped_without_time"),
    )


def brand_spelling_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand members written more than one way, to review the case and white-space merge.

    Per member key (lower-cased, trailing spaces removed) of the raw brands: the name the
    brand dimension keeps (smallest spelling), the largest spelling, the number of distinct
    spellings and of products. Spellings are counted first (hash aggregation), then grouped.
    """
    from tidymart.functions.text import member_key

    products = load_table(spark, data_dir, "products").where(F.col("brand").isNotNull())
    per_spelling = products.groupBy("brand").agg(F.count(F.lit(1)).alias("n"))
    members = per_spelling.groupBy(member_key("brand").alias("__key")).agg(
        F.min("brand").alias("brand"),
        F.max("brand").alias("other_spelling"),
        F.count(F.lit(1)).cast("bigint").alias("spellings"),
        F.sum("n").cast("bigint").alias("products"),
    )
    return members.where(F.col("spellings") > 1).select("brand", "other_spelling", "spellings", "products")


def order_copy_mismatches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order field copied into order lines: joined lines, lines whose copy differs from
    the order (null against non-null differs, two nulls agree, times compared as parsed
    values) and lines whose copy is null while the order's is not."""
    compared = compare_items_with_orders_job(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, c in enumerate(ORDER_FIELDS):
        child, parent = F.col(f"child_{c}"), F.col(f"parent_{c}")
        aggs.append(F.count_if(~child.eqNullSafe(parent)).alias(f"__d{i}"))
        aggs.append(F.count_if(child.isNull() & parent.isNotNull()).alias(f"__z{i}"))
    wide = compared.agg(*aggs)
    stacked = ", ".join(f"'{c}', __d{i}, __z{i}" for i, c in enumerate(ORDER_FIELDS))
    long = wide.selectExpr("__n", f"stack({len(ORDER_FIELDS)}, {stacked}) as (column_name, d, z)")
    return long.select(
        "column_name",
        F.col("__n").cast("bigint").alias("joined_rows"),
        F.col("d").cast("bigint").alias("differing_rows"),
        F.col("z").cast("bigint").alias("null_copies"),
    )


def sold_at_repair_candidates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock units with no sold time that an order line sold and whose order shipped: the
    earliest such ship time is proposed as the sold time. One row per unit, with the number
    of shipped lines pointing at it."""
    inventory = load_table(spark, data_dir, "inventory_items")
    items = load_table(spark, data_dir, "order_items")
    orders = clean_orders(load_table(spark, data_dir, "shop_orders"))
    unsold = inventory.where(F.col("sold_at").isNull()).select(F.col("id").alias("inventory_item_id"), "product_id")
    shipped = orders.where(F.col("shipped_at").isNotNull()).select(F.col("id").alias("order_id"), "shipped_at")
    lines = items.select("inventory_item_id", "order_id").join(shipped, "order_id", "inner")
    per_unit = lines.groupBy("inventory_item_id").agg(
        F.min("shipped_at").alias("proposed_sold_at"), F.count(F.lit(1)).cast("bigint").alias("shipped_lines")
    )
    return unsold.join(per_unit, "inventory_item_id", "inner").select(
        "inventory_item_id", "product_id", "proposed_sold_at", "shipped_lines"
    )


def lookup_key_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postal lookup keys with more than one place, the place the repair picks (the smallest)
    and how many sentinel cities each would repair: (country code, postal code) for users,
    (postal code, state) for web events. Sentinel rows are counted per key before the join."""
    from tidymart.operators.lookups import COUNTRY_CODES
    from tidymart.plans.cleaning import _lookup

    lookup = _lookup(spark, data_dir).where(F.col("column3").isNotNull())
    entries = []
    for name, code in COUNTRY_CODES.items():
        entries += [F.lit(name), F.lit(code)]
    code = F.create_map(*entries)[F.col("country")]
    specs = (
        ("country_code+postal_code", ("column1", "column2"), "shop_users", (code, F.col("postal_code"))),
        ("postal_code+state", ("column2", "column4"), "web_events", (F.col("postal_code"), F.col("state"))),
    )
    frames = []
    for kind, (k1, k2), table, (e1, e2) in specs:
        conflicts = (
            lookup.groupBy(F.col(k1).alias("first_key"), F.col(k2).alias("second_key"))
            .agg(F.count_distinct("column3").cast("bigint").alias("places"), F.min("column3").alias("chosen_place"))
            .where(F.col("places") > 1)
        )
        rows = load_table(spark, data_dir, table).where(is_sentinel("city"))
        affected = rows.groupBy(e1.alias("first_key"), e2.alias("second_key")).agg(F.count(F.lit(1)).alias("n"))
        joined = conflicts.join(affected, ["first_key", "second_key"], "left")
        frames.append(
            joined.select(
                F.lit(kind).alias("lookup_key"),
                "first_key",
                "second_key",
                "places",
                "chosen_place",
                F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("affected_rows"),
            )
        )
    return _union(frames)


DEPENDENCY_TABLES = ("products", "shop_users", "shop_orders", "order_items", "inventory_items", "web_events")


def find_redundant_columns_job(spark: SparkSession, data_dir: str, max_share: float = 0.05) -> DataFrame:
    """Column pairs of the raw tables where one almost determines the other, with the exceptions."""
    found = [redundant_columns(load_table(spark, data_dir, t), max_share).select(F.lit(t).alias("table_name"), "*") for t in DEPENDENCY_TABLES]
    return _union(found)


def find_foreign_keys_job(spark: SparkSession, data_dir: str, max_share: float = 0.05) -> DataFrame:
    """Columns of the raw tables that seem to refer to another table's key."""
    return find_foreign_keys(load_tables(spark, data_dir), max_share)
