"""Sales analytics over the shop tables: the regional analysis the model is built for.

A sold line is an order line whose order exists and is not cancelled; each line is one unit
and earns its product's retail price (a line of a missing product earns nothing). Lines are
aggregated in stages (per order, then per user) before they meet the user table, so each
join sees at most one row per order or user and a very active account is combined map-side
instead of landing in one task. Money is summed exactly in decimal and reported as double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidymart.functions.numeric import ratio
from tidymart.functions.text import member_key
from tidymart.functions.times import micros_between, parse_utc_text
from tidymart.operators.dimensions import build_dimension
from tidymart.plans.cleaning import clean_products_job
from tidymart.plans.model import CANCELLED
from tidymart.session import stored
from tidymart.sources.tables import load_table

_MONEY = "decimal(38,8)"


def _dec_sum(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.cast(_MONEY))


def _sold_orders(orders: DataFrame, order_columns: dict[str, Column] | None) -> DataFrame:
    """(order_id, user_id, extra order columns) per order that is not cancelled."""
    return orders.where(F.col("status") != F.lit(CANCELLED)).select(
        F.col("id").alias("order_id"), "user_id", *[v.alias(k) for k, v in (order_columns or {}).items()]
    )


def sold_lines(items: DataFrame, orders: DataFrame, order_columns: dict[str, Column] | None = None) -> DataFrame:
    """(order_id, product_id, user_id, extra order columns) per sold line."""
    return items.select("order_id", "product_id").join(_sold_orders(orders, order_columns), "order_id", "inner")


def _priced(lines: DataFrame, products: DataFrame, keys: list[str], extra: dict[str, str] | None = None) -> DataFrame:
    """Lines reduced to (keys, product_id, units) and priced through the products."""
    per_product = lines.groupBy(*keys, "product_id").agg(F.count(F.lit(1)).alias("units"))
    cols = {"retail_price": "retail_price", **(extra or {})}
    p = products.select(F.col("id").alias("product_id"), *[F.col(src).alias(out) for out, src in cols.items()])
    joined = per_product.join(p, "product_id", "left")
    # units x price is formed in double and rounded once to the decimal scale, which gives
    # the exact amount for prices with up to eight decimals.
    return joined.withColumn("revenue", (F.col("units") * F.coalesce(F.col("retail_price"), F.lit(0.0))).cast(_MONEY))


def sales_per_order(lines: DataFrame, products: DataFrame, quantity: Column) -> DataFrame:
    """(order_id, units, revenue) over order lines of ``quantity`` units; a missing product or price earns nothing."""
    price = products.select(F.col("id").alias("product_id"), F.col("retail_price").alias("price"))
    revenue = quantity * F.coalesce("price", F.lit(0.0))
    return lines.join(price, "product_id", "left").groupBy("order_id").agg(F.sum(quantity).alias("units"), _dec_sum(revenue).alias("revenue"))


def _sales_by_user_attributes(
    items: DataFrame,
    orders: DataFrame,
    users: DataFrame,
    products: DataFrame,
    user_columns: list[str],
    order_columns: dict[str, Column] | None = None,
) -> DataFrame:
    """orders, units, revenue per (user_columns, order_columns).

    Lines are reduced per order before they meet the orders, so the tasks of that join hold orders, not lines.
    If an order is there twice, its lines count for each copy, but it is one order.
    """
    order_keys = list((order_columns or {}).keys())
    sold = _sold_orders(orders, order_columns)
    copies = sold.groupBy(*sold.columns).agg(F.count(F.lit(1)).alias("n"))
    copies = copies.select("*", F.explode(F.sequence(F.lit(1), "n")).alias("copy"))
    per_order = sales_per_order(items.select("order_id", "product_id"), products, F.lit(1))
    per_user = per_order.join(copies, "order_id").groupBy("user_id", *order_keys).agg(
        F.count_if(F.col("copy") == 1).alias("orders"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue")
    )
    u = users.select(F.col("id").alias("user_id"), *user_columns)
    joined = per_user.join(u, "user_id", "left")
    return joined.groupBy(*user_columns, *order_keys).agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast("double").alias("revenue"),
    )


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, data_dir, n) for n in names]


def regional_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """orders, units and revenue per user country and state."""
    items, orders, users, products = _tables(spark, data_dir, "order_items", "shop_orders", "shop_users", "products")
    return _sales_by_user_attributes(items, orders, users, products, ["country", "state"])


def monthly_sales_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """orders, units and revenue per user country and calendar month of the order."""
    items, orders, users, products = _tables(spark, data_dir, "order_items", "shop_orders", "shop_users", "products")
    month = F.trunc(F.to_date(parse_utc_text("created_at")), "month")
    out = _sales_by_user_attributes(items, orders, users, products, ["country"], {"month": month})
    return out.select("country", "month", "orders", "units", "revenue")


def sales_by_category_and_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """units and revenue per product category and user country."""
    items, orders, users, products = _tables(spark, data_dir, "order_items", "shop_orders", "shop_users", "products")
    lines = sold_lines(items, orders)
    per_user = (
        _priced(lines, products, ["user_id"], {"category": "category"})
        .groupBy("user_id", "category")
        .agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    )
    u = users.select(F.col("id").alias("user_id"), "country")
    return (
        per_user.join(u, "user_id", "left")
        .groupBy("category", "country")
        .agg(F.sum("units").cast("bigint").alias("units"), F.sum("revenue").cast("double").alias("revenue"))
    )


def return_rate_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of sold units whose order was returned, per product category."""
    items, orders, products = _tables(spark, data_dir, "order_items", "shop_orders", "products")
    lines = sold_lines(items, orders, {"returned": F.col("status") == F.lit("Returned")})
    priced = _priced(lines, products, ["returned"], {"category": "category"})
    out = priced.groupBy("category").agg(
        F.sum("units").cast("bigint").alias("units"),
        F.coalesce(F.sum(F.when(F.col("returned"), F.col("units"))), F.lit(0)).cast("bigint").alias("returned_units"),
    )
    return out.withColumn("return_rate", ratio(F.col("returned_units"), F.col("units")))


def top_brands_per_category_job(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` best-selling brands by revenue in each category (a top-k report).

    Brands are members of the brand dimension of the cleaned products, so spelling variants
    are one brand.
    """
    items, orders = _tables(spark, data_dir, "order_items", "shop_orders")
    products = clean_products_job(spark, data_dir)
    brands = build_dimension(products, "brand").select(member_key("name").alias("__bkey"), F.col("name").alias("__bname"))
    p = products.join(brands, member_key("brand") == F.col("__bkey"), "left").select(
        "id", "category", F.col("__bname").alias("brand"), "retail_price"
    )
    lines = sold_lines(items, orders)
    per_product = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("units"))
    priced = per_product.join(
        p.select(F.col("id").alias("product_id"), "category", "brand", "retail_price"), "product_id", "inner"
    )
    per_brand = priced.groupBy("category", "brand").agg(
        F.sum((F.col("units") * F.col("retail_price")).cast(_MONEY)).cast("double").alias("revenue"),
        F.sum("units").cast("bigint").alias("units"),
    )
    w = Window.partitionBy("category").orderBy(F.desc_nulls_last("revenue"), F.asc("brand"))
    ranked = per_brand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("category", F.col("rank").cast("int"), "brand", "revenue", "units")


def fulfillment_times_by_distribution_center_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hours from order to shipping and shipping to delivery per product's center."""
    items, orders, products, centers = _tables(spark, data_dir, "order_items", "shop_orders", "products", "distribution_centers")
    o = orders.select(
        F.col("id").alias("order_id"),
        micros_between(parse_utc_text("created_at"), parse_utc_text("shipped_at")).alias("ship_us"),
        micros_between(parse_utc_text("shipped_at"), parse_utc_text("delivered_at")).alias("deliver_us"),
    )
    per_product = (
        items.select("order_id", "product_id")
        .join(o, "order_id", "inner")
        .groupBy("product_id")
        .agg(
            F.count("ship_us").alias("shipped_lines"),
            _dec_sum("ship_us").alias("ship_sum"),
            F.count("deliver_us").alias("delivered_lines"),
            _dec_sum("deliver_us").alias("deliver_sum"),
        )
    )
    p = products.select(F.col("id").alias("product_id"), "distribution_center_id")
    per_center = (
        per_product.join(p, "product_id", "left")
        .groupBy("distribution_center_id")
        .agg(
            F.sum("shipped_lines").alias("shipped_lines"),
            F.sum("ship_sum").alias("ship_sum"),
            F.sum("delivered_lines").alias("delivered_lines"),
            F.sum("deliver_sum").alias("deliver_sum"),
        )
    )
    c = centers.select(F.col("id").alias("distribution_center_id"), F.col("name").alias("center_name"))
    hour_us = 3_600_000_000.0
    out = per_center.join(c, "distribution_center_id", "left")
    return out.select(
        "distribution_center_id",
        "center_name",
        F.col("shipped_lines").cast("bigint"),
        (ratio(F.col("ship_sum"), F.col("shipped_lines")) / hour_us).alias("avg_hours_to_ship"),
        F.col("delivered_lines").cast("bigint"),
        (ratio(F.col("deliver_sum"), F.col("delivered_lines")) / hour_us).alias("avg_hours_to_deliver"),
    )


def repeat_customers_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with at least one and at least two non-cancelled orders, per country."""
    orders, users = _tables(spark, data_dir, "shop_orders", "shop_users")
    per_user = orders.where(F.col("status") != F.lit(CANCELLED)).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    u = users.select(F.col("id").alias("user_id"), "country")
    out = per_user.join(u, "user_id", "inner").groupBy("country").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.count_if(F.col("n") >= 2).cast("bigint").alias("repeat_customers"),
    )
    return out.withColumn("repeat_share", ratio(F.col("repeat_customers"), F.col("customers")))


# Ninety days, the retention window of a signup cohort.
RETENTION_SECONDS = 90 * 24 * 3600


def user_signup_cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly signup cohort: users, buyers and buyers within ninety days of signing up."""
    orders, users = _tables(spark, data_dir, "shop_orders", "shop_users")
    first = (
        orders.where(F.col("status") != F.lit(CANCELLED))
        .groupBy("user_id")
        .agg(F.min(parse_utc_text("created_at")).alias("first_order"))
    )
    u = users.select(F.col("id").alias("user_id"), parse_utc_text("created_at").alias("signed_up"))
    joined = u.join(first, "user_id", "left")
    within = micros_between(F.col("signed_up"), F.col("first_order")) <= F.lit(RETENTION_SECONDS * 1_000_000)
    return joined.groupBy(F.trunc(F.to_date("signed_up"), "month").alias("cohort_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("users"),
        F.count("first_order").cast("bigint").alias("buyers"),
        F.count_if(F.col("first_order").isNotNull() & within).cast("bigint").alias("buyers_90d"),
    )


def unsold_stock_age_by_distribution_center_job(
    spark: SparkSession, data_dir: str, as_of: str = "2025-01-01 00:00:00"
) -> DataFrame:
    """Stock never ordered (no order line points at it), its count, mean age and oldest time."""
    inventory, items = _tables(spark, data_dir, "inventory_items", "order_items")
    ordered = items.where(F.col("inventory_item_id").isNotNull()).select(F.col("inventory_item_id").alias("id"))
    unsold = inventory.join(ordered, "id", "left_anti").select(
        "product_distribution_center_id", parse_utc_text("created_at").alias("created_at")
    )
    age_us = micros_between(F.col("created_at"), F.lit(as_of).cast("timestamp_ntz"))
    out = unsold.groupBy(F.col("product_distribution_center_id").alias("distribution_center_id")).agg(
        F.count(F.lit(1)).cast("bigint").alias("unsold_units"),
        _dec_sum(age_us).alias("__age"),
        F.count(age_us).alias("__n"),
        F.min("created_at").alias("oldest_created_at"),
    )
    return out.select(
        "distribution_center_id",
        "unsold_units",
        (ratio(F.col("__age"), F.col("__n")) / 86_400_000_000.0).alias("avg_age_days"),
        "oldest_created_at",
    )


def order_status_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per user country and status; an order of a missing user has a null country."""
    orders, users = _tables(spark, data_dir, "shop_orders", "shop_users")
    per_user = orders.groupBy("user_id", "status").agg(F.count(F.lit(1)).alias("n"))
    u = users.select(F.col("id").alias("user_id"), "country")
    return per_user.join(u, "user_id", "left").groupBy("country", "status").agg(F.sum("n").cast("bigint").alias("orders"))


def product_margin_by_department_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products, those with a cost, and mean margin and margin percentage per department."""
    p = clean_products_job(spark, data_dir)
    has_cost = F.col("cost").isNotNull()
    margin = F.col("retail_price") - F.col("cost")
    return p.groupBy("department").agg(
        F.count(F.lit(1)).cast("bigint").alias("products"),
        F.count_if(has_cost).cast("bigint").alias("products_with_cost"),
        F.avg(F.when(has_cost, margin)).alias("avg_margin"),
        F.avg(F.when(has_cost & (F.col("retail_price") > 0), margin / F.col("retail_price") * 100.0)).alias("avg_margin_pct"),
    )


def regional_category_gaps(lines: DataFrame) -> DataFrame:
    """Sales of each category in each state beside what the country's sales lead one to expect.

    ``lines`` has (country, state, category, units, revenue). Every state of a country is combined with every
    category of that country. ``expected_revenue`` is the state's revenue times the category's share of the
    country's; ``ratio`` is revenue over it, below 1 where the category sells worse than in the country.
    """
    cells = stored(lines.groupBy("country", "state", "category").agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue")), "regional-categories")
    total = lambda *keys, name: cells.groupBy(*keys).agg(F.sum("revenue").alias(name))
    states, categories = total("country", "state", name="of_state"), total("country", "category", name="of_category")
    # States and categories are few per country; their pairs are the rows asked for.
    grid = states.alias("s").join(categories.alias("c"), F.col("s.country").eqNullSafe(F.col("c.country"))).select("s.*", "c.category", "c.of_category")
    countries = total("country", name="of_country")
    grid = grid.alias("g").join(countries.alias("t"), F.col("g.country").eqNullSafe(F.col("t.country"))).select("g.*", "t.of_country").alias("g")
    same = [F.col(f"g.{c}").eqNullSafe(F.col(f"x.{c}")) for c in ("country", "state", "category")]
    rows = grid.join(cells.alias("x"), same[0] & same[1] & same[2], "left")
    double = lambda c: F.col(c).cast("double")
    expected = ratio(double("of_state") * double("of_category"), F.col("of_country"))
    revenue = F.coalesce(double("x.revenue"), F.lit(0.0))
    return rows.select(
        "g.country", "g.state", "g.category", F.coalesce("x.units", F.lit(0)).cast("bigint").alias("units"), revenue.alias("revenue"),
        expected.alias("expected_revenue"), ratio(revenue, expected).alias("ratio"),
    )


def regional_category_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product categories per state that sell better or worse than in the country as a whole."""
    items, orders, users, products = _tables(spark, data_dir, "order_items", "shop_orders", "shop_users", "products")
    known = products.where(F.col("id").isNotNull())
    lines = _priced(sold_lines(items, orders), known, ["user_id"], {"category": "category", "known_id": "id"}).where("known_id is not null")
    per_user = lines.groupBy("user_id", "category").agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    return regional_category_gaps(per_user.join(users.select(F.col("id").alias("user_id"), "country", "state"), "user_id"))
