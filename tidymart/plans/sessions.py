"""Session jobs over the clickstream: the start-to-purchase table and what it is for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart.functions.numeric import ratio
from tidymart.functions.times import micros_between
from tidymart.operators import sessions as ops
from tidymart.operators.asof import latest_before
from tidymart.operators.repair import parse_utc_timestamps
from tidymart.plans.cleaning import clean_orders
from tidymart.plans.sales import sold_lines
from tidymart.session import stored
from tidymart.sources.tables import load_table


def timed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw web events with created_at parsed (strictly) to a zone-less timestamp."""
    return parse_utc_timestamps(load_table(spark, data_dir, "web_events"), ["created_at"])


def purchase_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The start-to-purchase session table of the web events."""
    return stored(ops.purchase_sessions(timed_events(spark, data_dir)), "start_to_end_purchase_events")


def avg_time_to_purchase_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of purchase sessions and the mean and total seconds to purchase."""
    return ops.avg_time_to_purchase(purchase_sessions_job(spark, data_dir))


def avg_time_to_purchase_by_traffic_source_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean seconds to purchase per traffic source of the session's first event."""
    sessions = ops.session_traffic_sources(timed_events(spark, data_dir)).where("purchased")
    return ops.avg_time_to_purchase(sessions, ["traffic_source"]).select("traffic_source", "sessions", "avg_time_taken")


def session_conversion_by_traffic_source_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of sessions with a purchase, per traffic source of the session's first event."""
    return ops.conversion_by(ops.session_traffic_sources(timed_events(spark, data_dir)), "traffic_source")


def time_to_purchase_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact session count and approximate median, 90th and 99th percentile of seconds to purchase."""
    return ops.time_quantiles(purchase_sessions_job(spark, data_dir))


def event_type_reach_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event type: distinct events, sessions and users reaching it (repeated rows once)."""
    events = load_table(spark, data_dir, "web_events")
    return events.groupBy("event_type").agg(
        F.count_distinct("id").cast("bigint").alias("events"),
        F.count_distinct("session_id").cast("bigint").alias("sessions"),
        F.count_distinct("user_id").cast("bigint").alias("users"),
    )


def session_path_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a purchase session did before its final purchase: distinct events, product views
    and cart events with a sequence number below the final purchase's.

    The final purchase of each session comes from a partial aggregation; joining it back to
    the events is the only step that meets a whole session, and adaptive execution splits a
    session too large for one task.
    """
    events = load_table(spark, data_dir, "web_events").where(F.col("session_id").isNotNull())
    ends = (
        events.groupBy(*ops.SESSION_KEYS)
        .agg(F.max(F.when(ops.is_purchase(), F.col("sequence_number"))).alias("__end"))
        .where(F.col("__end").isNotNull())
        .select(*[F.col(k).alias(f"__e_{k}") for k in ops.SESSION_KEYS], "__end")
    )
    cond = F.col("user_id").eqNullSafe(F.col("__e_user_id")) & (F.col("session_id") == F.col("__e_session_id"))
    rows = events.join(ends, cond, "inner")
    before = F.col("sequence_number") < F.col("__end")
    kind = F.lower(F.col("event_type"))
    return rows.groupBy(*ops.SESSION_KEYS).agg(
        F.count_distinct(F.when(before, F.col("id"))).cast("bigint").alias("events_before_purchase"),
        F.count_distinct(F.when(before & (kind == "product"), F.col("id"))).cast("bigint").alias("product_views"),
        F.count_distinct(F.when(before & (kind == "cart"), F.col("id"))).cast("bigint").alias("cart_events"),
    )


def attribute_orders_to_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order, the user's web session that began last before it: its id, start, traffic source and the seconds between.

    These are null without such a session. A session may lead to several orders, and may lie far back.
    """
    events = timed_events(spark, data_dir).where("user_id is not null")
    starts = ops.session_starts(events).select("user_id", "session_id", F.col("start").alias("created_at"), "traffic_source")
    orders = clean_orders(load_table(spark, data_dir, "shop_orders")).select("user_id", "created_at", F.col("id").alias("order_id"))
    found = latest_before(orders, starts, "user_id", "created_at", "session_id")
    return found.select(
        "order_id", "latest.session_id", F.col("latest.created_at").alias("session_start"), "latest.traffic_source",
        F.floor(micros_between("latest.created_at", "created_at") / 1_000_000).alias("seconds_before"),
    )


VIEWED = "/product/"


def product_views_and_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: views of its page, sessions that viewed it, units sold, and units per view (null without a view).

    A view is an event whose address is exactly the product's page; copies of an event count once.
    """
    events = load_table(spark, data_dir, "web_events").where(F.col("uri").startswith(VIEWED))
    views = events.groupBy("uri").agg(F.count_distinct("id").alias("views"), F.count_distinct("session_id").alias("viewing_sessions"))
    sold = sold_lines(load_table(spark, data_dir, "order_items"), load_table(spark, data_dir, "shop_orders"))
    units = sold.groupBy("product_id").agg(F.count(F.lit(1)).alias("units"))
    products = load_table(spark, data_dir, "products").select(F.col("id").alias("product_id"), F.concat(F.lit(VIEWED), F.col("id").cast("string")).alias("uri"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("views", "viewing_sessions", "units")]
    both = products.join(views, "uri", "left").join(units, "product_id", "left").select("product_id", *counts)
    return both.withColumn("units_per_view", ratio(F.col("units"), F.col("views")))
