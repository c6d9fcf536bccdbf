"""Sales figures from the written final model, through its ids and quantities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart.plans.cleaning import write_cleaned_layer
from tidymart.plans.model import CANCELLED, FINAL_TABLES
from tidymart.plans.normalization import refuse_collapsed_items, write_final_model
from tidymart.plans.sales import regional_sales_job, sales_per_order
from tidymart.sources.sinks import read_tables


def written_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> dict[str, DataFrame]:
    """The final model under ``model_dir``, or without one, a new model of the raw tables."""
    if model_dir is None:
        refuse_collapsed_items(spark, data_dir)
        model_dir = write_final_model(spark, write_cleaned_layer(spark, data_dir))
    return read_tables(spark, model_dir, FINAL_TABLES)


def orders_with_sales(model: dict[str, DataFrame]) -> DataFrame:
    """(user_id, month, orders, units, revenue) over final lines of orders that are not cancelled.

    Lines are reduced per order before they meet the orders, and orders per user and month.
    """
    per_order = sales_per_order(model["order_items"], model["products"], F.col("quantity"))
    sold = model["shop_orders"].where(F.col("status") != CANCELLED).select(
        F.col("id").alias("order_id"), "user_id", F.trunc("created_at", "month").alias("month")
    )
    return per_order.join(sold, "order_id").groupBy("user_id", "month").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue")
    )


def _totals(sales: DataFrame, keys: list[str]) -> DataFrame:
    return sales.groupBy(*keys).agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast("double").alias("revenue"),
    )


def sales_by_traffic_source(model: dict[str, DataFrame]) -> DataFrame:
    """Units and revenue per traffic source of the user and month of the order; a missing user has none."""
    users = model["shop_users"].select(F.col("id").alias("user_id"), "traffic_source_id")
    sums = _totals(orders_with_sales(model).join(users, "user_id", "left"), ["traffic_source_id", "month"])
    names = model["traffic_sources"].select(F.col("id").alias("traffic_source_id"), F.col("name").alias("traffic_source"))
    return sums.join(names, "traffic_source_id", "left").select("traffic_source_id", "traffic_source", "month", "units", "revenue")


def compare_regional_sales(raw: DataFrame, model: dict[str, DataFrame]) -> DataFrame:
    """Per country and state: orders, units and revenue of ``raw`` beside those of the model, and whether they match."""
    users = model["shop_users"].select(F.col("id").alias("user_id"), "country", "state")
    own = _totals(orders_with_sales(model).join(users, "user_id", "left"), ["country", "state"])
    r, m = raw.alias("r"), own.alias("m")
    same = F.col("r.country").eqNullSafe(F.col("m.country")) & F.col("r.state").eqNullSafe(F.col("m.state"))
    there = F.col("r.orders").isNotNull()
    sides = r.join(m, same, "full").select(
        *(F.when(there, F.col(f"r.{k}")).otherwise(F.col(f"m.{k}")).alias(k) for k in ("country", "state")),
        *(F.coalesce(f"{a}.{c}", F.lit(0)).alias(f"{side}_{c}") for c in ("orders", "units", "revenue") for a, side in (("r", "raw"), ("m", "model"))),
    )
    near = F.abs(F.col("raw_revenue") - F.col("model_revenue")) <= 1e-9 * F.greatest(F.abs("raw_revenue"), F.abs("model_revenue"))
    return sides.withColumn("matches", (F.col("raw_orders") == F.col("model_orders")) & (F.col("raw_units") == F.col("model_units")) & near)


def sales_by_traffic_source_job(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Units and revenue per user traffic source and month, from the written model."""
    return sales_by_traffic_source(written_model(spark, data_dir, model_dir))


def reconcile_model_sales_job(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Regional sales from the written model beside those from the raw tables, to show that normalization keeps them."""
    return compare_regional_sales(regional_sales_job(spark, data_dir), written_model(spark, data_dir, model_dir))
