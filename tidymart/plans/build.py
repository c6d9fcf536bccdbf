"""The whole flow: check keys, clean, audit, normalize and write the final model.

The audits run on the written cleaned layer before any column is dropped; their one-row
figures form a report kept with the model. Sessions are built from the cleaned events
before their event type is encoded, and inventory is retired last.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart.operators import aggregates, audits
from tidymart.plans.cleaning import write_cleaned_layer
from tidymart.operators.brands import brands_in_names
from tidymart.plans.model import CLEANED_TABLES, UNBRANDED_PRODUCT
from tidymart.plans.normalization import refuse_collapsed_items, write_final_model
from tidymart.session import join_path, new_location, stored
from tidymart.sources.sinks import read_tables, write_table
from tidymart.sources.tables import load_table


def audit_report(cleaned: dict[str, DataFrame]) -> DataFrame:
    """(step, measure, value) for the audits that justify the normalization."""
    unsold = aggregates.unsold_counts(cleaned["inventory_items"], cleaned["order_items"], cleaned["shop_orders"])
    parts = {
        "unsold_inventory_counts": unsold,
        "sold_at_inconsistency_pct": aggregates.inconsistency_pct(unsold),
        "sale_price_redundancy": aggregates.redundancy_pct(
            cleaned["order_items"], cleaned["products"], "product_id", "id", "sale_price", "retail_price"
        ),
        "order_item_count_mismatches": audits.check_child_count(
            cleaned["shop_orders"], cleaned["order_items"], "id", "order_id", "num_of_item"
        ).agg(F.count(F.lit(1)).alias("mismatched_orders")),
    }
    frames = []
    for step, df in parts.items():
        stacked = ", ".join(f"'{c}', cast(`{c}` as double)" for c in df.columns)
        frames.append(df.selectExpr(f"'{step}' as step", f"stack({len(df.columns)}, {stacked}) as (measure, value)"))
    return reduce(lambda a, b: a.unionByName(b), frames)


def build_shop_model_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, brand_overrides=None) -> DataFrame:
    """Run the whole flow from the raw tables under ``data_dir``; returns the audit report.

    Writes ``<out>/cleaned`` (seven tables and the raw key report) and ``<out>/model`` (13
    tables, the dimension and key reports, and ``_audit_report``) under a new folder.
    ``brand_overrides`` (id to brand, or a DataFrame of both) names brands that products lack.
    """
    refuse_collapsed_items(spark, data_dir)
    out_dir = out_dir or new_location(spark, "shop-model")
    cleaned_dir = write_cleaned_layer(spark, data_dir, join_path(out_dir, "cleaned"), brand_overrides)
    cleaned = read_tables(spark, cleaned_dir, CLEANED_TABLES)
    report = audit_report(cleaned).coalesce(1)
    report_path = join_path(out_dir, "audit_report")
    write_table(report, report_path)
    model_dir = write_final_model(spark, cleaned_dir, join_path(out_dir, "model"))
    write_table(spark.read.parquet(report_path).coalesce(1), join_path(model_dir, "_audit_report"))
    return spark.read.parquet(join_path(model_dir, "_audit_report"))


def complete_brands(products: DataFrame, overrides: Mapping[int, str] | None = None) -> DataFrame:
    """(id, brand, origin) for every product without a brand: from ``overrides``, else the one that its name
    begins with, else ``Unbranded``."""
    given = F.create_map(*(F.lit(x) for pair in overrides.items() for x in pair))[F.col("id")] if overrides else F.lit(None).cast("string")
    rows = products.where("brand is null").select("id", given.alias("given"))
    named = rows.join(brands_in_names(products), "id", "left")
    origin = F.when(F.col("given").isNotNull(), "override").when(F.col("brand").isNotNull(), "inferred").otherwise("default")
    return named.select("id", F.coalesce("given", "brand", F.lit(UNBRANDED_PRODUCT)).alias("brand"), origin.alias("origin"))


def build_model_with_inferred_brands_job(
    spark: SparkSession, data_dir: str, overrides: Mapping[int, str] | None = None, out_dir: str | None = None
) -> DataFrame:
    """Build the model with missing brands completed first; returns (id, brand, origin, brand_id) per such product."""
    out_dir = out_dir or new_location(spark, "shop-model")
    brands = stored(complete_brands(load_table(spark, data_dir, "products"), overrides), "completed-brands")
    build_shop_model_job(spark, data_dir, out_dir, brands.select("id", "brand"))
    products = spark.read.parquet(join_path(out_dir, "model", "products")).select("id", "brand_id")
    return brands.join(products, "id").select("id", "brand", "origin", "brand_id")
