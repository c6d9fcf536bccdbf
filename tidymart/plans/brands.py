"""Brand jobs: guesses for products that have no brand, and brands that may be one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidymart.functions.text import member_key
from tidymart.operators.brands import infer_brands, learn_brand_rules
from tidymart.operators.dimensions import build_dimension
from tidymart.operators.similar_texts import similar_texts
from tidymart.plans.cleaning import clean_products_job
from tidymart.session import stored
from tidymart.sources.tables import load_table


def infer_missing_brands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, name, inferred_brand, matched_prefix, confidence) for every product with no brand."""
    products = load_table(spark, data_dir, "products")
    return infer_brands(products, learn_brand_rules(products))


def similar_brands_job(spark: SparkSession, data_dir: str, max_distance: int = 2) -> DataFrame:
    """Pairs of brands whose names are nearly the same, with their distance and products, for a person to merge misspellings."""
    products = clean_products_job(spark, data_dir)
    brands = build_dimension(products, "brand")
    pairs = similar_texts(brands.select("id", F.trim(F.lower("name")).alias("text")), max_distance)
    counts = products.groupBy(member_key("brand").alias("key")).agg(F.count(F.lit(1)).alias("n"))
    sized = stored(brands.join(counts, member_key("name") == F.col("key")).select("id", "name", "n"), "sized-brands")
    side = lambda i, name, n: sized.select(F.col("id").alias(i), F.col("name").alias(name), F.col("n").alias(n))
    named = pairs.join(side("a", "brand", "products"), "a").join(side("b", "similar_brand", "similar_products"), "b")
    return named.select(F.col("a").alias("brand_id"), "brand", F.col("b").alias("similar_id"), "similar_brand", "distance", "products", "similar_products")
