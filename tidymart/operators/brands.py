"""Brand inference from product names, learned from products whose brand is known.

Product names usually start with the brand (``Rimo Slim Silk Socks``). Every leading run of
words of a named, branded product is a candidate prefix; a prefix
becomes a rule when nearly all products starting with it carry the same brand member. A
product with no brand takes the brand of its longest matching rule. Everything is joins and
aggregations over (prefix, brand) pairs; a product contributes as many pairs as its name has words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidymart.functions.text import member_key


def name_prefixes(df: DataFrame, name: str = "name") -> DataFrame:
    """(row columns, ``prefix``, ``words``): the leading words, one more at a time, of ``name``, lower-cased."""
    words = F.split(F.trim(F.lower(F.col(name))), r"\s+")
    prefixes = F.transform(
        F.sequence(F.lit(1), F.size(words)),
        lambda n: F.struct(F.array_join(F.slice(words, 1, n), " ").alias("prefix"), n.alias("words")),
    )
    return df.where(F.col(name).isNotNull() & (F.length(F.trim(F.col(name))) > 0)).withColumn(
        "__p", F.explode(prefixes)
    ).select("*", "__p.prefix", "__p.words").drop("__p")


def learn_brand_rules(
    products: DataFrame,
    name: str = "name",
    brand: str = "brand",
    min_support: int = 2,
    min_confidence: float = 0.9,
) -> DataFrame:
    """Rules (prefix, words, brand, support, confidence) from products with a known brand."""
    known = products.where(F.col(brand).isNotNull()).withColumn("__bk", member_key(brand))
    pairs = name_prefixes(known, name)
    counts = pairs.groupBy("prefix", "words", "__bk").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.col(brand)).alias("brand")
    )
    totals = counts.groupBy("prefix").agg(F.sum("n").alias("total"), F.max_by("__bk", F.struct("n", "__bk")).alias("__best"))
    best = counts.join(totals, "prefix").where(F.col("__bk") == F.col("__best"))
    return best.select(
        "prefix",
        "words",
        "brand",
        F.col("n").cast("bigint").alias("support"),
        (F.col("n") / F.col("total")).alias("confidence"),
    ).where((F.col("support") >= min_support) & (F.col("confidence") >= min_confidence))


def infer_brands(
    products: DataFrame,
    rules: DataFrame,
    name: str = "name",
    brand: str = "brand",
    key: str = "id",
) -> DataFrame:
    """For products with a null brand: (id, name, inferred_brand, matched_prefix, confidence).

    A product with no matching rule gets a null inferred brand and is still listed.
    """
    missing = products.where(F.col(brand).isNull()).select(key, name)
    candidates = name_prefixes(missing, name).join(rules, ["prefix", "words"], "inner")
    w = Window.partitionBy(key).orderBy(F.desc("words"), F.desc("confidence"), F.asc("brand"))
    chosen = candidates.withColumn("__rank", F.row_number().over(w)).where("__rank = 1").select(
        key, F.col("brand").alias("inferred_brand"), F.col("prefix").alias("matched_prefix"), "confidence"
    )
    return missing.join(chosen, key, "left")


def brand_overrides(inferred: DataFrame, key: str = "id", brand: str = "inferred_brand") -> DataFrame:
    """(key, brand) of the products whose brand was inferred, as the cleaning takes overrides."""
    return inferred.where(F.col(brand).isNotNull()).select(key, F.col(brand).alias("brand"))


def brands_in_names(products: DataFrame, key: str = "id", name: str = "name", brand: str = "brand") -> DataFrame:
    """(key, brand) for products without a brand whose name equals a known brand or begins with one and a space.

    Known brands are those of the other products, in any case and without outer spaces. The longest one
    counts, spelled as in the name.
    """
    known = products.select(F.trim(F.lower(F.col(brand))).alias("known")).where("known <> ''").distinct()
    text = F.trim(F.col(name))
    rows = products.where(F.col(brand).isNull()).select(key, text.alias("text")).where("text <> ''")
    ends = F.filter(F.sequence(F.lit(1), F.length("text")), lambda i: (i == F.length("text")) | (F.substr("text", i + 1, F.lit(1)) == " "))
    starts = rows.select(key, "text", F.explode(ends).alias("end")).select(key, F.substr("text", F.lit(1), "end").alias("start"))
    found = starts.join(known, F.lower("start") == F.col("known"))
    return found.groupBy(key).agg(F.max_by("start", F.length("start")).alias("brand"))
