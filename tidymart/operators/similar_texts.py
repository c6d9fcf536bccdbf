"""Pairs of texts within a small edit distance, found through an index instead of comparing all pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidymart.session import stored

#: Texts of up to this length are found by what is left after deletions, longer ones by their parts.
LONG = 40


def _deletions(texts: DataFrame, most: int) -> DataFrame:
    """(id, key): each text and what is left of it after deleting up to ``most`` characters, fewer from short ones."""
    level = texts.select("id", F.col("text").alias("key"), F.least(F.lit(most), F.floor(F.length("text") / 3)).alias("left"))
    levels = level
    for _ in range(most):
        places = F.explode(F.sequence(F.lit(1), F.length("key"))).alias("at")
        shorter = F.concat(F.substr("key", F.lit(1), F.col("at") - 1), F.substr("key", F.col("at") + 1))
        level = level.where("left > 0 and key <> ''").select("id", "key", "left", places).select("id", shorter.alias("key"), (F.col("left") - 1).alias("left")).distinct()
        levels = levels.unionByName(level)
    return levels.select("id", "key").distinct()


def _shared_parts(texts: DataFrame, most: int) -> DataFrame:
    """(a, b) for texts that share a part: of ``most`` + 1 parts of a text, that many edits leave one whole, moved by so many places."""
    start, end = (F.floor(F.col("size") * (F.col("part") + i) / (most + 1)).cast("int") for i in (0, 1))
    parts = F.explode(F.sequence(F.lit(0), F.lit(most))).alias("part")
    own = texts.select("id", "text", F.length("text").alias("size"), parts).select(F.col("id").alias("a"), "size", "part", F.substr("text", start + 1, end - start).alias("key"))
    sizes = F.explode(F.sequence(F.length("text") - most, F.length("text"))).alias("size")
    moves = F.explode(F.sequence(F.lit(-most), F.lit(most))).alias("move")
    probes = texts.select("id", "text", sizes).select("*", parts).select("*", moves).where(start + F.col("move") >= 0)
    return own.join(probes.select(F.col("id").alias("b"), "size", "part", F.substr("text", start + F.col("move") + 1, end - start).alias("key")), ["size", "part", "key"]).select("a", "b")


def similar_texts(texts: DataFrame, most: int = 2) -> DataFrame:
    """(a, b, distance) for each pair of the (id, text) rows at most ``most`` edits apart, a being the smaller id.

    An edit inserts, removes or replaces a character. Edits are at most a quarter of the longer text's length.
    Two texts so close have a common rest after as many deletions from each; such pairs are then compared.
    """
    texts = stored(texts.select("id", "text"), "texts")
    short = _deletions(texts.where(F.length("text") <= LONG + most), most)
    pairs = short.select(F.col("id").alias("a"), "key").join(short.select(F.col("id").alias("b"), "key"), "key").select("a", "b")
    pairs = pairs.unionByName(_shared_parts(texts.where(F.length("text") > LONG), most))
    pairs = pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    left, right = texts.select(F.col("id").alias("a"), F.col("text").alias("x")), texts.select(F.col("id").alias("b"), F.col("text").alias("y"))
    compared = pairs.join(left, "a").join(right, "b").withColumn("distance", F.levenshtein("x", "y", most))
    return compared.where((F.col("distance") >= 0) & (4 * F.col("distance") <= F.greatest(F.length("x"), F.length("y")))).select("a", "b", "distance")
