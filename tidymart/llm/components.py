"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidymart.session import freeze


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) for every node that has a link to another one; root is the smallest node reachable.

    Alternates two steps until nothing changes: each node's larger neighbours are linked to
    its smallest neighbour, then its smaller ones. Both are an aggregation and a join, so a node with
    very many links is pre-aggregated and its join partition can be split. The number of
    passes grows with the logarithm of the longest chain. Nulls link nothing.
    """
    pairs = freeze(_pairs(links.select(F.col(a).alias("x"), F.col(b).alias("y"))))
    seen = None
    while (state := _state(pairs)) != seen:
        seen = state
        both = pairs.select("x", "y").union(pairs.select(F.col("y").alias("x"), F.col("x").alias("y")))
        least = both.groupBy("x").agg(F.min("y").alias("m")).select("x", F.least("x", "m").alias("m"))
        larger = _pairs(both.join(least, "x").where("y > x").select(F.col("y").alias("x"), F.col("m").alias("y")))
        least = larger.groupBy("x").agg(F.min("y").alias("m"))
        smaller = larger.join(least, "x").select(F.col("y").alias("x"), F.col("m").alias("y"))
        pairs = freeze(_pairs(smaller.union(least.select("x", F.col("m").alias("y")))))
    roots = pairs.select(F.col("x").alias("node"), F.col("y").alias("root"))
    return roots.union(roots.select(F.col("root").alias("node"), "root").distinct())


def _pairs(df: DataFrame) -> DataFrame:
    """Distinct links of two different nodes, the larger first."""
    return df.where("x <> y").select(F.greatest("x", "y").alias("x"), F.least("x", "y").alias("y")).distinct()


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("x", "y"))).first())
