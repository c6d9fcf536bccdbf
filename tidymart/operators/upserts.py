"""Bring a stored table up to date with a batch. Keys compare with null as a value; small batches are broadcast."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DoubleType, FloatType


def with_keys_of(df: DataFrame, other: DataFrame, keys: Sequence[str], present: bool = True) -> DataFrame:
    """The rows of ``df`` whose keys occur in ``other``, or those whose keys don't."""
    there = other.select(*[F.col(k).alias(f"__{k}") for k in keys])
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys])
    return df.join(there, same, "left_semi" if present else "left_anti")


def replace_rows(current: DataFrame, changed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``current`` with the rows of ``changed`` in place of those with the same keys."""
    return with_keys_of(current, changed, keys, present=False).unionByName(changed)


def merge_rows(current: DataFrame, added: DataFrame, keys: Sequence[str], merged: Mapping[str, Column]) -> DataFrame:
    """``current`` and ``added`` with one row per key; ``merged`` has an aggregate for every other column.

    Only rows whose keys are in ``added`` are grouped; ``current`` has one row per key already.
    """
    touched = with_keys_of(current, added, keys).unionByName(added)
    return replace_rows(current, touched.groupBy(*keys).agg(*[c.alias(n) for n, c in merged.items()]).select(*current.columns), keys)


def compare_versions(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: ``rows`` of ``new``, and how many keys are ``added``, ``removed`` or ``changed`` in another column.

    Repeated keys are taken for copies. Floats are equal within one part in a billion. Other columns are
    compared by a 64-bit hash, so that whole rows aren't shuffled. Hash and floats stay columns of their own: Spark
    drops copies of such rows in a hash table, but would sort rows with a struct.
    """
    floats = [f.name for f in new.schema.fields if isinstance(f.dataType, (DoubleType, FloatType)) and f.name not in keys]
    others = [c for c in new.columns if c not in floats and c not in keys]
    content = F.xxhash64(F.lit(0), *others, *[F.col(c).isNull() for c in others])
    slim = lambda df, side: df.select(
        *[F.col(k).alias(f"{side}_key_{k}") for k in keys], content.alias(f"{side}_content"), *[F.col(c).alias(f"{side}_{c}") for c in floats]
    ).dropDuplicates([f"{side}_key_{k}" for k in keys])
    same = reduce(lambda a, b: a & b, [F.col(f"old_key_{k}").eqNullSafe(F.col(f"new_key_{k}")) for k in keys])
    near = [F.col("old_content") == F.col("new_content")]
    for c in floats:
        a, b = F.col(f"old_{c}"), F.col(f"new_{c}")
        near.append(a.eqNullSafe(b) | F.coalesce(F.abs(a - b) <= 1e-9 * F.greatest(F.abs(a), F.abs(b)), F.lit(False)))
    removed, added = F.col("new_content").isNull(), F.col("old_content").isNull()
    counts = slim(old, "old").join(slim(new, "new"), same, "full").agg(
        F.count_if(added).alias("added"), F.count_if(removed).alias("removed"),
        F.count_if(~added & ~removed & ~reduce(lambda a, b: a & b, near)).alias("changed"),
    )
    return counts.select(new.agg(F.count(F.lit(1)).alias("n")).scalar().alias("rows"), "added", "removed", "changed")
