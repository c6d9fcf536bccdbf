"""Repeated rows of one key: listing, counting and collapsing them.

Groups are formed with null as a value of its own, and the survivor of a group is always
the row with the lowest order value, so results never depend on row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidymart.session import freeze, stored


def number_within_groups(df: DataFrame, keys: Sequence[str], order_by: str = "id", name: str = "row_num") -> DataFrame:
    """Number the rows of each key group 1, 2, ... by ascending ``order_by`` (nulls first),
    without holding any group in one task.

    Rows are range-partitioned and sorted on (keys, order_by), so a large group is split
    across partitions. Each partition counts its slice of every group; offsets per (group,
    partition) come from a window over those counts, which has at most one row per
    partition for any group. The tagged rows are checkpointed first, so the counts and the
    positions come from one partitioning.
    """
    order = [F.col(k).asc_nulls_first() for k in keys] + [F.col(order_by).asc_nulls_first()]
    tagged = freeze(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns({"__part": F.spark_partition_id(), "__pos": F.monotonically_increasing_id()})
    )
    counts = tagged.groupBy("__part", *keys).agg(F.count(F.lit(1)).alias("__n"), F.min("__pos").alias("__first"))
    earlier = Window.partitionBy(*keys).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__offset", F.coalesce(F.sum("__n").over(earlier), F.lit(0))).select(
        F.col("__part").alias("__opart"), *[F.col(k).alias(f"__o_{k}") for k in keys], "__offset", "__first"
    )
    cond = F.col("__part") == F.col("__opart")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"__o_{k}"))
    joined = tagged.join(offsets, cond, "inner")
    position = (F.col("__offset") + F.col("__pos") - F.col("__first") + 1).cast("bigint")
    return joined.withColumn(name, position).select(*df.columns, name)


def find_duplicates(df: DataFrame, keys: Sequence[str], order_by: str = "id", name: str = "row_num") -> DataFrame:
    """Each surplus row of a key group with its position (2, 3, ...) by ascending ``order_by``.

    Only groups with more than one row are numbered: their sizes come from a hash aggregation
    (combined map-side), so single rows never take part in the numbering.
    """
    repeated = attach_group_count(df, keys, "__size").where(F.col("__size") > 1).drop("__size")
    return number_within_groups(repeated, keys, order_by, name).where(F.col(name) > 1)


def deduplicate(df: DataFrame, keys: Sequence[str], order_by: str = "id") -> DataFrame:
    """Keep the first row of each key group by ascending ``order_by``; all columns kept.

    The survivor is the smallest (order_by, other columns) struct of the group, taken by an
    aggregation that combines rows map-side; ties on ``order_by`` resolve the same way on
    every run.
    """
    rest = [c for c in df.columns if c not in keys and c != order_by]
    first = F.min(F.struct(F.col(order_by), *[F.col(c) for c in rest])).alias("__first")
    out = df.groupBy(*keys).agg(first)
    return out.select(*keys, "__first.*").select(*df.columns)


def attach_group_count(df: DataFrame, keys: Sequence[str], name: str = "quantity") -> DataFrame:
    """Write the number of rows of each key group onto every row of the group.

    Counts come from a map-side-combined aggregation joined back on the keys (null keys
    match), so a large group is never gathered into one task.
    """
    counts = df.groupBy(*[F.col(k).alias(f"__g_{k}") for k in keys]).agg(F.count(F.lit(1)).alias(name))
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"__g_{k}"))
        cond = term if cond is None else cond & term
    return df.join(counts, cond, "inner").select(*df.columns, name)


def collapse_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str = "id",
    name: str = "quantity",
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per key group: the lowest ``order_by``, the keys, ``keep`` columns of that row,
    and ``name`` = the group's row count.

    Written as one hash aggregation, so rows are combined map-side before the shuffle and a
    hot key costs no more than a cold one. The sum of ``name`` equals the input row count.
    A table that already has ``name`` is refused: collapsing it again would reset counts.
    """
    if name in df.columns:
        raise ValueError(f"input already has a {name!r} column; it has been collapsed before")
    keep = [c for c in keep if c not in keys and c != order_by]
    if keep:
        first = F.min(F.struct(F.col(order_by), *[F.col(c) for c in keep])).alias("__first")
        out = df.groupBy(*keys).agg(first, F.count(F.lit(1)).alias(name))
        return out.select(
            F.col(f"__first.{order_by}").alias(order_by), *keys, *[F.col(f"__first.{c}").alias(c) for c in keep], name
        )
    out = df.groupBy(*keys).agg(F.min(order_by).alias(order_by), F.count(F.lit(1)).alias(name))
    return out.select(order_by, *keys, name)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column once, without shuffling whole rows that have no equal.

    A row's hash is shuffled instead; only rows whose hash occurs again are compared in full.
    """
    hashed = df.withColumn("__hash", F.xxhash64(*df.columns))
    again = stored(hashed.groupBy("__hash").agg(F.count(F.lit(1)).alias("__n")).where("__n > 1").select("__hash"), "repeated-hashes")
    single = hashed.join(again, "__hash", "left_anti").drop("__hash")
    return single.unionByName(hashed.join(again, "__hash", "left_semi").drop("__hash").distinct())
