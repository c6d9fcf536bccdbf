"""One-row measures behind the project's cleaning and normalization decisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidymart.functions.numeric import ratio
from tidymart.operators.rows import sentinel_rows


def unsold_counts(
    inventory: DataFrame,
    items: DataFrame,
    orders: DataFrame,
    sold_at: str = "sold_at",
    ordered_at: str = "created_at",
    shipped_at: str = "shipped_at",
) -> DataFrame:
    """Over inventory ⋈ items ⋈ orders (inner): units with no sold time; of those, ordered;
    and ordered and shipped. Only unsold units enter the joins, and only key columns travel.
    """
    unsold = inventory.where(F.col(sold_at).isNull()).select(F.col("id").alias("__inv"))
    lines = items.select(F.col("inventory_item_id").alias("__inv"), F.col("order_id").alias("__oid"))
    o = orders.select(
        F.col("id").alias("__oid"),
        F.col(ordered_at).isNotNull().alias("__ordered"),
        (F.col(ordered_at).isNotNull() & F.col(shipped_at).isNotNull()).alias("__shipped"),
    )
    joined = unsold.join(lines, "__inv").join(o, "__oid")
    return joined.agg(
        F.count(F.lit(1)).cast("bigint").alias("werent_sold_in_total"),
        F.count_if("__ordered").cast("bigint").alias("werent_sold_but_were_ordered_in_total"),
        F.count_if("__shipped").cast("bigint").alias("werent_sold_but_were_ordered_and_shipped_in_total"),
    )


def inconsistency_pct(counts: DataFrame) -> DataFrame:
    """``pct_of_wrong_data``: shipped share of ordered-but-unsold units, in percent; null on 0."""
    return counts.select(
        (
            ratio(
                F.col("werent_sold_but_were_ordered_and_shipped_in_total"),
                F.col("werent_sold_but_were_ordered_in_total"),
            )
            * 100.0
        ).alias("pct_of_wrong_data")
    )


def redundancy_pct(
    child: DataFrame,
    parent: DataFrame,
    child_key: str,
    parent_key: str,
    child_col: str,
    parent_col: str,
) -> DataFrame:
    """How often a child value equals the parent's: total_rows, redundant_rows and the
    integer percentage (null when there are no rows).

    The child is first reduced to (key, value, rows), so a hot key becomes a handful of rows
    before the join; null on either side counts in the total only.
    """
    reduced = child.groupBy(F.col(child_key).alias("__ck"), F.col(child_col).alias("__cv")).agg(
        F.count(F.lit(1)).alias("__n")
    )
    ref = parent.select(F.col(parent_key).alias("__pk"), F.col(parent_col).alias("__pv"))
    joined = reduced.join(ref, F.col("__ck") == F.col("__pk"), "inner")
    same = F.col("__cv").isNotNull() & F.col("__pv").isNotNull() & (F.col("__cv") == F.col("__pv"))
    out = joined.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.when(same, F.col("__n"))), F.lit(0)).cast("bigint").alias("redundant_rows"),
    )
    pct = F.when(F.col("total_rows") > 0, F.expr("(redundant_rows * 100) div total_rows"))
    return out.withColumn("redundancy_percentage", pct.cast("bigint"))


def distinct_sentinel_keys(df: DataFrame, col: str, columns: Sequence[str]) -> DataFrame:
    """Distinct ``columns`` among rows whose ``col`` is a sentinel text."""
    return sentinel_rows(df, col).select(*columns).distinct()
