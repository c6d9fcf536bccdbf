"""Aggregates whose result must not depend on partitioning or row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money and measurement sums are taken in decimal so the total is exact and the same for
# every partitioning; the exact total is then rounded once to a double.
_SUM_TYPE = "decimal(38,8)"


def money_sum(c: Column | str) -> Column:
    """Exact sum of a double column, returned as a double; null when there is no value."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.cast(_SUM_TYPE)).cast("double")


def exact_mean(c: Column | str) -> Column:
    """Mean of a numeric column from its exact sum; null when there is no value."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.cast(_SUM_TYPE)).cast("double") / F.count(col)


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as doubles; null when the denominator is null or 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
