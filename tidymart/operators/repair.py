"""Value repair within one table. Each transform keeps every row and every present value."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidymart.functions.numeric import money_sum, ratio
from tidymart.functions.text import SENTINEL, is_sentinel
from tidymart.functions.times import parse_utc_text


def ratio_of_sums(df: DataFrame, numerator: str, denominator: str, paired: bool = False) -> DataFrame:
    """One row, ``rate``: total of ``numerator`` over total of non-null ``denominator``.

    Nulls are skipped in each sum separately, so rows missing the denominator still add
    their numerator (the project's formula). With ``paired`` only rows where both values are
    present count. Null when the denominator total is 0 or there is no row.
    """
    src = df.where(F.col(numerator).isNotNull() & F.col(denominator).isNotNull()) if paired else df
    return src.agg(ratio(money_sum(numerator), money_sum(denominator)).alias("rate"))


def impute_by_ratio(df: DataFrame, target: str, basis: str, paired: bool = False) -> DataFrame:
    """Fill a null ``target`` with ``basis / rate``, the rate taken from the input as it is.

    The rate is an uncorrelated scalar subquery: Spark computes the one-row aggregate once
    and hands it to every task, so no join or driver round trip is involved. A null or zero
    rate leaves the value null.
    """
    rate = ratio_of_sums(df, basis, target, paired).scalar()
    return df.withColumn(target, F.coalesce(F.col(target), F.try_divide(F.col(basis), rate)))


def fill_constant(df: DataFrame, col: str, value) -> DataFrame:
    """Replace nulls in ``col`` with a constant."""
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(value)))


def fill_by_overrides(
    df: DataFrame,
    col: str,
    key: str,
    overrides: Mapping | DataFrame | None,
    default,
) -> DataFrame:
    """Fill a null ``col`` from a per-key override, else ``default``; present values win.

    ``overrides`` is either a small mapping (inlined as a map literal, no join) or a
    DataFrame of (key, value) rows joined on the key; a DataFrame is reduced to one value
    per key first so the join can never multiply rows.
    """
    if overrides is None or isinstance(overrides, Mapping):
        pairs = dict(overrides or {})
        if not pairs:
            return fill_constant(df, col, default)
        entries = []
        for k, v in pairs.items():
            entries += [F.lit(k), F.lit(v)]
        lookup = F.create_map(*entries)[F.col(key)]
        return df.withColumn(col, F.coalesce(F.col(col), lookup, F.lit(default)))
    okey, oval = overrides.columns[:2]
    reduced = overrides.groupBy(F.col(okey).alias("__override_key")).agg(
        F.min(oval).alias("__override_value")
    )
    joined = df.join(reduced, F.col(key) == F.col("__override_key"), "left")
    return joined.withColumn(
        col, F.coalesce(F.col(col), F.col("__override_value"), F.lit(default))
    ).select(*df.columns)


def replace_sentinel(
    df: DataFrame,
    col: str,
    token: str = SENTINEL,
    value: str = "Unknown",
    match: str = "substring",
) -> DataFrame:
    """Replace text that stands for a missing value; a true null stays null."""
    return df.withColumn(col, F.when(is_sentinel(col, token, match), F.lit(value)).otherwise(F.col(col)))


def parse_utc_timestamps(df: DataFrame, columns: Sequence[str], strict: bool = True) -> DataFrame:
    """Retype exported text times to ``timestamp_ntz`` in one projection (see ``parse_utc_text``)."""
    return df.withColumns({c: parse_utc_text(c, strict) for c in columns})
