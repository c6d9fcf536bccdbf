"""Row selection, column add/drop and ordering."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tidymart.functions.text import SENTINEL, is_sentinel


def lookup_rows(df: DataFrame, col: str, value, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly, with all or some columns.

    The equality is pushed down to the Parquet scan.
    """
    out = df.where(F.col(col) == F.lit(value))
    return out.select(*columns) if columns else out


def null_rows(df: DataFrame, col: str) -> DataFrame:
    """Rows holding a true null in ``col``."""
    return df.where(F.col(col).isNull())


def sentinel_rows(
    df: DataFrame,
    col: str,
    token: str = SENTINEL,
    match: str = "substring",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Rows where the text of ``col`` stands for a missing value (see ``is_sentinel``)."""
    out = df.where(is_sentinel(col, token, match))
    return out.select(*columns) if columns else out


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop columns, raising on a name the table does not have (``DataFrame.drop`` ignores it)."""
    cols = list(columns)
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"cannot drop unknown columns {missing}; table has {df.columns}")
    return df.drop(*cols)


def add_columns(df: DataFrame, types: Mapping[str, str | DataType]) -> DataFrame:
    """Add typed, all-null columns; an existing name is an error."""
    clash = [c for c in types if c in df.columns]
    if clash:
        raise ValueError(f"columns already exist: {clash}")
    return df.withColumns({c: F.lit(None).cast(t) for c, t in types.items()})


def sort_rows(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Ascending sort with nulls first."""
    return df.orderBy(*[(F.col(k) if isinstance(k, str) else k).asc_nulls_first() for k in keys])


def preview(df: DataFrame, order_by: Sequence[str], n: int = 100) -> DataFrame:
    """The first ``n`` rows in a total order: a top-k, never a full sort of the table."""
    if not order_by:
        raise ValueError("preview needs a total order")
    return sort_rows(df, order_by).limit(n)


def retire_table(tables: Mapping[str, DataFrame], relationships: Sequence, name: str) -> tuple[dict[str, DataFrame], list]:
    """Remove an untrusted table, the relationships touching it and the child columns that
    point at it. Child rows stay. ``relationships`` holds objects with ``child``, ``column``
    and ``parent`` attributes; the kept ones are returned alongside the tables."""
    if name not in tables:
        raise ValueError(f"no table named {name!r}")
    out = {n: df for n, df in tables.items() if n != name}
    for r in relationships:
        if r.parent == name and r.child in out and r.column in out[r.child].columns:
            out[r.child] = out[r.child].drop(r.column)
    kept = [r for r in relationships if name not in (r.child, r.parent)]
    return out, kept
