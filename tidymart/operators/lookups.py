"""Keyed joins: side-by-side comparison, back-fill from a parent, and lookup repair.

Repairs through a join must neither lose nor multiply rows, so every lookup is first reduced to
one row per key. A repair by lookup reads its table once; a back-fill joins only the rows
with a gap, because its parent grows with the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymart.functions.text import is_sentinel
from tidymart.session import stored


def compare_with_parent(
    child: DataFrame,
    parent: DataFrame,
    child_key: str,
    parent_key: str,
    columns: Sequence[str],
    keep: Mapping[str, str] | None = None,
) -> DataFrame:
    """Inner join showing ``child_<c>`` next to ``parent_<c>`` for each copied column.

    ``keep`` maps output names to child columns carried along (for example the line id).
    """
    keep = dict(keep or {})
    c = child.select(
        *[F.col(src).alias(out) for out, src in keep.items()],
        F.col(child_key).alias("__ck"),
        *[F.col(x).alias(f"child_{x}") for x in columns],
    )
    p = parent.select(F.col(parent_key).alias("__pk"), *[F.col(x).alias(f"parent_{x}") for x in columns])
    joined = c.join(p, F.col("__ck") == F.col("__pk"), "inner")
    pairs = [name for x in columns for name in (f"child_{x}", f"parent_{x}")]
    return joined.select(*keep, F.col("__ck").alias(child_key), *pairs)


def items_for_orders(
    items: DataFrame,
    orders: DataFrame,
    ids: Sequence[int],
    item_key: str = "order_id",
    order_key: str = "id",
    order_columns: Mapping[str, str] | None = None,
    sort_by: Sequence[str] = ("order_id", "product_id", "item_id"),
) -> DataFrame:
    """Lines of the listed orders with some order fields, sorted by ``sort_by``.

    The id list filters both sides before the join (it reaches both scans); repeated ids do
    not repeat rows.
    """
    wanted = sorted(set(ids))
    order_columns = dict(order_columns or {})
    o = orders.where(F.col(order_key).isin(wanted)).select(
        F.col(order_key).alias("__ok"), *[F.col(src).alias(out) for out, src in order_columns.items()]
    )
    i = items.where(F.col(item_key).isin(wanted))
    joined = i.join(o, F.col(item_key) == F.col("__ok"), "inner").drop("__ok")
    return joined.orderBy(*[F.col(k).asc_nulls_first() for k in sort_by])


def one_row_per_key(df: DataFrame, keys: Sequence[str], values: Mapping[str, str]) -> DataFrame:
    """Reduce a lookup to one row per key: for each output name, the smallest non-null value."""
    return df.groupBy(*keys).agg(*[F.min(src).alias(out) for out, src in values.items()])


def backfill_from_parent(
    child: DataFrame,
    parent: DataFrame,
    child_key: str,
    parent_key: str,
    mapping: Mapping[str, str],
) -> DataFrame:
    """Fill null child columns from the parent row with the matching key.

    ``mapping`` is child column -> parent column. Present child values, stale ones included,
    are kept; a child with no parent keeps its nulls. Only rows with a null in a mapped
    column are joined.
    """
    needs = F.lit(False)
    for c in mapping:
        needs = needs | F.col(c).isNull()
    ref = one_row_per_key(
        parent.select(F.col(parent_key).alias("__pk"), *[F.col(p).alias(f"__p_{c}") for c, p in mapping.items()]),
        ["__pk"],
        {f"__p_{c}": f"__p_{c}" for c in mapping},
    )
    todo = child.where(needs)
    done = child.where(~needs)
    filled = todo.join(ref, F.col(child_key) == F.col("__pk"), "left").withColumns(
        {c: F.coalesce(F.col(c), F.col(f"__p_{c}")) for c in mapping}
    )
    return done.unionByName(filled.select(*child.columns))


#: Keys of a lookup that are broadcast. Above this, only the rows that need repair are joined by a shuffle.
BROADCAST_KEYS = 2_000_000


def repair_by_lookup(
    df: DataFrame,
    col: str,
    lookup: DataFrame,
    on: Sequence[tuple[Column, str]],
    value: str,
    needs_repair: Column,
) -> DataFrame:
    """Replace ``col`` by the lookup's ``value`` where ``needs_repair`` holds and a match exists.

    ``on`` pairs a row expression with a lookup key column; keys compare exactly. The lookup
    is reduced to the smallest non-null value per key, so ambiguous keys resolve the same
    way every run and a null value counts as no match. Rows outside ``needs_repair`` and
    rows without a match keep their value. The reduced lookup is stored first, to know its size.
    """
    keys = [f"__k{i}" for i in range(len(on))]
    entries = lookup.where(F.col(value).isNotNull()).select(*[F.col(k).alias(n) for n, (_, k) in zip(keys, on)], F.col(value).alias("__repair"))
    ref = stored(one_row_per_key(entries, keys, {"__repair": "__repair"}), "lookup")
    cond = reduce(lambda a, b: a & b, [expr == F.col(k) for k, (expr, _) in zip(keys, on)])
    repaired = F.coalesce(F.when(needs_repair, F.col("__repair")), F.col(col))
    if ref.count() <= BROADCAST_KEYS:
        return df.join(F.broadcast(ref), cond, "left").withColumn(col, repaired).select(*df.columns)
    needs = F.coalesce(needs_repair, F.lit(False))
    joined = df.where(needs).join(ref, cond, "left").withColumn(col, repaired)
    return df.where(~needs).unionByName(joined.select(*df.columns))


def most_frequent(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """(keys, value, n): each key's most frequent ``value`` and its rows; ties go to the smallest. Text compares exactly."""
    counts = rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy(*keys).agg(F.min(F.struct((-F.col("n")).alias("less"), F.col(value).alias("value"))).alias("best"))
    return best.select(*keys, F.col("best.value").alias(value), (-F.col("best.less")).alias("n"))


# Country names in the user table and the lookup's country codes, as the project maps them.
COUNTRY_CODES = {"United States": "US", "Spain": "ES", "Brasil": "BR", "Germany": "DE"}


def repair_city_by_country(
    df: DataFrame,
    lookup: DataFrame,
    country_codes: Mapping[str, str] = COUNTRY_CODES,
    city: str = "city",
    postal_code: str = "postal_code",
    country: str = "country",
) -> DataFrame:
    """Replace a sentinel city by the lookup's place for (country code, postal code).

    ``lookup`` has the positional columns column1 (code), column2 (postal code) and column3
    (place). One composite-key join does the work of one pass per country. Countries outside
    ``country_codes`` are not looked up.
    """
    entries = []
    for name, code in country_codes.items():
        entries += [F.lit(name), F.lit(code)]
    code = F.create_map(*entries)[F.col(country)]
    return repair_by_lookup(
        df,
        city,
        lookup,
        [(code, "column1"), (F.col(postal_code), "column2")],
        "column3",
        is_sentinel(city) & code.isNotNull() & F.col(postal_code).isNotNull(),
    )


def repair_city_by_state(
    df: DataFrame,
    lookup: DataFrame,
    city: str = "city",
    postal_code: str = "postal_code",
    state: str = "state",
) -> DataFrame:
    """Replace a sentinel city by the lookup's place for (postal code, state), any country."""
    return repair_by_lookup(
        df,
        city,
        lookup,
        [(F.col(postal_code), "column2"), (F.col(state), "column4")],
        "column3",
        is_sentinel(city) & F.col(postal_code).isNotNull() & F.col(state).isNotNull(),
    )


def restore_attributes(
    child: DataFrame,
    parent: DataFrame,
    child_key: str,
    parent_key: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Read parent columns back onto child rows (output name -> parent column); a left join."""
    ref = parent.select(F.col(parent_key).alias("__pk"), *[F.col(src).alias(out) for out, src in columns.items()])
    return child.join(ref, F.col(child_key) == F.col("__pk"), "left").drop("__pk")
