"""Search tables for structure that nobody declared: columns that another determines, and foreign keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from tidymart.operators.duplicates import distinct_rows
from tidymart.session import stored


def redundant_columns(df: DataFrame, max_share: float = 0.05) -> DataFrame:
    """(determinant, dependent, surplus_rows, exception_rows) per pair of columns with few exceptions.

    Rows equal in every column count once, and rows without a determinant don't count. ``surplus_rows`` are
    the rows beyond the first of each determinant value. ``exception_rows`` are those that would have to
    change so that each determinant value has one dependent value, a missing one being a value too. Pairs
    with surplus rows are returned if exceptions are at most ``max_share`` of them.

    Most pairs are ruled out without their values: each dependent value is reduced to one bit, and a determinant
    value has at least as many exceptions as it has rows with its rarer bit. Only the pairs left, which are close
    to a dependency, are counted by value, so a determinant value has few combinations of their dependents.
    """
    texts = distinct_rows(df).select(*[F.col(c).cast("string") for c in df.columns])
    columns = df.columns
    bits = {c: f"__bit{i}" for i, c in enumerate(columns)}
    rows = stored(texts.withColumns({bits[c]: bit for c, bit in _even_bits(df).items()}), "distinct-rows")
    bounds = []
    for a in columns:
        each = rows.where(F.col(a).isNotNull()).groupBy(a).agg(F.count(F.lit(1)).alias("n"), *[F.sum(bits[b]).alias(f"ones{i}") for i, b in enumerate(columns) if b != a])
        least = [F.lit(None).cast("long") if b == a else F.sum(F.least(f"ones{i}", F.col("n") - F.col(f"ones{i}"))) for i, b in enumerate(columns)]
        bounds.append(each.agg(F.lit(a).alias("determinant"), F.sum(F.col("n") - 1).alias("surplus"), F.array(*least).alias("least")))
    found = []
    for r in reduce(DataFrame.unionByName, bounds).collect():  # a row per column
        close = [b for b, least in zip(columns, r.least) if b != r.determinant and r.surplus and least <= max_share * r.surplus]
        if close:
            found.append(_exceptions(rows, r.determinant, close))
    if not found:
        return df.sparkSession.createDataFrame([], "determinant string, dependent string, surplus_rows long, exception_rows long")
    return reduce(DataFrame.unionByName, found).where(F.col("exception_rows") <= max_share * F.col("surplus_rows"))


def _even_bits(df: DataFrame, tried: int = 8) -> dict[str, Column]:
    """A bit of each column's text: of the first ``tried`` bits of its hash, the one that splits the rows most evenly."""
    bit = lambda c, k: F.shiftrightunsigned(F.xxhash64(F.col(c).cast("string")), k).bitwiseAND(F.lit(1))
    uneven = [F.abs(F.coalesce(F.avg(bit(c, k)), F.lit(0)) - 0.5) for c in df.columns for k in range(tried)]
    found = df.agg(F.array(*uneven).alias("uneven")).first().uneven
    return {c: bit(c, min(range(tried), key=lambda k: found[i * tried + k])) for i, c in enumerate(df.columns)}


def _exceptions(rows: DataFrame, determinant: str, dependents: Sequence[str]) -> DataFrame:
    """(determinant, dependent, surplus_rows, exception_rows) for each of the dependents, all of them text columns."""
    together = rows.where(F.col(determinant).isNotNull()).groupBy(determinant, *dependents).agg(F.count(F.lit(1)).alias("__n"))
    each = F.explode(F.array(*[F.struct(F.lit(b).alias("dependent"), F.col(b).alias("y")) for b in dependents])).alias("d")
    counts = together.select(F.col(determinant).alias("x"), each, F.col("__n").alias("n")).groupBy("x", "d.dependent", "d.y").agg(F.sum("n").alias("n"))
    per_value = counts.groupBy("x", "dependent").agg(F.sum("n").alias("rows"), F.max("n").alias("most"))
    return per_value.groupBy(F.lit(determinant).alias("determinant"), "dependent").agg(
        F.sum(F.col("rows") - 1).alias("surplus_rows"), F.sum(F.col("rows") - F.col("most")).alias("exception_rows")
    )


#: Values are counted in as many passes as there are this many rows, up to the most passes.
_ROWS_A_PASS, _MOST_PASSES = 4_000_000, 8


def find_foreign_keys(tables: Mapping[str, DataFrame], max_share: float = 0.05, passes: int | None = None) -> DataFrame:
    """The column that each column seems to refer to: (child_table, child_column, parent_table, parent_column, child_rows, orphan_rows, used_keys).

    A parent column has no missing and no repeated value. It fits a child column of its type, any but ``id``,
    if at most ``max_share`` of the child's rows hold a value that it lacks; rows equal in every column count
    once. Of several, the one with the largest share of its values in use is taken, then the first by name.

    Each pass counts the values of one part of all hashes, so that a task never holds all values at once. A pair of
    columns is left out of later passes once it has too many orphans, or its parent a repeated value. Most pairs
    go in the first pass, and with them the columns that only they need. ``passes`` is chosen by the number of rows.
    """
    tables = {table: stored(distinct_rows(df), "distinct-rows") for table, df in tables.items()}
    columns = [(table, c, kind) for table, df in tables.items() for c, kind in df.dtypes]
    sizes = {table: df.agg(F.count(F.lit(1)).alias("rows"), F.array(*[F.count(c) for c in df.columns]).alias("known")).first() for table, df in tables.items()}
    known = [n for r in sizes.values() for n in r.known]
    children = [i for i, (_, c, _) in enumerate(columns) if c != "id" and known[i]]
    parents = [i for i, (table, _, _) in enumerate(columns) if known[i] == sizes[table].rows]
    pairs = {(c, p): (0, 0) for c in children for p in parents if c != p and columns[c][2] == columns[p][2]}  # to orphan rows and used keys
    passes = passes or min(_MOST_PASSES, 1 + sum(r.rows for r in sizes.values()) // _ROWS_A_PASS)
    for part in range(passes):
        if not pairs:
            break
        values = stored(_value_counts(tables, columns, {i for pair in pairs for i in pair}, part, passes), "column-values")
        counted = {r.c: r for r in values.groupBy("c").agg(F.sum("n").alias("rows"), F.max("n").alias("most")).collect()}  # a row per column
        pairs = {(c, p): sums for (c, p), sums in pairs.items() if p not in counted or counted[p].most == 1}
        child = values.where(F.col("c").isin([c for c, _ in pairs])).select(F.col("c").alias("child"), "type", "value", "n")
        parent = values.where(F.col("c").isin([p for _, p in pairs])).select(F.col("c").alias("parent"), "type", "value")
        used = child.join(parent, ["type", "value"]).groupBy("child", "parent").agg(F.sum("n").alias("matched"), F.count(F.lit(1)).alias("used"))
        found = {(r.child, r.parent): (r.matched, r.used) for r in used.collect()}  # at most a row per pair of columns
        for (c, p), (orphans, keys) in pairs.items():
            matched, more = found.get((c, p), (0, 0))
            pairs[c, p] = (orphans + (counted[c].rows if c in counted else 0) - matched, keys + more)
        pairs = {(c, p): sums for (c, p), sums in pairs.items() if sums[0] <= max_share * known[c]}
    best = {}
    for (c, p), (orphans, keys) in pairs.items():
        if keys:
            best.setdefault(c, []).append((-keys / known[p], columns[p][:2], known[c], orphans, keys))
    rows = [(*columns[c][:2], *parent, *counts) for c, fitting in best.items() for _, parent, *counts in [min(fitting)]]
    schema = "child_table string, child_column string, parent_table string, parent_column string, child_rows long, orphan_rows long, used_keys long"
    return next(iter(tables.values())).sparkSession.createDataFrame(rows, schema)


def _value_counts(tables: Mapping[str, DataFrame], columns: Sequence[tuple[str, str, str]], wanted: set[int], part: int, parts: int) -> DataFrame:
    """(c, type, value, n): how often each value of the ``wanted`` of the numbered columns occurs, for one of ``parts`` parts of all values."""
    cells = []
    for table, df in tables.items():
        own = [F.struct(F.lit(i).alias("c"), F.col(c).cast("string").alias("value")) for i, (t, c, _) in enumerate(columns) if t == table and i in wanted]
        if own:
            cells.append(df.select(F.explode(F.array(*own)).alias("cell")).select("cell.*"))
    chosen = reduce(DataFrame.unionByName, cells).where(F.col("value").isNotNull() & (F.pmod(F.xxhash64("value"), F.lit(parts)) == part))
    kinds = F.array(*[F.lit(kind) for *_, kind in columns])
    return chosen.groupBy("c", "value").agg(F.count(F.lit(1)).alias("n")).select("c", kinds[F.col("c")].alias("type"), "value", "n")
