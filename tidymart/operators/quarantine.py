"""Set rows aside until every foreign key holds.

A row whose key has no parent can't stay, and neither can the rows that point at it. Only the keys that
break are carried from table to table; the rows themselves are read once a table's parents are settled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, functions as F

from tidymart.operators.audits import Relationship
from tidymart.session import stored


def parents_first(names: Sequence[str], relationships: Sequence[Relationship]) -> list[str]:
    """The tables, each after those it refers to; where tables refer to each other in a circle, in the given order."""
    out: list[str] = []
    while left := [n for n in names if n not in out]:
        settled = {*out, *(n for n in names if n not in left)}
        ready = [n for n in left if all(r.parent in settled or r.parent == n for r in relationships if r.child == n)]
        out += ready or left[:1]
    return out


def _broken_keys(child: DataFrame, parent: DataFrame, r: Relationship, lost: DataFrame | None) -> DataFrame:
    """(key, inherited) for each key of the child without a kept parent row; ``inherited`` if there is a raw one."""
    keys = child.where(F.col(r.column).isNotNull()).select(F.col(r.column).alias("key")).distinct()
    absent = keys.join(parent.select(F.col(r.key).alias("key")), "key", "left_anti").withColumn("inherited", F.lit(False))
    return absent if lost is None else absent.unionByName(keys.join(lost, "key", "left_semi").withColumn("inherited", F.lit(True)))


def _marked(df: DataFrame, broken: Mapping[str, DataFrame]) -> DataFrame:
    """All rows with ``broken_columns``, the names of their broken keys, and ``inherited``, whether each has a raw parent."""
    out, names, inherited = df, [], []
    for i, (column, keys) in enumerate(broken.items()):
        out = out.join(keys.select(F.col("key").alias(f"__k{i}"), F.col("inherited").alias(f"__i{i}")), F.col(column) == F.col(f"__k{i}"), "left")
        names.append(F.when(F.col(f"__k{i}").isNotNull(), column))
        inherited.append(F.coalesce(f"__i{i}", F.lit(True)))
    return out.select(*df.columns, F.array_sort(F.array_compact(F.array(*names))).alias("broken_columns"), reduce(lambda a, b: a & b, inherited).alias("inherited"))


def mark_orphans(tables: Mapping[str, DataFrame], relationships: Sequence[Relationship]) -> dict[str, DataFrame]:
    """Each table that has relationships, with ``broken_columns`` and ``inherited`` per row; rows with an empty list can stay.

    A null key is valid, and a repeated parent key holds as long as one of its rows stays. Tables are settled
    parents first; in a circle of relationships, those whose parents lost more rows are settled again.
    """
    lost: dict[tuple[str, str], DataFrame] = {}
    sizes: dict[tuple[str, str], int] = {}
    marked: dict[str, DataFrame] = {}
    todo = parents_first(list(tables), relationships)
    while todo:
        name = todo.pop(0)
        own = [r for r in relationships if r.child == name]
        if not own:
            continue
        broken = {r.column: stored(_broken_keys(tables[name], tables[r.parent], r, lost.get((r.parent, r.key))), "broken-keys") for r in own}
        marked[name] = _marked(tables[name], broken)
        for key in {r.key for r in relationships if r.parent == name}:
            gone = marked[name].where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(F.min(F.size("broken_columns")).alias("n"))
            lost[name, key] = stored(gone.where("n > 0").select("key"), "quarantined-keys")
            if (n := lost[name, key].count()) > sizes.get((name, key), 0):
                sizes[name, key] = n
                todo += [r.child for r in relationships if (r.parent, r.key) == (name, key) and r.child in marked and r.child not in todo]
    return marked
