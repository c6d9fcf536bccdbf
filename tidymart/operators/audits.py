"""Integrity and quality audits. They report what is wrong; they never change the data.

Child keys are pre-aggregated to (key, rows) before any join, so a key that holds a third
of a table becomes one row before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidymart.functions.text import SENTINEL, contains_token, member_key
from tidymart.functions.times import exported_time_pattern


@dataclass(frozen=True)
class Relationship:
    """A single-column foreign key: ``child.column`` references ``parent.key``."""

    child: str
    column: str
    parent: str
    key: str = "id"

    @property
    def name(self) -> str:
        return f"FK_{self.child}_{self.parent}"


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_counts(child: DataFrame, column: str) -> DataFrame:
    """(``__fk``, ``__rows``) for every non-null key of ``column``; combined map-side."""
    return child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("__fk")).agg(
        F.count(F.lit(1)).alias("__rows")
    )


def _stacked_key_counts(tables: Mapping[str, DataFrame], relationships: Sequence[Relationship]) -> DataFrame:
    """(``__rel``, ``__rows``, ``__known``) per key of every relationship: its child rows and whether a parent has it.

    Each child table is scanned once: its key columns are stacked into (relationship, key) rows. Parent keys are
    added as rows that count for nothing, so one hash aggregation (combined map-side, so a hot key is one row
    before the shuffle) finds the keys that have a parent, without sorting both sides for a join.
    """
    by_child: dict[str, list[tuple[int, Relationship]]] = {}
    for i, r in enumerate(relationships):
        by_child.setdefault(r.child, []).append((i, r))
    stacked = []
    for child, rels in by_child.items():
        pairs = F.array(*[F.struct(F.lit(i).alias("__rel"), F.col(r.column).cast("bigint").alias("__key")) for i, r in rels])
        keys = tables[child].select(F.explode(pairs).alias("__p")).select("__p.*")
        stacked.append(keys.withColumns({"__n": F.lit(1), "__parent": F.lit(False)}))
    for i, r in enumerate(relationships):
        keys = tables[r.parent].select(F.lit(i).alias("__rel"), F.col(r.key).cast("bigint").alias("__key"))
        stacked.append(keys.withColumns({"__n": F.lit(0), "__parent": F.lit(True)}))
    return _union(stacked).where(F.col("__key").isNotNull()).groupBy("__rel", "__key").agg(
        F.sum("__n").alias("__rows"), F.max("__parent").alias("__known")
    )


def check_foreign_keys(tables: Mapping[str, DataFrame], relationships: Sequence[Relationship]) -> DataFrame:
    """Orphans per relationship: child_rows (non-null keys), orphan_rows, orphan_keys, passed.

    A null child key is valid and counted nowhere; repeated child rows count once per row;
    repeated parent keys do not matter. Keys must be integral (they are compared as bigint).
    """
    matched = _stacked_key_counts(tables, relationships)
    orphan = ~F.col("__known")
    per_rel = matched.groupBy("__rel").agg(
        F.sum("__rows").alias("child_rows"),
        F.sum(F.when(orphan, F.col("__rows"))).alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_keys"),
    )
    names = _rel_table(tables, relationships)
    out = names.join(per_rel, "__rel", "left")
    zero = F.lit(0).cast("bigint")
    return out.orderBy("__rel").select(
        "child_table",
        "child_column",
        "parent_table",
        "parent_column",
        F.coalesce(F.col("child_rows").cast("bigint"), zero).alias("child_rows"),
        F.coalesce(F.col("orphan_rows").cast("bigint"), zero).alias("orphan_rows"),
        F.coalesce(F.col("orphan_keys").cast("bigint"), zero).alias("orphan_keys"),
        (F.coalesce(F.col("orphan_rows"), zero) == 0).alias("passed"),
    )


def _rel_table(tables: Mapping[str, DataFrame], relationships: Sequence[Relationship]) -> DataFrame:
    """One row per relationship with its names, built from the child tables' session."""
    spark = next(iter(tables.values())).sparkSession
    rows = [(i, r.child, r.column, r.parent, r.key, r.name) for i, r in enumerate(relationships)]
    return spark.createDataFrame(
        rows, "__rel int, child_table string, child_column string, parent_table string, parent_column string, name string"
    )


def foreign_key_impact(
    tables: Mapping[str, DataFrame],
    relationships: Sequence[Relationship],
    table: str,
    column: str | None = None,
    direction: str = "both",
) -> DataFrame:
    """Relationships touching ``table`` (and ``column``, if given) with the child rows using each.

    ``direction`` keeps relationships where the table is the child (``child``), the parent
    (``parent``) or either (``both``). rows_using counts child rows whose non-null key
    matches a parent row.
    """
    if direction not in ("both", "child", "parent"):
        raise ValueError(f"direction must be both, child or parent, not {direction!r}")
    touched = [
        r
        for r in relationships
        if (direction != "parent" and r.child == table and (column is None or r.column == column))
        or (direction != "child" and r.parent == table and (column is None or r.key == column))
    ]
    if not touched:
        raise ValueError(f"no relationship touches {table}.{column or '*'}")
    matched = _stacked_key_counts(tables, touched)
    used = matched.groupBy("__rel").agg(F.sum(F.when(F.col("__known"), F.col("__rows"))).alias("rows_using"))
    out = _rel_table(tables, touched).join(used, "__rel", "left")
    return out.orderBy("__rel").select(
        F.col("name").alias("foreign_key_name"),
        F.col("child_table").alias("table_name"),
        F.col("child_column").alias("column_name"),
        F.col("parent_table").alias("referenced_table"),
        F.col("parent_column").alias("referenced_column"),
        F.coalesce(F.col("rows_using"), F.lit(0)).cast("bigint").alias("rows_using"),
    )


_PK_MEASURES = ("rows", "null_ids", "repeated_ids", "surplus_rows", "exact_repeat_rows")


def primary_key_parts(df: DataFrame, key: str = "id", table: str = "") -> DataFrame:
    """The key measures of one table as a row of (table_name, measures...).

    Rows are compared by a 64-bit hash of all their columns, and only within one key, so the
    shuffle moves keys and hashes instead of whole rows. Whether a column is null is part of
    the hash, which would otherwise skip nulls.
    """
    whole = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])
    per_row = df.groupBy(F.col(key).alias("k"), whole.alias("h")).agg(F.count(F.lit(1)).alias("n"))
    per_key = per_row.groupBy("k").agg(F.sum("n").alias("n"), F.sum(F.col("n") - 1).alias("exact"))
    repeated = F.col("k").isNotNull() & (F.col("n") > 1)
    measures = {
        "rows": F.sum("n"),
        "null_ids": F.sum(F.when(F.col("k").isNull(), F.col("n"))),
        "repeated_ids": F.count_if(repeated),
        "surplus_rows": F.sum(F.when(repeated, F.col("n") - 1)),
        "exact_repeat_rows": F.sum("exact"),
    }
    return per_key.agg(*[F.coalesce(measures[m], F.lit(0)).cast("bigint").alias(m) for m in _PK_MEASURES]).select(
        F.lit(table).alias("table_name"), *_PK_MEASURES
    )


def sum_primary_key_parts(parts: DataFrame) -> DataFrame:
    """One row per table from ``primary_key_parts`` rows, with ``passed``."""
    out = parts.groupBy("table_name").agg(*[F.sum(m).cast("bigint").alias(m) for m in _PK_MEASURES])
    return out.withColumn("passed", (F.col("null_ids") == 0) & (F.col("repeated_ids") == 0))


def check_primary_key(df: DataFrame, key: str = "id") -> DataFrame:
    """One row: rows, null_ids, repeated_ids, surplus_rows, exact_repeat_rows, passed.

    exact_repeat_rows counts rows beyond the first among rows equal in every column.
    """
    return sum_primary_key_parts(primary_key_parts(df, key)).drop("table_name")


def check_constraints(
    df: DataFrame,
    primary_key: str = "id",
    unique: str = "name",
    max_length: int = 255,
    table: str | None = None,
    not_null: Sequence[str] = (),
) -> DataFrame:
    """Constraint violations of dimension-like tables: rows, duplicate_ids (id values on
    more than one row), null_ids, null_names, duplicate_names (names whose member key is
    shared), long_names, passed; plus ``nulls_<column>`` for each extra ``not_null`` column,
    which also count against ``passed``.

    With ``table`` (a column naming the table of each row) one pass checks many tables and
    returns one row per table. Group sizes come from aggregations combined map-side; the
    per-table results are joined on the table name.
    """
    group = [F.col(table)] if table else [F.lit("").alias("__table")]
    tname = table or "__table"
    base = df.groupBy(*group).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col(primary_key).isNull()).cast("bigint").alias("null_ids"),
        F.count_if(F.col(unique).isNull()).cast("bigint").alias("null_names"),
        F.count_if(F.length(unique) > max_length).cast("bigint").alias("long_names"),
        *[F.count_if(F.col(c).isNull()).cast("bigint").alias(f"nulls_{c}") for c in not_null],
    )
    ids = (
        df.where(F.col(primary_key).isNotNull())
        .groupBy(*group, primary_key)
        .agg(F.count(F.lit(1)).alias("__n"))
        .groupBy(tname)
        .agg(F.count_if(F.col("__n") > 1).cast("bigint").alias("duplicate_ids"))
    )
    names = (
        df.where(F.col(unique).isNotNull())
        .groupBy(*group, member_key(unique).alias("__key"))
        .agg(F.count(F.lit(1)).alias("__n"))
        .groupBy(tname)
        .agg(F.coalesce(F.sum(F.when(F.col("__n") > 1, F.col("__n"))), F.lit(0)).cast("bigint").alias("duplicate_names"))
    )
    zero = F.lit(0).cast("bigint")
    row = base.join(ids, tname, "left").join(names, tname, "left").select(
        *([tname] if table else []),
        "rows",
        F.coalesce("duplicate_ids", zero).alias("duplicate_ids"),
        "null_ids",
        "null_names",
        F.coalesce("duplicate_names", zero).alias("duplicate_names"),
        "long_names",
        *[f"nulls_{c}" for c in not_null],
    )
    checked = ("duplicate_ids", "null_ids", "null_names", "duplicate_names", "long_names", *[f"nulls_{c}" for c in not_null])
    ok = reduce(lambda a, b: a & b, [F.col(c) == 0 for c in checked])
    return row.withColumn("passed", ok)


def check_dependency(df: DataFrame, determinant: str, dependents: Sequence[str]) -> DataFrame:
    """Does ``determinant`` fix each dependent? One row per dependent.

    determinant_values counts distinct non-null determinant values; violating_values counts
    those whose rows hold more than one distinct dependent value, null counting as a value
    of its own and text compared exactly. All dependents are checked in one aggregation.
    """
    per = df.where(F.col(determinant).isNotNull()).groupBy(determinant).agg(
        *[
            (
                (F.min(c) != F.max(c)) | ((F.count(c) > 0) & (F.count(c) < F.count(F.lit(1))))
            ).alias(f"__v{i}")
            for i, c in enumerate(dependents)
        ]
    )
    totals = per.agg(
        F.count(F.lit(1)).alias("__n"), *[F.count_if(F.col(f"__v{i}")).alias(f"__v{i}") for i in range(len(dependents))]
    )
    stacked = ", ".join(f"'{c}', __v{i}" for i, c in enumerate(dependents))
    long = totals.selectExpr("__n", f"stack({len(dependents)}, {stacked}) as (dependent, violating_values)")
    return long.select(
        F.lit(determinant).alias("determinant"),
        "dependent",
        F.col("__n").cast("bigint").alias("determinant_values"),
        F.col("violating_values").cast("bigint").alias("violating_values"),
        (F.col("violating_values") == 0).alias("holds"),
    )


def check_time_order(df: DataFrame, earlier: str, later: str) -> DataFrame:
    """One row: rows with both times (with_both) and rows where ``earlier`` is later (violations)."""
    both = F.col(earlier).isNotNull() & F.col(later).isNotNull()
    return df.agg(
        F.count_if(both).cast("bigint").alias("with_both"),
        F.count_if(both & (F.col(earlier) > F.col(later))).cast("bigint").alias("violations"),
    )


def check_child_count(
    parent: DataFrame,
    child: DataFrame,
    parent_key: str,
    child_key: str,
    stored_count: str,
) -> DataFrame:
    """Parents whose stored child count differs from their actual child rows.

    Returns the parent key, the stored count and ``item_rows`` (0 for no child). A null
    stored count counts as differing; children without a parent are ignored.
    """
    counts = key_counts(child, child_key)
    joined = parent.select(parent_key, stored_count).join(counts, F.col(parent_key) == F.col("__fk"), "left")
    rows = F.coalesce(F.col("__rows"), F.lit(0)).cast("bigint")
    return joined.where(F.col(stored_count).isNull() | (F.col(stored_count) != rows)).select(
        parent_key, stored_count, rows.alias("item_rows")
    )


def _string_columns(df: DataFrame) -> set[str]:
    return {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}


def profile_columns(df: DataFrame, table_name: str, approx: bool = False, lg_k: int = 14) -> DataFrame:
    """Per column: data type, rows, nulls, sentinels, text timestamps and distinct values.

    Counts come from one wide aggregation over the table. Exact distinct counts stack the
    columns into (column, value) pairs and count distinct pairs, deduplicating map-side;
    ``approx`` uses a mergeable HLL sketch per column instead (exact for small counts).
    """
    strings = _string_columns(df)
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"__nulls{i}"))
        if c in strings:
            aggs.append(F.count_if(contains_token(c, SENTINEL)).alias(f"__sent{i}"))
            aggs.append(F.count_if(F.col(c).rlike(exported_time_pattern)).alias(f"__ts{i}"))
        else:
            aggs += [F.lit(0).cast("bigint").alias(f"__sent{i}"), F.lit(0).cast("bigint").alias(f"__ts{i}")]
        if approx:
            aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c).cast("string"), lg_k)).alias(f"__dist{i}"))
    wide = df.agg(*aggs)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    entries = ", ".join(
        f"'{c}', '{types[c]}', __nulls{i}, __sent{i}, __ts{i}" + (f", __dist{i}" if approx else "")
        for i, c in enumerate(cols)
    )
    names = "column_name, data_type, nulls, sentinels, text_timestamps" + (", distinct_values" if approx else "")
    long = wide.selectExpr("__rows", f"stack({len(cols)}, {entries}) as ({names})")
    if not approx:
        distinct = distinct_counts(df)
        long = long.join(distinct, "column_name", "left")
    dist_name = "approx_distinct_values" if approx else "distinct_values"
    return long.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "data_type",
        F.col("__rows").cast("bigint").alias("rows"),
        F.col("nulls").cast("bigint").alias("nulls"),
        F.col("sentinels").cast("bigint").alias("sentinels"),
        F.col("text_timestamps").cast("bigint").alias("text_timestamps"),
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias(dist_name),
    )


def distinct_counts(df: DataFrame) -> DataFrame:
    """(column_name, distinct_values): exact distinct non-null values of every column.

    Values are stacked as (column index, value-as-text) pairs, deduplicated (map-side
    first) and counted per column. Each value's text form is unique within its column.
    """
    cols = df.columns
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("c"), F.col(c).cast("string").alias("v")) for i, c in enumerate(cols)])
        ).alias("p")
    ).select("p.c", "p.v")
    counted = (
        pairs.where(F.col("v").isNotNull())
        .distinct()
        .groupBy("c")
        .agg(F.count(F.lit(1)).alias("distinct_values"))
    )
    names = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(i), F.lit(c))])
    return counted.select(names[F.col("c")].alias("column_name"), "distinct_values")
