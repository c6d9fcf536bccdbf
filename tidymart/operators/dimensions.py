"""Dimensions: dense ids for distinct text values, extension, and encoding columns as ids.

A member groups the spellings of one value: its key is the text lower-cased with trailing
spaces removed, its name the smallest spelling by code point, and ids run 1..n in ascending
key order. Numbering is distributed: keys are range-partitioned and sorted, each partition
is counted, and per-partition offsets (one small row per partition) turn local positions
into global ids, so no step holds all members in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidymart.functions.text import member_key
from tidymart.operators.duplicates import number_within_groups
from tidymart.session import freeze, stored

def dense_ids(df: DataFrame, order_col: str, id_col: str = "id", start: int | Column = 1) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ascending order of the unique ``order_col``.

    Rows are range-partitioned and sorted; each partition is counted and per-partition
    offsets (one row per partition, broadcast) turn local positions into global ids. The
    sorted, tagged rows are checkpointed before counting, so counts and ids come from the
    same partitioning even if a stage reruns.
    """
    start_col = start if isinstance(start, Column) else F.lit(start)
    tagged = freeze(
        df.repartitionByRange(F.col(order_col))
        .sortWithinPartitions(order_col)
        .withColumns({"__part": F.spark_partition_id(), "__pos": F.monotonically_increasing_id()})
    )
    counts = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"), F.min("__pos").alias("__first"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    numbered = tagged.join(F.broadcast(offsets.select("__part", "__offset", "__first")), "__part")
    ids = (start_col + F.col("__offset") + F.col("__pos") - F.col("__first")).cast("bigint")
    return numbered.withColumn(id_col, ids).drop("__part", "__pos", "__offset", "__first", "__n")


def dimension_members(values: DataFrame, col: str, name: str = "name") -> DataFrame:
    """Distinct members (``__key``, ``name``) of a text column; nulls are skipped.

    The distinct spellings come first, from a hash aggregation that combines rows map-side;
    only that small set is grouped by member key to pick the smallest spelling. Spark would merge
    a plain distinct into the second step, and sort all rows there; the count keeps them apart.
    """
    spellings = values.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("__v")).agg(F.count(F.lit(1)).alias("__n")).where("__n > 0")
    return spellings.groupBy(member_key("__v").alias("__key")).agg(F.min("__v").alias(name))


def build_dimension(values: DataFrame, col: str, id_col: str = "id", name: str = "name") -> DataFrame:
    """Build a dimension (``id``, ``name``) from the distinct values of ``col``.

    The dimension is written to a new table in the shared folder and returned read back, so
    its ids stay the same however often it is used.
    """
    members = dimension_members(values, col, name)
    return stored(dense_ids(members, "__key", id_col).select(id_col, name), f"{col}-dimension")


def staged_members(values: DataFrame) -> DataFrame:
    """Distinct members (dimension, order, name) of (dimension, stage, value) rows; nulls are skipped.

    Each spelling's earliest stage comes first, from a hash aggregation, so that only the few spellings
    are sorted into members.
    """
    spellings = values.where("value is not null").groupBy("dimension", "value").agg(F.min("stage").alias("stage"))
    first = F.min(F.struct("stage", F.col("value").alias("name"))).alias("first")
    members = spellings.groupBy("dimension", member_key("value").alias("key")).agg(first)
    return members.select("dimension", F.struct("first.stage", "key").alias("order"), "first.name")


def build_dimensions(values: DataFrame) -> DataFrame:
    """Build many dimensions at once: (dimension, id, name), stored, from (dimension, stage, value) rows.

    Members are numbered by the earliest ``stage`` in which they occur, then by key, and are named by their smallest
    spelling in that stage. Nulls are skipped.
    """
    return stored(number_within_groups(staged_members(values), ["dimension"], "order", "id").select("dimension", "id", "name"), "dimensions")


def extend_dimension(
    dim: DataFrame,
    names: DataFrame | Sequence[str],
    col: str = "name",
    id_col: str = "id",
    name: str = "name",
) -> DataFrame:
    """Append members whose key is absent, numbered after the current largest id.

    ``names`` is a list of literal names (numbered in list order) or a DataFrame whose
    ``col`` values are numbered in ascending key order. Existing members keep their id
    and name; names already present are skipped, so a repeated extension adds nothing.
    """
    spark = dim.sparkSession
    if isinstance(names, DataFrame):
        new = dimension_members(names, col, name).withColumn("__order", F.col("__key"))
    else:
        rows = [(i, n) for i, n in enumerate(names) if n is not None]
        lits = spark.createDataFrame(rows, "__order long, __name string")
        new = (
            lits.groupBy(member_key("__name").alias("__key"))
            .agg(F.min("__order").alias("__order"), F.min_by("__name", "__order").alias(name))
        )
    present = dim.select(member_key(name).alias("__key"))
    absent = new.join(present, "__key", "left_anti")
    top = dim.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("m")).scalar()
    added = dense_ids(absent, "__order", id_col, start=top + F.lit(1)).select(id_col, name)
    return stored(dim.select(id_col, name).unionByName(added), "extended-dimension")


def encode_foreign_key(
    df: DataFrame,
    col: str,
    dim: DataFrame,
    id_out: str,
    id_col: str = "id",
    name: str = "name",
) -> DataFrame:
    """Add ``id_out``: the id of the member whose key equals that of ``col``; null if none.

    Spark chooses the join by the size of the stored dimension in bytes.
    The source column is kept; drop it with ``drop_columns``.
    """
    ref = dim.select(member_key(name).alias("__key"), F.col(id_col).alias(id_out))
    joined = df.join(ref, member_key(col) == F.col("__key"), "left")
    return joined.drop("__key")


def extract_dimensions(
    df: DataFrame,
    columns: Mapping[str, str],
    existing: Mapping[str, DataFrame] | None = None,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Replace text columns by ids into dimensions.

    ``columns`` maps a column to its id column (``brand`` -> ``brand_id``). A dimension in
    ``existing`` is used as it is; the others are built from ``df``. Returns the encoded
    table (text columns dropped) and the dimension of each column.
    """
    existing = dict(existing or {})
    dims = {c: existing[c] if c in existing else build_dimension(df, c) for c in columns}
    out = df
    for c, id_out in columns.items():
        out = encode_foreign_key(out, c, dims[c], id_out)
    return out.drop(*columns), dims
