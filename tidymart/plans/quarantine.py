"""Split the raw tables into rows whose keys all hold and quarantined rows, so that the keys can be enforced."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidymart.operators.quarantine import mark_orphans
from tidymart.plans.model import ID_TABLES, RAW_RELATIONSHIPS
from tidymart.session import join_path, new_location
from tidymart.sources.sinks import read_tables, write_tables
from tidymart.sources.tables import load_tables


def quarantine_orphan_rows_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write ``<out>/kept`` and ``<out>/quarantined``; returns (table_name, id, broken_columns, inherited) per quarantined id.

    The kept tables are the raw ones without the rows that break a relationship, directly or through a parent.
    Quarantined rows keep all their columns, beside the names of their broken keys.
    """
    out_dir = out_dir or new_location(spark, "quarantine")
    raw = load_tables(spark, data_dir, ID_TABLES)
    marked = mark_orphans(raw, RAW_RELATIONSHIPS)
    broken = F.size("broken_columns") > 0
    write_tables(raw | {n: df.where(~broken).select(raw[n].columns) for n, df in marked.items()}, join_path(out_dir, "kept"))
    write_tables({n: df.where(broken) for n, df in marked.items()}, join_path(out_dir, "quarantined"))
    quarantined = read_tables(spark, join_path(out_dir, "quarantined"), marked)
    rows = [df.select(F.lit(n).alias("table_name"), "id", "broken_columns", "inherited") for n, df in quarantined.items()]
    columns = F.array_sort(F.array_distinct(F.flatten(F.collect_set("broken_columns")))).alias("broken_columns")
    return reduce(DataFrame.unionByName, rows).groupBy("table_name", "id").agg(columns, F.every("inherited").alias("inherited"))
