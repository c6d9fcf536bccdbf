"""Scans of the raw tables, timestamps still as text."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidymart.session import join_path
from tidymart.sources.schemas import POSTAL_LOOKUP_SCHEMA, RAW_SCHEMAS

# Names given to the lookup's positional columns.
POSTAL_COLUMN_NAMES = {
    "column1": "country_code",
    "column2": "postal_code",
    "column3": "place",
    "column4": "state",
}


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Path of table ``name`` under ``data_dir`` for the given format."""
    suffix = {"parquet": ".parquet", "csv": ".csv", "tsv": ".tsv"}.get(fmt, "")
    return join_path(data_dir, name + suffix)


def load_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read one table with its explicit schema (``RAW_SCHEMAS`` by default).

    ``fmt`` is ``parquet`` or ``csv`` (with a header row). The schema is always given, so
    nothing is inferred and text keeps its leading zeros.
    """
    schema = schema or RAW_SCHEMAS[name]
    reader = spark.read.schema(schema)
    path = table_path(data_dir, name, fmt)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        return reader.options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    raise ValueError(f"unsupported format {fmt!r}")


def load_tables(
    spark: SparkSession,
    data_dir: str,
    names: Iterable[str] | None = None,
    schemas: Mapping[str, StructType] | None = None,
    fmt: str = "parquet",
) -> dict[str, DataFrame]:
    """Read several raw tables, by default all eight shop tables, into a name -> DataFrame map."""
    schemas = dict(RAW_SCHEMAS, **(schemas or {}))
    return {n: load_table(spark, data_dir, n, schemas[n], fmt) for n in (names or RAW_SCHEMAS)}


def load_postal_lookup(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    named: bool = True,
) -> DataFrame:
    """Read the positional postal-code lookup with an all-text schema.

    ``fmt='tsv'`` reads the headerless tab-separated download; ``parquet`` and ``csv`` read
    prepared copies. With ``named`` the four columns become country_code, postal_code, place
    and state; every value stays text exactly as stored, and repeated rows are kept.
    """
    reader = spark.read.schema(POSTAL_LOOKUP_SCHEMA)
    if fmt == "parquet":
        df = reader.parquet(path)
    elif fmt == "tsv":
        df = reader.options(
            sep="\t", header=False, quote="", escape="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
        ).csv(path)
    elif fmt == "csv":
        df = reader.options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    if named:
        df = df.withColumnsRenamed(POSTAL_COLUMN_NAMES)
    return df
