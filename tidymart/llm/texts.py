"""Shared pieces of the text operators: word splitting, table reading, stored intermediates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidymart.session import join_path, new_location

#: Java pattern of the white space between words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = r"[ \x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text, unchanged and in order; none for a null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(join_path(data_dir, "documents.parquet"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back, so that several later
    steps, and retries after a lost executor, reuse it instead of computing it again."""
    path = new_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
