"""Drop lines that a large share of a host's pages repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidymart.llm.texts import documents, stored

MAX_SHARE = 0.1
#: A line on a single page repeats nothing, whatever its share of a small host.
MIN_PAGES = 2
#: Parts that each host's pages are dealt to, so that a very large host is no single join key.
PARTS = 64


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(pages: DataFrame, host_col: str = "source", text_col: str = "text", max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """(host, lines): hashes of the trimmed lines that are on more than ``max_share`` of a host's pages.

    A page counts once per line. There are at most (distinct lines of a page) / ``max_share`` per host on
    average, so the list stays small however large the host is. Pages without a host form one of their own.
    """
    rows = pages.select(F.col(host_col).alias("host"), F.split(F.coalesce(F.col(text_col), F.lit("")), "\n").alias("lines"))
    totals = rows.groupBy("host").agg(F.count("*").alias("pages"))
    keys = F.array_distinct(F.transform(F.filter("lines", lambda x: F.trim(x) != ""), _key))
    having = rows.select("host", F.explode(keys).alias("line")).groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages)
    often = having.alias("h").join(totals.alias("t"), F.col("h.host").eqNullSafe(F.col("t.host"))).where(F.col("n") > max_share * F.col("pages"))
    return often.groupBy("h.host").agg(F.collect_list("line").alias("lines"))


def drop_boilerplate(pages: DataFrame, host_col: str = "source", text_col: str = "text", max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES, dropped_col: str | None = None) -> DataFrame:
    """``pages`` with those lines taken out of the text; ``dropped_col`` names an optional count of them.

    All rows, other columns and other lines stay as they are, blank lines and null texts too.
    """
    known = stored(boilerplate_lines(pages, host_col, text_col, max_share, min_pages), "boilerplate")
    known = known.select("host", F.col("lines").alias("drop"), F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    rows = pages.select(F.struct("*").alias("page"), F.col(host_col).alias("of"), F.split(text_col, "\n").alias("lines"), F.pmod(F.xxhash64(text_col), F.lit(PARTS)).cast("int").alias("at"))
    joined = rows.join(known, F.col("of").eqNullSafe(F.col("host")) & (F.col("at") == F.col("part")), "left")
    kept = F.when(F.col("drop").isNull(), F.col("lines")).otherwise(F.filter("lines", lambda x: ~F.array_contains("drop", _key(x))))
    cut = joined.select("page", "lines", kept.alias("kept"))
    columns = [F.array_join("kept", "\n").alias(c) if c == text_col else F.col("page")[c].alias(c) for c in pages.columns]
    if dropped_col:
        columns.append(F.coalesce(F.size("lines") - F.size("kept"), F.lit(0)).cast("long").alias(dropped_col))
    return cut.select(*columns)


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without boilerplate, and how many lines went."""
    return drop_boilerplate(documents(spark, data_dir), dropped_col="n_dropped").select("doc_id", "source", "n_dropped", "text")
