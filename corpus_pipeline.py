"""The corpus pipeline: from raw documents to packed training sequences.

Each stage works on what its predecessor kept, written as Parquet and read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidymart.llm import boilerplate, decontamination, packing, simhash, toxicity
from tidymart.llm.texts import documents, stored
from tidymart.session import join_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold. Those without an id are scored too."""
    model = toxicity.train(toxicity.labelled_documents(spark, data_dir, docs))
    rows = docs.select(F.struct("*").alias("row"), "text")
    scores = toxicity.score(rows, model, "row")
    return scores.where(F.col("score") < toxicity.THRESHOLD).select("id.*")


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that their source repeats on many pages."""
    kept = boilerplate.drop_boilerplate(docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def with_keys(docs: DataFrame, name: str) -> tuple[DataFrame, str]:
    """All rows with a stored key of their own, as ids can be missing or repeated, and the name of its column, which
    ``docs`` doesn't have. Keys are ordered by id, missing ones last."""
    column = "row_key"
    while column in map(str.lower, docs.columns):
        column += "_"
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.monotonically_increasing_id().alias("number"))
    return stored(docs.withColumn(column, key), name), column


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each near-duplicate group: the one with the smallest id, or any if none has an id."""
    rows, key = with_keys(docs, "keyed-documents")
    groups = simhash.near_duplicates(rows, id_col=key, shingle_words=3, max_bits=2)
    others = groups.where("id.number <> component.number").select(F.col("id.number").alias("other_number"))
    return rows.join(others, F.col(key)["number"] == others.other_number, "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    benchmark = spark.read.parquet(join_path(data_dir, "benchmark.parquet"))
    rows, key = with_keys(docs, "keyed-documents")
    found = decontamination.with_overlaps(rows, benchmark, id_col=key)
    return found.where("overlaps is null").select("row.*").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    return packing.pack_documents(docs, tokenizer).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate_lines),
    ("simhash_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``data_dir``."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
