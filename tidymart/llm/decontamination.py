"""Find benchmark passages in training documents, tolerating substituted words.

Spaced seeds are hashes of a few words at fixed distances: a mask's 0 positions are ignored, so a
seed still matches where such a word was replaced. Documents and benchmark items that share
a seed are laid over each other at that place and compared word by word.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidymart.llm.texts import documents, stored
from tidymart.session import join_path

#: No single substitution every fifth word can break all seeds of either mask.
MASKS = ("111101", "1101011")
#: Items too short for the masks are found by all of their words at once.
SHORT = min(map(len, MASKS))
#: Words of the overlap that is compared, or of the whole item if it is shorter, and the share that must be equal.
OVERLAP_WORDS = 20
MIN_EQUAL = 0.8


def _words(text: Column) -> Column:
    """Letters and digits in lower case, without punctuation."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _seeds(rows: DataFrame, key: str, masks: Sequence[str]) -> DataFrame:
    """(key, at, seed) for each mask at each position of ``words``."""
    hashed = rows.select(key, F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    shortest = min(map(len, masks))
    placed = hashed.where(F.size("hashes") >= shortest).select(key, "hashes", F.explode(F.sequence(F.lit(0), F.size("hashes") - shortest)).alias("at"))

    def seed(mask: str) -> Column:
        parts = [F.get("hashes", F.col("at") + i) for i, used in enumerate(mask) if used == "1"]
        return F.when(parts[-1].isNotNull(), F.xxhash64(F.lit(mask), *parts))

    return placed.select(key, "at", F.explode(F.array(*map(seed, masks))).alias("seed")).where("seed is not null")


def _laid(hit: Column, doc_words: Column) -> Column:
    """A document and an item laid over each other: for each shared position whether the words are equal."""
    words, shift = hit["words"], hit["shift"]
    first = F.greatest(F.lit(0), -shift)
    length = F.greatest(F.lit(0), F.least(F.size(words), F.size(doc_words) - shift) - first)
    pairs = F.arrays_zip(F.slice(words, first + 1, length).alias("a"), F.slice(doc_words, first + shift + 1, length).alias("b"))
    same = F.transform(pairs, lambda p: (p["a"] == p["b"]).cast("int"))
    return F.struct(hit["item"].alias("item"), shift.alias("shift"), first.alias("first"), F.least(F.lit(OVERLAP_WORDS), F.size(words)).alias("wanted"), same.alias("same"))


def _best_overlap(laid: Column) -> Column:
    """The overlap of most equal words, the first in the document if several have as many; null if there is no room for one."""

    def overlap(start: Column) -> Column:
        equal = F.aggregate(F.slice(laid["same"], start + 1, laid["wanted"]), F.lit(0), lambda x, y: x + y)
        item_word = laid["first"] + start
        return F.struct(equal.alias("equal_words"), (-(item_word + laid["shift"])).alias("minus_doc_word"), item_word.alias("item_word"), laid["wanted"].alias("overlap_words"), laid["item"].alias("item"))

    room = F.size(laid["same"]) - laid["wanted"]
    return F.when(room >= 0, F.array_max(F.transform(F.sequence(F.lit(0), room), overlap)))


def with_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(row, id, overlaps): every row of ``docs`` as a struct, with its overlaps with benchmark items, or null.

    An overlap is ``OVERLAP_WORDS`` consecutive words (all of a shorter item) of which at least
    ``MIN_EQUAL`` are equal in place. Items with fewer words than the shortest mask must occur exactly.
    Items without words, and rows with a null id or text, have none.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    items = benchmark.select(F.col(item_col).alias("item"), _words(F.col(item_text_col)).alias("words")).where("item is not null")
    items = stored(items.distinct(), "benchmark-words")
    size = F.size("words")
    short = [r.n for r in items.where(size.between(1, SHORT - 1)).select(size.alias("n")).distinct().collect()]  # a few lengths at most
    seeds = [_seeds(items.where(size >= SHORT), "item", MASKS), *(_seeds(items.where(size == n), "item", ["1" * n]) for n in short)]
    known = stored(reduce(DataFrame.unionByName, seeds).withColumnRenamed("at", "item_at"), "benchmark-seeds")
    found = _seeds(texts.select("id", _words(F.col("text")).alias("words")), "id", [*MASKS, *("1" * n for n in short)]).join(known, "seed")
    shifts = stored(found.select("id", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct(), "seed-hits")
    hits = shifts.join(items, "item").groupBy("id").agg(F.collect_list(F.struct("item", "shift", "words")).alias("hits"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(hits, "id", "left")
    rows = rows.select("row", "id", "hits", F.when(F.col("hits").isNotNull(), _words(F.col("text"))).alias("doc_words"))
    laid = rows.select("row", "id", F.transform("hits", lambda h: _laid(h, F.col("doc_words"))).alias("laid"))
    best = F.filter(F.transform("laid", _best_overlap), lambda o: o["equal_words"] >= MIN_EQUAL * o["overlap_words"])
    return laid.select("row", "id", best.alias("best")).select("row", "id", F.when(F.size("best") > 0, F.col("best")).alias("overlaps"))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(id, item, doc_word, item_word, overlap_words, equal_words): the best overlap of each document and item that
    have one (see ``with_overlaps``). Repeated rows give it once."""
    found = with_overlaps(docs.select(id_col, text_col), benchmark, id_col, text_col, item_col, item_text_col).where("overlaps is not null")
    best = found.select("id", F.explode("overlaps").alias("o")).groupBy("id", "o.item").agg(F.max("o").alias("o"))
    return best.select("id", "item", (-F.col("o.minus_doc_word")).alias("doc_word"), "o.item_word", "o.overlap_words", "o.equal_words")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the item and the place."""
    benchmark = spark.read.parquet(join_path(data_dir, "benchmark.parquet"))
    return benchmark_overlaps(documents(spark, data_dir), benchmark).withColumnsRenamed({"id": "doc_id", "item": "item_id"})
