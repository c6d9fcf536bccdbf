"""Toxicity scores from a linear classifier over character n-grams, scaled by naive Bayes log-count ratios.

A text's features are its character n-grams, in lower case and with single spaces, hashed to a
fixed range. Each counts as often as the text has it, times the logarithm of how much more often toxic
than other texts have it. These values are divided by their norm, so that a score depends on
what a text consists of and not on its length; a logistic regression then weighs them. Counts and
ratios cover every labelled text; only the regression is fitted on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidymart.llm.texts import documents, stored
from tidymart.session import join_path

NGRAM = 5
HASH_BITS = 20
#: N-grams in fewer labelled texts say nothing about others.
MIN_TEXTS = 3
#: The regression sees at most this many labelled texts of each class, picked by a hash of their id.
SAMPLE_PER_CLASS = 1_500
#: About this many labels are learned from at most, picked by a hash of their id: some 10 MB.
MAX_LABELS = 500_000
#: Weight of the squared regression weights against the loss of one text.
PENALTY = 0.03
THRESHOLD = 0.7


def ngram_codes(text: str | None) -> np.ndarray:
    """The hashed n-grams at every position of a text, repeats included; a text shorter than one has none."""
    chars = np.frombuffer(f" {' '.join((text or '').lower().split())} ".encode("utf-32-le", "replace"), "<u4")
    if len(chars) < NGRAM:
        return np.zeros(0, np.uint32)
    n = len(chars) - NGRAM + 1
    codes = chars[:n].copy()
    for i in range(1, NGRAM):
        codes *= np.uint32(0x01000193)
        codes ^= chars[i : i + n]
    codes *= np.uint32(0x9E3779B1)
    return codes >> np.uint32(32 - HASH_BITS)


def ngram_values(text: str | None, ratio: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A text's n-grams that have a ratio, and their values: a vector of length 1, or nothing."""
    codes = ngram_codes(text)
    codes, counts = np.unique(codes[ratio[codes] != 0], return_counts=True)
    values = counts * ratio[codes]
    return codes, values / (np.linalg.norm(values) or 1.0)


@dataclass
class ToxicityModel:
    """``ratio`` and ``weights`` are by hashed n-gram; the ratio is 0 where too few texts had it."""

    ratio: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        codes, values = ngram_values(text, self.ratio)
        return float(1 / (1 + np.exp(-(values @ self.weights[codes] + self.bias))))


def _class_counts(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Texts per class, and per class those that have each hashed n-gram, over all rows of (text, toxic)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, having = np.zeros(2, np.int64), np.zeros((2, 1 << HASH_BITS), np.int64)
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                totals[toxic] += 1
                having[toxic][np.unique(ngram_codes(text.as_py()))] += 1
        for toxic in (0, 1):
            codes = np.flatnonzero(having[toxic])
            codes, counts = np.append(codes, -1), np.append(having[toxic][codes], totals[toxic])
            yield pa.record_batch([pa.array(np.full(len(codes), toxic)), pa.array(codes), pa.array(counts)], names=["toxic", "code", "n"])

    sums = labelled.select("text", "toxic").mapInArrow(count, "toxic long, code long, n long").groupBy("code").pivot("toxic", [0, 1]).agg(F.sum("n"))
    table = sums.na.fill(0).toArrow()
    codes, clean, toxic = (table.column(i).to_numpy() for i in range(3))
    counts = np.zeros((2, 1 << HASH_BITS), np.int64)
    there = codes >= 0
    counts[0][codes[there]], counts[1][codes[there]] = clean[there], toxic[there]
    return np.array([clean[~there].sum(), toxic[~there].sum()]), counts


def _fit(rows: list[np.ndarray], values: list[np.ndarray], toxic: np.ndarray, n_features: int, penalty: float = PENALTY, steps: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression with classes of equal weight, by accelerated gradient steps."""
    lengths = np.array([len(r) for r in rows])
    row = np.repeat(np.arange(len(rows)), lengths)
    used, column = np.unique(np.concatenate([*rows, np.zeros(0, np.int32)]), return_inverse=True)
    value = np.concatenate([*values, np.zeros(0)])
    share = np.where(toxic == 1, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (1 - toxic).sum()))
    rate = 4 / (1 + (share * np.bincount(row, value**2, len(rows))).sum())
    w, b = np.zeros(len(used)), 0.0
    ahead_w, ahead_b = w, b
    for step in range(steps):
        error = share * (1 / (1 + np.exp(-(np.bincount(row, value * ahead_w[column], len(rows)) + ahead_b))) - toxic)
        new_w = ahead_w - rate * (np.bincount(column, value * error[row], len(used)) + penalty / len(rows) * ahead_w)
        new_b = ahead_b - rate * error.sum()
        push = step / (step + 3)
        ahead_w, ahead_b = new_w + push * (new_w - w), new_b + push * (new_b - b)
        w, b = new_w, new_b
    weights = np.zeros(n_features)
    weights[used] = w
    return weights, b


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn from every row whose label is 0 or 1; others, and null texts' absence of n-grams, do no harm.

    Without rows of both classes the model scores every text 0.5.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic")).where("toxic in (0, 1)")
    rows = stored(rows, "labelled-texts")
    totals, counts = _class_counts(rows)
    having = counts + 1.0
    ratio = np.log(having[1] / (totals[1] + 2)) - np.log(having[0] / (totals[0] + 2))
    ratio[counts.sum(axis=0) < MIN_TEXTS] = 0
    if not totals.all() or not ratio.any():
        return ToxicityModel(ratio, np.zeros(len(ratio)), 0.0)

    def sampled(toxic: int) -> DataFrame:
        return rows.where(F.col("toxic") == toxic).orderBy(F.xxhash64("id"), "id").select("id").limit(SAMPLE_PER_CLASS)

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, values = zip(*(ngram_values(t.as_py(), ratio) for t in batch.column(0))) if len(batch) else ((), ())
            lists = pa.array(codes, pa.list_(pa.int32())), pa.array([v.astype(np.float32) for v in values], pa.list_(pa.float32()))
            yield pa.record_batch([*lists, batch.column(1)], names=["codes", "amounts", "toxic"])

    picked = rows.join(F.broadcast(sampled(0).union(sampled(1))), "id", "left_semi").select("text", "toxic")
    sample = picked.mapInArrow(featured, "codes array<int>, amounts array<float>, toxic int").toArrow()
    codes, values = ([np.asarray(x.values) for x in sample[name]] for name in ("codes", "amounts"))
    return ToxicityModel(ratio, *_fit(codes, values, sample["toxic"].to_numpy(), len(ratio)))


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) per row: 0 to 1, higher for texts more like the toxic ones. Null and empty texts get
    the score of a text without any known n-gram."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array([model.score(t.as_py()) for t in batch.column(1)], pa.float64())], names=["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(scored, f"id {rows.schema['id'].dataType.simpleString()}, score double")


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept out of training: a third of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_documents(spark: SparkSession, data_dir: str, docs: DataFrame, max_labels: int = MAX_LABELS) -> DataFrame:
    """(doc_id, text, toxic) of the documents that may be learned from.

    The labels go to every executor, so no text is shuffled. Of more than ``max_labels``, about that many are used.
    """
    labels = spark.read.parquet(join_path(data_dir, "labels.parquet")).select("doc_id", "toxic").where(F.col("toxic").isin(0, 1) & ~held_out())
    buckets = 1 << 30
    picked = F.pmod(F.xxhash64("doc_id"), F.lit(buckets)) < int(buckets * min(1, max_labels / max(1, labels.count())))
    return docs.select("doc_id", "text").join(F.broadcast(labels.where(picked)), "doc_id")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document by a model that never saw the held-out third."""
    docs = documents(spark, data_dir)
    scores = score(docs, train(labelled_documents(spark, data_dir, docs)))
    return scores.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
