"""Remove long passages that an earlier document already has, over a sparse de Bruijn graph of token k-mers.

The edges of the graph are those k-mers whose hash is the smallest within some window, so that
every window of ``window_words`` words has exactly one and equal windows have the same. Around an
edge, the run of windows that it stands for is a path. Hashes only nominate edges that several documents
share: their paths are then read from the source texts, by document and word number, and told apart by
digests of these words. Equal paths compact into one row with the first document that has them, through
aggregations and joins; a path repeats as a whole wherever another document has all of it. Only where
an edge branches (its surroundings differ, as at the ends of a copied passage) are the first documents'
windows compared one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidymart.llm.texts import documents, stored, words

WINDOW_WORDS = 50
EDGE_WORDS = 20
#: A group with more than one in this many rows is joined by broadcast; there are fewer such groups than this.
LARGE_GROUP = 1000

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(33))


class RunHashes:
    """Hashes of any run of words, from the words' own hashes, by prefix sums modulo 2**64."""

    def __init__(self, hashes: np.ndarray):
        self.sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * _powers(_BASE, len(hashes)), out=self.sums[1:])
        self.scale = _powers(_INVERSE, len(hashes) + 1)

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return _mixed((self.sums[start + length] - self.sums[start]) * self.scale[start])


def _paths(hashes: np.ndarray, window: int, edge: int) -> tuple[np.ndarray, ...]:
    """(edge, start, windows): runs of windows that have the same smallest k-mer hash."""
    n = len(hashes) - window + 1
    if n < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    least, width, wanted = RunHashes(hashes).of(np.arange(len(hashes) - edge + 1), edge), 1, window - edge + 1
    while width < wanted:  # the smallest of a doubling number of neighbours
        step = min(width, wanted - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return least[starts], starts, np.diff(np.append(starts, n))


def _word_hashes(batch: pa.RecordBatch, column: int) -> Iterator[np.ndarray]:
    """Of each row, the word hashes; empty for none."""
    lists = batch.column(column)
    values, offsets = np.asarray(lists.values).view(np.uint64), np.asarray(lists.offsets)
    return (values[a:b] for a, b in zip(offsets[:-1], offsets[1:]))


def _digests(text: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A row of two numbers, a 128-bit digest, for each run of words of a text."""
    tokens = text.split()
    ends = np.cumsum([len(t) + 1 for t in tokens])
    joined, begins = memoryview(b" ".join(tokens)), np.append(0, ends)
    slices = zip(begins[starts].tolist(), (begins[starts + lengths] - 1).tolist())
    return np.frombuffer(b"".join(blake2b(joined[a:b], digest_size=16).digest() for a, b in slices), np.int64).reshape(-1, 2)


def _with_groups(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """Join each row with the row of its group in ``groups``, which counts the group's rows as ``n``, if it has one.

    Large groups are broadcast, so that their rows stay where they are instead of meeting in one task.
    """
    least = rows.count() // LARGE_GROUP
    large = F.broadcast(groups.where(F.col("n") > least))
    small = rows.join(large.select(*keys), keys, "left_anti").join(groups.where(F.col("n") <= least), keys)
    return rows.join(large, keys).unionByName(small).drop("n")


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window_words: int = WINDOW_WORDS, word_hash: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """(id, start, length): word spans covered by windows that also start in a document with a smaller id.

    Spans of one document can overlap. Ids are unique; texts without an id, null texts and
    texts shorter than a window have no spans. Words with equal ``word_hash`` cost time, but no mistakes.
    """
    edge = min(EDGE_WORDS, window_words)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    kind = texts.schema["id"].dataType.simpleString()

    def to_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_paths(h, window_words, edge) for h in _word_hashes(batch, 1)]
            rows = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            if len(rows):
                edges, starts, counts = (np.concatenate(x) for x in zip(*found))
                yield pa.record_batch([batch.column(0).take(pa.array(rows)), *map(pa.array, (edges.view(np.int64), starts.astype(np.int32), counts.astype(np.int32)))], names=["id", "edge", "start", "windows"])

    hashed = texts.select("id", F.transform(words(F.col("text")), lambda w: word_hash(w)).alias("words"))
    paths = stored(hashed.mapInArrow(to_paths, f"id {kind}, edge long, start int, windows int"), "paths")
    edges = paths.groupBy("edge").agg(F.min("id").alias("lo"), F.max("id").alias("hi"), F.count("*").alias("n"))
    shared = _with_groups(paths, stored(edges.where("lo < hi").select("edge", "n"), "shared-edges"), ["edge"])

    def read(runs: DataFrame, single: bool) -> DataFrame:
        """(id, edge, high, low, start, windows): ``runs`` with the digests of their words in the source texts; if
        ``single``, a row for each of their windows."""

        def to_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, (text, found) in enumerate(zip(batch.column(1), batch.column(2))):
                    edges, starts, counts = (np.asarray(found.values.field(i)) for i in range(3))
                    if single:
                        starts = np.unique(np.concatenate([np.arange(s, s + n) for s, n in zip(starts, counts)])).astype(np.int32)
                        edges, counts = np.zeros(len(starts), np.int64), np.ones(len(starts), np.int32)
                    digests = _digests(text.as_py(), starts, counts + (window_words - 1))
                    columns = (edges, digests[:, 0].copy(), digests[:, 1].copy(), starts, counts)
                    yield pa.record_batch([batch.column(0).take(pa.array([row] * len(starts))), *map(pa.array, columns)], names=["id", "edge", "high", "low", "start", "windows"])

        by_text = runs.groupBy("id").agg(F.collect_list(F.struct("edge", "start", "windows")).alias("runs"))
        sources = texts.join(by_text, "id").select("id", F.col("text").cast("binary").alias("text"), "runs")
        return stored(sources.mapInArrow(to_digests, f"id {kind}, edge long, high long, low long, start int, windows int"), "read-paths")

    def with_firsts(found: DataFrame, keys: list[str]) -> DataFrame:
        """``found`` with the smallest id that has the same words."""
        return _with_groups(found, stored(found.groupBy(*keys).agg(F.min("id").alias("first_id"), F.count("*").alias("n")), "first-paths"), keys)

    verified = read(shared, single=False)
    compared = with_firsts(verified, ["edge", "high", "low"])
    differs = (F.min("high") != F.max("high")) | (F.min("low") != F.max("low"))
    branching = stored(verified.groupBy("edge").agg(differs.alias("branches"), F.count("*").alias("n")).where("branches").select("edge", "n"), "branching-edges")
    heads = _with_groups(stored(compared.where("id = first_id"), "first-documents"), branching, ["edge"])
    windows = with_firsts(read(heads, single=True), ["high", "low"])
    repeats = compared.unionByName(windows).where("id > first_id")
    return repeats.select("id", "start", (F.col("windows") + (window_words - 1)).alias("length"))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window_words: int = WINDOW_WORDS) -> DataFrame:
    """(id, n_words, n_removed, kept): each document without the words that ``repeated_spans`` covers,
    the others joined by one space.

    Null and blank texts give no words and an empty text. Documents without an id have no place in the
    order and are left out. Ids are unique.
    """
    spans = repeated_spans(docs, id_col, text_col, window_words)
    spans = spans.groupBy("id").agg(F.collect_set(F.struct("start", "length")).alias("spans"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    rows = texts.select("id", F.col("text").cast("binary").alias("text")).join(spans, "id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, found in zip(batch.column(1), batch.column(2)):
                tokens, parts, end = (text.as_py() or b"").split(), [], 0
                for span in sorted(found.as_py() or (), key=lambda s: s["start"]):
                    parts += tokens[end : span["start"]]
                    end = max(end, span["start"] + span["length"])
                parts += tokens[end:]
                counts.append(len(tokens))
                removed.append(len(tokens) - len(parts))
                kept.append(b" ".join(parts).decode())
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], names=["id", "n_words", "n_removed", "kept"])

    return rows.mapInArrow(cut, f"id {texts.schema['id'].dataType.simpleString()}, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and a digest of what is left of every document."""
    kept = remove_repeated_passages(documents(spark, data_dir))
    return kept.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
