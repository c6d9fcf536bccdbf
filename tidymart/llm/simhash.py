"""Near-duplicate documents by SimHash fingerprints and distributed Gray-order indexes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidymart.llm.components import connected_components
from tidymart.llm.gray_index import GrayIndex, gray_rank
from tidymart.llm.texts import documents, stored

SHINGLE_WORDS = 3
MAX_BITS = 2
#: Fingerprints in one index, on average. Those that share some bits are divided further while there are more of them.
INDEX_SIZE = 8192
#: Fingerprints with so few bits left to differ in are never divided: half a million at most.
FEW_BITS = 19

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_SEED = 42


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """A bit is 1 if it is set in more than half of the hashes of all word shingles, repeats included."""
    found = (text or b"").translate(_LOWER).split()
    if not found:
        return 0
    size = min(shingle_words, len(found))
    shingles = map(b" ".join, zip(*(found[i:] for i in range(size))))
    n = len(found) - size + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", n)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, 65536):
        bits = np.unpackbits(hashes[start : start + 65536].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fingerprint): A-Z in lower case, shingles of ``shingle_words`` words joined by one space;
    a shorter text is one shingle, and one without words has fingerprint 0."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.record_batch([batch.column(0), pa.array(codes.view(np.int64))], names=["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(hashed, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def _finer(mask: int, parts: int) -> list[int]:
    """``mask`` with one of ``parts`` even shares of its free bits added to each."""
    free = [b for b in range(64) if not mask >> b & 1]
    return [mask | sum(1 << b for b in share.tolist()) for share in np.array_split(free, parts)]


def _sharing_bits(codes: DataFrame, max_bits: int) -> DataFrame:
    """(code, mask, bits): each code once per mask, with its bits there, so that any two codes
    within ``max_bits`` share a mask and bits.

    Two such codes agree in one of ``max_bits`` + 1 parts of their bits. Where more than ``INDEX_SIZE``
    codes agree in a part, their other bits are divided in the same way.
    """
    masks, done = [0], None
    rows = codes.select(F.col(codes.columns[0]).alias("code"), F.lit(0).cast("long").alias("mask"))
    while True:
        finer = [_finer(m, max_bits + 1) for m in masks]
        choices = F.lit(None)
        for mask, into in zip(masks, finer):
            signed = np.array(into, np.uint64).view(np.int64).tolist()
            choices = F.when(F.col("mask") == int(np.uint64(mask).view(np.int64)), F.array(*map(F.lit, signed)).cast("array<long>")).otherwise(choices)
        rows = rows.select("code", F.explode(choices).alias("mask")).withColumn("bits", F.col("code").bitwiseAND(F.col("mask")))
        masks = [m for into in finer for m in into]
        if 64 - min(m.bit_count() for m in masks) > FEW_BITS:
            crowded = stored(rows.groupBy("mask", "bits").count().where(F.col("count") > INDEX_SIZE).select("mask", "bits"), "crowded-bits")
            if not crowded.isEmpty():
                small = rows.join(crowded, ["mask", "bits"], "left_anti").select("code", "mask", "bits")
                done = done.union(small) if done else small
                rows = rows.join(crowded, ["mask", "bits"], "left_semi").select("code", "mask")
                continue
        return done.union(rows) if done else rows


def near_fingerprints(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b) links between different fingerprints that join all those within ``max_bits`` bits.

    ``codes`` has one column of distinct 64-bit values; ``max_bits`` is small. Codes that agree in a part of
    their bits meet in one of many Gray-order indexes of bounded size. Each returns a spanning forest of the
    links that it finds, never all pairs, so a dense cluster adds no more rows than it has codes.
    """

    def link(table: pa.Table) -> pa.Table:
        found = np.unique(np.asarray(table["code"]).astype(np.int64)).view(np.uint64)
        found = found[np.argsort(gray_rank(found))]
        roots = np.arange(len(found))
        for a, b in GrayIndex(found).search(found, max_bits):
            _unite(roots, a, b)
        roots = _settled(roots)
        linked = roots != np.arange(len(found))
        return pa.table({"a": found[linked].view(np.int64), "b": found[roots[linked]].view(np.int64)})

    n_indexes = codes.count() * (max_bits + 1) // INDEX_SIZE + 1
    sharing = _sharing_bits(codes, max_bits).select("code", F.pmod(F.xxhash64("mask", "bits"), F.lit(n_indexes)).alias("index"))
    return sharing.groupBy("index").applyInArrow(link, "a long, b long")


def _settled(roots: np.ndarray) -> np.ndarray:
    while not np.array_equal(above := roots[roots], roots):
        roots = above
    return roots


def _unite(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of a[i] and b[i]; a root is always smaller than what points to it."""
    while len(a):
        roots[:] = _settled(roots)
        a, b = roots[a], roots[b]
        a, b = a[a != b], b[a != b]
        roots[np.maximum(a, b)] = np.minimum(a, b)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(id, fingerprint, component) per row: component is the smallest id reachable over links between
    fingerprints that differ in at most ``max_bits`` bits.

    A null text counts as one without words, and all texts without words are linked. Repeated
    rows stay. Rows with a null id keep it and take part; the component ignores it, and is null if no
    member has an id. An empty table gives no rows.
    """
    hashed = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    codes = stored(hashed.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(near_fingerprints(codes.select("fingerprint"), max_bits), "a", "b")
    groups = codes.join(groups, codes.fingerprint == groups.node, "left").select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    firsts = groups.groupBy("root").agg(F.min("first_id").alias("component"))
    components = groups.join(firsts, "root").select("fingerprint", "component")
    return hashed.join(components, "fingerprint").select("id", "fingerprint", "component")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(documents(spark, data_dir))
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id"))
