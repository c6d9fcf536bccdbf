"""Pack tokenized documents into training sequences, first-fit decreasing in randomised groups."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidymart.llm.texts import documents
from tidymart.llm.word_ids import worker_ids

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 2
#: Tokens after which a group is packed; a longer document is a group of its own with what came before.
GROUP_TOKENS = 4_000_000

Piece = tuple[int, int, int]  # document, start, length


class CapacityTree:
    """A tournament tree over the free space of bins: each inner node holds the most that any bin below has left."""

    def __init__(self, n_bins: int, capacity: int):
        self.leaves = 1 << max(0, n_bins - 1).bit_length()
        self.free = [capacity] * (2 * self.leaves)

    def place(self, length: int) -> int:
        """Take ``length`` from the first bin that has it free."""
        node, free = 1, self.free
        while node < self.leaves:
            node *= 2
            if free[node] < length:
                node += 1
        place = node - self.leaves
        free[node] -= length
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
        return place


def pack(lengths: list[int], capacity: int = SEQUENCE_TOKENS) -> list[list[Piece]]:
    """Sequences of pieces (document, start, length) that hold every token exactly once.

    Documents longer than a sequence fill whole ones first; the rests are packed first-fit decreasing.
    Gaps that remain are filled from the emptiest sequences, cutting documents as needed. What is
    left over at the end is cut into sequences whose lengths are powers of two.
    """
    full = [[(d, s, capacity)] for d, n in enumerate(lengths) for s in range(0, n - capacity + 1, capacity)]
    rests = sorted(((n % capacity, d) for d, n in enumerate(lengths) if n % capacity), key=lambda x: (-x[0], x[1]))
    bins: list[list[Piece]] = [[] for _ in rests]
    tree = CapacityTree(len(rests), capacity)
    for n, d in rests:
        bins[tree.place(n)].append((d, lengths[d] - n, n))
    held = sorted((b for b in bins if b), key=lambda b: -sum(p[2] for p in b))
    gaps, first, last = [capacity - sum(p[2] for p in b) for b in held], 0, len(held) - 1
    while first < last:
        if not gaps[first]:
            first += 1
        elif not held[last]:
            last -= 1
        else:
            d, s, n = held[last].pop()
            taken = min(n, gaps[first])
            held[first].append((d, s, taken))
            gaps[first] -= taken
            if taken < n:
                held[last].append((d, s + taken, n - taken))
    packed, rest = full + held[:first], held[first] if held else []
    while left := sum(p[2] for p in rest):
        room, sequence = 1 << (left.bit_length() - 1), []
        while room:
            d, s, n = rest.pop()
            taken = min(n, room)
            sequence.append((d, s, taken))
            room -= taken
            if taken < n:
                rest.append((d, s + taken, n - taken))
        packed.append(sequence)
    return packed


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """(id, start, length, ids_crc32, doc_tokens, sequence_id, offset) per piece of a document in a sequence.

    Each document is its token ids followed by the end id, so a null or empty text is that id
    alone. Rows are dealt at random by a hash of id and text length and packed in
    groups of ``GROUP_TOKENS`` tokens. Repeated rows and null ids are packed like any other row.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    name = os.path.basename(tokenizer_path)
    text = F.col(text_col)
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    rows = rows.repartition(F.xxhash64("id", F.length("text"))).sortWithinPartitions(F.xxhash64("id", "text"))
    kind = rows.schema["id"].dataType.simpleString()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = worker_ids(SparkFiles.get(name))
        next_id = TaskContext.get().partitionId() << 40
        keys, ids, size = [], [], 0

        def flush() -> pa.RecordBatch:
            nonlocal next_id
            out = []
            for sequence in pack([len(x) // 4 for x in ids], capacity):
                offset = 0
                for d, start, n in sequence:
                    out.append((keys[d], start, n, zlib.crc32(memoryview(ids[d])[4 * start : 4 * (start + n)]), len(ids[d]) // 4, next_id, offset))
                    offset += n
                next_id += 1
            columns = list(zip(*out))
            return pa.record_batch([pa.array(columns[0], key_type), *(pa.array(c, pa.int64()) for c in columns[1:])], names=["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            key_type = batch.column(0).type
            for key, value in zip(batch.column(0), batch.column(1)):
                keys.append(key.as_py())
                ids.append(words.ids(value.as_py()) + END_ID.to_bytes(4, "little"))
                size += len(ids[-1]) // 4
                if size >= GROUP_TOKENS:
                    yield flush()
                    keys, ids, size = [], [], 0
        if keys:
            yield flush()

    return rows.mapInArrow(packed, f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document with its place in the training sequences."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(documents(spark, data_dir), os.path.join(folder, TOKENIZER_FILE)).withColumnRenamed("id", "doc_id")
