"""Pack tokenized documents into few training sequences, cutting only documents longer than a sequence.

No task could hold all documents, so each packs its own, best-fit. Sequences that come out nearly full
stay as they are. The others are merged up a tree of groups: they become items themselves and are
packed best-fit with those of other groups, round after round, until one group is left.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidymart.llm.texts import documents, stored
from tidymart.llm.word_ids import worker_ids

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_ID = 0
#: A sequence with less room than this is nearly full.
SPARE_TOKENS = 16
#: Tokens, or pieces, after which a task packs what it has as a group.
GROUP_TOKENS, GROUP_PIECES = 4_000_000, 200_000
#: Groups that merge into one.
FAN_IN = 16


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers. The largest item comes first; each goes where it leaves the least room.

    Any two bins hold more than ``capacity`` together, so at most one is half full or less.
    """
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin has room r
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[item]
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            place = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            place, room = len(bins), capacity
            bins.append([])
        bins[place].append(item)
        if left := room - size:
            by_room[left].append(place)
            rooms |= 1 << left
    return bins


def _packed_groups(docs: DataFrame, tokenizer_path: str, capacity: int) -> DataFrame:
    """Every piece of the (id, text) rows with its sequence in its group, and how many tokens that sequence has."""
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    name = os.path.basename(tokenizer_path)
    kind = docs.schema["id"].dataType.simpleString()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = worker_ids(SparkFiles.get(name)), END_ID.to_bytes(4, "little")
        group, pieces, total = TaskContext.get().partitionId() << 20, [], 0

        def flush() -> pa.RecordBatch:
            rows = []
            for number, members in enumerate(best_fit([p[3] for p in pieces], capacity)):
                used, offset = sum(pieces[i][3] for i in members), 0
                for i in members:
                    rows.append((*pieces[i], group, (group << 20) + number, offset, used))
                    offset += pieces[i][3]
            ids, *numbers = zip(*rows)
            types = [pa.int32(), *[pa.int64()] * 7]
            names = ["id", "piece", "start", "length", "ids_crc32", "group", "sequence", "offset", "used"]
            return pa.record_batch([pa.array(ids, id_type), *map(pa.array, numbers, types)], names)

        for batch in batches:
            id_type = batch.column(0).type
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = memoryview(tokens.ids(text.as_py()) + end)
                for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                    part = ids[4 * start : 4 * (start + capacity)]
                    pieces.append((key, piece, start, len(part) // 4, zlib.crc32(part)))
                total += len(ids) // 4
                if total >= GROUP_TOKENS or len(pieces) >= GROUP_PIECES:
                    yield flush()
                    group, pieces, total = group + 1, [], 0
        if pieces:
            yield flush()

    columns = "piece int, start long, length long, ids_crc32 long, group long, sequence long, offset long, used long"
    return docs.mapInArrow(packed, f"id {kind}, {columns}")


def _merge_groups(sequences: DataFrame, capacity: int) -> DataFrame:
    """(sequence, into, shift): the merged sequence that each of the (group, sequence, used) rows ends up in, and its place there.

    A group brings at most one sequence that is half full or less, and only these can be added to
    others. So of each size, a group hands on no more sequences than there are other groups left;
    further ones are never needed. This bounds what meets in one task.
    """
    rest = sequences.select("group", "sequence", F.col("sequence").alias("into"), F.lit(0).cast("long").alias("shift"), "used")
    n_groups, rounds = sequences.select("group").distinct().count(), []
    while n_groups:
        n_groups = -(-n_groups // FAN_IN)
        others = n_groups - 1

        def repacked(key: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values(["into", "shift"], ignore_index=True)
            items = rows.groupby("into", sort=True).agg(used=("used", "sum"), n=("used", "size"))
            names, sizes, handed_on = items.index.tolist(), items.used.tolist(), Counter()
            into, at, again = [0] * len(items), [0] * len(items), [False] * len(items)
            for members in best_fit(sizes, capacity):
                total, offset = sum(sizes[i] for i in members), 0
                more = capacity - total >= SPARE_TOKENS and handed_on[total] < others
                handed_on[total] += more
                for i in members:
                    into[i], at[i], again[i] = names[members[0]], offset, more
                    offset += sizes[i]
            each = np.repeat(np.arange(len(items)), items.n)
            return rows.assign(group=key[0], into=np.array(into)[each], shift=rows["shift"] + np.array(at)[each], again=np.array(again)[each])

        node = F.pmod(F.xxhash64("group"), F.lit(n_groups)).alias("node")
        merged = stored(rest.groupBy(node).applyInPandas(repacked, "group long, sequence long, into long, shift long, used long, again boolean"), "merged-sequences")
        rounds.append(merged.where("not again"))
        rest = merged.where("again").drop("again")
        if not others:
            break
    return reduce(DataFrame.unionByName, rounds).select("sequence", "into", "shift") if rounds else rest.select("sequence", "into", "shift")


def pack_whole(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """(id, piece, start, length, ids_crc32, sequence_id, offset) per piece of a document.

    A document is its token ids followed by the end id, so a null or empty text is that id alone. One
    that is longer than ``capacity`` is cut into pieces of that length and a rest; all others stay whole.
    Repeated rows and null ids are packed like any other row. An empty table gives no pieces.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    pieces = stored(_packed_groups(rows, tokenizer_path, capacity), "packed-groups")
    roomy = F.col("used") <= capacity - SPARE_TOKENS
    merged = _merge_groups(pieces.where(roomy & (F.col("offset") == 0)), capacity)
    moved = pieces.where(roomy).join(merged, "sequence").withColumns({"sequence": F.col("into"), "offset": F.col("offset") + F.col("shift")})
    columns = ["id", "piece", "start", "length", "ids_crc32", F.col("sequence").alias("sequence_id"), "offset"]
    return pieces.where(~roomy).select(columns).unionByName(moved.select(columns))


def wholly_packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document with its place in the training sequences."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_whole(documents(spark, data_dir), os.path.join(folder, TOKENIZER_FILE)).withColumnRenamed("id", "doc_id")
