"""Packing of whole documents as an exact round trip, with few sequences, and packing that repeats itself."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidymart.llm import packing, residual_packing
from tidymart.llm.word_ids import MEMORY_BYTES, WordIds


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], residual_packing.TOKENIZER_FILE)


def test_best_fit_leaves_at_most_one_bin_half_empty():
    rng = random.Random(1)
    for top in (5, 60, 100):
        sizes = [rng.randint(1, top) for _ in range(400)]
        bins = residual_packing.best_fit(sizes, 100)
        assert sorted(i for b in bins for i in b) == list(range(400))
        held = [sum(sizes[i] for i in b) for b in bins]
        assert max(held) <= 100 and sum(h <= 50 for h in held) <= 1
    assert residual_packing.best_fit([], 100) == [] and residual_packing.best_fit([50, 60, 40, 50], 100) == [[1, 2], [0, 3]]


@pytest.mark.parametrize("partitions", [1, 20])  # 20 groups merge in two rounds
def test_pieces_rebuild_the_ids(spark, tokenizer_path, partitions):
    rng, tokenizer = random.Random(2), Tokenizer.from_file(tokenizer_path)
    texts = [None, "", " ", "İé 漢字 🙂", "long text with words " * 3000] + [" ".join(rng.choices(["a", "of", "Words", "x1"], k=rng.randint(1, 900))) for _ in range(120)]
    rows = [(i, t, i % 7) for i, t in enumerate(texts)] + [(5, texts[5], 0), (None, "no id", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sequence long").repartition(partitions)
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in residual_packing.pack_whole(docs, tokenizer_path).collect():
        documents[p.id].append(p)
        sequences[p.sequence_id].append(p)
    assert len(documents) == len(texts) + 1
    documents[5] = documents[5][: len(documents[5]) // 2]
    total = 0
    for i, text in [*enumerate(texts), (None, "no id")]:
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], 0
        for number, p in enumerate(sorted(documents[i], key=lambda p: p.piece)):
            part = ids[at : at + 2048]
            assert (p.piece, p.start, p.length) == (number, at, len(part))
            assert p.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
            at += p.length
        assert at == len(ids)
        total += len(ids) * (1 + (i == 5))
    for members in sequences.values():
        at = 0
        for p in sorted(members, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 2048
    assert len(sequences) <= -(-total // 2048) + (1 if partitions == 1 else 8)


def test_no_documents_give_no_pieces(spark, tokenizer_path):
    assert residual_packing.pack_whole(spark.createDataFrame([], "doc_id long, text string"), tokenizer_path).collect() == []


def test_row_order_does_not_change_packing(spark, tokenizer_path):
    rng = random.Random(3)
    rows = [(i % 90, " ".join(rng.choices(["some", "few", "words"], k=rng.randint(0, 300)))) for i in range(100)]
    found = [packing.pack_documents(spark.createDataFrame(r, "doc_id long, text string"), tokenizer_path).collect() for r in (rows, rows[::-1])]
    assert sorted(found[0]) == sorted(found[1])


def test_remembered_ids_stay_bounded(tokenizer_path):
    words = WordIds(Tokenizer.from_file(tokenizer_path))
    words.size = MEMORY_BYTES - 1000
    before = words.ids("one two three four five six seven eight nine ten")
    assert words.size < 5000 and words.ids("one two three four five six seven eight nine ten") == before
    words.ids("x" * 5000)
    assert "x" * 5000 not in words
