"""Token counts and ids against their libraries, packing as an exact round trip, and sampled similarity."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tidymart.llm import packing, token_counts, weighted_sampling
from tidymart.llm.word_ids import WordIds

ODD = list("  \n\t\r\x1c\x00ab TheLÉéİΣς漢🙂²×0_-.,'<|>▁́ ") + ["'s", "'LL", " the", "</s>", "<unk>", "<0x0A>", "<|endoftext|>", "ﬁ"]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def odd_texts(n):
    rng = random.Random(6)
    return [None, ""] + ["".join(rng.choice(ODD) for _ in range(rng.randint(0, 12))) for _ in range(n)]


def test_counts_equal_the_library(spark, folder):
    path = os.path.join(folder, token_counts.MODEL_FILE)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = odd_texts(3000)
    found = token_counts.count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row.id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(model.encode(text)))


def test_word_ids_equal_the_library(folder):
    tokenizer = Tokenizer.from_file(os.path.join(folder, packing.TOKENIZER_FILE))
    words = WordIds(tokenizer)
    for text in odd_texts(5000):
        assert np.frombuffer(words.ids(text), "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_pack_keeps_each_token_once():
    rng = random.Random(7)
    for lengths in ([], [1], [4096], [4097, 4095], [rng.randint(1, 9000) for _ in range(300)]):
        packed, seen = packing.pack(lengths), Counter()
        for sequence in packed:
            total = sum(n for _, _, n in sequence)
            assert total == 4096 or total & (total - 1) == 0
            for d, start, n in sequence:
                seen.update((d, i) for i in range(start, start + n))
        assert seen == Counter((d, i) for d, n in enumerate(lengths) for i in range(n))
        assert len(packed) <= sum(lengths) // 4096 + 12


def test_packed_documents_rebuild_the_ids(spark, folder):
    path = os.path.join(folder, packing.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    texts = odd_texts(50) + ["long text with words " * 2500]
    pieces = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        documents[p.id].append(p)
        sequences[p.sequence_id].append(p)
    for i, text in enumerate(texts):
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], 0
        for p in sorted(documents[i], key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids)
            at += p.length
            assert p.ids_crc32 == zlib.crc32(np.array(ids[p.start : at], "<u4").tobytes())
        assert at == len(ids)
    for members in sequences.values():
        at = 0
        for p in sorted(members, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 4096


def test_sampled_likeness_estimates_weighted_jaccard(spark):
    rng = random.Random(9)
    pairs = []
    for i in range(60):  # words of their own, so that errors are independent
        a = [f"{i}w{int(rng.paretovariate(0.6)) % 200}" for _ in range(150)]
        pairs.append((i, a, a[: rng.randint(0, 150)] + [f"{i}v{rng.randint(0, 99)}" for _ in range(rng.randint(0, 80))]))
    rows = [(2 * i + k, " ".join(t)) for i, *both in pairs for k, t in enumerate(both)] + [(900, None), (901, " ")]
    found = {r.id: r.fingerprint for r in weighted_sampling.fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[900] == found[901] == "" and len(found) == len(rows)
    frame = spark.createDataFrame([(i, found[2 * i], found[2 * i + 1]) for i, *_ in pairs], "i long, a string, b string")
    guessed = {r[0]: r[1] for r in frame.select("i", weighted_sampling.likeness(frame.a, frame.b)).collect()}
    errors = []
    for i, a, b in pairs:
        a, b = Counter(a), Counter(b)
        errors.append(guessed[i] - (a & b).total() / max(1, (a | b).total()))
    assert abs(np.mean(errors)) < 0.04 and np.std(errors) < 0.12
