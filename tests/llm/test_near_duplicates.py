"""SimHash groups, the index and connected components against brute force."""

import random

import numpy as np
import xxhash

from tidymart.llm.components import connected_components
from tidymart.llm.gray_index import GrayIndex, gray_rank
from tidymart.llm.simhash import near_duplicates, near_fingerprints


def reference_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def test_groups_match_brute_force(spark):
    rng = random.Random(3)
    base = [" ".join(rng.choice("alpha beta Gamma delta éta zeta".split()) for _ in range(60)) for _ in range(12)]
    texts = base + [t.replace("alpha", "omega", 1) for t in base] + [t.upper() for t in base[:3]] + [None, "", " \t\n", "One", "one two"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, base[0], "x"), (0, base[0], "x")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).collect()
    assert len(found) == len(rows)
    codes = {i: reference_fingerprint(t) for i, t, _ in rows if i is not None}
    near = [(a, b) for a in codes for b in codes if a < b and (codes[a] ^ codes[b]).bit_count() <= 2]
    roots = smallest_reachable(codes, near)
    for row in found:
        if row.id is not None:
            assert row.fingerprint % 2**64 == codes[row.id] and row.component == roots[row.id]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_index_finds_all_near_codes():
    rng = np.random.default_rng(5)
    codes = np.unique(np.concatenate([rng.integers(0, 2**64, 300, np.uint64), np.uint64(77) ^ (np.uint64(1) << rng.integers(0, 64, 200).astype(np.uint64))]))
    codes = codes[np.argsort(gray_rank(codes))]
    for distance in (0, 2, 5):
        found = {(a, b) for q, n in GrayIndex(codes).search(codes, distance) for a, b in zip(q.tolist(), n.tolist())}
        expected = np.argwhere(np.bitwise_count(codes[:, None] ^ codes[None]) <= distance)
        assert found == set(map(tuple, expected.tolist()))


def test_links_across_indexes(spark, monkeypatch):
    monkeypatch.setattr("tidymart.llm.simhash.INDEX_SIZE", 16)
    rng = random.Random(8)
    codes = {rng.getrandbits(64) for _ in range(80)}
    codes |= {c ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for c in codes}
    crowd = rng.getrandbits(64)  # many codes around one, so that their shared bits are divided again
    codes |= {crowd ^ sum(1 << b for b in rng.sample(range(64), 3)) for _ in range(150)}
    signed = [c - 2**64 if c >> 63 else c for c in codes]
    links = near_fingerprints(spark.createDataFrame([(c,) for c in signed], "code long")).collect()
    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 2]
    assert smallest_reachable(signed, links) == smallest_reachable(signed, near)


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200), (None, 3)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    nodes = {n for link in links for n in link if n is not None}
    assert found == smallest_reachable(nodes, [x for x in links if None not in x])
