"""Merkle trees and proofs against plain hashing of whole levels."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tidymart.llm import merkle


def joined(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([joined(*out[-1][i : i + 8]) for i in range(0, len(out[-1]), 8)])
    return out


def test_addresses_are_a_layout_by_halves():
    for n in range(1, 6):
        places = merkle.addresses(n)
        assert [len(p) for p in places] == [8**i for i in range(n)]
        assert sorted(x for p in places for x in p.tolist()) == list(range(sum(8**i for i in range(n))))
    # Four levels: a root with its children, then each grandchild followed by its own children.
    assert merkle.addresses(4)[1].tolist() == list(range(1, 9))
    assert merkle.addresses(4)[2][:3].tolist() == [9, 18, 27] and merkle.addresses(4)[3][:9].tolist() == [*range(10, 18), 19]


def test_digest_of_fields(spark):
    row = spark.createDataFrame([(5, None, "", "é")], "a long, b string, c string, d string").select(merkle.digest_of("a", "b", "c", "d")).first()
    assert row[0] == joined("1:5", "-", "0:", "2:é")


@pytest.mark.parametrize("sizes", [{"en": 1}, {None: 9, "": 1, "de": 8, "en": 70, "é": 2}, {"en": 4200, "fr": 3, **{f"l{i}": 1 for i in range(9)}}])
def test_roots_and_proofs(spark, sizes):
    rows = [(lang, i if i > 1 else None, joined(str(lang), str(i)), "x") for lang, n in sizes.items() for i in range(n)]
    rows += rows[:1]  # a repeated row is a leaf of its own
    ordered = {lang: sorted((r for r in rows if r[0] == lang), key=lambda r: (r[1] is not None, r[1] or 0, r[2])) for lang in sizes}
    trees = {lang: levels([r[2] for r in members]) for lang, members in ordered.items()}
    names = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    top = levels([trees[x][-1][0] for x in names])
    proofs = {}
    for k, lang in enumerate(names):
        for i, row in enumerate(ordered[lang]):
            path = []
            for tree, at in ((trees[lang], i), (top, k)):
                for level in tree[:-1]:
                    run = at // 8 * 8
                    path.append(("".join(level[run:at]), "".join(level[at + 1 : run + 8])))
                    at //= 8
            proofs.setdefault(row, []).append(path)
    frame = spark.createDataFrame(rows, "lang string, doc_id long, digest string, root string").repartition(5)
    proven = merkle.prove(frame).withColumns({
        "folded": merkle.folded(F.col("row.digest"), F.col("proof")),
        "changed": merkle.folded(F.lit(joined("other")), F.col("proof")),
        "short": merkle.proof_digest(F.col("proof")),
    })
    found = proven.collect()
    assert len(found) == len(rows)
    for r in found:
        path = [(level.before, level.after) for level in r.proof]
        proofs[tuple(r.row)].remove(path)
        assert r.subroot == trees[r.row.lang][-1][0] and r.root == r.folded == top[-1][0]
        assert r.changed != r.root and r.short == joined(*(a + b for a, b in path))


def test_empty_table(spark):
    assert merkle.prove(spark.createDataFrame([], "lang string, doc_id long, digest string")).collect() == []
