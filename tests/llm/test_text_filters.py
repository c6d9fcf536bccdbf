"""Passage, line, benchmark, licence, secret and toxicity operators on small made-up texts."""

import hashlib
import os
import random
import re
import textwrap
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tidymart.llm import boilerplate, decontamination, license_scan, repeated_passages, secret_scan, toxicity
from tidymart.llm.texts import documents


def some_words(rng, n):
    return [rng.choice("abcdefghij") * rng.randint(1, 4) for _ in range(n)]


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(1)
    shared = [some_words(rng, n) for n in (6, 9, 30)]
    rows = [(i, rng.choice([" ", "\n\t "]).join(some_words(rng, rng.randint(0, 9)) + rng.choice(shared)[rng.randint(0, 3) :] + some_words(rng, 5)), "x") for i in range(60)]
    rows += [(60, None, "x"), (61, "", "x"), (62, "a " * 40, "x"), (63, "a " * 30, "x"), (64, rows[0][1], "x"), (65, "é b c", "x")]
    first, expected = {}, {}
    for i, text, _ in rows:
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        gone = set()
        for s in range(len(words) - 5):
            if first.setdefault(tuple(words[s : s + 6]), i) < i:
                gone.update(range(s, s + 6))
        expected[i] = (len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone))
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)
    found = repeated_passages.remove_repeated_passages(docs, window_words=6).collect()
    assert {r.id: (r.n_words, r.n_removed, r.kept) for r in found} == expected
    assert repeated_passages.remove_repeated_passages(docs.limit(0)).count() == 0
    covered = {i: n for i, (_, n, _) in expected.items() if n}
    colliding = repeated_passages.repeated_spans(docs, window_words=6, word_hash=lambda w: F.length(w).cast("long") % 2)
    spans = {}
    for r in colliding.collect():
        spans.setdefault(r.id, set()).update(range(r.start, r.start + r.length))
    assert {i: len(s) for i, s in spans.items()} == covered


def test_a_passage_in_every_document_stays_in_the_first(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.concat(F.lit("own"), "id", F.lit(f" {passage} end"), "id").alias("text"))
    found = repeated_passages.remove_repeated_passages(docs)
    assert found.groupBy("n_words", "n_removed").count().orderBy("n_removed").collect() == [(62, 0, 1), (62, 60, 4999)]


def test_boilerplate_lines_go_by_host_share(spark):
    rows = [(i, "big", f"menu \nown {i}\n\nmenu") for i in range(20)] + [(20, "small", "menu\nx"), (21, None, "menu"), (22, "big", None), (23, "big", "")]
    rows += [(30, "two", "menu\na"), (31, "two", "b\nmenu")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("lines", F.lit("mine"))
    found = {r.doc_id: r for r in boilerplate.drop_boilerplate(docs, dropped_col="gone").collect()}
    assert len(found) == len(rows) and found[0].text == "own 0\n" and found[0].gone == 2 and found[0].lines == "mine"
    assert (found[20].text, found[21].text, found[22].text, found[23].text) == ("menu\nx", "menu", None, "")
    assert (found[30].text, found[31].text) == ("a", "b")


def test_benchmark_passages_with_substitutions(spark):
    rng = random.Random(2)
    item = [f"w{i}" for i in range(30)]
    every_fifth = [w if i % 5 else "other" for i, w in enumerate(item)]
    half = [w if i % 2 else "other" for i, w in enumerate(item)]
    noise = [f"n{rng.randint(0, 999)}" for _ in range(40)]
    texts = [noise + item + noise, noise + every_fifth, half + noise, noise, item[5:27] + noise, item[:10] + noise]
    rows = [(i, " ".join(t).title() + "!") for i, t in enumerate(texts)] + [(10, None), (11, ""), (None, " ".join(item)), (0, " ".join(texts[0]))]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "too short"), (3, None), (1, " ".join(item))], "item_id long, text string")
    found = decontamination.benchmark_overlaps(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.id, r.item) for r in found} == {(0, 1), (1, 1), (4, 1)} and len(found) == 3
    short = spark.createDataFrame([(1, "W3 w4"), (2, "w29"), (3, "w4 w3"), (4, "w0 w1 w2 w3 x"), (5, "w5 w6 w7 w8 w9"), (6, "")], "item_id long, text string")
    found_short = decontamination.benchmark_overlaps(spark.createDataFrame([(0, " ".join(item)), (1, "w3"), (2, None)], "doc_id long, text string"), short).collect()
    assert {(r.id, r.item, r.doc_word, r.overlap_words) for r in found_short} == {(0, 1, 3, 2), (0, 2, 29, 1), (0, 5, 5, 5)}
    whole = next(r for r in found if r.id == 0)
    assert whole.equal_words == whole.overlap_words == 20 and whole.doc_word == 40 + whole.item_word


def test_licenses_in_other_spelling(spark):
    known = license_scan.known_licenses(spark)
    mit = next(r.text for r in known.collect() if r.license == "MIT" and len(r.text) > 100)
    notice = "  licenced UNDER the apache Licence - version 2.0  "
    rows = [(1, "Copyright (c) 2020 Someone\n\n" + mit.upper().replace("SUBLICENSE", "sub-license")), (2, f"code\n{notice}\ncode"), (3, "Is it licensed under the Apache License, Version 2.0. or not?"), (4, None), (5, ""), (6, "Copyright 2021 X"), (7, "intro\n\n" + mit.split("\n\n")[0])]
    found = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), known).collect()
    assert {(r.id, r.license, r.whole) for r in found} == {(1, "MIT", True), (2, "Apache-2.0", False)}


def test_whole_licenses_as_they_are_usually_found(spark):
    known = license_scan.known_licenses(spark)
    texts = {}
    for r in known.collect():
        texts[r.license] = max(texts.get(r.license, ""), r.text, key=len)
    wrapped = "\n\n".join(textwrap.fill(p, 60) for p in texts["MIT"].split("\n\n"))
    expected, rows = set(), []
    for title in ("MIT License\n\nCopyright (c) Microsoft Corporation.\n\n", "The MIT License (MIT)\nCopyright Jane Doe 2020\n\n", "Copyright Jane Doe\n"):
        expected |= {(len(rows), "MIT", True), (len(rows) + 1, "MIT", False)}
        rows += [(len(rows), title + wrapped), (len(rows) + 1, f"A program.\n\n{title}{wrapped}\n\nIts manual.")]
    for name in ("Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0"):
        expected.add((len(rows), name, True))
        rows.append((len(rows), texts[name]))
    notice = "\n".join(f" * {line}" for line in textwrap.wrap(next(t for n, t in license_scan.NOTICES if n == "GPL-3.0-or-later"), 50))
    expected.add((len(rows), "GPL-3.0-or-later", False))
    rows.append((len(rows), f"/*\n{notice}\n */\nint main() {{}}"))
    found = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), known).collect()
    assert expected <= {(r.id, r.license, r.whole) for r in found}


def test_secret_spans_and_ledger(spark):
    # Made-up credentials for the test.
    texts = ["a password = 'hunter22' é🙂 api-key token:abc Secret:XYZ_123.", "AKIA" + "B2" * 9 + " " + "0af9" * 7 + "g" + "ab" * 11, None, "", "token=secret=abcdef1 " * 3]
    rows = [(p, v, t) for v, t in enumerate(texts) for p in ("x", "y")]
    files = spark.createDataFrame(rows, "path string, version int, text string")
    keys = ["path", "version"]
    blobs = secret_scan.with_blobs(files, keys)
    ledger = secret_scan.scan_unseen(files, blobs, keys).cache()
    assert ledger.count() == 4 * len(secret_scan.RULES)  # null and empty texts are one content
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for row in secret_scan.findings(blobs, ledger, keys).collect():
        text = texts[row.version] or ""
        spans = [(m.start(), 0, m.end(), "assign") for m in assign.finditer(text) if len(m[2]) >= 6]
        spans += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert [(s.start, s.end, s.kind) for s in row.spans] == [(a, b, k) for a, _, b, k in sorted(spans)]
    later = files.union(spark.createDataFrame([("z", 9, "new text"), ("z", 10, texts[0])], files.schema))
    again = secret_scan.scan_unseen(later, secret_scan.with_blobs(later, keys), keys, ledger)
    assert again.select("blob").distinct().count() == 1
    changed = (secret_scan.Rule("hex", "([0-9a-f]{8,})", version=2),)
    assert secret_scan.scan_unseen(files, blobs, keys, ledger, rules=changed).count() == 4


def test_base_digest_leaves_out_issuers_spans(spark, tmp_path):
    # Made-up credentials for the test.
    rows = [(1, "token=abcdef ghp_" + "a1B2" * 9), (2, None), (3, "0af9" * 6)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in secret_scan.document_secrets(spark, str(tmp_path)).collect()}
    base = {1: "assign:0:12", 2: "", 3: "hex:0:24"}
    assert {i: r.base_sha256 for i, r in found.items()} == {i: hashlib.sha256(b.encode()).hexdigest() for i, b in base.items()}
    assert {i: r.spans for i, r in found.items()} == {**base, 1: "assign:0:12,github:13:53"}
    assert {i: (r.n_assign, r.n_access, r.n_hex) for i, r in found.items()} == {1: (1, 0, 0), 2: (0, 0, 0), 3: (0, 0, 1)}


def test_keys_and_tokens_of_issuers(spark, tmp_path):
    # Made-up credentials for the test.
    body = "MIIEow/+=\n" * 50
    secrets = {
        "private_key": ["-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00\n\n" + body + "-----END RSA PRIVATE KEY-----", "-----BEGIN PRIVATE KEY-----\\n" + "QUJD" * 9],
        "github": ["ghp_" + "aB3" * 12, "github_pat_" + "Zz_9" * 8],
        "gitlab": ["glpat-" + "x-Y_" * 5],
        "slack": ["xoxb-12345-abcdeF"],
        "google": ["AIza" + "Q_-12" * 7],
        "stripe": ["sk_live_" + "Ab12" * 5],
        "jwt": ["eyJ" + "hbGci" * 3 + ".eyJ" + "zdWIi" * 3 + ".c2ln"],
        "url_password": ["postgres://reader:letmein@"],
    }
    rows = [(kind, i, f"é🙂 ({text})\n\n{text}!") for kind, texts in secrets.items() for i, text in enumerate(texts)]
    rows += [("none", 0, "-----BEGIN PUBLIC KEY----- ghp_short xoxb- http://host:80/a@b sk_live_ eyJ.eyJ.x"), ("none", 1, None)]
    files, ledger = spark.createDataFrame(rows, "path string, n int, text string"), str(tmp_path / "ledger")
    found = {(r.path, r.n): r.spans for r in secret_scan.scan_files(files, ["path", "n"], ledger).collect()}
    for kind, n, text in rows:
        secret = secrets[kind][n] if kind in secrets else None
        expected = [(m.start(), m.end()) for m in re.finditer(re.escape(secret), text)] if secret else []
        assert [(s.start, s.end) for s in found[kind, n] if s.kind not in ("assign", "access", "hex")] == expected, kind


def test_a_kept_ledger_scans_only_what_is_new(spark, tmp_path):
    # Made-up credentials for the test.
    ledger = str(tmp_path / "ledger")
    files = spark.createDataFrame([("a", "token=abcdef"), ("b", "token=abcdef"), ("c", None), (None, "secret: 123456"), ("a", "token=abcdef")], "path string, text string")
    first = sorted(map(str, secret_scan.scan_files(files, ["path"], ledger).collect()))
    rows = secret_scan.read_ledger(spark, ledger).count()
    assert rows == 3 * len(secret_scan.RULES) and len(first) == 5
    assert sorted(map(str, secret_scan.scan_files(files, ["path"], ledger).collect())) == first
    assert secret_scan.read_ledger(spark, ledger).count() == rows
    later = files.union(spark.createDataFrame([("d", "password=qwertz"), ("e", "token=abcdef")], files.schema))
    found = {r.path: len(r.spans) for r in secret_scan.scan_files(later, ["path"], ledger).collect()}
    assert found == {"a": 1, "b": 1, "c": 0, None: 1, "d": 1, "e": 1}
    assert secret_scan.read_ledger(spark, ledger).count() == rows + len(secret_scan.RULES)
    changed = (secret_scan.Rule("assign", secret_scan.BASE_RULES[0].pattern, min_value=7, version=2),)
    assert sum(len(r.spans) for r in secret_scan.scan_files(files, ["path"], ledger, rules=changed).collect()) == 0
    assert secret_scan.scan_files(files.limit(0), ["path"], ledger).count() == 0


def test_many_files_without_a_path_are_scanned_once_each(spark):
    # Made-up credentials for the test.
    rows = spark.range(20_000).select(F.lit(None).cast("string").alias("path"), F.concat(F.lit("token=secret"), F.col("id") % 10_000).alias("text"))
    blobs = secret_scan.with_blobs(rows, ["path"])
    ledger = secret_scan.scan_unseen(rows, blobs, ["path"])
    assert ledger.count() == 10_000 * len(secret_scan.RULES)
    assert ledger.where("kind = 'assign' and size(spans) = 1").count() == 10_000


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(4)

    def text(bad):  # made-up insults
        words = ["".join(rng.choice("aeioumnrst") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(5, 60))]
        return " ".join(words[:3] + [rng.choice(["grumblefig", "grumblefax", "zonkhead"])] * bad + words[3:])

    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(600)] + [(600, None, 0), (601, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.where("doc_id % 3 <> 1"))
    scores = {r.id: r.score for r in toxicity.score(docs, model).collect()}
    held = [(scores[i] >= toxicity.THRESHOLD) == bool(y) for i, _, y in rows[:600] if i % 3 == 1]
    assert np.mean(held) > 0.97 and scores[600] == scores[601] and all(0 <= s <= 1 for s in scores.values())
    assert toxicity.train(docs.where("toxic = 0")).score("anything") == 0.5


def test_toxicity_uses_every_ngram_that_several_texts_have(spark):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(1500)]
    rows = [(i, " ".join(rng.sample(vocabulary, 20)), int(i < 101)) for i in range(302)]
    model = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    texts = Counter(code for _, text, _ in rows for code in set(toxicity.ngram_codes(text).tolist()))
    frequent = {code for code, n in texts.items() if n >= 3}
    assert len(frequent) > 5000 and set(model.ratio.nonzero()[0].tolist()) == frequent


def test_toxicity_of_long_texts_is_that_of_their_parts(spark, test_data_root):
    data = os.path.join(test_data_root, "sf0.1")
    docs = documents(spark, data)
    model = toxicity.train(toxicity.labelled_documents(spark, data, docs))
    assert 400 < toxicity.labelled_documents(spark, data, docs, max_labels=500).count() < 600
    labels = spark.read.parquet(os.path.join(data, "labels.parquet"))
    rows = docs.where(toxicity.held_out()).join(labels, "doc_id").orderBy("doc_id").select("lang", "text", "toxic").collect()
    for lang in ("de", "en", "es", "fr"):
        clean = [r.text for r in rows if r.lang == lang and r.toxic == 0 and model.score(r.text) < 0.2]
        toxic = [r.text for r in rows if r.lang == lang and r.toxic == 1 and model.score(r.text) > 0.9]
        for start in range(5):
            assert model.score("\n".join(clean[start::5] * 10)[:100_000]) < toxicity.THRESHOLD, lang
        assert model.score("\n".join(toxic * 100)[:100_000]) >= toxicity.THRESHOLD, lang
