"""The corpus pipeline on test tables."""

import os

import corpus_pipeline
from tidymart.llm.texts import documents


def test_stages_keep_columns_and_clean_documents(spark, small_dir):
    docs = documents(spark, small_dir)
    columns, n = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir).cache()
        assert docs.columns == columns, name
        assert 0.6 * n < docs.count() <= n, name
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_odd_rows_pass_all_stages(spark, test_data_root):
    odd = os.path.join(test_data_root, "odd")
    if os.path.isdir(odd):
        assert corpus_pipeline.run(spark, odd).count() > 0


def test_rows_without_an_id_of_their_own(spark, small_dir):
    passage = spark.read.parquet(os.path.join(small_dir, "benchmark.parquet")).where("size(split(text, ' ')) > 25").first().text
    rows = [(1, "one text of some words"), (1, "one text of some words"), (None, "one text of some words"), (None, "quite another matter here"), (None, passage), (2, passage), (2, "a third and clean one")]
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, Row_Key string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, small_dir).collect()
    assert len(kept) == 4 and {tuple(r) for r in kept} == {(*rows[i], "own") for i in (0, 3, 5, 6)}
    clean = corpus_pipeline.drop_benchmark_passages(spark, docs, small_dir).collect()
    assert len(clean) == 5 and all(r.text != passage and r.Row_Key == "own" for r in clean)
