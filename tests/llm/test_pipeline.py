"""The corpus pipeline on a few made-up documents."""

import os

import pytest

import corpus_pipeline
from test_operators import made_up_texts


def test_stages_keep_clean_documents(spark, scratch_dir):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    texts = [*made_up_texts(), "a copy that is told twice in full " * 3, "a copy that is told twice in full " * 3]
    texts[3] = "which of these towns lies at the mouth of the longest river that crosses the plain from west to east"
    rows = [(i, t, "en", None, len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, texts[3])], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, scratch_dir).select("doc_id").distinct().collect()}
    assert 3 not in kept and len(texts) - 1 not in kept and len(texts) - 2 in kept
    assert all(i in kept for i in (1, 2, 5, 6, 7))


def test_documents_without_known_languages_are_kept(spark, scratch_dir):
    docs = spark.createDataFrame([(1, "some words", None), (2, "слово", None), (3, "12 ?!", None), (4, None, None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_languages(spark, docs, scratch_dir).collect()} == {1, 2}
