"""The corpus pipeline on the odd tables and on made-up documents."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    rows = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.columns == docs.columns, name
        assert 0.5 * rows < kept.count() <= rows, name


def test_run_packs_what_is_left(spark, sf001):
    pieces = corpus_pipeline.run(spark, sf001)
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    assert 0 < pieces.select("doc_id").distinct().count() < documents.count()
    assert pieces.where("length < 1 or offset + length > 2048").count() == 0
