"""Quality and language models: held-out accuracy, and odd texts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from racelake.llm import language, quality

ODD = [None, "", " ", "123 !?", "a", "日本", "x" * 100_000, "word " * 40_000]


def test_quality_of_held_out_documents(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{name}.parquet") for name in ("documents", "labels"))
    model = quality.train(docs, labels)
    scored = quality.score_documents(docs, model).where("held_out").join(labels.where("quality is not null"), "doc_id")
    by_label = dict(scored.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).collect())
    assert by_label[1] > 0.97
    assert by_label[0] > 0.9
    odd = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, score string")
    scores = [r.score for r in quality.score_documents(odd, model).collect()]
    assert len(scores) == len(ODD)
    assert all(0 <= s <= 1 for s in scores)


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, "text"), (2, None)], "doc_id long, text string")
    model = quality.train(docs, spark.createDataFrame([(1, None)], "doc_id long, quality int"))
    assert [r.score for r in quality.score_documents(docs, model).collect()] == [0.5, 0.5]


def test_language_of_held_out_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    model = language.train(docs)
    found = language.identify_languages(docs, model).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.98
    assert language.keep_determined(docs, model).count() >= 0.99 * docs.count()
    odd = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, lang string")
    rows = language.identify_languages(odd, model).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in rows] == [not any(map(str.isalpha, t or "")) for t in ODD]
    assert language.keep_determined(odd, model).columns == odd.columns


def test_language_without_examples(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert language.identify_languages(docs, language.train(docs)).first().lang_pred == "und"


@pytest.mark.parametrize("languages", [2, 3, 4, 5, 6, 20])
def test_codewords_are_distinct_and_correct_errors(languages):
    code = language.codewords(languages)
    apart = (code[:, None] != code[None]).sum(2)[~np.eye(languages, dtype=bool)]
    assert apart.min() >= (3 if languages > 3 else 1)
