"""Prepares a folder's documents for language-model training, stage by stage.

Each stage takes what the one before kept, written as Parquet and read again:
documents in a recognizable language, one document per group of near copies,
none with benchmark passages, credentials masked, and all of it packed into
training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from racelake.llm import decontamination, language, packing, secret_scan, simhash
from racelake.llm.tokens import tokenizer_json
from racelake.sources.lake import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is determined without ambiguity."""
    return language.keep_determined(docs, language.train(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with nearly equal SimHash fingerprints."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without verbatim passages of the benchmark."""
    return decontamination.without_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with leaked credentials replaced by a marker."""
    return secret_scan.redact_secrets(docs, secret_scan.train(secret_scan.example_findings(spark)), "source")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences: the pieces of the documents with their ids, mixed by source."""
    return packing.pack_documents(docs, tokenizer_json(None, packing.TOKENIZER))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_copy),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
