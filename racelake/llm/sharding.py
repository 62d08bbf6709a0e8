"""Reproducible shuffle of a corpus into shards, computed from row numbers.

Documents are numbered in ``doc_id`` order. A Feistel network permutes the
numbers; numbers that leave the range are permuted again until they are back
in it (cycle walking), so the result is a permutation of exactly the rows. The
shuffled number gives the shard (remainder) and the slot in it (quotient):
anyone who knows a row's number, the row count and the seed can compute both.
Only ids, sizes and checksums are sorted, never the texts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racelake.llm.numbering import numbered

SHARDS = 16
SEED = 42
ROUNDS = 6


def feistel(numbers: np.ndarray, size: int, seed: int = SEED, rounds: int = ROUNDS) -> np.ndarray:
    """The seed's permutation of 0 .. size-1, applied to ``numbers``."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = np.random.default_rng(seed).integers(0, 1 << 63, rounds, dtype=np.uint64)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for key in keys:
            mixed = (right ^ key) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        return (left << half) | right

    out = once(numbers.astype(np.uint64))
    while len(away := np.flatnonzero(out >= size)):
        out[away] = once(out[away])
    return out.astype(np.int64)


def shard_documents(docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """doc_id, size, text_crc32, row_number, shard, slot: one row per row of ``docs``.

    ``size`` is the UTF-8 length of the text plus 1, and a null text counts as
    empty. Shards differ by at most one row, and slots have no gaps. Repeated
    and null ids are numbered like others (nulls first). No rows, no result
    rows. Columns other than doc_id and text are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = numbered(rows, [F.col("doc_id"), F.col("text_crc32"), F.col("size")])
    count = placed.count()

    @F.pandas_udf("long")
    def shuffled(numbers: pd.Series) -> pd.Series:
        return pd.Series(feistel(numbers.to_numpy(), count, seed))

    return placed.withColumn("shuffled", shuffled("row_number")).select(
        "*", (F.col("shuffled") % shards).cast("int").alias("shard"), F.floor(F.col("shuffled") / shards).alias("slot")
    ).drop("shuffled")


def run_shard_documents(spark: SparkSession, source: str) -> DataFrame:
    """Every document's shard and slot; row counts per shard differ by at most one."""
    placed = shard_documents(spark.read.parquet(f"{source}/documents.parquet"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
