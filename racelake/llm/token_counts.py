"""Token totals of a corpus for every context limit, from an exact length histogram.

Documents are tokenized whole and only their lengths are kept, aggregated to
one row per distinct length. Sums over the longer lengths then answer, for any
limit: how many documents exceed it, how many tokens fit when longer documents
are cut off there, and which length a given share of documents stays within.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racelake.llm.tokens import ID_BYTES, encoder, tokenizer_json
from racelake.llm.numbering import with_running_totals

TOKENIZER = "byte_bpe_50k.json"


def token_lengths(texts: DataFrame, tokenizer: str) -> DataFrame:
    """n_tokens of each row's ``text`` (null: 0), given a tokenizer file's contents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = encoder(tokenizer).ids
        for batch in batches:
            yield pa.record_batch({"n_tokens": pa.array([len(ids(t.as_py())) // ID_BYTES for t in batch["text"]], pa.int64())})

    return texts.select("text").mapInArrow(count, "n_tokens long")


def length_histogram(docs: DataFrame, tokenizer: str) -> DataFrame:
    """One row per distinct document length, with the totals for a context limit of that length.

    n_tokens; n_docs and sum_tokens of documents with exactly that length;
    docs_longer and tokens_longer over all longer documents; tokens_within,
    the corpus total when every document is cut off at n_tokens; share_within,
    the share of documents no longer than n_tokens. Null and empty texts have
    length 0. No rows, no result rows. Columns other than text are ignored.
    """
    counts = token_lengths(docs, tokenizer).groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_docs"))
    counts = counts.withColumn("sum_tokens", F.col("n_tokens") * F.col("n_docs"))
    longest_first = with_running_totals(
        counts, [F.desc("n_tokens")], {"docs_longer": F.col("n_docs"), "tokens_longer": F.col("sum_tokens")}
    )
    total = longest_first.agg(F.sum("n_docs").alias("all_docs"), F.sum("sum_tokens").alias("all_tokens")).first()
    return longest_first.withColumns(
        {
            "tokens_within": F.lit(total.all_tokens) - F.col("tokens_longer") + F.col("docs_longer") * F.col("n_tokens"),
            "share_within": 1 - F.col("docs_longer") / F.lit(total.all_docs),
        }
    )


def tokens_at_limit(histogram: DataFrame, limit: int) -> int:
    """Corpus total when every document is cut off at any ``limit``, from the histogram."""
    return histogram.agg(F.coalesce(F.sum(F.least("n_tokens", F.lit(limit)) * F.col("n_docs")), F.lit(0))).first()[0]


def length_quantile(histogram: DataFrame, share: float) -> int | None:
    """The smallest length that at least ``share`` of the documents stay within; None without documents."""
    return histogram.where(F.col("share_within") >= share).agg(F.min("n_tokens")).first()[0]


def run_token_length_totals(spark: SparkSession, source: str, tokenizer: str | None = None) -> DataFrame:
    """Length histogram of all documents with totals for every context limit."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    return length_histogram(docs, tokenizer_json(tokenizer, TOKENIZER))
