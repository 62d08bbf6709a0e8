"""Quality scores from supervised subword embeddings.

Hashed words and character n-grams each have a learned vector. A document is
the average of the vectors of all its features; a softmax layer turns the
average into the chance that a reader would label the document good. Vectors
and layer are trained together by stochastic gradient descent in numpy, on a
bounded sample of labelled documents. As the output is linear in the vectors
up to the softmax, a trained model is one number per bucket, and scoring runs
over whole texts on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racelake.llm.features import BUCKETS, collect_features, held_out, mean_rows, sample_share

#: Labelled documents per label that the model learns from (about as many; never over twice that in all).
SAMPLE_PER_LABEL = 2_000
GOOD_FROM = 0.3
DIMENSIONS, EPOCHS, RATE = 8, 12, 20.0


@dataclass(frozen=True)
class QualityModel:
    """Log-odds of a good document: ``bias`` plus the mean of ``weights`` over its features."""

    weights: np.ndarray
    bias: float

    def column(self, text: str = "text") -> Column:
        """Score from 0 to 1 of a text column; null and empty texts get the score of ``bias``."""

        @F.pandas_udf("double")
        def score(texts: pd.Series) -> pd.Series:
            return pd.Series(1 / (1 + np.exp(-(self.bias + mean_rows(texts, self.weights)[:, 0]))))

        return score(F.col(text))


def fit(rows: list[tuple[object, np.ndarray, np.ndarray]], good_share: float, seed: int = 7) -> QualityModel:
    """Train on (label 0 or 1, buckets, counts). ``good_share``, the share of label 1 among all labels, sets the prior."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer = rng.uniform(-1, 1, (DIMENSIONS, 2)).astype(np.float32)
    offset = np.zeros(2, np.float32)
    docs = [(int(label), buckets, (counts / counts.sum()).astype(np.float32)) for label, buckets, counts in rows if len(counts)]
    steps = max(1, EPOCHS * len(docs))
    for step in range(EPOCHS * len(docs)):
        if step % len(docs) == 0:
            order = rng.permutation(len(docs))
        label, buckets, shares = docs[order[step % len(docs)]]
        rate = 1 - step / steps
        held = vectors[buckets]
        mean = shares @ held
        output = mean @ layer + offset
        chance = np.exp(output - output.max())
        error = chance / chance.sum()
        error[label] -= 1
        # Shares are small for long texts, so vectors take larger steps than the layer.
        vectors[buckets] = held - RATE * rate * np.outer(shares, layer @ error)
        layer -= 0.1 * rate * np.outer(mean, error)
        offset -= 0.1 * rate * error
    log_odds = layer[:, 1] - layer[:, 0]
    drawn = np.clip(np.mean([d[0] for d in docs]) if docs else 0.5, 0.01, 0.99)
    share = np.clip(good_share, 0.01, 0.99)
    prior = np.log(share / (1 - share)) - np.log(drawn / (1 - drawn))
    return QualityModel((vectors @ log_odds)[:, None].astype(np.float32), float(offset[1] - offset[0] + prior))


def train(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality) of documents that are not held out.

    Null labels are ignored. Without any label every text scores 0.5.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where(F.col("quality").isin(0, 1) & ~held_out())
    counts = dict(known.groupBy("quality").count().collect())
    if not counts:
        return QualityModel(np.zeros((BUCKETS, 1), np.float32), 0.0)
    chosen = known.where(sample_share(known, "quality", per_label)).distinct().limit(4 * per_label)
    # At most 4 * per_label ids and labels, so they can be sent to every executor.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return fit(collect_features(sample, "quality"), counts.get(1, 0) / sum(counts.values()))


def score_documents(docs: DataFrame, model: QualityModel, good_from: float = GOOD_FROM) -> DataFrame:
    """doc_id, held_out, score, predicted (1 from ``good_from`` on): one row per row of ``docs``."""
    scored = docs.select("doc_id", held_out().alias("held_out"), model.column().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= good_from).cast("int"))


def run_score_quality(spark: SparkSession, source: str) -> DataFrame:
    """Train on the labelled documents that are not held out and score all documents."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    return score_documents(docs, train(docs, spark.read.parquet(f"{source}/labels.parquet")))
