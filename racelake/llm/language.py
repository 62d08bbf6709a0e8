"""Language identification by error-correcting output codes.

Every language has a codeword of several bits, far from all others. One binary
classifier per bit, over hashed words and character n-grams, tells whether a
text's language has that bit set. The language whose codeword costs the least
loss over all bits wins, so a few wrong bits do no harm. When the runner-up is
almost as near, the text is marked ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racelake.llm.features import BUCKETS, collect_rates, held_out, mean_rows, sample_share

#: Documents per language that the classifiers learn from (about as many).
SAMPLE_PER_LANGUAGE = 1_000
#: Scales a text's mean log-odds per feature to the margin of a bit.
SHARPNESS = 8.0
#: The winner's score must reach this share of the two nearest languages' scores.
CLEAR_FROM = 0.55
#: Added to every feature's rate, so that features seen once or twice say little.
SMOOTHING = 1e-4
UNDETERMINED = "und"
RESULT = "lang_pred string, score double, ambiguous boolean"


def codewords(languages: int) -> np.ndarray:
    """One row of bits per language.

    Up to five languages get the exhaustive code: every way to split them in
    two, once. More get random balanced bits, the best of several draws by
    smallest distance between two codewords.
    """
    if languages <= 1:
        return np.zeros((languages, 1), np.int8)
    if languages <= 5:
        splits = np.arange(1, 1 << (languages - 1))
        return np.stack([(splits >> i) & 1 for i in range(languages)]).astype(np.int8)
    rng, width, best, reach = np.random.default_rng(11), int(np.ceil(6 * np.log2(languages))), None, -1
    for _ in range(200):
        code = np.stack([rng.permutation(np.arange(languages) % 2) for _ in range(width)], 1)
        apart = (code[:, None] != code[None]).sum(2)
        nearest = apart[~np.eye(languages, dtype=bool)].min()
        if nearest > reach:
            best, reach = code, nearest
    return best.astype(np.int8)


@dataclass(frozen=True)
class LanguageModel:
    """``weights``: per bucket and bit the log-odds that the bit is set."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(language index, score, ambiguous) from each text's bit margins, by least logistic loss."""
        signs = 2 * self.code.astype(float) - 1
        loss = np.logaddexp(0, -margins[:, None, :] * signs[None]).sum(2)
        chance = np.exp(loss.min(1, keepdims=True) - loss)
        chance /= chance.sum(1, keepdims=True)
        best = loss.argmin(1)
        top = np.sort(chance, 1)
        rival = top[:, -2] if len(self.languages) > 1 else 0.0
        return best, top[:, -1], top[:, -1] < CLEAR_FROM * (top[:, -1] + rival)

    def column(self, text: str = "text") -> Column:
        """Struct (lang_pred, score, ambiguous) of a text column.

        Null texts and texts without any letter are ``und`` with score 0 and
        not ambiguous; so is every text if no language was learned.
        """

        @F.pandas_udf(RESULT)
        def predict(texts: pd.Series) -> pd.DataFrame:
            known = np.array([isinstance(t, str) and bool(self.languages) and any(map(str.isalpha, t)) for t in texts], bool)
            names, score, ambiguous = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts)), np.zeros(len(texts), bool)
            if known.any():
                best, score[known], ambiguous[known] = self.decode(SHARPNESS * mean_rows(texts[known], self.weights))
                names[known] = np.array(self.languages, object)[best]
            return pd.DataFrame({"lang_pred": names, "score": score, "ambiguous": ambiguous})

        return predict(F.col(text))


def fit(totals: dict[str, np.ndarray]) -> LanguageModel:
    """Train the bit classifiers on each language's feature totals: log-odds of each feature's rate with and without the bit."""
    languages = sorted(totals)
    seen = np.stack([totals[name] for name in languages]) if languages else np.zeros((1, BUCKETS))
    rates = seen / np.maximum(seen.sum(1, keepdims=True), 1e-9)
    code = codewords(len(languages))
    weights = np.zeros((BUCKETS, code.shape[1]), np.float32)
    for bit in range(code.shape[1] if len(languages) > 1 else 0):
        on, off = code[:, bit] == 1, code[:, bit] == 0
        weights[:, bit] = np.log(rates[on].mean(0) + SMOOTHING) - np.log(rates[off].mean(0) + SMOOTHING)
    return LanguageModel(languages, code, weights)


def train(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from the text and non-null lang of documents that are not held out."""
    known = docs.select("doc_id", "lang", "text").where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out())
    chosen = known.where(sample_share(known, "lang", per_language))
    return fit(collect_rates(chosen, "lang"))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, held_out, lang_pred, score, ambiguous: one row per row of ``docs``."""
    return docs.select("doc_id", held_out().alias("held_out"), model.column().alias("found")).select("doc_id", "held_out", "found.*")


def keep_determined(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs``, all columns kept, whose language is neither undetermined nor ambiguous."""
    found = docs.withColumn("__found", model.column())
    clear = (F.col("__found.lang_pred") != UNDETERMINED) & ~F.col("__found.ambiguous")
    return found.where(clear).select(*docs.columns)


def run_identify_languages(spark: SparkSession, source: str) -> DataFrame:
    """Train on the documents that are not held out and predict the language of all."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    return identify_languages(docs, train(docs))
