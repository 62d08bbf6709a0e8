"""Hashed word and character n-gram features, and bounded labelled samples to learn from.

A text's features are its words, its overlapping runs of four bytes (the gap
before and after the text included), and for each word but the first whether it
repeats the one before. Each is hashed to one of ``BUCKETS`` buckets. A model holds one row of numbers per bucket; a text's output is the
mean of the rows of all its features, computed over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racelake.llm.texts import WordHasher, blocks, buffer, bytes_outside, encoded

BUCKET_BITS = 17
BUCKETS = 1 << BUCKET_BITS
GRAM = 4
_NEW, _REPEATED = 0, 1
#: A text's feature shares add up to this whole number.
WHOLE = 1 << 36

#: Words are runs of letters, digits and non-ASCII bytes.
_words = WordHasher(bytes_outside((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)))


def _buckets(run: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For n-grams, words, and pairs of words: the buckets of all features, and where each text's features begin and end."""
    data, starts, ends = buffer(run)
    wide = data.astype(np.uint32)
    grams = wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24
    first = starts - 1
    yield (grams * np.uint32(2654435769)) >> np.uint32(32 - BUCKET_BITS), first, np.maximum(first, ends + 2 - GRAM)
    at, hashes = _words(data)
    first, last = np.searchsorted(at, starts), np.searchsorted(at, ends)
    yield (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.uint32), first, last
    yield np.where(hashes == np.roll(hashes, 1), _REPEATED, _NEW).astype(np.uint32)[1:], first, np.maximum(first, last - 1)


def mean_rows(texts, table: np.ndarray) -> np.ndarray:
    """The mean of ``table``'s rows over each text's features; zeros for a text without features."""
    found = []
    for run in blocks(encoded(texts)):
        total, count = np.zeros((len(run), table.shape[1])), np.zeros(len(run), np.int64)
        for buckets, first, last in _buckets(run):
            some = last > first
            if some.any():
                edges = np.stack([first[some], last[some]], 1).ravel()
                rows = np.concatenate([table[buckets], table[:1]])  # an edge may lie just behind the last feature
                total[some] += np.add.reduceat(rows, edges, axis=0)[::2]
            count += last - first
        found.append(total / np.maximum(count, 1)[:, None])
    return np.concatenate(found) if found else np.zeros((0, table.shape[1]))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all ids that no model learns from; a null id is held out."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 5 == 0


def sample_share(labelled: DataFrame, label: str, per_label: int) -> Column:
    """A condition on (doc_id, label) that keeps about ``per_label`` rows of each label, chosen by hash."""
    counts = labelled.groupBy(label).count().collect()
    wanted = F.lit(False)
    for value, rows in counts:
        wanted = wanted | ((F.col(label) == F.lit(value)) & (F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) < (1 << 30) * per_label / rows))
    return wanted


def _counted(text: bytes) -> np.ndarray:
    """How often each bucket occurs among a text's features."""
    return np.bincount(np.concatenate([b[s[0] : e[0]] for b, s, e in _buckets([text])]), minlength=BUCKETS)


def collect_features(sample: DataFrame, label: str) -> list[tuple[object, np.ndarray, np.ndarray]]:
    """(label, buckets, counts) of each document in ``sample`` (doc_id, text and the label), computed by the executors.

    Rows with the same id and label count once, so a bound on the ids bounds the result.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(encoded(batch["text"].to_pylist())):
                counts = _counted(text)
                buckets = np.flatnonzero(counts)
                found = [pa.array([values.astype("<u4").tobytes()], pa.binary()) for values in (buckets, counts[buckets])]
                yield pa.record_batch([*batch.slice(i, 1).select(["doc_id", "label"]).columns, *found], names=["doc_id", "label", "buckets", "counts"])

    rows = sample.select("doc_id", F.col(label).alias("label"), "text")
    kinds = dict(rows.dtypes)
    found = rows.mapInArrow(extract, f"doc_id {kinds['doc_id']}, label {kinds['label']}, buckets binary, counts binary")
    once = found.groupBy("doc_id", "label").agg(F.min(F.struct("buckets", "counts")).alias("features")).select("label", "features.*")
    return sorted(
        ((r.label, np.frombuffer(r.buckets, "<u4"), np.frombuffer(r.counts, "<u4")) for r in once.collect()),
        key=lambda x: (str(x[0]), len(x[1]), x[1].tobytes()),
    )


def collect_rates(sample: DataFrame, label: str) -> dict[object, np.ndarray]:
    """Per label the sum of its texts' feature shares, one number per bucket.

    Each task adds up its own texts and Spark adds up the tasks, so the driver
    receives one number per label and bucket, whatever the number and length of
    the texts. Shares are whole multiples of 1 / ``WHOLE``, which makes the sums
    the same in any order. Labels whose texts have no features are left out.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[object, np.ndarray] = {}
        for batch in batches:
            for value, text in zip(batch["label"].to_pylist(), encoded(batch["text"].to_pylist()), strict=True):
                counts = _counted(text)
                shares = np.rint(counts * (WHOLE / max(1, counts.sum()))).astype(np.int64)
                totals[value] = totals.get(value, 0) + shares
        for value, total in totals.items():
            buckets = np.flatnonzero(total)
            yield pa.record_batch(
                {
                    "label": pa.array([value] * len(buckets), batch["label"].type),
                    "bucket": pa.array(buckets, pa.int32()),
                    "total": pa.array(total[buckets], pa.int64()),
                }
            )

    rows = sample.select(F.col(label).alias("label"), "text")
    sums = rows.mapInArrow(add_up, f"label {dict(rows.dtypes)['label']}, bucket int, total long").groupBy("label", "bucket").agg(F.sum("total").alias("total"))
    rates: dict[object, np.ndarray] = {}
    for batch in sums.toArrow().to_batches():
        values, buckets, totals = batch["label"].to_numpy(zero_copy_only=False), *(batch[c].to_numpy() for c in ("bucket", "total"))
        for value in set(values):
            own = values == value
            rates.setdefault(value, np.zeros(BUCKETS))[buckets[own]] = totals[own] / WHOLE
    return rates
