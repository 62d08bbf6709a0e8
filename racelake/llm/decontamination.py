"""Finds verbatim benchmark passages in training documents with suffix arrays.

Documents are split into shards of bounded size. Each shard gets a suffix
array: the positions of its words, sorted by the words that follow. Every
suffix of every benchmark item is then searched in it by bisection, which gives
all places where the item's next ``WINDOW`` words occur. Places that follow each
other in both the document and the item join to one match, the longest that the
two have in common there. A position can only match if as many benchmark words
in a row begin there as the shortest window has, so all others are left out of
the array.

Tasks index the benchmark themselves. A large one is searched in parts of about
``BENCHMARK_BYTES``, one pass over the documents each, so neither the Spark
driver nor a task ever holds more of it, and the matches are the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racelake.llm.texts import WordHasher, blocks, buffer, bytes_outside, encoded
from racelake.sources.lake import stored

#: Words in a row that count as a leaked passage. A shorter item counts as a whole.
WINDOW = 10
#: Benchmark text searched in one pass over the documents, about 15 times as much when indexed.
BENCHMARK_BYTES = 4 << 20

#: Words are runs of digits, letters and non-ASCII bytes, A-Z in lower case.
_words = WordHasher(bytes_outside((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)))
_FOUND = "n_words long, matches array<struct<first:long,last:long>>, items array<long>"


class PassageIndex:
    """The suffixes of a set of benchmark items, ready to be searched in shards of documents."""

    def __init__(self, items: tuple[tuple[int, str], ...], window: int = WINDOW):
        self.vocabulary = np.zeros(0, np.uint64)
        hashed = []
        for run in blocks(encoded(text for _, text in items)):
            data, starts, ends = buffer(run)
            at, hashes = _words(data)
            hashed += [hashes[a:b] for a, b in zip(np.searchsorted(at, starts), np.searchsorted(at, ends), strict=True)]
        if any(map(len, hashed)):
            self.vocabulary = np.unique(np.concatenate(hashed))
        self.items = np.array([item for item, _ in items])
        lengths = np.array([len(words) for words in hashed], np.int64)
        self.starts = np.cumsum(lengths + 1) - lengths - 1  # a gap after each item keeps their places apart
        numbers = np.zeros(lengths.sum() + len(lengths) + window, np.int64)
        for start, words in zip(self.starts, hashed, strict=True):
            numbers[start : start + len(words)] = self._numbers(words)
        #: For each window length: the sorted distinct windows, and where each occurs in the items.
        self.suffixes: dict[int, tuple[np.ndarray, list[np.ndarray]]] = {}
        widths = np.minimum(lengths, window)
        for width in np.unique(widths[widths > 0]).tolist():
            held = np.flatnonzero(widths == width)
            places = np.concatenate([np.arange(self.starts[i], self.starts[i] + lengths[i] - width + 1) for i in held])
            keys = self._keys(numbers, places, width)
            order = np.argsort(keys, kind="stable")
            first = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1]))
            self.suffixes[width] = keys[order][first], np.split(places[order], first[1:])

    def _numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's place in the benchmark's vocabulary, from 1; 0 for other words."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        place = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[place] == hashes, place + 1, 0)

    @staticmethod
    def _keys(numbers: np.ndarray, places: np.ndarray, width: int) -> np.ndarray:
        """The next ``width`` words from each place, as bytes that sort like the words' numbers."""
        return numbers[places[:, None] + np.arange(width)].astype(">u4").view(f"V{4 * width}").ravel()

    def search(self, run: list[bytes]) -> Iterator[tuple[int, list[tuple[int, int]], list[int]]]:
        """Per document of a shard: its words, the longest matches (first and last word), and the matching items."""
        data, starts, ends = buffer(run)
        at, hashes = _words(data)
        first, last = np.searchsorted(at, starts), np.searchsorted(at, ends)
        numbers = self._numbers(hashes)
        # Benchmark words in a row from each position to the next other word or the document's end.
        each = np.arange(len(numbers))
        others = np.append(np.flatnonzero(numbers == 0), len(numbers))
        in_row = np.minimum(others[np.searchsorted(others, each)], last[np.searchsorted(last, each, "right")]) - each
        matches: dict[int, set[tuple[int, int]]] = {}
        items: dict[int, set[int]] = {}
        for width, (wanted, occurrences) in self.suffixes.items():
            positions = np.flatnonzero(in_row >= width)
            if not len(positions):
                continue
            keys = self._keys(numbers, positions, width)
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
            low, high = np.searchsorted(keys, wanted, "left"), np.searchsorted(keys, wanted, "right")
            found = [(place, suffix) for suffix in np.flatnonzero(high > low) for place in positions[order[low[suffix] : high[suffix]]].tolist()]
            for a, b, place in _longest(sorted(found), occurrences, width):
                document = int(np.searchsorted(last, a, "right"))
                matches.setdefault(document, set()).add((a - int(first[document]), b - int(first[document])))
                items.setdefault(document, set()).add(self.items[np.searchsorted(self.starts, place, "right") - 1].item())
        for document, words in enumerate((last - first).tolist()):
            yield words, sorted(matches.get(document, ())), sorted(items.get(document, ()))


def _longest(found: list[tuple[int, int]], occurrences: list[np.ndarray], width: int) -> Iterator[tuple[int, int, int]]:
    """(first word, last word, place in the items) of each longest match, from all matching windows in order.

    A match goes on while the next window of the document is also the next one
    of the item.
    """
    before, places, begun = None, np.zeros(0, np.int64), np.zeros(0, np.int64)
    for position, suffix in [*found, (-1, None)]:
        onward = occurrences[suffix] if suffix is not None else places[:0]
        since = np.full(len(onward), position)
        goes_on = np.zeros(len(places), bool)
        if before is not None and position == before + 1:
            _, old, new = np.intersect1d(places + 1, onward, assume_unique=True, return_indices=True)
            since[new], goes_on[old] = begun[old], True
        for start, place in zip(begun[~goes_on].tolist(), places[~goes_on].tolist(), strict=True):
            yield start, before + width - 1, place
        before, places, begun = position, onward, since


@lru_cache(maxsize=1)
def _index(items: tuple[tuple[int, str], ...], window: int) -> PassageIndex:
    """The worker's index of a part of the benchmark, kept between tasks."""
    return PassageIndex(items, window)


def _passages(items: tuple[tuple[int, str], ...], window: int) -> Column:
    """Struct column over ``text``: n_words, matches and the ids of matching items."""

    @F.pandas_udf(_FOUND)
    def search(texts: pd.Series) -> pd.DataFrame:
        index = _index(items, window)
        rows = [row for run in blocks(encoded(texts)) for row in index.search(run)]
        return pd.DataFrame(
            {
                "n_words": [r[0] for r in rows],
                "matches": [[{"first": a, "last": b} for a, b in r[1]] for r in rows],
                "items": [r[2] for r in rows],
            }
        )

    return search(F.col("text"))


def _benchmark_parts(benchmark: DataFrame) -> tuple[int, Iterator[tuple[tuple[int, str], ...]]]:
    """How many parts the benchmark has, and their items, fetched one part after the other."""
    items = benchmark.select("item_id", "text").where(F.col("text").isNotNull())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // BENCHMARK_BYTES + 1
    # Each partition is sent to the driver as one row, so that it holds one part at a time.
    gathered = stored(items.repartition(parts).groupBy(F.spark_partition_id().alias("part")).agg(F.collect_list(F.struct("item_id", "text")).alias("items"))) if parts > 1 else None
    if gathered is None:
        return 1, iter([tuple(map(tuple, items.collect()))])
    numbers = [row.part for row in gathered.select("part").collect()]
    return len(numbers), (tuple(map(tuple, gathered.where(F.col("part") == n).first()["items"])) for n in numbers)


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, n_words, matches, items, n_hit (words inside any match), contaminated: one row per row of ``docs``.

    ``matches`` lists the first and last word of each longest passage that the
    document shares with an item of ``benchmark`` (item_id, text), and ``items``
    the ids of those items. Matches with different items can overlap. Items
    with one id count as one, and null texts match nothing. Null and empty
    documents have no words and are clean. Repeated rows are searched like
    others, and other columns are ignored. Texts of any length are searched
    whole. Without documents there are no rows; without items all are clean.
    """
    count, parts = _benchmark_parts(benchmark)
    if count == 1:
        found = docs.select("doc_id", _passages(next(parts), window).alias("found")).select("doc_id", "found.*")
    else:
        texts = stored(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")))
        passes = [stored(texts.select("row", "doc_id", _passages(part, window).alias("found")).select("row", "doc_id", "found.*")) for part in parts]
        every = lambda name: F.array_sort(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)
        found = reduce(DataFrame.unionByName, passes).groupBy("row", "doc_id").agg(F.max("n_words").alias("n_words"), every("matches"), every("items"))
        found = found.drop("row")
    hit = F.size(F.array_distinct(F.flatten(F.transform("matches", lambda m: F.sequence(m["first"], m["last"])))))
    return found.withColumn("n_hit", hit.cast("long")).withColumn("contaminated", F.col("n_hit") > 0)


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs``, all columns kept, whose text holds no benchmark passage."""
    count, parts = _benchmark_parts(benchmark)
    for number, part in enumerate(parts, 1):
        docs = docs.where(F.size(_passages(part, window)["items"]) == 0)
        if number < count:
            docs = stored(docs)
    return docs


def run_find_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Benchmark passages in all documents, with a digest of the items found in each."""
    docs, benchmark = (spark.read.parquet(f"{source}/{name}.parquet") for name in ("documents", "benchmark"))
    items = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        "contaminated",
    )
