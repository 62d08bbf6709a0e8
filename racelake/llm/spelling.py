"""Groups spelling variants of words by a range search in k-d trees of letter counts.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Such an edit changes the counts of a word's letters by two in all at
most, and by one if the lengths differ. So the words of each length form a k-d
tree over their letter counts, in which every word looks for others of its own
length and for those one letter longer. Boxes of the tree that are too far away
are left out, and the letter order of the words in the remaining boxes is
compared exactly.

The upper levels of the trees spread the work: each length is split in halves
by its most telling letters until a cell holds about ``CELL_WORDS`` words. A
word is stored in one cell and visits those that lie within its reach. Every
cell adds up what its words found, so no list of pairs is ever written.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racelake.sources.lake import stored

#: Letters are A-Z, a-z and the accented ones of Latin-1, one byte each in that encoding.
LETTERS = "[A-Za-zÀ-ÿ]"
MIN_LENGTH = 7
MIN_COUNT = 2
#: A variant's usual form is at least this many times as frequent.
RATIO = 10
CELL_WORDS = 1 << 14
LEAF_WORDS = 256
#: Most halvings of one length, and so 8,192 cells; beyond that, cells grow with the words.
MAX_SPLITS = 13

#: a-z are counted apart and accented letters share 16 counters, which never raises a distance.
COUNTERS = 42
_COUNTER = np.array([(i - 97) % 26 if i < 0xC0 else 26 + i % 16 for i in range(256)])
_WORD, _VISITOR, _SHORTER = 0, 1, 2
_NEAR = "word string, n long, n_near long, form string, form_n long"


def words(docs: DataFrame, *keep: str) -> DataFrame:
    """``word``: every whole run of at least ``MIN_LENGTH`` letters in the texts, A-Z in lower case, beside the columns to ``keep``.

    A null text has none, and equal texts and rows count each time.
    """
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{MIN_LENGTH},}}"), F.lit(0))
    runs = docs.select(*keep, F.explode(runs).alias("run"))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    # lower() is much faster, but also changes accented capitals.
    accented = F.col("run").rlike("[À-Þ]")
    lowered = F.when(accented, F.translate("run", capitals, capitals.lower())).otherwise(F.lower("run"))
    return runs.select(*keep, lowered.alias("word"))


def frequent(found: DataFrame) -> DataFrame:
    """word, n: the words of at least ``MIN_LENGTH`` letters that occur ``MIN_COUNT`` times or more."""
    return found.where(F.char_length("word") >= MIN_LENGTH).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_COUNT)


def letter_rows(column: pa.Array) -> np.ndarray:
    """Words of one length as rows of letters."""
    return np.frombuffer("".join(column.to_pylist()).encode("latin-1"), np.uint8).reshape(len(column), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each counter's letters occur, by word; 127 at most."""
    at = np.arange(len(letters))[:, None] * COUNTERS + _COUNTER[letters]
    counts = np.bincount(at.ravel(), minlength=len(letters) * COUNTERS).reshape(-1, COUNTERS)
    return np.minimum(counts, 127).astype(np.int8)


def boxes(points: np.ndarray, queries: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows of ``points``, rows of ``queries``) for each leaf of a k-d tree and the queries within ``reach`` of its box.

    The tree is built on the way down, and only where a query still needs it.
    """
    pending = [(np.arange(len(points)), np.arange(len(queries)))]
    while pending:
        held, asking = pending.pop()
        if not len(held) or not len(asking):
            continue
        low, high = points[held].min(0), points[held].max(0)
        at = queries[asking]
        outside = np.maximum(np.maximum(low - at, at - high), 0)
        asking = asking[outside.sum(1, dtype=np.int32) <= reach]
        if len(held) <= LEAF_WORDS or (low == high).all():
            yield held, asking
            continue
        split = points[held].var(0).argmax()
        values = points[held, split]
        middle = min(int(np.median(values)), int(high[split]) - 1)
        pending += [(held[values <= middle], asking), (held[values > middle], asking)]


def one_edit(words_a: np.ndarray, words_b: np.ndarray) -> np.ndarray:
    """Whether one edit leads from each row of letters to the one beside it, which is as long or a letter longer."""
    length = words_a.shape[1]
    if words_b.shape[1] == length:
        return (words_a != words_b).sum(1) == 1
    # The letters before and after the inserted one are the same.
    before = np.cumprod(words_a == words_b[:, :length], axis=1, dtype=np.uint8).sum(1, dtype=np.int64)
    after = np.cumprod((words_a == words_b[:, 1:])[:, ::-1], axis=1, dtype=np.uint8).sum(1, dtype=np.int64)
    return before + after >= length


def _unary(counts: np.ndarray) -> np.ndarray:
    """Counts up to 3 as runs of set bits, so that distances are numbers of different bits."""
    bits = np.packbits(np.concatenate([counts > k for k in range(3)], 1), axis=1)
    return np.pad(bits, ((0, 0), (0, -bits.shape[1] % 8))).view(np.uint64)


def near_pairs(stored_words: np.ndarray, asking_words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs (stored row, asking row) of words one edit apart; those asking are as long or a letter shorter."""
    if not len(stored_words) or not len(asking_words):
        return
    reach = 2 if stored_words.shape[1] == asking_words.shape[1] else 1
    points, queries = letter_counts(stored_words), letter_counts(asking_words)
    point_bits, query_bits = _unary(points), _unary(queries)
    for held, asking in boxes(points, queries, reach):
        block = max(1, (1 << 20) // len(held))
        for start in range(0, len(asking), block):
            some = asking[start : start + block]
            apart = sum(np.bitwise_count(q[:, None] ^ p[None]) for q, p in zip(query_bits[some].T, point_bits[held].T, strict=True))
            q, p = np.nonzero(apart <= reach)
            q, p = some[q], held[p]
            near = one_edit(asking_words[q], stored_words[p])
            yield p[near], q[near]


class _Found:
    """Per word, the number of near words and the most frequent of them, the first in order among equals."""

    def __init__(self, column: pa.Array, n: np.ndarray):
        self.words, self.n = column, n
        by_rank = pc.sort_indices(pa.table({"n": n, "word": column}), [("n", "descending"), ("word", "ascending")])
        self.by_rank = np.append(by_rank.to_numpy().astype(np.int64), 0)
        self.rank = np.empty(len(column), np.int64)
        self.rank[self.by_rank[:-1]] = np.arange(len(column))
        self.near = np.zeros(len(column), np.int64)
        self.best = np.full(len(column), len(column))

    def add(self, word: np.ndarray, other: np.ndarray) -> None:
        self.near += np.bincount(word, minlength=len(self.near))
        np.minimum.at(self.best, word, self.rank[other])

    def table(self, always: np.ndarray) -> pa.Table:
        rows = np.flatnonzero(always | (self.near > 0))
        form, none = self.by_rank[self.best[rows]], self.near[rows] == 0
        columns = [
            self.words.take(pa.array(rows)),
            pa.array(self.n[rows]),
            pa.array(self.near[rows]),
            self.words.take(pa.array(form, mask=none)),
            pa.array(self.n[form], mask=none),
        ]
        return pa.table(columns, names=["word", "n", "n_near", "form", "form_n"])


def _search(cell: pa.Table) -> pa.Table:
    """What the words stored in one cell and its visitors find there."""
    cell = cell.combine_chunks()
    word, n, role = (cell.column(name).combine_chunks() for name in ("word", "n", "role"))
    role = role.to_numpy()
    found = _Found(word, n.to_numpy())
    home, same, shorter = np.flatnonzero(role == _WORD), np.flatnonzero(role != _SHORTER), np.flatnonzero(role == _SHORTER)
    letters = letter_rows(word.take(pa.array(home))) if len(home) else None
    for asking in (same, shorter) if len(home) else ():
        if len(asking):
            for at_home, visiting in near_pairs(letters, letter_rows(word.take(pa.array(asking)))):
                found.add(asking[visiting], home[at_home])
                if asking is shorter:
                    found.add(home[at_home], asking[visiting])
    return found.table(role == _WORD)


def _splits(counted: DataFrame) -> dict[int, list[tuple[int, int]]]:
    """For each length with many words, the letters and middle counts that halve it, from a few figures per length."""
    letters = [chr(97 + i) for i in range(26)]
    occurs = [_occurrences(letter) for letter in letters]
    spread = [F.var_pop(x).alias(f"v{i}") for i, x in enumerate(occurs)]
    middle = [F.avg(x).alias(f"m{i}") for i, x in enumerate(occurs)]
    lengths = counted.groupBy(F.char_length("word").alias("length")).agg(F.count(F.lit(1)).alias("rows"), *spread, *middle)
    splits = {}
    for row in lengths.where(F.col("rows") > CELL_WORDS).collect():
        depth = min(MAX_SPLITS, int(np.ceil(np.log2(row["rows"] / CELL_WORDS))))
        best = sorted(range(26), key=lambda i: -row[f"v{i}"])[:depth]
        splits[row["length"]] = [(i, int(row[f"m{i}"])) for i in best]
    return splits


def _occurrences(letter: str) -> Column:
    return F.char_length("word") - F.char_length(F.replace("word", F.lit(letter), F.lit("")))


def _visits(splits: dict[int, list[tuple[int, int]]]):
    """Sends each word to its own cell and to all others within reach of one edit."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("word").to_pylist()
            sizes = np.fromiter(map(len, texts), np.int64, len(texts))
            counts = np.zeros((len(texts), 26), np.int64)
            for length in np.unique(sizes):
                rows = np.flatnonzero(sizes == length)
                counts[rows] = letter_counts(letter_rows(batch.column("word").take(pa.array(rows))))[:, :26]
            visits = []
            for longer in (0, 1):
                for target in np.unique(sizes + longer):
                    rows = np.flatnonzero(sizes + longer == target)
                    halves = splits.get(int(target), [])
                    over = counts[rows][:, [letter for letter, _ in halves]] - np.array([middle for _, middle in halves], int)
                    home = (over > 0) @ (1 << np.arange(len(halves)))
                    cost = np.where(over > 0, over, 1 - over)  # letters to change to get into the other half
                    for crossed in range(3 - longer):
                        for sides in combinations(range(len(halves)), crossed):
                            reached = cost[:, sides].sum(1) <= 2 - longer
                            cell = home[reached] ^ sum(1 << side for side in sides)
                            role = _SHORTER if longer else _VISITOR if sides else _WORD
                            visits.append([rows[reached], np.full(len(cell), target), cell, np.full(len(cell), role)])
            if visits:
                row, *columns = (np.concatenate(column) for column in zip(*visits, strict=True))
                some = batch.take(pa.array(row))
                names = ["length", "cell", "role", "word", "n"]
                yield pa.record_batch([*map(pa.array, columns), some.column("word"), some.column("n")], names=names)

    return send


def near_words(counted: DataFrame) -> DataFrame:
    """word, n, n_near, form, form_n: for distinct words, how many others are near, and the most frequent of those."""
    placed = counted.select("word", "n").mapInArrow(_visits(_splits(counted)), "length long, cell long, role long, word string, n long")
    found = placed.groupBy("length", "cell").applyInArrow(_search, _NEAR)
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("less"), "form")))
    return found.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """word, root: where the chain of forms ends, for each word that has one.

    Each form is ``RATIO`` times as frequent as its variant, so chains are short.
    """
    current, open_ends = stored(forms.select("word", F.col("form").alias("root"))), 1
    while open_ends:
        onward = current.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(current.join(onward, "root", "left"))
        open_ends = joined.where(F.col("next").isNotNull()).count()
        current = joined.select("word", F.coalesce("next", "root").alias("root"))
    return current


def spelling_variants(found: DataFrame) -> DataFrame:
    """word, form, root, n, n_near, form_n for the frequent words among ``found`` (one row with ``word`` per occurrence).

    form is a word's most frequent near word (the first in code point order
    among equals) if it is ``RATIO`` times as frequent as the word, with form_n
    occurrences; else both are null. root is the last word on the chain of
    forms, or the word itself. n_near counts all near words. Null and short
    words are ignored, and so are other columns; an empty table gives no rows.
    Words may have any length and consist of ``LETTERS``.
    """
    near = near_words(stored(frequent(found)))
    usual = F.col("form_n") >= RATIO * F.col("n")
    marked = stored(near.withColumns({"form": F.when(usual, F.col("form")), "form_n": F.when(usual, F.col("form_n"))}))
    roots = _roots(marked.where(F.col("form").isNotNull()))
    return marked.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

