"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint is embedded by counting the set bits of each of its 32 two-bit
segments. The Manhattan distance of two embeddings never exceeds the number of
differing bits. A grid join over groups of segments finds the candidates: with
``d`` differing bits and ``d + 3`` groups, at least three groups have equal
counts, so every choice of three groups gives a cell in which such a pair
meets. Candidates within the Manhattan bound are verified on all 64 bits.

Large groups of near copies fill single cells with thousands of fingerprints.
Those cells are joined through midpoints instead: two fingerprints are at most
``d`` bits apart exactly if both are at most ``d / 2`` bits from some third
value, and each such value gathers only a bounded number of fingerprints.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racelake.operators.components import connected_components
from racelake.sources.lake import stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
#: Fingerprints compared pair by pair in one grid cell; fuller cells are joined through midpoints.
CELL_PAIRS = 48
SEGMENTS = 32
_AT_ONCE = 1 << 15

_EVERY_SECOND = 0x5555_5555_5555_5555


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text, as a signed integer.

    A-Z in lower case, words split at ASCII white space, word shingles hashed
    with XXH64; a bit is set if it is set in over half of the hashes. A text
    with fewer words is one shingle; without words the fingerprint is 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if isinstance(text, str) else []
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(min(shingle_words, len(words)))), strict=False))
    digest = partial(xxhash.xxh64_digest, seed=HASH_SEED)
    votes, count = np.zeros(64, np.int64), 0
    while hashes := b"".join(map(digest, islice(shingles, _AT_ONCE))):
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(0, dtype=np.uint32)
        count += len(bits)
    return int.from_bytes(np.packbits(2 * votes > count).tobytes(), "big", signed=True)


def fingerprint(text: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a text column as a long; null texts have no words."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(F.col(text))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _segment_counts(value: Column) -> Column:
    """Set bits per two-bit segment, written in place as 00, 01 or 11, so that counts differ by the bits they differ in."""
    pair = F.shiftrightunsigned(value, 1)
    some, both = value.bitwiseOR(pair), value.bitwiseAND(pair)
    mask = F.lit(_EVERY_SECOND)
    return some.bitwiseAND(mask).bitwiseOR(F.shiftleft(both.bitwiseAND(mask), 1))


def _cell_masks(max_distance: int) -> list[int]:
    """The bits of each choice of three out of ``max_distance + 3`` groups of segments."""
    groups = [sum(0b11 << 2 * s for s in part.tolist()) for part in np.array_split(np.arange(SEGMENTS), max_distance + 3)]
    return [_signed(a | b | c) for a, b, c in combinations(groups, 3)]


def _differing_bits(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def link_fingerprints(values: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(fp, other): links between distinct fingerprints at most ``max_distance`` (an even number of) bits apart.

    ``values`` has one row per distinct ``fp``. In a crowd, links lead to one
    common neighbour each instead of to all, which connects the same fingerprints.
    """
    if max_distance < 2 or max_distance % 2:
        raise ValueError("max_distance must be an even number of bits, 2 or more")
    masks = _cell_masks(max_distance)
    counts = F.col("counts")
    cells = values.select("fp", _segment_counts(F.col("fp")).alias("counts")).select(
        "fp",
        "counts",
        F.posexplode(F.array(*(counts.bitwiseAND(F.lit(mask)) for mask in masks))).alias("choice", "cell"),
    )
    sizes = cells.groupBy("choice", "cell").agg(F.count(F.lit(1)).alias("held")).where(F.col("held") > 1)
    cells = stored(cells.join(sizes, ["choice", "cell"]))

    few = cells.where(F.col("held") <= CELL_PAIRS).select("choice", "cell", "fp", "counts")
    pairs = few.join(few.select("choice", "cell", F.col("fp").alias("other"), F.col("counts").alias("other_counts")), ["choice", "cell"])
    near = (F.col("fp") < F.col("other")) & (_differing_bits("counts", "other_counts") <= max_distance)
    links = pairs.where(near & (_differing_bits("fp", "other") <= max_distance)).select("fp", "other")

    flips = [_signed(sum(1 << b for b in bits)) for n in range(max_distance // 2 + 1) for bits in combinations(range(64), n)]
    crowded = cells.where(F.col("held") > CELL_PAIRS).select("fp").distinct()
    around = crowded.select("fp", F.explode(F.array(*map(F.lit, flips))).alias("flip"))
    around = around.select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("middle"))
    nearest = around.groupBy("middle").agg(F.min("fp").alias("other"), F.count(F.lit(1)).alias("held")).where("held > 1")
    through = around.join(nearest, "middle").where(F.col("fp") != F.col("other")).select("fp", "other")
    return links.unionByName(through).distinct()


def _groups(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """(fp, root) for every distinct fingerprint: equal roots mark one group."""
    values = stored(fingerprints.select("fp").distinct())
    roots = connected_components(link_fingerprints(values, max_distance), "fp", "other")
    return values.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select("fp", F.coalesce("component", "fp").alias("root"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """doc_id, fp, component_id (smallest doc_id reachable over links): one row per row of ``docs``.

    Documents with equal fingerprints are linked, those without words among
    them. Null ids take part and are never the smallest; a group of null ids
    alone has a null component. Columns other than doc_id and text are ignored.
    """
    marked = stored(docs.select("doc_id", fingerprint("text", shingle_words).alias("fp")))
    smallest = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    groups = _groups(marked, max_distance).join(smallest, "fp")
    by_root = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = stored(groups.join(by_root, "root").select("fp", "component_id"))
    return marked.join(named, "fp").select("doc_id", "fp", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of each group of near duplicates, all columns kept: the one with the smallest doc_id.

    Of rows that share that id one stays, and a null id stays only in a group
    without any other.
    """
    row = F.monotonically_increasing_id().alias("__row")
    marked = stored(docs.select("*", fingerprint("text", shingle_words).alias("__fp"), row), compression="zstd")
    small = marked.select(F.col("__fp").alias("fp"), F.struct(F.col("doc_id").isNull(), "doc_id", "__row").alias("member"))
    first = small.groupBy("fp").agg(F.min("member").alias("member")).join(_groups(small, max_distance), "fp")
    kept = first.groupBy("root").agg(F.min("member")["__row"].alias("__row"))
    # Most documents have no copies, so the rows to drop are the shorter list to meet the texts with.
    dropped = stored(small.select("member.__row").join(kept, "__row", "left_anti"))
    return marked.join(dropped, "__row", "left_anti").select(*docs.columns)


def run_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Fingerprints and near-duplicate groups of all documents."""
    found = near_duplicates(spark.read.parquet(f"{source}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
