"""Compresses vectors to a few bytes each by product quantization, with Orchard's search.

A vector is cut into ``PARTS`` equal parts, and each part is replaced by the
number of the nearest entry in that part's codebook. The codebooks are fitted
by k-means over all vectors. Components are whole steps of ``1 / SCALE``, so
every sum and distance is exact and the result is the same however the rows
are partitioned.

The nearest entry is found by Orchard's search: every entry keeps a list of all
others sorted by their distance from it. A search goes down the list of its best
entry so far, moves to the list of any better entry it meets, never measures an
entry twice, and stops where the list passes twice the current distance: no
entry from there on can be nearer.

Only the codebooks (``ENTRIES`` times the vector length) and their sums pass
through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racelake.sources.lake import stored

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Neighbours measured at once on the way down a list.
STEP = 32
_FAR = np.iinfo(np.int64).max


def usable(embedding: str) -> F.Column:
    """Whether a vector is there and holds neither null nor non-finite components."""
    return F.coalesce(F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    apart = a - b
    return np.einsum("...i,...i->...", apart, apart)


class Codebook:
    """The entries of one part, each with its sorted list of neighbours."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        apart = _squared(entries[:, None], entries[None])
        order = np.argsort(apart, axis=1, kind="stable")
        # An entry at distance d is of interest while the point is at least d / 2 from the list's owner.
        reach = -(-np.take_along_axis(apart, order, 1) // 4)
        self._order = np.pad(order, ((0, 0), (0, STEP)))
        self._reach = np.pad(reach, ((0, 0), (0, STEP)), constant_values=_FAR)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each point's nearest entry; the lower number wins a tie."""
        best = np.zeros(len(points), np.int64)
        distance = _squared(points, self.entries[best])
        place = np.zeros(len(points), np.int64)
        measured = np.zeros((len(points), len(self.entries)), bool)
        active = np.arange(len(points))
        while len(active):
            owner, columns = best[active, None], place[active, None] + np.arange(STEP)
            entry = self._order[owner, columns]
            near = self._reach[owner, columns] <= distance[active, None]
            row, column = np.nonzero(near & ~measured[active[:, None], entry])
            measured[active[row], entry[row, column]] = True
            found = np.full(entry.shape, _FAR)
            found[row, column] = _squared(points[active[row]], self.entries[entry[row, column]])
            low = found.min(1)
            first = np.where(found == low[:, None], entry, len(self.entries)).min(1)
            better = (low < distance[active]) | ((low == distance[active]) & (first < best[active]))
            moved = active[better]
            best[moved], distance[moved] = first[better], low[better]
            place[active] += STEP
            place[moved] = 0
            active = active[better | near[:, -1]]
        return best, distance


def _whole_steps(vectors: pa.Array, size: int) -> np.ndarray:
    """Components in whole steps, by vector and part; short vectors are filled up with zeros.

    Values are limited where squared distances would no longer fit 64 bits
    (beyond 262,144 for vectors of 64 components).
    """
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), size))
    out[np.arange(size) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    limit = int((2**62 * PARTS / size) ** 0.5) // 2
    return np.clip(np.floor(out * SCALE), -limit, limit).astype(np.int64).reshape(len(vectors), PARTS, size // PARTS)


def _sums(codebooks: np.ndarray, size: int):
    """Per partition and used entry: how many parts are nearest to it, and their sum."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(entries) for entries in codebooks]
        counts = np.zeros(codebooks.shape[:2], np.int64)
        sums = np.zeros_like(codebooks)
        for batch in batches:
            steps = _whole_steps(batch.column("embedding"), size)
            for part, book in enumerate(books if len(steps) else []):
                entry, _ = book.nearest(steps[:, part])
                order = np.argsort(entry, kind="stable")
                used, starts = np.unique(entry[order], return_index=True)
                sums[part, used] += np.add.reduceat(steps[order, part], starts)
                counts[part] += np.bincount(entry, minlength=len(book.entries))
        part, entry = np.nonzero(counts)
        if len(part):
            columns = [part, entry, counts[part, entry], *sums[part, entry].T]
            names = ["part", "entry", "n", *(f"s{i}" for i in range(sums.shape[2]))]
            yield pa.record_batch([pa.array(c) for c in columns], names=names)

    return add_up


def vector_length(vectors: DataFrame) -> int:
    """The longest vector's length, rounded up to a multiple of ``PARTS``."""
    longest = vectors.agg(F.max(F.size("embedding"))).first()[0] or 1
    return -(-max(longest, 1) // PARTS) * PARTS


def fit_codebooks(vectors: DataFrame, size: int) -> np.ndarray:
    """Codebooks (part, entry, component) of usable vectors (vec_id, embedding), in whole steps.

    They start from the vectors with the smallest ids and move in ``ROUNDS``
    rounds to the mean, rounded down, of the parts nearest to them. Entries
    that are nearest to no part stay.
    """
    first = vectors.select("vec_id", "embedding").orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(ENTRIES).collect()
    start = pa.array([row.embedding for row in first], pa.list_(pa.float64()))
    codebooks = _whole_steps(start, size).transpose(1, 0, 2).copy()
    width = codebooks.shape[2]
    schema = "part long, entry long, n long, " + ", ".join(f"s{i} long" for i in range(width))
    for _ in range(ROUNDS):
        found = vectors.select("embedding").mapInArrow(_sums(codebooks, size), schema)
        totals = found.groupBy("part", "entry").agg(F.sum("n"), *(F.sum(f"s{i}") for i in range(width)))
        for part, entry, n, *sums in totals.collect():  # PARTS * ENTRIES rows at most
            codebooks[part, entry] = np.array(sums) // n
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Usable vectors with ``code`` (one byte a part) in place of ``embedding``, and ``error``, the squared distance lost."""
    size = codebooks.shape[0] * codebooks.shape[2]
    kept = [field for field in vectors.schema.fields if field.name != "embedding"]
    schema = vectors.select(*(field.name for field in kept)).withColumn("code", F.lit(b"")).withColumn("error", F.lit(0).cast("long")).schema

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(entries) for entries in codebooks]
        for batch in batches:
            if batch.num_rows:
                steps = _whole_steps(batch.column("embedding"), size)
                found = [book.nearest(steps[:, part]) for part, book in enumerate(books)]
                codes = np.stack([entry for entry, _ in found], 1).astype(np.uint8)
                error = sum(distance for _, distance in found)
                columns = [batch.column(field.name) for field in kept]
                columns += [pa.array([code.tobytes() for code in codes], pa.binary()), pa.array(error)]
                yield pa.record_batch(columns, names=schema.fieldNames())

    return vectors.mapInArrow(replace, schema)


def compressed(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors (vec_id, embedding, label), and the codebooks that decode them.

    Vectors that are null or hold a null or non-finite component are left out.
    Shorter vectors are filled up with zeros, an empty one is all zeros. Rows
    that repeat an id are coded like others, a null label is kept, and other
    columns are ignored. With fewer vectors than ``ENTRIES`` the codebooks are
    that much smaller; an empty table gives no rows and empty codebooks.
    """
    rows = stored(vectors.where(usable("embedding")).select("vec_id", "label", "embedding"))
    codebooks = fit_codebooks(rows, vector_length(rows))
    return encode(rows, codebooks), codebooks


def run_compress_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Codes of all embeddings in hex, what each and each label lost, and a digest of the codebooks."""
    codes, codebooks = compressed(spark.read.parquet(f"{source}/embeddings.parquet"))
    codes = stored(codes)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    labels = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
