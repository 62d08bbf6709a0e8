"""Near-duplicate embeddings by an epsilon grid order join.

For unit vectors, cosine similarity of at least ``c`` means a distance of at
most ``eps = sqrt(2 - 2c)``. Vectors are sorted by label and by the cells of a
grid of width ``eps`` over their leading principal dimensions, and cut into
blocks of ``BLOCK_ROWS``. The sequence is joined with itself from the top down:
a pair of intervals splits into the pairs of their parts, unless the boxes
around the two are over ``eps`` apart. Each pair of blocks that remains is one
group, in which the recursion goes on down to runs of ``RUN_ROWS`` vectors. There
the distance in ``BOUND`` dimensions, which is never more than the whole one,
rules out nearly all pairs before the exact cosine is taken. Results are counted
per vector and links are reduced to one per vector and pair of runs, so dense
groups never turn into all their pairs.
"""

from __future__ import annotations

import math
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racelake.operators.components import connected_components
from racelake.llm.numbering import numbered
from racelake.sources.lake import stored

SIMILARITY = 0.93
BLOCK_ROWS = 4096
RUN_ROWS = 256
#: Parts into which an interval of the sequence splits at each step.
PARTS = 8
LEADING = 6
#: Leading principal dimensions in which pairs of vectors are compared first.
BOUND = 16
#: The principal dimensions are fitted on at most about this many vectors; they only steer the order.
FIT_ROWS = 5_000

_LINKS = "row long, links long, other long"


def _unit(vectors: pa.Array) -> np.ndarray:
    """Unit vectors in double precision, shorter ones padded with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), lengths.max(initial=0)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(1, keepdims=True)  # keeps squares of extreme values finite
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def principal_dimensions(vectors: DataFrame, rows: int) -> np.ndarray:
    """The leading principal directions (one per column) of a bounded sample of ``embedding``."""
    share = min(1.0, FIT_ROWS / max(rows, 1))
    drawn = vectors.where(F.pmod(F.xxhash64("embedding"), F.lit(1 << 20)) < share * (1 << 20)).select("embedding").limit(2 * FIT_ROWS)
    sample = [r.embedding for r in drawn.collect()]
    if not sample:
        return np.zeros((0, BOUND))
    units = _unit(pa.array(sample, pa.list_(pa.float64())))
    _, directions = np.linalg.eigh(np.cov(units.T).reshape(units.shape[1], -1) if len(sample) > 1 else np.eye(units.shape[1]))
    return directions[:, ::-1][:, :BOUND]


def _project(units: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Coordinates along the directions; two projections are never farther apart than their vectors."""
    width = min(units.shape[1], len(directions))
    return units[:, :width] @ directions[:width]


def _blocks(vectors: DataFrame, eps: float, directions: np.ndarray) -> DataFrame:
    """Sorted rows (row, label, embedding, copies, ...) with their leading coordinates and block."""

    @F.arrow_udf("array<double>")
    def project(embeddings: pa.Array) -> pa.Array:
        return pa.array(list(_project(_unit(embeddings), directions[:, :LEADING])), pa.list_(pa.float64()))

    placed = vectors.withColumn("at", project("embedding"))
    cells = F.transform("at", lambda x: F.floor(x / eps))
    return numbered(placed, [F.col("label"), cells, F.col("key")], "row").withColumn("block", F.floor(F.col("row") / BLOCK_ROWS))


def _near_intervals(leaves: DataFrame, eps: float) -> DataFrame:
    """Pairs (a, b), a <= b, of blocks that may hold linked vectors, found from the whole sequence downwards."""
    count = leaves.count()
    levels = max(1, math.ceil(math.log(max(count, 2), PARTS)))
    spark = leaves.sparkSession
    pairs = spark.range(1).select(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    for level in range(levels - 1, -1, -1):
        dims = range(LEADING)
        inner = leaves.groupBy(F.floor(F.col("block") / PARTS**level).alias("part")).agg(
            F.min("label_low").alias("label_low"),
            F.max("label_high").alias("label_high"),
            *(F.min(f"low{d}").alias(f"low{d}") for d in dims),
            *(F.max(f"high{d}").alias(f"high{d}") for d in dims),
        )
        inner = stored(inner.withColumn("whole", F.floor(F.col("part") / PARTS)))
        x, y = (inner.select(*(F.col(c).alias(f"{side}_{c}") for c in inner.columns)) for side in "xy")
        gaps = [F.greatest(F.lit(0.0), F.col(f"x_low{d}") - F.col(f"y_high{d}"), F.col(f"y_low{d}") - F.col(f"x_high{d}")) for d in dims]
        near = sum((g * g for g in gaps), F.lit(0.0)) <= eps * eps + 1e-9
        same = (F.col("x_label_low") <= F.col("y_label_high")) & (F.col("y_label_low") <= F.col("x_label_high"))
        pairs = pairs.join(x, F.col("a") == F.col("x_whole")).join(y, F.col("b") == F.col("y_whole"))
        pairs = stored(pairs.where((F.col("x_part") <= F.col("y_part")) & same & near).select(F.col("x_part").alias("a"), F.col("y_part").alias("b")))
    return pairs


def _compare(similarity: float, eps: float, directions: np.ndarray):
    """Links between two blocks, per vector: how many vectors (copies counted) it links to, and its group's first row."""

    def groups(linked: np.ndarray, low_a: np.ndarray, low_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The smallest row that each vector reaches through these links."""
        while True:
            to_a = np.minimum(low_a, np.where(linked, low_b[None], np.iinfo(np.int64).max).min(1))
            to_b = np.minimum(low_b, np.where(linked, to_a[:, None], np.iinfo(np.int64).max).min(0))
            if (to_a == low_a).all() and (to_b == low_b).all():
                return to_a, to_b
            low_a, low_b = to_a, to_b

    def compare(pair: pa.Table) -> pa.Table:
        pair = pair.sort_by([("side", "ascending"), ("row", "ascending")]).combine_chunks()
        side, row, label, copies = (pair.column(name).to_numpy() for name in ("side", "row", "label", "copies"))
        vectors = pair.column("embedding").combine_chunks()
        units, size = _unit(vectors), np.diff(vectors.offsets.to_numpy())
        lead = _project(units, directions)
        inside = np.square(lead).sum(1)
        runs = [[slice(i, i + RUN_ROWS) for i in range(*np.searchsorted(side, [s, s + 1]), RUN_ROWS)] for s in (0, 1)]
        runs = [[slice(x.start, min(x.stop, np.searchsorted(side, s + 1))) for x in part] for s, part in enumerate(runs)]
        same = not runs[1]  # a block with itself
        boxes = {x.start: (lead[x].min(0), lead[x].max(0), label[x].min(), label[x].max()) for part in runs for x in part}
        found = []
        for x in runs[0]:
            for y in runs[0] if same else runs[1]:
                (low_x, high_x, first_x, last_x), (low_y, high_y, first_y, last_y) = boxes[x.start], boxes[y.start]
                gap = np.maximum(np.maximum(low_x - high_y, low_y - high_x), 0)
                if (same and y.start < x.start) or first_x > last_y or first_y > last_x or gap @ gap > eps * eps + 1e-9:
                    continue
                near = inside[x, None] + inside[y] - 2 * lead[x] @ lead[y].T <= eps * eps + 1e-9
                i, j = np.nonzero(near & (label[x, None] == label[y]) & (size[x, None] == size[y]))
                linked = np.zeros(near.shape, bool)
                linked[i, j] = np.einsum("ij,ij->i", units[x][i], units[y][j]) >= similarity
                if x == y:
                    np.fill_diagonal(linked, False)
                some_x, some_y = linked.any(1), linked.any(0)
                linked = linked[some_x][:, some_y]
                if linked.size:
                    of_x, of_y = groups(linked, row[x][some_x], row[y][some_y])
                    found.append((row[x][some_x], linked @ copies[y][some_y], of_x))
                    if x != y:
                        found.append((row[y][some_y], copies[x][some_x] @ linked, of_y))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(columns, names=["row", "links", "other"])

    return compare


def near_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """vec_id, n_links, component_id, kept: one row per row of ``vectors`` (vec_id, embedding, label).

    Two vectors are linked if their labels are equal and not null, they have
    as many components, and their cosine is at least ``similarity``. n_links
    counts the others linked directly, component_id is the smallest vec_id
    reachable, and kept marks the vector that stands for its component. A
    vector that is null, empty or all zero, or that holds a null or non-finite
    component, links with nothing, and so does one with a null label. Rows that
    repeat an id are linked like others. Other columns are ignored.
    """
    eps = math.sqrt(2 - 2 * similarity)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    key = F.when(usable, F.struct(F.xxhash64("embedding").alias("h"), F.crc32(F.to_json(F.struct("embedding"))).alias("c")))
    marked = vectors.select("vec_id", "embedding", F.col("label").cast("long").alias("label"), key.alias("key"))

    # Equal vectors are compared once.
    distinct = marked.where(F.col("key").isNotNull()).groupBy("label", "key").agg(
        F.first("embedding").alias("embedding"), F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id")
    )
    distinct = stored(distinct)
    directions = principal_dimensions(distinct, distinct.count())
    rows = stored(_blocks(distinct, eps, directions))
    boxes = {f"{side}{d}": pick(F.get("at", F.lit(d))) for d in range(LEADING) for side, pick in (("low", F.min), ("high", F.max))}
    leaves = stored(
        rows.groupBy("block").agg(
            F.min("label").alias("label_low"),
            F.max("label").alias("label_high"),
            *(F.coalesce(box, F.lit(0.0)).alias(name) for name, box in boxes.items()),
        )
    )
    pairs = _near_intervals(leaves, eps)
    sides = F.array_distinct(F.array(F.struct(F.lit(0).alias("side"), F.col("a").alias("block")), F.struct((F.col("a") != F.col("b")).cast("int").alias("side"), F.col("b").alias("block"))))
    held = pairs.select("a", "b", F.inline(sides)).join(rows.select("block", "row", "label", "copies", "embedding"), "block")
    links = stored(held.drop("block").groupBy("a", "b").applyInArrow(_compare(similarity, eps, directions), _LINKS))

    counts = links.groupBy("row").agg(F.sum("links").alias("links"))
    roots = connected_components(links, "row", "other").withColumnRenamed("node", "row")
    groups = rows.select("label", "key", "row", "copies", "first_id").join(counts, "row", "left").join(roots, "row", "left")
    groups = stored(groups.withColumn("root", F.coalesce("component", "row")))
    smallest = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    named = stored(groups.join(smallest, "root").select("label", "key", n_links.alias("n_links"), "component_id"))
    found = marked.select("vec_id", "label", "key").join(named, ["label", "key"], "left")
    component = F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return found.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )


def run_near_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Links and components of all embeddings with equal labels and a cosine of 0.93 or more."""
    return near_vectors(spark.read.parquet(f"{source}/embeddings.parquet"))
