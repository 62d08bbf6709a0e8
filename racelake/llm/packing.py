"""Packs documents into fixed-length training sequences with a steady mix of sources.

Each source is a queue of tokens. In every round of the deficit round-robin a
queue earns credit in proportion to its target share and, when it has enough,
sends a slice of ``SLICE`` tokens; credit left over carries to later windows.
A queue's k-th slice is thus due at a time that follows from k and its share
alone, so sorting the slices by due time gives the order of service at any
scale, across all windows and partitions. Slices divide a sequence evenly.
Every partition of the input cuts its share of a queue by itself. The unfinished
slices at their ends are joined into full ones, which are served like all others.
That leaves at most one unfinished slice per queue to be packed last, cut where a
sequence is full, so only the last sequence needs padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from racelake.llm.tokens import ID_BYTES, encoder, tokenizer_json
from racelake.llm.numbering import numbered, with_running_totals
from racelake.sources.lake import stored

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE = 2048
SLICE = 256
#: Stands for the partition of slices that were joined from several partitions' ends.
_JOINED = -1

_PIECES = (
    "part int, queue string, slice long, in_slice long, doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary"
)
_NAMES = [field.split(" ")[0] for field in _PIECES.split(", ")]
_KINDS = [pa.int32(), pa.string(), *[pa.int64()] * 7, pa.binary()]


def _pieces(docs: DataFrame, tokenizer: str, end_id: int, keep_ids: bool) -> DataFrame:
    """All documents in pieces, none of which crosses a slice of its part's queue.

    Pieces of unfinished slices have no slice number and always keep their ids.
    """
    end = end_id.to_bytes(ID_BYTES, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, finished, part = encoder(tokenizer).ids, [], None
        slices: dict[str, int] = {}
        open_pieces: dict[str, list[tuple]] = {}  # of each queue's current slice
        filled: dict[str, int] = {}

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _KINDS, strict=True)], names=_NAMES)

        for batch in batches:
            for part, queue, doc_id, text in (row for at in range(0, batch.num_rows, 100) for row in _rows(batch.slice(at, 100))):
                data, start = ids(text) + end, 0
                tokens = len(data) // ID_BYTES
                while start < tokens:
                    inside = filled.get(queue, 0)
                    length = min(tokens - start, SLICE - inside)
                    piece = data[start * ID_BYTES : (start + length) * ID_BYTES]
                    held = open_pieces.setdefault(queue, [])
                    held.append((part, queue, None, inside, doc_id, start, length, zlib.crc32(piece), tokens, piece))
                    filled[queue] = (inside + length) % SLICE
                    start += length
                    if not filled[queue]:
                        number = slices[queue] = slices.get(queue, -1) + 1
                        finished += [(*p[:2], number, *p[3:9], p[9] if keep_ids else None) for p in held]
                        held.clear()
                if len(finished) > 5_000:
                    yield batch_of(finished)
                    finished = []
        if finished := finished + [p for held in open_pieces.values() for p in held]:
            yield batch_of(finished)

    # The letter in front keeps a null source apart from an empty one.
    queue = F.coalesce(F.concat(F.lit("s"), F.col("source").cast("string")), F.lit("null"))
    rows = docs.select(F.spark_partition_id().alias("part"), queue.alias("queue"), F.col("doc_id").cast("long"), "text")
    return stored(rows.mapInArrow(cut, _PIECES), compression="zstd")


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _cut(placed: DataFrame, every: int) -> DataFrame:
    """Pieces with their ``place`` in a stream, cut wherever ``every`` divides the place."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for *kept, start, length, _, tokens, ids, place in _rows(batch):
                done = 0
                while done < length:
                    size = min(length - done, every - (place + done) % every)
                    piece = ids[done * ID_BYTES : (done + size) * ID_BYTES]
                    rows.append((*kept, start + done, size, zlib.crc32(piece), tokens, piece, place + done))
                    done += size
            if rows:
                columns = zip(zip(*rows, strict=True), [*_KINDS, pa.int64()], strict=True)
                yield pa.record_batch([pa.array(c, t) for c, t in columns], names=[*_NAMES, "place"])

    return placed.select(*_NAMES, "place").mapInArrow(cut, f"{_PIECES}, place long")


def _by_part(pieces: DataFrame) -> DataFrame:
    """Per queue and part: the queue's weight, and its finished slices and unfinished tokens, before the part and in all."""
    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("queue")
    sizes = pieces.groupBy("queue", "part").agg(
        F.sum("length").alias("tokens"),
        F.coalesce(F.max("slice") + 1, F.lit(0)).alias("slices"),
        F.sum(F.when(F.col("slice").isNull(), F.col("length")).otherwise(0)).alias("rest"),
    )
    return sizes.select(
        "queue",
        "part",
        F.sum("tokens").over(whole).cast("double").alias("weight"),
        F.coalesce(F.sum("slices").over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.sum("rest").over(earlier), F.lit(0)).alias("rest_before"),
        F.sum("slices").over(whole).alias("all_slices"),
        F.sum("rest").over(whole).alias("all_rest"),
    )


def _join_rest(rest: DataFrame, by_part: DataFrame) -> DataFrame:
    """The unfinished slices of each queue put end to end and cut into new slices; ``full`` tells the finished ones."""
    placed = rest.join(by_part.select("queue", "part", "rest_before"), ["queue", "part"])
    cut = _cut(placed.withColumn("place", F.col("rest_before") + F.col("in_slice")), SLICE)
    number = F.floor(F.col("place") / SLICE)
    joined = cut.withColumns({"part": F.lit(_JOINED), "slice": number, "in_slice": F.col("place") % SLICE}).drop("place")
    totals = by_part.select("queue", "all_rest").distinct()
    return joined.join(totals, "queue").select(*_NAMES, ((F.col("slice") + 1) * SLICE <= F.col("all_rest")).alias("full"))


def pack_documents(
    docs: DataFrame, tokenizer: str, shares: dict[str, float] | None = None, end_id: int = END_ID, keep_ids: bool = True
) -> DataFrame:
    """One row per piece: which ids of which document lie where in which sequence.

    doc_id, source, start (the document's ids before the piece), length,
    ids_crc32, ids (little-endian, 32 bits each; only with ``keep_ids``),
    doc_tokens (with the end id), sequence_id, offset.

    ``shares`` gives sources a target weight; the default is each source's
    token count, which keeps the mix equal from the first window to the last.
    Sources without a weight keep their token count. Every id is in exactly
    one piece. A null or empty text is the end id alone, null sources form a
    queue of their own, and rows with equal ids are packed each for itself. A
    very long text is cut like any other. No rows, no pieces. Columns other than
    doc_id, text and source are ignored.
    """
    pieces = _pieces(docs, tokenizer, end_id, keep_ids)
    by_part = _by_part(pieces)
    for source, share in (shares or {}).items():
        by_part = by_part.withColumn("weight", F.when(F.col("queue") == f"s{source}", F.lit(float(share))).otherwise(F.col("weight")))
    by_part = stored(by_part)
    joined = stored(_join_rest(pieces.where(F.col("slice").isNull()), by_part))
    finished = pieces.where(F.col("slice").isNotNull()).unionByName(joined.where("full").drop("full"))

    # Each finished slice has exactly one piece at its start. Joined slices follow all others of their queue.
    slices = finished.where(F.col("in_slice") == 0).select("queue", "part", "slice")
    after_all = by_part.select("queue", F.lit(_JOINED).alias("part"), F.col("all_slices").alias("before"), "weight").distinct()
    before = by_part.select("queue", "part", "before", "weight").unionByName(after_all)
    due = (F.col("before") + F.col("slice") + 0.5) / F.col("weight")
    slices = slices.join(before, ["queue", "part"]).select("queue", "part", "slice", due.alias("due"))
    served = numbered(slices, [F.col("due"), F.col("queue")], "turn").select("queue", "part", "slice", "turn")

    stream = finished.join(served, ["queue", "part", "slice"]).withColumn("place", F.col("turn") * SLICE + F.col("in_slice"))
    ends = with_running_totals(joined.where("not full"), [F.col("queue"), F.col("in_slice")], {"before": F.col("length")})
    ends = _cut(ends.withColumn("place", F.col("before") + served.count() * SLICE), SEQUENCE)
    stream = stream.select(*_NAMES, "place").unionByName(ends)
    return stream.select(
        "doc_id",
        F.when(F.col("queue") != "null", F.substring("queue", 2, 1 << 30)).alias("source"),
        "start",
        "length",
        "ids_crc32",
        *(["ids"] if keep_ids else []),
        "doc_tokens",
        F.floor(F.col("place") / SEQUENCE).alias("sequence_id"),
        (F.col("place") % SEQUENCE).alias("offset"),
    )


def run_pack_documents(spark: SparkSession, source: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, mixing sources by their token counts."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    return pack_documents(docs, tokenizer_json(tokenizer, TOKENIZER), keep_ids=False).drop("source")
