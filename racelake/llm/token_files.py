"""Tokenized corpus as compressed binary files with access to single documents.

Every document's ids are one zstandard frame. All frames share a dictionary
trained on id arrays, so short documents compress well on their own. A folder
holds

- ``dictionary``: one row with the dictionary and its SHA-256 hash;
- ``blocks``: rows in ascending ``doc_id`` order, each with up to
  ``BLOCK_DOCUMENTS`` documents: their ids, token counts, the frames joined to
  one binary, the end offset of each frame, and the dictionary's hash. Blocks
  carry their first and last id, so a reader skips all others and cuts out
  only the frames it wants.

The files are Parquet, so they can lie in any store that Spark reaches, and a
write that loses an executor is committed whole or not at all.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from racelake.llm.tokens import ID_BYTES, encoder, tokenizer_json
from racelake.sources.lake import checkpoint_root

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
#: The dictionary learns from about this many documents, at most SAMPLE_IDS consecutive ids of each.
SAMPLE_DOCUMENTS = 2_000
SAMPLE_IDS = 1_024
DICTIONARY_BYTES = 64 << 10
BLOCK_DOCUMENTS = 512
BLOCK_BYTES = 8 << 20
LEVEL = 3

_BLOCKS = (
    "part int, block int, first_id long, last_id long, block_tokens long, dictionary_sha256 string, "
    "doc_ids array<long>, n_tokens array<long>, frame_ends array<long>, frames binary"
)
_DOCUMENTS = "part int, block int, place int, doc_id long, n_tokens long, ids binary"


def train_dictionary(docs: DataFrame, tokenizer: str, rows: int) -> bytes:
    """A zstandard dictionary from a sample of id arrays; empty if the corpus is too small to train one."""
    share = min(1.0, SAMPLE_DOCUMENTS / max(rows, 1))
    drawn = docs.where(F.pmod(F.xxhash64("doc_id", F.lit("dictionary")), F.lit(1 << 20)) < share * (1 << 20))

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = encoder(tokenizer).ids
        for batch in batches:
            cut = []
            for text in batch["text"]:
                whole = ids(text.as_py())
                start = zlib.crc32(whole) % max(1, len(whole) // ID_BYTES - SAMPLE_IDS + 1) * ID_BYTES
                cut.append(whole[start : start + SAMPLE_IDS * ID_BYTES])
            yield pa.record_batch({"ids": pa.array(cut, pa.binary())})

    sample = [bytes(r.ids) for r in drawn.select("text").mapInArrow(slices, "ids binary").limit(2 * SAMPLE_DOCUMENTS).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Tokenize ``docs`` (doc_id, text) and write them to a new folder in ascending ``doc_id`` order.

    Each text is encoded whole and followed by ``end_id``; a null or empty
    text is the end id alone. Null ids come first, and rows with one id lie
    side by side. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    rows = docs.count()
    trained = train_dictionary(docs, tokenizer, rows)
    sha256 = hashlib.sha256(trained).hexdigest()
    spark.createDataFrame([(sha256, trained)], "sha256 string, dictionary binary").coalesce(1).write.parquet(f"{folder}/dictionary")

    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = encoder(tokenizer).ids
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=_dictionary(trained))
        part, number, held, size = None, 0, [], 0

        def block() -> pa.RecordBatch:
            keys, counts, frames = zip(*held, strict=True)
            known = [k for k in keys if k is not None]
            row = {
                "part": part, "block": number, "first_id": min(known, default=None), "last_id": max(known, default=None),
                "block_tokens": sum(counts), "dictionary_sha256": sha256, "doc_ids": keys, "n_tokens": counts,
                "frame_ends": list(accumulate(map(len, frames))), "frames": b"".join(frames),
            }
            return pa.RecordBatch.from_pylist([row], schema=_arrow(_BLOCKS))

        for batch in batches:
            for at in range(batch.num_rows):
                part, key, text = (batch.column(name)[at].as_py() for name in ("part", "doc_id", "text"))
                whole = ids(text) + end
                held.append((key, len(whole) // ID_BYTES, compressor.compress(whole)))
                size += len(held[-1][-1])
                if len(held) == BLOCK_DOCUMENTS or size > BLOCK_BYTES:
                    yield block()
                    number, held, size = number + 1, [], 0
        if held:
            yield block()

    # Every task holds one range of ids, so it numbers its own blocks.
    in_order = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").withColumn("part", F.spark_partition_id())
    in_order.mapInArrow(blocks, _BLOCKS).write.option("compression", "none").parquet(f"{folder}/blocks")


def _arrow(schema: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split(" ") for field in schema.split(", "))])


def read_token_files(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """part, block, place (the order in the files), doc_id, n_tokens and ids (little-endian, 32 bits each).

    With ``doc_ids``, only the blocks whose id range holds one of them are
    read, and only those documents are decompressed.
    """
    sha256, trained = spark.read.parquet(f"{folder}/dictionary").first()
    trained = bytes(trained)
    stored = spark.read.parquet(f"{folder}/blocks")
    wanted = None if doc_ids is None else set(doc_ids)
    if doc_ids is not None:
        hits = [(F.col("first_id") <= i) & (F.col("last_id") >= i) for i in sorted(wanted)]
        stored = stored.where(F.lit(False) if not hits else F.expr("false") | _any(hits))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(dict_data=_dictionary(trained))
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                if row["dictionary_sha256"] != sha256:
                    raise ValueError(f"a block of {folder} was written with another dictionary")
                spans = pairwise([0, *row["frame_ends"]])
                found = [
                    (row["part"], row["block"], place, key, n, decompressor.decompress(row["frames"][a:b]))
                    for place, (key, n, (a, b)) in enumerate(zip(row["doc_ids"], row["n_tokens"], spans, strict=True))
                    if wanted is None or key in wanted
                ]
                if found:
                    schema = _arrow(_DOCUMENTS)
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found, strict=True), schema.types, strict=True)], schema=schema)

    columns = ["part", "block", "doc_ids", "n_tokens", "frame_ends", "frames", "dictionary_sha256"]
    return stored.select(*columns).mapInArrow(decode, _DOCUMENTS)


def _any(conditions):
    first, *rest = conditions
    for condition in rest:
        first = first | condition
    return first


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, read back from the files: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [zlib.crc32(ids.as_buffer()) for ids in batch["ids"]]
            found = pa.array([len(ids.as_buffer()) // ID_BYTES for ids in batch["ids"]], pa.int64())
            yield pa.record_batch(
                {"part": batch["part"], "block": batch["block"], "place": batch["place"], "doc_id": batch["doc_id"], "n_tokens": found, "ids_crc32": pa.array(sums, pa.int64())}
            )

    docs = read_token_files(spark, folder).mapInArrow(
        checksums, "part int, block int, place int, doc_id long, n_tokens long, ids_crc32 long"
    )
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    parts = spark.read.parquet(f"{folder}/blocks").groupBy("part").agg(F.sum("block_tokens").alias("part_tokens"))
    parts = parts.select("part", F.coalesce(F.sum("part_tokens").over(earlier), F.lit(0)).alias("before_part"))
    in_part = Window.partitionBy("part").orderBy("block", "place").rowsBetween(Window.unboundedPreceding, -1)
    return (
        docs.withColumn("in_part", F.coalesce(F.sum("n_tokens").over(in_part), F.lit(0)))
        .join(parts, "part")
        .select("doc_id", (F.col("before_part") + F.col("in_part")).alias("start"), "n_tokens", "ids_crc32")
    )


def run_write_token_files(spark: SparkSession, source: str, tokenizer: str | None = None, folder: str | None = None) -> DataFrame:
    """Write all documents as token files (by default to a new folder under the checkpoint folder) and index them."""
    folder = folder or f"{checkpoint_root(spark)}/racelake-token-files-{uuid.uuid4().hex}"
    write_token_files(spark.read.parquet(f"{source}/documents.parquet"), folder, tokenizer_json(tokenizer, TOKENIZER))
    return token_index(spark, folder)
