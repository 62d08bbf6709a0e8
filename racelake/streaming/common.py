"""Shared pieces of the streaming jobs: sources, triggers and checkpoints.

Deliveries land as Parquet files; a stream reads a landing folder (or a
glob) with the declared raw schema, so new files are picked up as they
arrive. Every query keeps its progress in a checkpoint folder under the lake,
and every micro-batch is stored under its own number, so a restarted query neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from racelake.sources import schemas
from racelake.sources.lake import Lake
from racelake.sources.processed import to_processed


def landing(root: str, dataset: str) -> str:
    """Files of one dataset under a delivery root: ``<root>/<dataset>.parquet``,
    a single file or a folder of files, as a glob a file stream accepts."""
    return f"{root.rstrip('/')}/{{{dataset}.parquet}}"


def read_stream(spark: SparkSession, path: str, dataset: str, max_files: int | None = None) -> DataFrame:
    """A raw dataset as a stream, in its processed shape (results keep file_date)."""
    reader = spark.readStream.schema(schemas.RAW[dataset])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    raw = reader.parquet(path)
    keep = ("file_date",) if dataset == "results" else ()
    return to_processed(dataset, raw, keep=keep)


def checkpoint_path(lake: Lake, query: str) -> str:
    return f"{lake.root.rstrip('/')}/_checkpoints/{query}"


def batch_name(epoch: int) -> str:
    """The name under which a micro-batch is stored; a replayed one has the same.

    The numbers come from the checkpoint, so start a table anew together with
    its checkpoint, never one of them alone.
    """
    return f"{epoch:012d}"


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str, every: str | None = None) -> None:
    """Start a stream with its checkpoint.

    By default it processes everything available now and stops (a scheduled
    catch-up run). With ``every`` (e.g. ``"1 minute"``) it keeps running on a
    processing-time trigger and returns at once; the query is named
    ``<lake folder>-<job>`` and can be found in ``spark.streams.active``. Either
    way, progress lives in the checkpoint, so a restart resumes where the
    last run stopped.
    """
    parts = checkpoint.rstrip("/").split("/")
    name = f"{parts[-3]}-{parts[-1]}"
    writer = writer.option("checkpointLocation", checkpoint).queryName(name)
    if every:
        writer.trigger(processingTime=every).start()
        return
    writer.trigger(availableNow=True).start().awaitTermination()
