"""Keyed tables that grow by small batches and never rewrite stored rows for them.

Each batch is written beside the rows that are already there, and readers pick
the valid rows of every key:

    <path>/generation=0/batch=<name>/bucket=<n>/part-....parquet

A batch counts once its write has committed (Spark's ``_SUCCESS`` marker), and writing it again under the same
name replaces it, so a repeated or cut-off batch neither doubles nor loses rows.
After ``COMPACT_AFTER`` batches the valid rows are written together as the start
of the next generation, which keeps the number of files bounded. Folders of
earlier generations are no longer read and can be removed by the storage's
lifecycle rules. A table has one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from racelake.operators.current import latest_per_key
from racelake.sources.lake import list_names, path_exists

BUCKETS = 64
COMPACT_AFTER = 32
#: Name of the batch that opens a generation. It sorts before names that begin with a digit or letter.
_MERGED = "-"


@dataclass(frozen=True)
class BatchTable:
    """A table at ``path``; ``valid`` picks its rows from all that were written, given with their ``batch``."""

    path: str
    schema: StructType
    key: str
    valid: Callable[[DataFrame], DataFrame]

    def add(self, rows: DataFrame, batch: str) -> None:
        """Write ``rows`` as the batch of that name."""
        generation, batches = self._live(rows.sparkSession)
        self._write(rows, generation, batch)
        if len({*batches, batch}) > COMPACT_AFTER:
            self.compact(rows.sparkSession)

    def compact(self, spark: SparkSession) -> None:
        """Start a new generation with only the valid rows."""
        self._write(self.rows(spark), self._live(spark)[0] + 1, _MERGED)

    def rows(self, spark: SparkSession, of: DataFrame | None = None, but: str | None = None) -> DataFrame:
        """The valid rows; only those of the keys in ``of``, and without the batch named ``but``, if given.

        Only the buckets that hold the keys are read. At most ``BUCKETS``
        bucket numbers reach the driver.
        """
        generation, batches = self._live(spark)
        folder = self._folder(generation)
        paths = [f"{folder}/batch={batch}" for batch in batches if batch != but]
        if not paths:
            return spark.createDataFrame([], self.schema)
        # A declared type keeps names like 2021-03-28 from turning into dates.
        stored = StructType([*self.schema.fields]).add("batch", StringType()).add("bucket", IntegerType())
        written = spark.read.schema(stored).option("basePath", folder).parquet(*paths)
        if of is not None:
            keys = of.select(self.key).distinct()
            touched = [row[0] for row in keys.select(self._bucket()).distinct().collect()]
            written = written.where(F.col("bucket").isin(touched)).join(keys, self.key, "left_semi")
        return self.valid(written.drop("bucket")).select(*self.schema.fieldNames())

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(BUCKETS)).cast("int").alias("bucket")

    def _folder(self, generation: int) -> str:
        return f"{self.path}/generation={generation}"

    def _live(self, spark: SparkSession) -> tuple[int, list[str]]:
        """The newest generation that is complete, and its committed batches."""
        numbers = sorted((int(name.split("=")[1]) for name in list_names(spark, self.path)), reverse=True)
        started = (n for n in numbers if path_exists(spark, f"{self._folder(n)}/batch={_MERGED}/_SUCCESS"))
        generation = next(started, 0)
        folder = self._folder(generation)
        names = [name for name in list_names(spark, folder) if path_exists(spark, f"{folder}/{name}/_SUCCESS")]
        return generation, sorted(name.split("=", 1)[1] for name in names)

    def _write(self, rows: DataFrame, generation: int, batch: str) -> None:
        placed = rows.select(*self.schema.fieldNames(), self._bucket()).hint("rebalance", "bucket")
        placed.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("bucket").parquet(
            f"{self._folder(generation)}/batch={batch}"
        )


def newest_batch(key: str) -> Callable[[DataFrame], DataFrame]:
    """Keeps, for each key, the rows of the last batch that holds it."""
    return lambda written: latest_per_key(written, key, "batch")
