"""Where processed and presentation tables live, and how they are written.

A lake has a root folder with two layers, ``processed`` (cleaned copies of the
deliveries) and ``presentation`` (joined and aggregated tables the reports
read). Tables are Parquet folders addressed by path, so they survive the
session and any executor loss; the session catalog can be pointed at them with
``Lake.register``.

On a cluster the root must be shared storage. When no root is given the lake
is placed in a fresh folder under the session's checkpoint directory
(``spark.checkpoint.dir``), which a cluster sets to shared storage.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PROCESSED = "processed"
PRESENTATION = "presentation"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``).

    A cluster sets it to shared storage. A session without one gets a folder
    in its warehouse (``spark.sql.warehouse.dir``), which the driver and all
    executors reach as well.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(
            spark.conf.get("spark.checkpoint.dir", None)
            or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
        )
    return sc.getCheckpointDir().rstrip("/")


def stored(df: DataFrame, **options: str) -> DataFrame:
    """``df`` written once as Parquet under the checkpoint folder and read back.

    Cuts the lineage in shared storage, so a lost executor costs no earlier
    work, and gives later plans the true size of the rows.
    """
    path = f"{checkpoint_root(df.sparkSession)}/racelake-stored-{uuid.uuid4().hex}"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Lake:
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession, label: str = "lake") -> "Lake":
        """A new, empty lake under the session's checkpoint folder."""
        return cls(f"{checkpoint_root(spark)}/racelake-{label}-{uuid.uuid4().hex[:12]}")

    def path(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    def processed(self, table: str) -> str:
        return self.path(PROCESSED, table)

    def presentation(self, table: str) -> str:
        return self.path(PRESENTATION, table)

    def read(self, spark: SparkSession, layer: str, table: str) -> DataFrame:
        return spark.read.parquet(self.path(layer, table))

    def exists(self, spark: SparkSession, layer: str, table: str) -> bool:
        return path_exists(spark, self.path(layer, table))

    def register(self, spark: SparkSession, layer: str, table: str, database: str, name: str | None = None) -> None:
        """Expose a stored table to SQL as ``database.table`` (an external table), or under another name."""
        name = f"{database}.{name or table}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=self.path(layer, table), source="parquet")
        if any(column.isPartition for column in spark.catalog.listColumns(name)):
            spark.catalog.recoverPartitions(name)

    def register_all(self, spark: SparkSession, database: str, names: dict[str, str] | None = None) -> None:
        """Expose every stored table of both layers to SQL as ``database.table``, some of them under other ``names``."""
        for layer in (PROCESSED, PRESENTATION):
            for table in list_names(spark, f"{self.root.rstrip('/')}/{layer}"):
                if not table.startswith("_"):
                    self.register(spark, layer, table, database, (names or {}).get(table))


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs_path(spark, path)
    return fs.exists(hpath)


def _fs_path(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (parents included) on the lake's file system."""
    hpath, fs = _fs_path(spark, path)
    fs.create(hpath, True).close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    hpath, fs = _fs_path(spark, folder)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def _arranged(df: DataFrame, partition_by: list[str], tasks: int | None) -> DataFrame:
    """Rows of one partition together, in tasks of even size or in a given number of them.

    Tasks of even size suit large partitions. Many tiny ones make few bytes but
    many files, so their writer says how many ``tasks`` share them.
    """
    return df.repartition(tasks, *partition_by) if tasks else df.hint("rebalance", *partition_by)


def overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None, tasks: int | None = None) -> None:
    """Replace a whole table. Partitions absent from ``df`` disappear, even in
    a session whose default partition overwrite mode is dynamic."""
    if partition_by:
        df = _arranged(df, partition_by, tasks)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Add rows to a table, creating it on first use; nothing is deduplicated."""
    if partition_by:
        df.hint("rebalance", *partition_by).write.mode("append").format("parquet").partitionBy(
            *partition_by
        ).save(path)
    else:
        df.write.mode("append").format("parquet").save(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str], tasks: int | None = None) -> None:
    """Replace only the partitions present in ``df``; all others stay intact.

    Spark stages the new partitions and swaps each one in on commit, so a
    retried or repeated write leaves exactly the rows of ``df`` in them.
    """
    (
        _arranged(df, partition_by, tasks)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .format("parquet")
        .partitionBy(*partition_by)
        .save(path)
    )


def write_csv_report(df: DataFrame, path: str) -> None:
    """Write a report as CSV with a header line, one file, rows in ``df`` order.

    Reports are small aggregates (one row per leader and season), so a single
    output file is what the charting tools outside the cluster expect.
    """
    df.coalesce(1).write.mode("overwrite").options(
        header="true", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false"
    ).csv(path)
