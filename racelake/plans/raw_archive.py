"""Loads a whole archive into lasting tables that SQL reads by name, and audits every column."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racelake.operators.partitions import run_together
from racelake.plans.ingest import DEFAULT_SOURCE, PARTITION_KEYS, prepare
from racelake.sources.deliveries import RAW_FORMATS, Deliveries
from racelake.sources.lake import Lake
from racelake.sources.processed import processed_columns


def audited_columns(dataset: str) -> list[str]:
    """The delivered columns of a processed table; for results with their delivery date."""
    return processed_columns(dataset) + (["file_date"] if dataset == "results" else [])


def load_raw_archive(deliveries: Deliveries, lake: Lake, database: str, data_source: str = DEFAULT_SOURCE) -> DataFrame:
    """Replace the eight processed tables of ``lake``, name them ``database.table`` and audit them.

    All results deliveries are loaded, repeated lines included. Loading the
    same files again leaves the same rows.
    """
    spark = deliveries.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    latest = max(deliveries.batch_dates(), default=None)

    def load(dataset: str) -> None:
        rows = prepare(dataset, deliveries.read(dataset), data_source, latest)
        # A folder per race would make results millions of tiny files, and no reader here asks for single races.
        keys = [] if dataset == "results" else PARTITION_KEYS.get(dataset, [])
        writer = (rows.hint("rebalance", *keys) if keys else rows).write.mode("overwrite").partitionBy(*keys)
        writer.options(path=lake.processed(dataset), partitionOverwriteMode="static").saveAsTable(f"`{database}`.{dataset}")

    run_together([partial(load, dataset) for dataset in RAW_FORMATS])
    return column_audit({dataset: spark.table(f"`{database}`.{dataset}") for dataset in RAW_FORMATS})


def _as_text(df: DataFrame, name: str) -> Column:
    """A column as text, equal exactly where its values are."""
    kind = dict(df.dtypes)[name]
    if kind == "timestamp":
        return F.unix_micros(name).cast("string")
    return (F.col(name) + F.lit(0.0) if kind in ("float", "double") else F.col(name)).cast("string")


def column_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """dataset, column_name, row_count, filled (neither null nor empty), distinct_values (of the filled).

    Equal values are counted together before they are shuffled, so a column's
    few frequent values cost no more than rare ones. Empty tables have counts of 0.
    """

    def values(dataset: str, df: DataFrame) -> DataFrame:
        cells = [F.struct(F.lit(c).alias("column_name"), _as_text(df, c).alias("value")) for c in audited_columns(dataset)]
        return df.select(F.lit(dataset).alias("dataset"), F.inline(F.array(*cells)))

    every = reduce(DataFrame.unionByName, [values(*item) for item in tables.items()])
    filled = F.col("value") != ""
    counts = (
        every.groupBy("dataset", "column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("dataset", "column_name")
        .agg(F.sum("n").alias("row_count"), F.sum(F.when(filled, F.col("n"))).alias("filled"), F.count_if(filled).alias("distinct_values"))
    )
    columns = [(dataset, c) for dataset in tables for c in audited_columns(dataset)]
    listed = every.sparkSession.createDataFrame(columns, "dataset string, column_name string")
    return listed.join(counts, ["dataset", "column_name"], "left").na.fill(0)
