"""Reads the processed tables of a lake, and keeps the log of its results loads.

Results are stored in one of three layouts, told apart by their folders:

* ``file_date=<date>``: every delivery beside the others. Readers get, for each
  race, the rows of its latest delivery that has not been withdrawn.
* ``race_id=<id>``: each race once, replaced by every load that holds it.
* ``load_id=<date>_<n>/race_id=<id>``: all rows of all loads, as delivered.

The load log is a folder of empty marker files, ``<date>.<n>.<event>``: the n-th
event of a delivery date. An event is the mode of a load whose write has
committed, or ``withdrawn``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racelake.operators.current import latest_per_key
from racelake.sources.deliveries import RAW_FORMATS
from racelake.sources.lake import Lake, list_names, touch
from racelake.sources.processed import processed_columns

LINEAGE_DATED = ["ingestion_date", "data_source", "file_date"]
LINEAGE_UNDATED = ["ingestion_date", "data_source"]
#: Types of columns that can come from folder names, where Spark would guess them.
FOLDER_TYPES = {"race_year": "int", "race_id": "bigint", "file_date": "string"}
LOAD_LOG = "_results_load_log"
WITHDRAWN = "withdrawn"


def is_dated(dataset: str) -> bool:
    return RAW_FORMATS[dataset].dated


def processed_order(dataset: str) -> list[str]:
    """Column order of a processed table, lineage last."""
    return processed_columns(dataset) + (LINEAGE_DATED if is_dated(dataset) else LINEAGE_UNDATED)


def read_processed(spark: SparkSession, lake: Lake, dataset: str) -> DataFrame:
    """A processed table in its declared column order; results as they are after all loads."""
    if dataset == "results" and _by_delivery(spark, lake):
        return latest_per_key(delivered_results(spark, lake), "race_id", "file_date", distinct=False, keep_null_key=True)
    return _in_order(spark.read.parquet(lake.processed(dataset)), dataset)


def _in_order(df: DataFrame, dataset: str) -> DataFrame:
    """Columns from folder names come last and with guessed types, so they are put back in place and cast."""
    return df.select(*(F.col(c).cast(FOLDER_TYPES[c]).alias(c) if c in FOLDER_TYPES else c for c in processed_order(dataset)))


def _by_delivery(spark: SparkSession, lake: Lake) -> bool:
    return any(name.startswith("file_date=") for name in list_names(spark, lake.processed("results")))


def delivered_results(spark: SparkSession, lake: Lake) -> DataFrame:
    """All stored rows of the deliveries that have not been withdrawn, superseded ones included."""
    rows = _in_order(spark.read.parquet(lake.processed("results")), "results")
    gone = withdrawn_dates(spark, lake)
    return rows.where(~F.col("file_date").isin(gone)) if gone else rows


def load_events(spark: SparkSession, lake: Lake) -> dict[str, list[str]]:
    """The logged events of each delivery date, in order."""
    found = sorted((name.rsplit(".", 2) for name in list_names(spark, lake.processed(LOAD_LOG))), key=lambda e: (e[0], int(e[1])))
    events: dict[str, list[str]] = {}
    for date, _, event in found:
        events.setdefault(date, []).append(event)
    return events


def withdrawn_dates(spark: SparkSession, lake: Lake) -> list[str]:
    """Deliveries that were taken back and not loaded again since."""
    return [date for date, events in load_events(spark, lake).items() if events[-1] == WITHDRAWN]


def log_event(spark: SparkSession, lake: Lake, dates: list[str], event: str) -> None:
    """Add an event to the log of each date. A marker is a file-system call, not a Spark job."""
    earlier = load_events(spark, lake)
    for date in dates:
        touch(spark, f"{lake.processed(LOAD_LOG)}/{date}.{len(earlier.get(date, []))}.{event}")


def register_tables(spark: SparkSession, lake: Lake, database: str) -> None:
    """Name all stored tables ``database.table`` in the session's catalog.

    Where deliveries are stored side by side, ``results`` is a view of the rows
    in force at this time, over the table ``results_delivered``.
    """
    lake.register_all(spark, database, {"results": "results_delivered"} if _by_delivery(spark, lake) else {})
    if _by_delivery(spark, lake):
        gone = withdrawn_dates(spark, lake)
        kept = f"WHERE file_date NOT IN ({', '.join(repr(d) for d in gone)})" if gone else ""
        columns = ", ".join(f"CAST({c} AS {FOLDER_TYPES[c]}) AS {c}" if c in FOLDER_TYPES else c for c in processed_order("results"))
        spark.sql(f"""
            CREATE OR REPLACE VIEW {database}.results AS
            SELECT {columns}
            FROM (SELECT *, max(file_date) OVER (PARTITION BY race_id) AS latest FROM {database}.results_delivered {kept})
            WHERE file_date = latest""")
