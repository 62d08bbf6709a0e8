"""Loaders: raw deliveries into the processed layer of a lake.

Every loader reads one dataset with its declared schema, maps it to the
processed shape, stamps lineage (load time, source label and, for dated
deliveries, the batch date) and writes it. Seven datasets are reference data
replaced whole on each run (races partitioned by season). Results arrive in
weekly batches, which are loaded either

* appended as delivered (``mode="append"``): a batch loaded twice doubles, or
* replace-by-race (``mode="replace"``): each batch replaces exactly the race
  partitions it contains, so reloading any batch changes nothing. Several
  pending batches replace their races in one write, or
* side by side (``mode="merge"``): each batch is a partition of its own, and
  readers take the latest batch of each race. The rows are the same as with
  ``replace``, but a small batch never rewrites stored files, and a delivery can
  be withdrawn again. The delivery pipeline uses this layout.

A batch is logged next to the results table after its write has committed. A
restarted load skips logged batches and redoes the unlogged ones, whose
writes replace all that a cut-off one left behind, in every mode. How the tables
are laid out and read is described in ``sources.stored``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racelake.functions.columns import stamp_lineage
from racelake.operators.current import latest_per_key
from racelake.operators.partitions import run_together
from racelake.plans.model import RACE_DATE_SQL
from racelake.sources import schemas
from racelake.sources.deliveries import Deliveries
from racelake.sources.lake import Lake, overwrite, replace_partitions, stored
from racelake.sources.processed import to_processed
from racelake.sources.stored import is_dated, load_events, log_event, processed_order, read_processed

# Processed tables that are partitioned. Results loaded side by side are partitioned by delivery instead.
PARTITION_KEYS = {"races": ["race_year"], "results": ["race_id"]}

#: Results rows that one task writes. Each race gets a folder, and creating those takes the time, not the bytes.
ROWS_PER_WRITER = 2_000
BATCHES_AT_ONCE = 8

DEFAULT_SOURCE = "archive"
DEFAULT_FILE_DATE = "2021-03-21"


def prepare(dataset: str, raw: DataFrame, data_source: str, file_date: str | None) -> DataFrame:
    """Processed shape plus lineage, in the processed column order.

    Results rows carry their own batch date (``file_date``), so several
    batches can be prepared at once.
    """
    if dataset == "results":
        stamped = stamp_lineage(to_processed(dataset, raw, keep=("file_date",)), data_source)
    else:
        stamped = stamp_lineage(to_processed(dataset, raw), data_source, file_date if is_dated(dataset) else None)
    return stamped.select(*processed_order(dataset))


def load_dataset(
    deliveries: Deliveries,
    lake: Lake,
    dataset: str,
    data_source: str = DEFAULT_SOURCE,
    file_date: str = DEFAULT_FILE_DATE,
) -> None:
    """Replace one reference dataset (anything but results) in the processed layer."""
    if dataset == "results":
        raise ValueError("results are loaded per batch with load_results_batch")
    raw = deliveries.read(dataset, file_date if is_dated(dataset) else None)
    overwrite(prepare(dataset, raw, data_source, file_date), lake.processed(dataset), PARTITION_KEYS.get(dataset))


def load_results_batch(
    deliveries: Deliveries,
    lake: Lake,
    file_date: str,
    mode: str = "replace",
    data_source: str = DEFAULT_SOURCE,
    raw_batch: DataFrame | None = None,
) -> None:
    """Load the results batch of one delivery date and log it as complete.

    ``raw_batch`` gives the batch's raw rows when they were staged elsewhere;
    by default they are read from the deliveries.
    """
    raw = raw_batch if raw_batch is not None else deliveries.results(file_date)
    batch = prepare("results", raw, data_source, file_date)
    if mode == "replace":
        batch = _without_superseded(deliveries.spark, lake, batch, file_date)
    _store_batch(deliveries.spark, lake, file_date, mode, batch)


def _store_batch(spark: SparkSession, lake: Lake, file_date: str, mode: str, batch: DataFrame, tasks: int | None = None) -> None:
    """Write one prepared batch the way ``mode`` says, then log it."""
    path = lake.processed("results")
    if mode == "append":
        # A load that was cut off before its log entry finds the same number of entries and replaces its own folder.
        load_id = f"{file_date}_{len(load_events(spark, lake).get(file_date, []))}"
        overwrite(batch, f"{path}/load_id={load_id}", PARTITION_KEYS["results"], tasks)
    elif mode == "replace":
        replace_partitions(batch, path, PARTITION_KEYS["results"], tasks)
    elif mode == "merge":
        replace_partitions(batch, path, ["file_date"])
    else:
        raise ValueError(f"unknown results load mode {mode!r}")
    log_event(spark, lake, [file_date], mode)


def _without_superseded(spark: SparkSession, lake: Lake, batch: DataFrame, oldest: str) -> DataFrame:
    """The rows of ``batch`` (delivered from ``oldest`` on) whose race is not stored from a later delivery.

    Makes loads safe in any order: an old delivery loaded again, or late,
    leaves later corrections in place. Without a later load there is nothing
    to compare.
    """
    if all(date <= oldest for date in loaded_batches(spark, lake)):
        return batch
    kept = spark.read.schema(batch.schema).parquet(lake.processed("results")).groupBy("race_id").agg(F.max("file_date").alias("__kept"))
    kept = stored(kept).withColumnRenamed("race_id", "__race")
    later = batch["race_id"].eqNullSafe(kept["__race"]) & (kept["__kept"] > batch["file_date"])
    return batch.join(kept, later, "left_anti")


def loaded_batches(spark: SparkSession, lake: Lake) -> set[str]:
    """Delivery dates whose results load has committed, also if they were withdrawn since."""
    return set(load_events(spark, lake))


def load_results(
    deliveries: Deliveries,
    lake: Lake,
    mode: str = "replace",
    data_source: str = DEFAULT_SOURCE,
    dates: list[str] | None = None,
) -> list[str]:
    """Load every results batch not yet logged, oldest first; returns the dates loaded.

    Logged batches are skipped and an interrupted batch is redone, which is safe
    after a stop at any point. Appended batches are written side by side: small
    ones would otherwise leave most of a cluster idle. Batches that replace races
    share one write.
    """
    done = loaded_batches(deliveries.spark, lake)
    pending = sorted(d for d in (dates if dates is not None else deliveries.batch_dates()) if d not in done)
    if mode == "replace":
        _replace_races(deliveries, lake, pending, data_source)
        return pending
    if len(pending) < 2:
        for file_date in pending:
            load_results_batch(deliveries, lake, file_date, mode, data_source)
        return pending
    staged = stage_batches(deliveries, pending)
    rows = {row.file_date: row["count"] for row in staged.groupBy("file_date").count().collect()}

    def load(file_date: str) -> None:
        batch = prepare("results", staged.where(F.col("file_date") == F.lit(file_date)), data_source, file_date)
        _store_batch(deliveries.spark, lake, file_date, mode, batch, tasks=1 + rows.get(file_date, 0) // ROWS_PER_WRITER)

    run_together([partial(load, file_date) for file_date in pending], at_once=BATCHES_AT_ONCE)
    return pending


def _replace_races(deliveries: Deliveries, lake: Lake, dates: list[str], data_source: str) -> None:
    """Replace the races that the deliveries of ``dates`` (oldest first) hold, in one write, then log these dates.

    A race gets the rows of the latest delivery that holds it, as if the dates
    were loaded one by one. A write per date would cost a job for a few races
    each, and write corrected races again. A cut-off run is redone whole.
    """
    if not dates:
        return
    delivered = deliveries.results_batches(dates)
    latest = latest_per_key(delivered, "raceId", "file_date", distinct=False, keep_null_key=True)
    batch = _without_superseded(deliveries.spark, lake, prepare("results", latest, data_source, None), dates[0])
    replace_partitions(batch, lake.processed("results"), PARTITION_KEYS["results"], tasks=1 + delivered.count() // ROWS_PER_WRITER)
    log_event(deliveries.spark, lake, dates, "replace")


def stage_batches(deliveries: Deliveries, dates: list[str]) -> DataFrame:
    """The raw results rows of ``dates``, copied to scratch storage with a folder per delivery.

    Each batch read then prunes to its own folder: a replay of N batches reads
    the deliveries once, not N times.
    """
    staged = Lake.scratch(deliveries.spark, "results-by-delivery").processed("results")
    overwrite(deliveries.results_batches(dates), staged, ["file_date"])
    return deliveries.spark.read.schema(schemas.RESULTS).parquet(staged)


def load_results_backlog(
    deliveries: Deliveries, lake: Lake, dates: list[str], data_source: str = DEFAULT_SOURCE
) -> list[str]:
    """Load several unlogged batches side by side in one write; returns their dates.

    A catch-up of N weekly deliveries is one job instead of N. A cut-off run is
    redone whole, because no date is logged before the single commit.
    """
    done = loaded_batches(deliveries.spark, lake)
    pending = sorted(d for d in dates if d not in done)
    if pending:
        store_deliveries(deliveries.spark, lake, prepare("results", deliveries.results_batches(pending), data_source, None), pending)
    return pending


def store_deliveries(spark: SparkSession, lake: Lake, rows: DataFrame, dates: list[str]) -> None:
    """Make prepared rows the stored rows of their deliveries and log these as loaded."""
    replace_partitions(rows, lake.processed("results"), ["file_date"])
    log_event(spark, lake, dates, "merge")


def results_per_race(results: DataFrame) -> DataFrame:
    """Load audit: result rows per race, highest race id first, NULL last."""
    return (
        results.groupBy("race_id")
        .agg(F.count(F.lit(1)).alias("result_count"))
        .orderBy(F.desc_nulls_last("race_id"))
    )


# Jobs over a delivery folder. Each loads into a new lake unless one is given.


def _load_one(spark: SparkSession, source: str, dataset: str, lake: Lake | None, **params) -> DataFrame:
    lake = lake or Lake.scratch(spark, dataset)
    load_dataset(Deliveries(spark, source), lake, dataset, **params)
    return read_processed(spark, lake, dataset)


def run_ingest_circuits(
    spark: SparkSession, source: str, data_source: str = DEFAULT_SOURCE, file_date: str = DEFAULT_FILE_DATE, lake: Lake | None = None
) -> DataFrame:
    return _load_one(spark, source, "circuits", lake, data_source=data_source, file_date=file_date)


def run_ingest_races(
    spark: SparkSession, source: str, data_source: str = DEFAULT_SOURCE, file_date: str = DEFAULT_FILE_DATE, lake: Lake | None = None
) -> DataFrame:
    return _load_one(spark, source, "races", lake, data_source=data_source, file_date=file_date)


def run_ingest_constructors(
    spark: SparkSession, source: str, data_source: str = DEFAULT_SOURCE, file_date: str = DEFAULT_FILE_DATE, lake: Lake | None = None
) -> DataFrame:
    return _load_one(spark, source, "constructors", lake, data_source=data_source, file_date=file_date)


def run_ingest_drivers(
    spark: SparkSession, source: str, data_source: str = DEFAULT_SOURCE, file_date: str = DEFAULT_FILE_DATE, lake: Lake | None = None
) -> DataFrame:
    return _load_one(spark, source, "drivers", lake, data_source=data_source, file_date=file_date)


def run_ingest_pit_stops(spark: SparkSession, source: str, data_source: str = DEFAULT_SOURCE, lake: Lake | None = None) -> DataFrame:
    return _load_one(spark, source, "pit_stops", lake, data_source=data_source)


def run_ingest_lap_times(spark: SparkSession, source: str, data_source: str = DEFAULT_SOURCE, lake: Lake | None = None) -> DataFrame:
    return _load_one(spark, source, "lap_times", lake, data_source=data_source)


def run_ingest_qualifying(spark: SparkSession, source: str, data_source: str = DEFAULT_SOURCE, lake: Lake | None = None) -> DataFrame:
    return _load_one(spark, source, "qualifying", lake, data_source=data_source)


def run_ingest_results_append(spark: SparkSession, source: str, data_source: str = DEFAULT_SOURCE, lake: Lake | None = None) -> DataFrame:
    """Every batch appended in date order, as delivered."""
    lake = lake or Lake.scratch(spark, "results-append")
    load_results(Deliveries(spark, source), lake, "append", data_source)
    return read_processed(spark, lake, "results")


def run_ingest_results_replace_races(
    spark: SparkSession, source: str, data_source: str = DEFAULT_SOURCE, lake: Lake | None = None
) -> DataFrame:
    """Every batch loaded; a race keeps the rows of the latest batch that holds it."""
    lake = lake or Lake.scratch(spark, "results-replace")
    load_results(Deliveries(spark, source), lake, "replace", data_source)
    return read_processed(spark, lake, "results")


def run_results_per_race(spark: SparkSession, source: str, lake: Lake | None = None) -> DataFrame:
    """Rows per race of the results that ``lake`` holds, which shows what a load left behind.

    Without a lake the delivered rows are counted; those are what an appending
    load stores.
    """
    if lake:
        return results_per_race(read_processed(spark, lake, "results"))
    raw = Deliveries(spark, source).results()
    return results_per_race(raw.select(F.col("raceId").alias("race_id")))


# Reference SQL (DuckDB, over the raw tables registered under their names).
# ingestion_date is the load time and cannot be stated; it is compared apart.

_LINEAGE_SQL = "current_timestamp AS ingestion_date, 'archive' AS data_source"

INGEST_CIRCUITS_SQL = f"""
SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country,
       lat AS latitude, lng AS longitude, alt AS altitude,
       {_LINEAGE_SQL}, '2021-03-21' AS file_date
FROM circuits
"""

INGEST_RACES_SQL = f"""
SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name,
       {RACE_DATE_SQL} AS race_timestamp,
       {_LINEAGE_SQL}, '2021-03-21' AS file_date
FROM races r
"""

INGEST_CONSTRUCTORS_SQL = f"""
SELECT constructorId AS constructor_id, constructorRef AS constructor_ref, name, nationality,
       {_LINEAGE_SQL}, '2021-03-21' AS file_date
FROM constructors
"""

INGEST_DRIVERS_SQL = f"""
SELECT driverId AS driver_id, driverRef AS driver_ref,
       name.forename || ' ' || name.surname AS name,
       nationality, code, dob, number,
       {_LINEAGE_SQL}, '2021-03-21' AS file_date
FROM drivers
"""

INGEST_PIT_STOPS_SQL = f"""
SELECT raceId AS race_id, stop, driverId AS driver_id, lap, time, duration, milliseconds,
       {_LINEAGE_SQL}
FROM pit_stops
"""

INGEST_LAP_TIMES_SQL = f"""
SELECT raceId AS race_id, position, driverId AS driver_id, lap, time, milliseconds,
       {_LINEAGE_SQL}
FROM lap_times
"""

INGEST_QUALIFYING_SQL = f"""
SELECT raceId AS race_id, qualifyId AS qualify_id, driverId AS driver_id,
       constructorId AS constructor_id, number, position, q2, q3, q1,
       {_LINEAGE_SQL}
FROM qualifying
"""

_PROCESSED_RESULTS_SQL = f"""
constructorId AS constructor_id, driverId AS driver_id, fastestLap AS fastest_lap,
fastestLapSpeed AS fastest_lap_speed, fastestLapTime AS fastest_lap_time, grid, laps,
milliseconds, number, points, position, positionOrder AS position_order,
positionText AS position_text, raceId AS race_id, rank, resultId AS result_id, time,
{_LINEAGE_SQL}, file_date
"""

INGEST_RESULTS_APPEND_SQL = f"SELECT {_PROCESSED_RESULTS_SQL} FROM results"

INGEST_RESULTS_REPLACE_RACES_SQL = f"""
SELECT {_PROCESSED_RESULTS_SQL}
FROM (SELECT *, max(file_date) OVER (PARTITION BY raceId) AS latest_file_date FROM results)
WHERE file_date = latest_file_date
"""

RESULTS_PER_RACE_SQL = """
SELECT raceId AS race_id, count(*) AS result_count
FROM results
GROUP BY raceId
ORDER BY race_id DESC NULLS LAST
"""
