"""Streaming jobs over results deliveries.

* ``stream_results_ingest``: every micro-batch is added to a table keyed by
  result_id (newest delivery wins). A micro-batch replayed after a failure
  replaces itself and changes nothing.
* ``stream_live_driver_standings``: every micro-batch is added to a store
  of current results keyed by race (a newer delivery of a race retracts
  its older rows; rows of the same delivery split over micro-batches add up),
  then the standings of the seasons it touched are recomputed and replaced.
* ``stream_late_results``: rows per race week counted on time or late with a
  streaming aggregation against the static calendar; updated weeks replace
  their rows in the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racelake.operators.current import latest_per_key
from racelake.plans.careers import calendar
from racelake.plans.model import DRIVER_STANDINGS_SQL, Archive, driver_standings, race_results
from racelake.plans.quality import RESULTS_UPSERT_LATEST_SQL, latest_results, upsert_shape
from racelake.sources import schemas
from racelake.sources.batches import BatchTable, newest_batch
from racelake.sources.lake import Lake, replace_partitions
from racelake.streaming.common import batch_name, checkpoint_path, landing, read_stream, run_until_caught_up

STANDINGS_COLUMNS = [
    "race_year", "driver_name", "driver_nationality", "team", "total_points", "wins", "rank",
]
LATE_AFTER_DAYS = 28
LIVE_PERIOD_START = "2021-03-15"


def ingest_upserts(spark: SparkSession, stream: DataFrame, lake: Lake, every: str | None = None) -> BatchTable:
    """Run a results stream (upsert shape) into the table of latest results."""
    target = latest_results(lake)

    def merge(batch: DataFrame, epoch: int) -> None:
        target.add(batch, batch_name(epoch))

    run_until_caught_up(stream.writeStream.foreachBatch(merge), checkpoint_path(lake, "results_ingest"), every)
    return target


def live_driver_standings(spark: SparkSession, stream: DataFrame, archive: Archive, lake: Lake, every: str | None = None) -> str:
    """Keep driver standings current while results stream in; returns the standings path."""
    store = BatchTable(
        lake.processed("current_results"), stream.schema, "race_id", lambda rows: latest_per_key(rows.drop("batch"), "race_id", "file_date")
    )
    standings = lake.presentation("driver_standings_live")
    races = archive.table("races")
    dims = (archive.table("circuits"), archive.table("drivers"), archive.table("constructors"))

    def merge(batch: DataFrame, epoch: int) -> None:
        incoming = batch.where(F.col("race_id").isNotNull())
        store.add(incoming, batch_name(epoch))
        years = races.join(incoming.select("race_id").distinct(), "race_id", "left_semi").select("race_year").distinct()
        season_races = races.join(years, "race_year", "left_semi")
        table = driver_standings(race_results(store.rows(spark, of=season_races), races, *dims))
        replace_partitions(table.checkpoint(eager=True), standings, ["race_year"])

    run_until_caught_up(stream.writeStream.foreachBatch(merge), checkpoint_path(lake, "live_standings"), every)
    return standings


def late_results_counts(stream: DataFrame, cal: DataFrame) -> DataFrame:
    """Streaming aggregate: per race week, rows delivered on time and late."""
    rows = stream.join(cal.select("race_id", "race_date"), "race_id").where(
        F.col("race_date") >= F.lit(LIVE_PERIOD_START).cast("date")
    )
    delay = F.datediff(F.to_date("file_date"), F.col("race_date"))
    return rows.groupBy(F.to_date(F.date_trunc("week", F.col("race_date"))).alias("week_start")).agg(
        F.count(F.when(delay <= LATE_AFTER_DAYS, True)).alias("on_time_rows"),
        F.count(F.when(delay > LATE_AFTER_DAYS, True)).alias("late_rows"),
    )


def late_results(spark: SparkSession, stream: DataFrame, cal: DataFrame, lake: Lake, every: str | None = None) -> BatchTable:
    counts = late_results_counts(stream, cal)
    target = BatchTable(lake.presentation("late_results"), counts.schema, "week_start", newest_batch("week_start"))

    def merge(batch: DataFrame, epoch: int) -> None:
        target.add(batch, batch_name(epoch))

    writer = counts.writeStream.outputMode("update").foreachBatch(merge)
    run_until_caught_up(writer, checkpoint_path(lake, "late_results"), every)
    return target


# Jobs over a delivery folder: stream the results deliveries to completion.


def run_stream_results_ingest(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    lake = Lake.scratch(spark, "stream-ingest")
    reader = spark.readStream.schema(schemas.RESULTS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = upsert_shape(reader.parquet(landing(source, "results")))
    return ingest_upserts(spark, stream, lake).rows(spark)


def run_stream_live_driver_standings(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    lake = Lake.scratch(spark, "stream-standings")
    stream = read_stream(spark, landing(source, "results"), "results", max_files)
    path = live_driver_standings(spark, stream, Archive(spark, source), lake)
    return spark.read.parquet(path).select(*STANDINGS_COLUMNS)


def run_stream_late_results(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    lake = Lake.scratch(spark, "stream-late")
    stream = read_stream(spark, landing(source, "results"), "results", max_files)
    return late_results(spark, stream, calendar(Archive(spark, source)), lake).rows(spark)


# Reference SQL (DuckDB, over the raw tables registered under their names):
# what each stream's target holds once all input has arrived.

STREAM_RESULTS_INGEST_SQL = RESULTS_UPSERT_LATEST_SQL

STREAM_LIVE_DRIVER_STANDINGS_SQL = DRIVER_STANDINGS_SQL

STREAM_LATE_RESULTS_SQL = """
SELECT CAST(date_trunc('week', r.date) AS DATE) AS week_start,
       count(CASE WHEN datediff('day', r.date, CAST(x.file_date AS DATE)) <= 28 THEN 1 END) AS on_time_rows,
       count(CASE WHEN datediff('day', r.date, CAST(x.file_date AS DATE)) > 28 THEN 1 END) AS late_rows
FROM results x JOIN races r ON x.raceId = r.raceId
WHERE r.date >= DATE '2021-03-15'
GROUP BY 1
"""
