"""Streaming jobs over lap timing and pit stops.

* ``lap_leader``: each micro-batch adds the leaders on its last lap of every
  race, and readers take those of the last lap over all batches. No streaming
  state is kept, so finished races cost nothing.
* ``race_progress``: each micro-batch adds its distinct (race, driver, lap)
  rows to a keyed store, then the touched races' counts are recomputed from
  the store, so resent rows count once whatever micro-batch they arrive in.
* ``pit_stop_alerts``: each micro-batch adds its long stops that no earlier one
  has reported, so each alert is emitted once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from racelake.plans.pits import LONG_STOP_MS
from racelake.sources.batches import BatchTable, newest_batch
from racelake.sources.lake import Lake
from racelake.streaming.common import batch_name, checkpoint_path, landing, read_stream, run_until_caught_up

ALERT_KEY = ["race_id", "driver_id", "stop"]


def last_lap_leaders(rows: DataFrame) -> DataFrame:
    """race_id, last_lap, leader_driver_id: the cars in first place on each race's last lap.

    All other cars of that lap give one row without a leader, which shows that
    the lap was timed.
    """
    race = Window.partitionBy("race_id")
    last = rows.where(F.col("race_id").isNotNull()).withColumn("last_lap", F.max("lap").over(race)).where(F.col("lap") == F.col("last_lap"))
    return last.select("race_id", "last_lap", F.when(F.col("position") == 1, F.col("driver_id")).alias("leader_driver_id")).distinct()


def _on_last_lap(written: DataFrame) -> DataFrame:
    last = F.max("last_lap").over(Window.partitionBy("race_id"))
    kept = written.drop("batch").withColumn("__last", last).where(F.col("last_lap") == F.col("__last"))
    return kept.drop("__last").distinct()


def lap_leader(spark: SparkSession, stream: DataFrame, lake: Lake, every: str | None = None) -> BatchTable:
    target = BatchTable(lake.presentation("lap_leader"), _schema("race_id bigint, last_lap int, leader_driver_id bigint"), "race_id", _on_last_lap)

    def merge(batch: DataFrame, epoch: int) -> None:
        target.add(last_lap_leaders(batch), batch_name(epoch))

    run_until_caught_up(stream.writeStream.foreachBatch(merge), checkpoint_path(lake, "lap_leader"), every)
    return target


def race_progress(spark: SparkSession, stream: DataFrame, lake: Lake, every: str | None = None) -> BatchTable:
    seen_schema = _schema("race_id bigint, driver_id bigint, lap int, missing_ms boolean")
    store = BatchTable(lake.processed("lap_rows_seen"), seen_schema, "race_id", lambda rows: rows.drop("batch").distinct())
    schema = _schema("race_id bigint, laps_timed int, cars bigint, lap_rows bigint, missing_ms_rows bigint")
    target = BatchTable(lake.presentation("race_progress"), schema, "race_id", newest_batch("race_id"))

    def merge(batch: DataFrame, epoch: int) -> None:
        seen = batch.where(F.col("race_id").isNotNull()).withColumn("missing_ms", F.col("milliseconds").isNull())
        store.add(seen.select(*seen_schema.fieldNames()).distinct(), batch_name(epoch))
        counts = store.rows(spark, of=seen).groupBy("race_id").agg(
            F.max("lap").alias("laps_timed"),
            F.countDistinct("driver_id").alias("cars"),
            F.count(F.when(F.col("driver_id").isNotNull(), True)).alias("lap_rows"),
            F.count(F.when(F.col("driver_id").isNotNull() & F.col("missing_ms"), True)).alias("missing_ms_rows"),
        )
        target.add(counts, batch_name(epoch))

    run_until_caught_up(stream.writeStream.foreachBatch(merge), checkpoint_path(lake, "race_progress"), every)
    return target


def pit_stop_alerts(spark: SparkSession, stream: DataFrame, lake: Lake, every: str | None = None) -> BatchTable:
    schema = _schema("race_id bigint, driver_id bigint, stop string, lap int, milliseconds int, duration string")
    target = BatchTable(lake.presentation("pit_stop_alerts"), schema, "race_id", lambda rows: rows)

    def merge(batch: DataFrame, epoch: int) -> None:
        long_stops = batch.where(F.col("milliseconds") >= LONG_STOP_MS).dropna(subset=ALERT_KEY).dropDuplicates(ALERT_KEY)
        known = target.rows(spark, of=long_stops, but=batch_name(epoch)).select(*ALERT_KEY)
        target.add(long_stops.join(known, ALERT_KEY, "left_anti"), batch_name(epoch))

    run_until_caught_up(stream.writeStream.foreachBatch(merge), checkpoint_path(lake, "pit_stop_alerts"), every)
    return target


def _schema(columns: str) -> StructType:
    return StructType.fromDDL(columns)


# Jobs over a delivery folder: stream the deliveries to completion.


def run_stream_lap_leader(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    lake = Lake.scratch(spark, "stream-leader")
    leaders = lap_leader(spark, read_stream(spark, landing(source, "lap_times"), "lap_times", max_files), lake)
    return leaders.rows(spark).where(F.col("leader_driver_id").isNotNull())


def run_stream_race_progress(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    lake = Lake.scratch(spark, "stream-progress")
    return race_progress(spark, read_stream(spark, landing(source, "lap_times"), "lap_times", max_files), lake).rows(spark)


def run_stream_pit_stop_alerts(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    lake = Lake.scratch(spark, "stream-alerts")
    return pit_stop_alerts(spark, read_stream(spark, landing(source, "pit_stops"), "pit_stops", max_files), lake).rows(spark)


# Reference SQL (DuckDB, over the raw tables registered under their names):
# what each stream's target holds once all input has arrived.

STREAM_LAP_LEADER_SQL = """
WITH last AS (SELECT raceId, max(lap) AS last_lap FROM lap_times WHERE raceId IS NOT NULL GROUP BY raceId)
SELECT DISTINCT l.raceId AS race_id, last.last_lap, l.driverId AS leader_driver_id
FROM lap_times l JOIN last ON l.raceId = last.raceId AND l.lap = last.last_lap
WHERE l.position = 1 AND l.driverId IS NOT NULL
"""

STREAM_RACE_PROGRESS_SQL = """
SELECT raceId AS race_id, max(lap) AS laps_timed, count(DISTINCT driverId) AS cars,
       count(DISTINCT (driverId, lap)) FILTER (WHERE driverId IS NOT NULL) AS lap_rows,
       count(DISTINCT (driverId, lap)) FILTER (WHERE driverId IS NOT NULL AND milliseconds IS NULL)
           AS missing_ms_rows
FROM lap_times
WHERE raceId IS NOT NULL
GROUP BY raceId
"""

STREAM_PIT_STOP_ALERTS_SQL = """
SELECT DISTINCT raceId AS race_id, driverId AS driver_id, stop, lap, milliseconds, duration
FROM pit_stops
WHERE milliseconds >= 60000 AND raceId IS NOT NULL AND driverId IS NOT NULL AND stop IS NOT NULL
"""
