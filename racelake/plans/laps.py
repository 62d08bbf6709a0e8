"""Lap timing analytics: fastest laps, circuit records, laps led, pace
consistency and lap-by-lap position changes.

Lap timing is the largest table (hundreds of rows per race), so each job
shuffles it once: by race, or by (race, driver), and the de-duplication and
the window that follow reuse that partitioning. Circuit records are found
among the fastest laps of each race, so a circuit that hosts a large share of
races holds one row per race in its partition, not its laps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from racelake.operators.partitions import spread
from racelake.plans.careers import calendar
from racelake.plans.model import Archive


def timed_laps(lap_times: DataFrame) -> DataFrame:
    return lap_times.where(
        F.col("milliseconds").isNotNull() & F.col("race_id").isNotNull() & F.col("driver_id").isNotNull()
    )


def fastest_lap_per_race(lap_times: DataFrame) -> DataFrame:
    """One shuffle by race: the window and the de-duplication share it."""
    laps = spread(timed_laps(lap_times).select("race_id", "driver_id", "lap", "milliseconds"), "race_id")
    best = F.min("milliseconds").over(Window.partitionBy("race_id"))
    return laps.withColumn("__best", best).where(F.col("milliseconds") == F.col("__best")).drop("__best").distinct()


def circuit_lap_records(lap_times: DataFrame, cal: DataFrame) -> DataFrame:
    """A circuit's record is among its races' fastest laps, so lap timing is
    scanned and shuffled once (by race); the per-circuit step runs on one row
    or so per race."""
    fastest = fastest_lap_per_race(lap_times).join(
        cal.select("race_id", "circuit_id", F.col("race_year").alias("year")), "race_id"
    )
    records = fastest.groupBy("circuit_id").agg(F.min("milliseconds").alias("record_ms"))
    return (
        fastest.join(records, "circuit_id")
        .where(F.col("milliseconds") == F.col("record_ms"))
        .select("circuit_id", "race_id", "year", "driver_id", "lap", "record_ms")
        .distinct()
    )


def laps_led(lap_times: DataFrame) -> DataFrame:
    leading = lap_times.where(
        (F.col("position") == 1) & F.col("race_id").isNotNull() & F.col("driver_id").isNotNull()
    ).select("driver_id", "race_id", "lap").distinct()
    return leading.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("laps_led"), F.countDistinct("race_id").alias("races_led")
    )


def lap_time_consistency(lap_times: DataFrame) -> DataFrame:
    timed = timed_laps(lap_times).where(F.col("lap") > 1).select("race_id", "driver_id", "lap", "milliseconds")
    laps = spread(timed, "race_id", "driver_id").distinct()
    return (
        laps.groupBy("race_id", "driver_id")
        .agg(
            F.count(F.lit(1)).alias("laps"),
            F.avg("milliseconds").alias("mean_ms"),
            F.stddev_pop("milliseconds").alias("stddev_ms"),
        )
        .where(F.col("laps") >= 2)
    )


def lap_position_changes(lap_times: DataFrame) -> DataFrame:
    known = lap_times.where(F.col("race_id").isNotNull() & F.col("driver_id").isNotNull())
    laps = spread(known.select("race_id", "driver_id", "lap", "position"), "race_id", "driver_id").distinct()
    w = Window.partitionBy("race_id", "driver_id").orderBy("lap", "position")
    prev_pos = F.lag("position").over(w)
    follows = F.lag("lap").over(w) == F.col("lap") - 1
    stepped = laps.withColumn("__delta", F.when(follows, prev_pos - F.col("position")))
    return stepped.groupBy("race_id", "driver_id").agg(
        F.countDistinct("lap").alias("laps"),
        F.coalesce(F.sum(F.when(F.col("__delta") > 0, F.col("__delta"))), F.lit(0)).cast("long").alias("places_gained"),
        F.coalesce(F.sum(F.when(F.col("__delta") < 0, -F.col("__delta"))), F.lit(0)).cast("long").alias("places_lost"),
        F.min_by("position", F.struct("lap", "position")).alias("start_position"),
        F.max_by("position", F.struct("lap", F.col("position"))).alias("final_position"),
    )


# Jobs over a delivery folder.


def run_fastest_lap_per_race(spark: SparkSession, source: str) -> DataFrame:
    return fastest_lap_per_race(Archive(spark, source).table("lap_times"))


def run_circuit_lap_records(spark: SparkSession, source: str) -> DataFrame:
    a = Archive(spark, source)
    return circuit_lap_records(a.table("lap_times"), calendar(a))


def run_laps_led(spark: SparkSession, source: str) -> DataFrame:
    return laps_led(Archive(spark, source).table("lap_times"))


def run_lap_time_consistency(spark: SparkSession, source: str) -> DataFrame:
    return lap_time_consistency(Archive(spark, source).table("lap_times"))


def run_lap_position_changes(spark: SparkSession, source: str) -> DataFrame:
    return lap_position_changes(Archive(spark, source).table("lap_times"))


# Reference SQL (DuckDB, over the raw tables registered under their names).

FASTEST_LAP_PER_RACE_SQL = """
WITH laps AS (
    SELECT raceId, driverId, lap, milliseconds FROM lap_times
    WHERE milliseconds IS NOT NULL AND raceId IS NOT NULL AND driverId IS NOT NULL
)
SELECT DISTINCT l.raceId AS race_id, l.driverId AS driver_id, l.lap, l.milliseconds
FROM laps l JOIN (SELECT raceId, min(milliseconds) AS best FROM laps GROUP BY raceId) b
  ON l.raceId = b.raceId AND l.milliseconds = b.best
"""

CIRCUIT_LAP_RECORDS_SQL = """
WITH laps AS (
    SELECT r.circuitId, l.raceId, r.year, l.driverId, l.lap, l.milliseconds
    FROM lap_times l JOIN races r ON l.raceId = r.raceId
    WHERE l.milliseconds IS NOT NULL AND l.driverId IS NOT NULL
)
SELECT DISTINCT l.circuitId AS circuit_id, l.raceId AS race_id, l.year, l.driverId AS driver_id, l.lap,
       l.milliseconds AS record_ms
FROM laps l JOIN (SELECT circuitId, min(milliseconds) AS best FROM laps GROUP BY circuitId) b
  ON l.circuitId = b.circuitId AND l.milliseconds = b.best
"""

LAPS_LED_SQL = """
SELECT driverId AS driver_id, count(DISTINCT (raceId, lap)) AS laps_led, count(DISTINCT raceId) AS races_led
FROM lap_times
WHERE position = 1 AND raceId IS NOT NULL AND driverId IS NOT NULL
GROUP BY driverId
"""

LAP_TIME_CONSISTENCY_SQL = """
SELECT raceId AS race_id, driverId AS driver_id, count(*) AS laps, avg(milliseconds) AS mean_ms,
       stddev_pop(milliseconds) AS stddev_ms
FROM (SELECT DISTINCT raceId, driverId, lap, milliseconds FROM lap_times
      WHERE lap > 1 AND milliseconds IS NOT NULL AND raceId IS NOT NULL AND driverId IS NOT NULL)
GROUP BY raceId, driverId
HAVING count(*) >= 2
"""

LAP_POSITION_CHANGES_SQL = """
WITH laps AS (
    SELECT DISTINCT raceId, driverId, lap, position FROM lap_times
    WHERE raceId IS NOT NULL AND driverId IS NOT NULL
), steps AS (
    SELECT l.*, p.position - l.position AS delta
    FROM laps l LEFT JOIN laps p
      ON p.raceId = l.raceId AND p.driverId = l.driverId AND p.lap = l.lap - 1
)
SELECT raceId AS race_id, driverId AS driver_id, count(DISTINCT lap) AS laps,
       CAST(coalesce(sum(CASE WHEN delta > 0 THEN delta END), 0) AS BIGINT) AS places_gained,
       CAST(coalesce(sum(CASE WHEN delta < 0 THEN -delta END), 0) AS BIGINT) AS places_lost,
       arg_min(position, lap) AS start_position,
       arg_max(position, lap) AS final_position
FROM steps
GROUP BY raceId, driverId
"""
