"""Pit-stop analytics: per-team summaries, fastest stops, strategy counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from racelake.plans.model import CURRENT_RESULTS_SQL, Archive

LONG_STOP_MS = 60000


def stops_by_team(pit_stops: DataFrame, current: DataFrame, races: DataFrame) -> DataFrame:
    """Distinct stops with race_year and the team of the driver's current result.

    A driver with rows for two teams in one race counts for the smallest
    constructor id; stops without a current result or of unknown races drop.
    """
    team = current.groupBy("race_id", "driver_id").agg(F.min("constructor_id").alias("constructor_id"))
    return (
        pit_stops.distinct()
        .join(races.select("race_id", "race_year"), "race_id")
        .join(team, ["race_id", "driver_id"])
    )


def pit_stop_summary_per_team(stops: DataFrame) -> DataFrame:
    return stops.groupBy("race_year", "constructor_id").agg(
        F.count(F.lit(1)).alias("stops"),
        F.avg("milliseconds").alias("avg_ms"),
        F.min("milliseconds").alias("min_ms"),
        F.count(F.when(F.col("milliseconds") >= LONG_STOP_MS, True)).alias("long_stops"),
    )


def fastest_pit_stop_per_race(pit_stops: DataFrame) -> DataFrame:
    stops = pit_stops.where(
        F.col("race_id").isNotNull() & F.col("driver_id").isNotNull() & F.col("milliseconds").isNotNull()
    ).select("race_id", "driver_id", "stop", "lap", "milliseconds")
    best = F.min("milliseconds").over(Window.partitionBy("race_id"))
    return stops.withColumn("__best", best).where(F.col("milliseconds") == F.col("__best")).drop("__best").distinct()


def pit_strategy_counts(pit_stops: DataFrame, races: DataFrame) -> DataFrame:
    cars = (
        pit_stops.join(races.select("race_id", "race_year"), "race_id")
        .groupBy("race_year", "race_id", "driver_id")
        .agg(F.countDistinct("stop").alias("stops_made"))
    )
    return cars.groupBy("race_year", "stops_made").agg(F.count(F.lit(1)).alias("cars"))


# Jobs over a delivery folder.


def _stops(spark: SparkSession, source: str) -> DataFrame:
    a = Archive(spark, source)
    return stops_by_team(a.table("pit_stops"), a.current_results(), a.table("races"))


def run_pit_stop_summary_per_team(spark: SparkSession, source: str) -> DataFrame:
    return pit_stop_summary_per_team(_stops(spark, source))


def run_fastest_pit_stop_per_race(spark: SparkSession, source: str) -> DataFrame:
    return fastest_pit_stop_per_race(Archive(spark, source).table("pit_stops"))


def run_pit_strategy_counts(spark: SparkSession, source: str) -> DataFrame:
    a = Archive(spark, source)
    return pit_strategy_counts(a.table("pit_stops"), a.table("races"))


# Reference SQL (DuckDB, over the raw tables registered under their names).

STOPS_BY_TEAM_SQL = f"""
SELECT r.year AS race_year, t.constructor_id, s.*
FROM (SELECT DISTINCT * FROM pit_stops) s
JOIN races r ON s.raceId = r.raceId
JOIN (SELECT raceId, driverId, min(constructorId) AS constructor_id
      FROM ({CURRENT_RESULTS_SQL}) GROUP BY raceId, driverId) t
  ON t.raceId = s.raceId AND t.driverId = s.driverId
"""

PIT_STOP_SUMMARY_PER_TEAM_SQL = f"""
SELECT race_year, constructor_id, count(*) AS stops, avg(milliseconds) AS avg_ms,
       min(milliseconds) AS min_ms, count(CASE WHEN milliseconds >= 60000 THEN 1 END) AS long_stops
FROM ({STOPS_BY_TEAM_SQL})
GROUP BY race_year, constructor_id
"""

FASTEST_PIT_STOP_PER_RACE_SQL = """
WITH stops AS (
    SELECT raceId, driverId, stop, lap, milliseconds FROM pit_stops
    WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND milliseconds IS NOT NULL
)
SELECT DISTINCT s.raceId AS race_id, s.driverId AS driver_id, s.stop, s.lap, s.milliseconds
FROM stops s JOIN (SELECT raceId, min(milliseconds) AS best FROM stops GROUP BY raceId) b
  ON s.raceId = b.raceId AND s.milliseconds = b.best
"""

PIT_STRATEGY_COUNTS_SQL = """
SELECT race_year, stops_made, count(*) AS cars
FROM (SELECT r.year AS race_year, p.raceId, p.driverId, count(DISTINCT p.stop) AS stops_made
      FROM pit_stops p JOIN races r ON p.raceId = r.raceId
      GROUP BY r.year, p.raceId, p.driverId)
GROUP BY race_year, stops_made
"""
