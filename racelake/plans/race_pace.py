"""How a race developed: gaps to the leader, pace between pit stops and against the field, slowed periods.

Lap timing is shuffled once in each job, by race; the
de-duplication, running sums and final grouping all use that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from racelake.operators.partitions import spread
from racelake.plans.model import Archive


def race_gap_by_lap(lap_times: DataFrame) -> DataFrame:
    """Elapsed time after every lap and the gap to the car in first position.

    A car's elapsed time is unknown from its first missing or untimed lap on.
    """
    laps = spread(lap_times.select("race_id", "driver_id", "lap", "position", "milliseconds"), "race_id").distinct()
    so_far = Window.partitionBy("race_id", "driver_id").orderBy("lap").rangeBetween(Window.unboundedPreceding, 0)
    counted = F.when(F.col("lap") >= 1, F.col("milliseconds"))
    complete = (F.col("lap") >= 1) & (F.count(counted).over(so_far) == F.col("lap"))
    timed = laps.withColumn("elapsed_ms", F.when(complete, F.sum(counted).over(so_far)))
    leader = F.min(F.when(F.col("position") == 1, F.col("elapsed_ms"))).over(Window.partitionBy("race_id", "lap"))
    return timed.withColumn("leader_ms", leader).select(
        "race_id", "driver_id", "lap", "position", "elapsed_ms", (F.col("elapsed_ms") - F.col("leader_ms")).alias("gap_ms")
    )


def stint_pace(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Laps, mean and best lap time of every stint, in races with pit-stop data.

    Stops count even on a lap without timing, so stops and laps are put
    together before stints are numbered.
    """
    laps = lap_times.where(F.col("race_id").isNotNull()).select(
        "race_id", "driver_id", "lap", "milliseconds", F.lit(1).alias("timed"), F.lit(0).alias("stop")
    )
    stops = pit_stops.select(
        "race_id", "driver_id", "lap", F.lit(None).cast("int").alias("milliseconds"), F.lit(0).alias("timed"), F.lit(1).alias("stop")
    )
    each = (
        spread(laps.unionByName(stops), "race_id")
        .groupBy("race_id", "driver_id", "lap")
        .agg(F.max("milliseconds").alias("milliseconds"), F.max("timed").alias("timed"), F.max("stop").alias("stop"))
    )
    earlier = Window.partitionBy("race_id", "driver_id").orderBy("lap").rowsBetween(Window.unboundedPreceding, -1)
    numbered = each.withColumn("stint", (F.lit(1) + F.coalesce(F.sum("stop").over(earlier), F.lit(0))).cast("int"))
    clean = F.when((F.col("lap") != 1) & (F.col("stop") == 0), F.col("milliseconds"))
    has_stops = F.max("stop").over(Window.partitionBy("race_id")) == 1
    return (
        numbered.withColumn("has_stops", has_stops)
        .where(F.col("has_stops") & (F.col("timed") == 1))
        .groupBy("race_id", "driver_id", "stint")
        .agg(
            F.min("lap").alias("first_lap"),
            F.max("lap").alias("last_lap"),
            F.count(F.lit(1)).alias("laps"),
            F.count(clean).alias("clean_laps"),
            F.avg(clean).alias("avg_ms"),
            F.min(clean).alias("best_ms"),
        )
    )


def _timed_laps(lap_times: DataFrame) -> DataFrame:
    """Every car's timed laps once, with all laps of a race in one partition."""
    timed = lap_times.where(F.col("milliseconds") > 0)
    return spread(timed.select("race_id", "driver_id", "lap", "milliseconds"), "race_id").distinct()


def race_pace(lap_times: DataFrame) -> DataFrame:
    """Each car's median lap time relative to the field's median on the same laps; below 1 is faster than the field.

    Laps that only one car was timed on are left out.
    """
    field = Window.partitionBy("race_id", "lap")
    relative = _timed_laps(lap_times).select(
        "race_id",
        "driver_id",
        (F.col("milliseconds") / F.median("milliseconds").over(field)).alias("relative"),
        (F.min("driver_id").over(field) < F.max("driver_id").over(field)).alias("compared"),
    )
    return relative.where("compared").groupBy("race_id", "driver_id").agg(F.count(F.lit(1)).alias("laps"), F.median("relative").alias("pace"))


def safety_car_periods(lap_times: DataFrame, factor: float = 1.2) -> DataFrame:
    """Runs of successive laps on which the field took at least ``factor`` times the race's normal lap time.

    The first lap, a standing start, is left out. slowdown is the mean lap time
    of the period relative to the normal one.
    """
    race = Window.partitionBy("race_id")
    laps = _timed_laps(lap_times).where(F.col("lap") > 1).groupBy("race_id", "lap").agg(F.median("milliseconds").alias("field_ms"))
    slowed = laps.withColumn("normal_ms", F.median("field_ms").over(race)).where(F.col("field_ms") >= factor * F.col("normal_ms"))
    runs = slowed.withColumn("run", F.col("lap") - F.row_number().over(race.orderBy("lap")))
    return (
        runs.groupBy("race_id", "run")
        .agg(
            F.min("lap").alias("first_lap"),
            F.max("lap").alias("last_lap"),
            F.count(F.lit(1)).alias("laps"),
            (F.avg("field_ms") / F.first("normal_ms")).alias("slowdown"),
        )
        .drop("run")
    )


# Jobs over a delivery folder.


def run_race_gap_by_lap(spark: SparkSession, source: str) -> DataFrame:
    return race_gap_by_lap(Archive(spark, source).table("lap_times"))


def run_stint_pace(spark: SparkSession, source: str) -> DataFrame:
    archive = Archive(spark, source)
    return stint_pace(archive.table("lap_times"), archive.table("pit_stops"))


def run_race_pace(spark: SparkSession, source: str) -> DataFrame:
    return race_pace(Archive(spark, source).table("lap_times"))


def run_safety_car_periods(spark: SparkSession, source: str) -> DataFrame:
    return safety_car_periods(Archive(spark, source).table("lap_times"))


# Reference SQL (DuckDB, over the raw tables registered under their names).

RACE_GAP_BY_LAP_SQL = """
WITH laps AS (
    SELECT DISTINCT raceId, driverId, lap, position, milliseconds FROM lap_times
), timed AS (
    SELECT a.raceId, a.driverId, a.lap, a.position,
           CASE WHEN a.lap >= 1 AND count(b.milliseconds) = a.lap THEN CAST(sum(b.milliseconds) AS BIGINT) END AS elapsed
    FROM laps a LEFT JOIN laps b
      ON b.raceId = a.raceId AND b.driverId = a.driverId AND b.lap BETWEEN 1 AND a.lap
    GROUP BY a.raceId, a.driverId, a.lap, a.position
), leaders AS (
    SELECT raceId, lap, min(elapsed) AS elapsed FROM timed WHERE position = 1 GROUP BY raceId, lap
)
SELECT t.raceId AS race_id, t.driverId AS driver_id, t.lap, t.position, t.elapsed AS elapsed_ms,
       t.elapsed - l.elapsed AS gap_ms
FROM timed t LEFT JOIN leaders l ON l.raceId = t.raceId AND l.lap = t.lap
"""

STINT_PACE_SQL = """
WITH stops AS (
    SELECT DISTINCT raceId, driverId, lap FROM pit_stops
), laps AS (
    SELECT DISTINCT raceId, driverId, lap, milliseconds FROM lap_times WHERE raceId IN (SELECT raceId FROM stops)
), numbered AS (
    SELECT l.*, 1 + (SELECT count(*) FROM stops s
                     WHERE s.raceId = l.raceId AND s.driverId = l.driverId AND s.lap < l.lap) AS stint,
           CASE WHEN l.lap <> 1 AND NOT EXISTS (SELECT 1 FROM stops s WHERE s.raceId = l.raceId
                     AND s.driverId = l.driverId AND s.lap = l.lap) THEN l.milliseconds END AS clean
    FROM laps l
)
SELECT raceId AS race_id, driverId AS driver_id, stint, min(lap) AS first_lap, max(lap) AS last_lap,
       count(*) AS laps, count(clean) AS clean_laps, avg(clean) AS avg_ms, min(clean) AS best_ms
FROM numbered
GROUP BY raceId, driverId, stint
"""

RACE_PACE_SQL = """
WITH laps AS (
    SELECT DISTINCT raceId, driverId, lap, milliseconds FROM lap_times WHERE milliseconds > 0
), fields AS (
    SELECT raceId, lap, median(milliseconds) AS field FROM laps GROUP BY raceId, lap HAVING count(DISTINCT driverId) > 1
)
SELECT l.raceId AS race_id, l.driverId AS driver_id, count(*) AS laps, median(l.milliseconds / f.field) AS pace
FROM laps l JOIN fields f ON f.raceId = l.raceId AND f.lap = l.lap
GROUP BY l.raceId, l.driverId
"""

SAFETY_CAR_PERIODS_SQL = """
WITH fields AS (
    SELECT raceId, lap, median(milliseconds) AS field
    FROM (SELECT DISTINCT raceId, driverId, lap, milliseconds FROM lap_times WHERE milliseconds > 0 AND lap > 1)
    GROUP BY raceId, lap
), slowed AS (
    SELECT f.*, n.normal
    FROM fields f JOIN (SELECT raceId, median(field) AS normal FROM fields GROUP BY raceId) n ON n.raceId = f.raceId
    WHERE f.field >= 1.2 * n.normal
), starts AS (
    SELECT raceId, lap FROM slowed s
    WHERE NOT EXISTS (SELECT 1 FROM slowed p WHERE p.raceId = s.raceId AND p.lap = s.lap - 1)
), placed AS (
    SELECT s.*, (SELECT max(b.lap) FROM starts b WHERE b.raceId = s.raceId AND b.lap <= s.lap) AS first_lap FROM slowed s
)
SELECT raceId AS race_id, first_lap, max(lap) AS last_lap, count(*) AS laps, avg(field) / any_value(normal) AS slowdown
FROM placed
GROUP BY raceId, first_lap
"""
