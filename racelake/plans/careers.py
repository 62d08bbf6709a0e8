"""Careers and records over current results: summaries per driver and team,
winners, podiums, gains from the grid, reliability, streaks, youngest winners,
circuit usage and hat tricks.

All start from current results (latest delivery per race, identical lines
once). Membership in races, drivers or constructors is an inner join to the
(unique) reference row or a semi join; Spark picks broadcast or shuffle from
measured sizes and splits skewed driver or team keys adaptively. Grouping by
driver or team uses partial aggregation, so a driver present in a third of all
rows is pre-aggregated on every map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racelake.functions.columns import decade
from racelake.operators.runs import longest_runs
from racelake.plans.model import CURRENT_RESULTS_SQL, Archive


def calendar(archive: Archive) -> DataFrame:
    """race_id, race_year, race_date (the calendar date), circuit_id, race_name."""
    return archive.deliveries.races().select(
        F.col("raceId").alias("race_id"),
        F.col("year").alias("race_year"),
        F.col("date").alias("race_date"),
        F.col("circuitId").alias("circuit_id"),
        F.col("name").alias("race_name"),
    )


def _wins(position: str = "position") -> Column:
    return F.count(F.when(F.col(position) == 1, True))


def _podiums() -> Column:
    return F.count(F.when(F.col("position").between(1, 3), True))


def driver_career_summary(current: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    rows = current.join(races.select("race_id", "race_year"), "race_id").join(
        drivers.select("driver_id", F.col("name").alias("driver_name")), "driver_id"
    )
    return rows.groupBy("driver_id", "driver_name").agg(
        F.min("race_year").alias("first_year"),
        F.max("race_year").alias("last_year"),
        F.countDistinct("race_id").alias("races"),
        _wins().alias("wins"),
        _podiums().alias("podiums"),
        F.sum(F.coalesce(F.col("points"), F.lit(0.0))).cast("double").alias("points"),
        F.count(F.when(F.col("position").isNull(), True)).alias("not_classified"),
    )


def constructor_career_summary(current: DataFrame, races: DataFrame, constructors: DataFrame) -> DataFrame:
    rows = current.join(races.select("race_id", "race_year"), "race_id").join(
        constructors.select("constructor_id", "name"), "constructor_id"
    )
    return rows.groupBy("constructor_id", "name").agg(
        F.min("race_year").alias("first_year"),
        F.max("race_year").alias("last_year"),
        F.countDistinct("race_id").alias("races"),
        F.count(F.lit(1)).alias("entries"),
        _wins().alias("wins"),
        _podiums().alias("podiums"),
        F.sum(F.coalesce(F.col("points"), F.lit(0.0))).cast("double").alias("points"),
    )


def wins_by_nationality(current: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    wins = (
        current.where(F.col("position") == 1)
        .join(races.select("race_id", "race_year"), "race_id")
        .join(drivers.select("driver_id", "nationality"), "driver_id")
    )
    return wins.groupBy(decade(F.col("race_year")).alias("decade"), "nationality").agg(
        F.count(F.lit(1)).alias("wins"), F.countDistinct("driver_id").alias("winners")
    )


def race_winners(current: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    return (
        current.where(F.col("position") == 1)
        .join(races.select("race_id", "race_year", "race_name"), "race_id")
        .join(drivers.select("driver_id", F.col("name").alias("driver_name")), "driver_id")
        .join(constructors.select("constructor_id", F.col("name").alias("team")), "constructor_id")
        .select("race_id", "race_year", "race_name", "driver_id", "driver_name", "team")
    )


def podium_counts(current: DataFrame) -> DataFrame:
    podium = current.where(F.col("driver_id").isNotNull() & F.col("position").between(1, 3))
    return podium.groupBy("driver_id").agg(
        _wins().alias("firsts"),
        F.count(F.when(F.col("position") == 2, True)).alias("seconds"),
        F.count(F.when(F.col("position") == 3, True)).alias("thirds"),
        F.count(F.lit(1)).alias("podiums"),
    )


def grid_vs_finish_gain(current: DataFrame, races: DataFrame) -> DataFrame:
    counted = current.where(
        F.col("driver_id").isNotNull() & (F.col("grid") > 0) & F.col("position").isNotNull()
    ).join(races.select("race_id", "race_year"), "race_id")
    gain = F.col("grid") - F.col("position")
    return counted.groupBy("race_year", "driver_id").agg(
        F.count(F.lit(1)).alias("races_counted"),
        F.avg(gain).alias("avg_gain"),
        F.max(gain).cast("int").alias("best_gain"),
    )


def dnf_rate_by_constructor(current: DataFrame, races: DataFrame) -> DataFrame:
    rows = current.where(F.col("constructor_id").isNotNull()).join(races.select("race_id", "race_year"), "race_id")
    return (
        rows.groupBy("race_year", "constructor_id")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.count(F.when(F.col("position").isNull(), True)).alias("not_classified"),
        )
        .withColumn("dnf_rate", F.col("not_classified") / F.col("entries"))
    )


def _driver_races(current: DataFrame, cal: DataFrame, flag: Column) -> DataFrame:
    """One row per (driver, race entered) with a per-race flag aggregated over its rows."""
    rows = current.where(F.col("driver_id").isNotNull()).join(cal.select("race_id", "race_year", "race_date"), "race_id")
    return rows.groupBy("driver_id", "race_id", "race_year", "race_date").agg(flag.alias("flag"))


def consecutive_wins_streak(current: DataFrame, cal: DataFrame) -> DataFrame:
    events = _driver_races(current, cal, F.max(F.coalesce(F.col("position") == 1, F.lit(False))))
    return longest_runs(
        events, "driver_id", "race_year", ["race_date", "race_id"], "flag", "race_id",
        start_name="streak_start_race_id",
    )


def points_scoring_streak(current: DataFrame, cal: DataFrame) -> DataFrame:
    events = _driver_races(current, cal, F.sum(F.coalesce(F.col("points"), F.lit(0.0))) > 0)
    return longest_runs(
        events, "driver_id", "race_year", ["race_date", "race_id"], "flag", "race_id",
        start_name="streak_start_race_id",
    )


def youngest_winners(current: DataFrame, cal: DataFrame, raw_drivers: DataFrame) -> DataFrame:
    wins = current.where(F.col("position") == 1).join(cal.select("race_id", "race_date"), "race_id")
    people = raw_drivers.select(
        F.col("driverId").alias("driver_id"),
        F.concat(F.col("name.forename"), F.lit(" "), F.col("name.surname")).alias("driver_name"),
        "dob",
    )
    first = (
        wins.join(people.select("driver_id"), "driver_id", "left_semi")
        .groupBy("driver_id")
        .agg(F.min(F.struct("race_date", "race_id")).alias("__first"))
    )
    return first.join(people, "driver_id").select(
        "driver_id",
        "driver_name",
        F.col("__first.race_id").alias("first_win_race_id"),
        F.col("__first.race_date").alias("first_win_date"),
        F.datediff(F.col("__first.race_date"), F.col("dob")).alias("age_days"),
    )


def circuit_race_counts(circuits: DataFrame, cal: DataFrame) -> DataFrame:
    usage = cal.groupBy("circuit_id").agg(
        F.count(F.lit(1)).alias("races"), F.min("race_year").alias("first_year"), F.max("race_year").alias("last_year")
    )
    return circuits.select("circuit_id", "name").join(usage, "circuit_id", "left").select(
        "circuit_id",
        "name",
        F.coalesce(F.col("races"), F.lit(0)).cast("long").alias("races"),
        "first_year",
        "last_year",
    )


def hat_tricks(current: DataFrame, qualifying: DataFrame) -> DataFrame:
    key = ["race_id", "driver_id"]
    poles = qualifying.where(F.col("position") == 1).select(*key)
    wins = current.where(F.col("position") == 1).select(*key)
    fastest = current.where(F.col("rank") == "1").select(*key)
    return (
        wins.where(F.col("race_id").isNotNull() & F.col("driver_id").isNotNull())
        .distinct()
        .join(poles, key, "left_semi")
        .join(fastest, key, "left_semi")
    )


# Jobs over a delivery folder.


def _parts(spark: SparkSession, source: str) -> tuple[Archive, DataFrame]:
    archive = Archive(spark, source)
    return archive, archive.current_results()


def run_driver_career_summary(spark: SparkSession, source: str) -> DataFrame:
    a, cur = _parts(spark, source)
    return driver_career_summary(cur, a.table("races"), a.table("drivers"))


def run_constructor_career_summary(spark: SparkSession, source: str) -> DataFrame:
    a, cur = _parts(spark, source)
    return constructor_career_summary(cur, a.table("races"), a.table("constructors"))


def run_wins_by_nationality(spark: SparkSession, source: str) -> DataFrame:
    a, cur = _parts(spark, source)
    return wins_by_nationality(cur, a.table("races"), a.table("drivers"))


def run_race_winners(spark: SparkSession, source: str) -> DataFrame:
    a, cur = _parts(spark, source)
    return race_winners(cur, calendar(a), a.table("drivers"), a.table("constructors"))


def run_podium_counts(spark: SparkSession, source: str) -> DataFrame:
    _, cur = _parts(spark, source)
    return podium_counts(cur)


def run_grid_vs_finish_gain(spark: SparkSession, source: str) -> DataFrame:
    a, cur = _parts(spark, source)
    return grid_vs_finish_gain(cur, a.table("races"))


def run_dnf_rate_by_constructor(spark: SparkSession, source: str) -> DataFrame:
    a, cur = _parts(spark, source)
    return dnf_rate_by_constructor(cur, a.table("races"))


def run_consecutive_wins_streak(spark: SparkSession, source: str) -> DataFrame:
    a, cur = _parts(spark, source)
    return consecutive_wins_streak(cur, calendar(a))


def run_points_scoring_streak(spark: SparkSession, source: str) -> DataFrame:
    a, cur = _parts(spark, source)
    return points_scoring_streak(cur, calendar(a))


def run_youngest_winners(spark: SparkSession, source: str) -> DataFrame:
    a, cur = _parts(spark, source)
    return youngest_winners(cur, calendar(a), a.deliveries.drivers())


def run_circuit_race_counts(spark: SparkSession, source: str) -> DataFrame:
    a = Archive(spark, source)
    return circuit_race_counts(a.table("circuits"), calendar(a))


def run_hat_tricks(spark: SparkSession, source: str) -> DataFrame:
    a, cur = _parts(spark, source)
    return hat_tricks(cur, a.table("qualifying"))


# Reference SQL (DuckDB, over the raw tables registered under their names).

_CURRENT = f"({CURRENT_RESULTS_SQL})"

DRIVER_CAREER_SUMMARY_SQL = f"""
SELECT c.driverId AS driver_id, d.name.forename || ' ' || d.name.surname AS driver_name,
       min(r.year) AS first_year, max(r.year) AS last_year,
       count(DISTINCT c.raceId) AS races,
       count(CASE WHEN c.position = 1 THEN 1 END) AS wins,
       count(CASE WHEN c.position BETWEEN 1 AND 3 THEN 1 END) AS podiums,
       CAST(sum(coalesce(c.points, 0)) AS DOUBLE) AS points,
       count(CASE WHEN c.position IS NULL THEN 1 END) AS not_classified
FROM {_CURRENT} c JOIN races r ON c.raceId = r.raceId JOIN drivers d ON c.driverId = d.driverId
GROUP BY c.driverId, driver_name
"""

CONSTRUCTOR_CAREER_SUMMARY_SQL = f"""
SELECT c.constructorId AS constructor_id, k.name,
       min(r.year) AS first_year, max(r.year) AS last_year,
       count(DISTINCT c.raceId) AS races, count(*) AS entries,
       count(CASE WHEN c.position = 1 THEN 1 END) AS wins,
       count(CASE WHEN c.position BETWEEN 1 AND 3 THEN 1 END) AS podiums,
       CAST(sum(coalesce(c.points, 0)) AS DOUBLE) AS points
FROM {_CURRENT} c JOIN races r ON c.raceId = r.raceId JOIN constructors k ON c.constructorId = k.constructorId
GROUP BY c.constructorId, k.name
"""

WINS_BY_NATIONALITY_SQL = f"""
SELECT CAST(floor(r.year / 10) * 10 AS INTEGER) AS decade, d.nationality,
       count(*) AS wins, count(DISTINCT c.driverId) AS winners
FROM {_CURRENT} c JOIN races r ON c.raceId = r.raceId JOIN drivers d ON c.driverId = d.driverId
WHERE c.position = 1
GROUP BY decade, d.nationality
"""

RACE_WINNERS_SQL = f"""
SELECT c.raceId AS race_id, r.year AS race_year, r.name AS race_name, c.driverId AS driver_id,
       d.name.forename || ' ' || d.name.surname AS driver_name, k.name AS team
FROM {_CURRENT} c JOIN races r ON c.raceId = r.raceId JOIN drivers d ON c.driverId = d.driverId
JOIN constructors k ON c.constructorId = k.constructorId
WHERE c.position = 1
"""

PODIUM_COUNTS_SQL = f"""
SELECT driverId AS driver_id,
       count(CASE WHEN position = 1 THEN 1 END) AS firsts,
       count(CASE WHEN position = 2 THEN 1 END) AS seconds,
       count(CASE WHEN position = 3 THEN 1 END) AS thirds,
       count(*) AS podiums
FROM {_CURRENT}
WHERE driverId IS NOT NULL AND position BETWEEN 1 AND 3
GROUP BY driverId
"""

GRID_VS_FINISH_GAIN_SQL = f"""
SELECT r.year AS race_year, c.driverId AS driver_id, count(*) AS races_counted,
       avg(c.grid - c.position) AS avg_gain, CAST(max(c.grid - c.position) AS INTEGER) AS best_gain
FROM {_CURRENT} c JOIN races r ON c.raceId = r.raceId
WHERE c.driverId IS NOT NULL AND c.grid > 0 AND c.position IS NOT NULL
GROUP BY r.year, c.driverId
"""

DNF_RATE_BY_CONSTRUCTOR_SQL = f"""
SELECT r.year AS race_year, c.constructorId AS constructor_id, count(*) AS entries,
       count(CASE WHEN c.position IS NULL THEN 1 END) AS not_classified,
       count(CASE WHEN c.position IS NULL THEN 1 END) / count(*) AS dnf_rate
FROM {_CURRENT} c JOIN races r ON c.raceId = r.raceId
WHERE c.constructorId IS NOT NULL
GROUP BY r.year, c.constructorId
"""


def _streak_sql(flag: str) -> str:
    return f"""
WITH events AS (
    SELECT c.driverId, c.raceId, r.date, {flag} AS flag
    FROM {_CURRENT} c JOIN races r ON c.raceId = r.raceId
    WHERE c.driverId IS NOT NULL
    GROUP BY c.driverId, c.raceId, r.date
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY driverId ORDER BY date, raceId) AS rn FROM events
), islands AS (
    SELECT driverId, rn - row_number() OVER (PARTITION BY driverId ORDER BY date, raceId) AS grp,
           date, raceId
    FROM numbered WHERE flag
), runs AS (
    SELECT driverId, grp, count(*) AS len, arg_min(raceId, struct_pack(d := date, r := raceId)) AS start_race,
           min(struct_pack(d := date, r := raceId)) AS start_key
    FROM islands GROUP BY driverId, grp
)
SELECT driverId AS driver_id, CAST(len AS INTEGER) AS longest_streak, start_race AS streak_start_race_id
FROM (SELECT *, row_number() OVER (PARTITION BY driverId ORDER BY len DESC, start_key) AS pick FROM runs)
WHERE pick = 1
"""


CONSECUTIVE_WINS_STREAK_SQL = _streak_sql("bool_or(coalesce(c.position = 1, false))")
POINTS_SCORING_STREAK_SQL = _streak_sql("sum(coalesce(c.points, 0)) > 0")

YOUNGEST_WINNERS_SQL = f"""
SELECT c.driverId AS driver_id, any_value(d.name.forename || ' ' || d.name.surname) AS driver_name,
       arg_min(r.raceId, struct_pack(d := r.date, r := r.raceId)) AS first_win_race_id,
       min(r.date) AS first_win_date,
       CAST(datediff('day', any_value(d.dob), min(r.date)) AS INTEGER) AS age_days
FROM {_CURRENT} c JOIN races r ON c.raceId = r.raceId JOIN drivers d ON c.driverId = d.driverId
WHERE c.position = 1
GROUP BY c.driverId
"""

CIRCUIT_RACE_COUNTS_SQL = """
SELECT c.circuitId AS circuit_id, c.name, count(r.raceId) AS races,
       min(r.year) AS first_year, max(r.year) AS last_year
FROM circuits c LEFT JOIN races r ON r.circuitId = c.circuitId
GROUP BY c.circuitId, c.name
"""

HAT_TRICKS_SQL = f"""
SELECT DISTINCT c.raceId AS race_id, c.driverId AS driver_id
FROM {_CURRENT} c
WHERE c.position = 1 AND c.driverId IS NOT NULL
  AND EXISTS (SELECT 1 FROM qualifying q WHERE q.raceId = c.raceId AND q.driverId = c.driverId AND q.position = 1)
  AND EXISTS (SELECT 1 FROM {_CURRENT} f WHERE f.raceId = c.raceId AND f.driverId = c.driverId AND f.rank = '1')
"""
