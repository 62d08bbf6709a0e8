"""Championship progression within each season: running points per driver,
the gap to the leader after every race, and the race that settled the title.

Races are ordered within a season by date, then race id. Running sums use a
window per (season, driver), so one driver's whole career is never one
partition. The leader after each race is the running maximum over the
season's races of the largest standing reached in each race (one row per race
in the season window, not one per driver), with drivers whose total falls
carried forward exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from racelake.plans.careers import calendar
from racelake.plans.model import CURRENT_RESULTS_SQL, Archive


def championship_progression(current: DataFrame, cal: DataFrame) -> DataFrame:
    per_race = (
        current.where(F.col("driver_id").isNotNull())
        .join(cal.select("race_id", "race_year", "race_date"), "race_id")
        .groupBy("race_year", "race_id", "race_date", "driver_id")
        .agg(F.sum(F.coalesce(F.col("points"), F.lit(0.0))).cast("double").alias("points"))
    )
    season_so_far = (
        Window.partitionBy("race_year", "driver_id")
        .orderBy("race_date", "race_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return per_race.withColumn("cumulative_points", F.sum("points").over(season_so_far)).select(
        "race_year", "race_id", "race_date", "driver_id", "points", "cumulative_points"
    )


def leaders_after_each_race(progression: DataFrame, season_races: DataFrame) -> DataFrame:
    """race_id, leader_points: the best standing after every race of ``season_races``.

    A driver's standing after race r is their total at their last race up to
    r. For a driver whose season total never falls (no negative race score),
    that equals the largest total they reached up to r, so all such drivers
    together contribute the running maximum over the season's races of each
    race's best total: one row per race. Drivers with a negative race score
    that season (rare; an invalid score) are carried forward race by race
    over that season's races, which is their standing by definition.
    """
    order = Window.partitionBy("race_year").orderBy("race_date", "race_id")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    falling = progression.where(F.col("points") < 0).select("race_year", "driver_id").distinct()
    steady = progression.join(falling, ["race_year", "driver_id"], "left_anti")
    race_best = steady.groupBy("race_id").agg(F.max("cumulative_points").alias("__best"))
    steady_leader = season_races.join(race_best, "race_id", "left").select(
        "race_year", "race_id", F.max("__best").over(upto).alias("__steady")
    )
    carried = (
        season_races.join(falling, "race_year")
        .join(progression.select("race_id", "driver_id", "cumulative_points"), ["race_id", "driver_id"], "left")
        .withColumn(
            "__standing",
            F.coalesce(
                F.last("cumulative_points", ignorenulls=True).over(
                    Window.partitionBy("race_year", "driver_id")
                    .orderBy("race_date", "race_id")
                    .rowsBetween(Window.unboundedPreceding, 0)
                ),
                F.lit(0.0),
            ),
        )
        .groupBy("race_id")
        .agg(F.max("__standing").alias("__carried"))
    )
    return steady_leader.join(carried, "race_id", "left").select(
        "race_id", F.greatest("__steady", "__carried").alias("leader_points")
    )


def points_gap_to_leader(progression: DataFrame) -> DataFrame:
    """Gap of every driver who raced to the leader after each race (exact; see
    ``leaders_after_each_race``)."""
    progression = progression.checkpoint(eager=True)
    season_races = progression.select("race_year", "race_id", "race_date").distinct()
    leaders = leaders_after_each_race(progression, season_races)
    return progression.join(leaders, "race_id").select(
        "race_year",
        "race_id",
        "driver_id",
        "cumulative_points",
        "leader_points",
        (F.col("leader_points") - F.col("cumulative_points")).alias("gap"),
    )


def championship_clinch_round(progression: DataFrame) -> DataFrame:
    """For each season, the first race after which the eventual champion could
    no longer be caught.

    The champion is the driver (by id) with the most points at the end of the
    season; a season whose top total is shared has no clinch. After race r the
    title is settled when the champion's standing exceeds every rival's
    standing by more than the points still available: races left in the
    season times the most points any car scored in one race that season.
    Output: race_year, driver_id, clinch_race_id, races_remaining, lead_points.
    """
    progression = progression.checkpoint(eager=True)
    final = progression.groupBy("race_year", "driver_id").agg(
        F.max_by("cumulative_points", F.struct("race_date", "race_id")).alias("__final")
    )
    ranked = final.withColumn(
        "__top", F.max("__final").over(Window.partitionBy("race_year"))
    ).where(F.col("__final") == F.col("__top"))
    champions = (
        ranked.groupBy("race_year")
        .agg(F.count(F.lit(1)).alias("__n"), F.first("driver_id").alias("champion"))
        .where(F.col("__n") == 1)
        .select("race_year", "champion")
    )
    races = progression.select("race_year", "race_id", "race_date").distinct()
    order = Window.partitionBy("race_year").orderBy("race_date", "race_id")
    races = races.withColumn("__idx", F.row_number().over(order)).withColumn(
        "__left", F.count(F.lit(1)).over(Window.partitionBy("race_year")) - F.col("__idx")
    )
    max_per_race = progression.groupBy("race_year").agg(F.max("points").alias("__max_race_points"))
    tagged = progression.join(champions, "race_year")
    rivals = tagged.where(F.col("driver_id") != F.col("champion")).drop("champion")
    season_races = races.select("race_year", "race_id", "race_date")
    rival_best = leaders_after_each_race(rivals, season_races).withColumnRenamed("leader_points", "__rival")
    champ_points = tagged.where(F.col("driver_id") == F.col("champion")).select(
        "race_id", F.col("cumulative_points").alias("__champ_in_race")
    )
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    standing = (
        races.join(champions, "race_year")
        .join(champ_points, "race_id", "left")
        .join(rival_best, "race_id", "left")
        .withColumn("__champ", F.coalesce(F.last("__champ_in_race", ignorenulls=True).over(upto), F.lit(0.0)))
        .withColumn("__rival", F.coalesce(F.col("__rival"), F.lit(0.0)))
        .join(max_per_race, "race_year")
        .withColumn("lead_points", F.col("__champ") - F.col("__rival"))
        .where(F.col("lead_points") > F.col("__left") * F.col("__max_race_points"))
    )
    first = standing.groupBy("race_year", "champion").agg(
        F.min(F.struct("__idx", "race_id", "__left", "lead_points")).alias("__first")
    )
    return first.select(
        "race_year",
        F.col("champion").alias("driver_id"),
        F.col("__first.race_id").alias("clinch_race_id"),
        F.col("__first.__left").cast("int").alias("races_remaining"),
        F.col("__first.lead_points").alias("lead_points"),
    )


# Jobs over a delivery folder.


def _progression(spark: SparkSession, source: str) -> DataFrame:
    a = Archive(spark, source)
    return championship_progression(a.current_results(), calendar(a))


def run_championship_progression(spark: SparkSession, source: str) -> DataFrame:
    return _progression(spark, source)


def run_points_gap_to_leader(spark: SparkSession, source: str) -> DataFrame:
    return points_gap_to_leader(_progression(spark, source))


def finished_seasons(progression: DataFrame, cal: DataFrame) -> DataFrame:
    """race_year of the seasons without a scheduled race after the last one that has results."""
    last = progression.groupBy("race_year").agg(F.max("race_date").alias("__last"))
    planned = cal.groupBy("race_year").agg(F.max("race_date").alias("__planned"))
    return last.join(planned, "race_year").where(F.col("__planned") <= F.col("__last")).select("race_year")


def run_championship_clinch_round(spark: SparkSession, source: str) -> DataFrame:
    """Clinch rounds of finished seasons; while races are still to come there is no champion."""
    a = Archive(spark, source)
    progression = championship_progression(a.current_results(), calendar(a))
    return championship_clinch_round(progression.join(finished_seasons(progression, calendar(a)), "race_year", "left_semi"))


# Reference SQL (DuckDB, over the raw tables registered under their names).

CHAMPIONSHIP_PROGRESSION_SQL = f"""
WITH per_race AS (
    SELECT r.year AS race_year, c.raceId AS race_id, r.date AS race_date, c.driverId AS driver_id,
           CAST(sum(coalesce(c.points, 0)) AS DOUBLE) AS points
    FROM ({CURRENT_RESULTS_SQL}) c JOIN races r ON c.raceId = r.raceId
    WHERE c.driverId IS NOT NULL
    GROUP BY r.year, c.raceId, r.date, c.driverId
)
SELECT *, sum(points) OVER (PARTITION BY race_year, driver_id ORDER BY race_date, race_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_points
FROM per_race
"""

# The definition itself: every driver's standing after each race of the
# season (0 before their first race, carried forward over races missed).
POINTS_GAP_TO_LEADER_SQL = f"""
WITH prog AS ({CHAMPIONSHIP_PROGRESSION_SQL}),
season_races AS (
    SELECT race_year, race_id,
           row_number() OVER (PARTITION BY race_year ORDER BY race_date, race_id) AS idx
    FROM (SELECT DISTINCT race_year, race_id, race_date FROM prog)
),
prog_idx AS (SELECT p.*, s.idx FROM prog p JOIN season_races s USING (race_id)),
grid AS (
    SELECT s.race_year, s.race_id, s.idx, d.driver_id
    FROM season_races s JOIN (SELECT DISTINCT race_year, driver_id FROM prog) d USING (race_year)
),
standing AS (
    SELECT g.race_id, coalesce(p.cumulative_points, 0) AS points
    FROM grid g ASOF LEFT JOIN prog_idx p
      ON g.driver_id = p.driver_id AND g.race_year = p.race_year AND g.idx >= p.idx
),
leaders AS (SELECT race_id, max(points) AS leader_points FROM standing GROUP BY race_id)
SELECT p.race_year, p.race_id, p.driver_id, p.cumulative_points, l.leader_points,
       l.leader_points - p.cumulative_points AS gap
FROM prog p JOIN leaders l ON p.race_id = l.race_id
"""
