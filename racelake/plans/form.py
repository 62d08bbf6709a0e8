"""Every entry's form before its race: the table that prediction models train on.

Results are first added up per driver and race and per team and race. Only
earlier races count, so a row stays the same whatever happens after its race.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from racelake.operators.history import with_history
from racelake.plans.careers import calendar
from racelake.plans.model import CURRENT_RESULTS_SQL, Archive
from racelake.sources.lake import stored

#: Earlier races that make up a driver's or team's form.
FORM_RACES = 5
_RACE = ["race_date", "race_id"]


def pre_race_features(current: DataFrame, cal: DataFrame) -> DataFrame:
    """One row per race, driver and team.

    starts, driver_form and team_form (mean finishing order in the latest five
    races), not_classified_share, season_points, and circuit_best (the driver's
    best finishing order at this circuit). Without earlier values a column is
    NULL, but starts and season_points are 0.
    """
    races = cal.select("race_id", "race_date", "race_year", "circuit_id", F.year("race_date").alias("calendar_year"))
    rows = current.where(F.col("driver_id").isNotNull()).join(races, "race_id")
    # Three plans read the entries, so they are joined and stored once.
    rows = stored(rows.select(*races.columns, "driver_id", "constructor_id", "position", "position_order", "points"))
    finishes = {"order_sum": F.col("orders"), "order_count": F.col("ordered")}
    form = F.when(F.col("order_count") > 0, F.col("order_sum") / F.col("order_count"))
    orders = [F.sum("position_order").alias("orders"), F.count("position_order").alias("ordered")]

    by_driver = rows.groupBy("driver_id", *races.columns).agg(
        *orders,
        F.count(F.lit(1)).alias("entries"),
        F.count(F.when(F.col("position").isNull(), True)).alias("not_classified"),
        F.sum("points").alias("points"),
        F.min("position_order").alias("best"),
    )
    earlier = lambda *group: Window.partitionBy("driver_id", *group).orderBy(*_RACE).rowsBetween(Window.unboundedPreceding, -1)
    by_driver = by_driver.select(
        "*",
        F.coalesce(F.sum("points").over(earlier("race_year")), F.lit(0.0)).alias("season_points"),
        F.min("best").over(earlier("circuit_id")).alias("circuit_best"),
    )
    totals = {"starts": F.lit(1), "earlier_entries": F.col("entries"), "earlier_not_classified": F.col("not_classified")}
    drivers = with_history(by_driver, "driver_id", "calendar_year", _RACE, totals, finishes, FORM_RACES).select(
        "race_id",
        "driver_id",
        F.col("starts").cast("long").alias("starts"),
        form.alias("driver_form"),
        F.when(F.col("earlier_entries") > 0, F.col("earlier_not_classified") / F.col("earlier_entries")).alias("not_classified_share"),
        "season_points",
        "circuit_best",
    )
    by_team = rows.where(F.col("constructor_id").isNotNull()).groupBy("constructor_id", "calendar_year", *_RACE).agg(*orders)
    teams = with_history(by_team, "constructor_id", "calendar_year", _RACE, {}, finishes, FORM_RACES)
    teams = teams.select("race_id", "constructor_id", form.alias("team_form"))

    entries = rows.select("race_id", "driver_id", "constructor_id").distinct()
    return entries.join(drivers, ["race_id", "driver_id"]).join(teams, ["race_id", "constructor_id"], "left").select(
        "race_id", "driver_id", "constructor_id", "starts", "driver_form", "team_form", "not_classified_share", "season_points", "circuit_best"
    )


def run_pre_race_features(spark: SparkSession, source: str) -> DataFrame:
    archive = Archive(spark, source)
    return pre_race_features(archive.current_results(), calendar(archive))


# Reference SQL (DuckDB, over the raw tables registered under their names).
PRE_RACE_FEATURES_SQL = f"""
WITH entries AS (
    SELECT c.*, r.year, r.circuitId, dense_rank() OVER (ORDER BY r.date, r.raceId) AS nth
    FROM ({CURRENT_RESULTS_SQL}) c JOIN races r ON r.raceId = c.raceId
    WHERE c.driverId IS NOT NULL
), driver_races AS (
    SELECT DISTINCT driverId, nth FROM entries
), team_races AS (
    SELECT DISTINCT constructorId, nth FROM entries
), driver_latest AS (
    SELECT a.driverId, a.nth, b.nth AS before, row_number() OVER (PARTITION BY a.driverId, a.nth ORDER BY b.nth DESC) AS back
    FROM driver_races a JOIN driver_races b ON a.driverId = b.driverId AND b.nth < a.nth
), team_latest AS (
    SELECT a.constructorId, a.nth, b.nth AS before, row_number() OVER (PARTITION BY a.constructorId, a.nth ORDER BY b.nth DESC) AS back
    FROM team_races a JOIN team_races b ON a.constructorId = b.constructorId AND b.nth < a.nth
), driver_form AS (
    SELECT l.driverId, l.nth, avg(e.positionOrder) AS form
    FROM driver_latest l JOIN entries e ON e.driverId = l.driverId AND e.nth = l.before
    WHERE back <= 5 GROUP BY l.driverId, l.nth
), team_form AS (
    SELECT l.constructorId, l.nth, avg(e.positionOrder) AS form
    FROM team_latest l JOIN entries e ON e.constructorId = l.constructorId AND e.nth = l.before
    WHERE back <= 5 GROUP BY l.constructorId, l.nth
), past AS (
    SELECT a.driverId, a.nth, count(DISTINCT e.nth) AS starts,
           count(*) FILTER (WHERE e.position IS NULL) / count(*) AS share,
           sum(e.points) FILTER (WHERE e.year = a.year) AS points,
           min(e.positionOrder) FILTER (WHERE e.circuitId = a.circuitId) AS best
    FROM (SELECT DISTINCT driverId, nth, year, circuitId FROM entries) a
    JOIN entries e ON e.driverId = a.driverId AND e.nth < a.nth
    GROUP BY a.driverId, a.nth
)
SELECT DISTINCT e.raceId AS race_id, e.driverId AS driver_id, e.constructorId AS constructor_id,
       coalesce(p.starts, 0) AS starts, d.form AS driver_form, t.form AS team_form,
       p.share AS not_classified_share, CAST(coalesce(p.points, 0) AS DOUBLE) AS season_points, p.best AS circuit_best
FROM entries e
LEFT JOIN past p ON p.driverId = e.driverId AND p.nth = e.nth
LEFT JOIN driver_form d ON d.driverId = e.driverId AND d.nth = e.nth
LEFT JOIN team_form t ON t.constructorId = e.constructorId AND t.nth = e.nth
"""
