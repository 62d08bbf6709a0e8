"""Dominance reports over scored finishes (``calculated_race_results``).

A profile is, per entity (driver or team name): ``total_races`` = scored rows,
``total_points`` = sum of scores and ``avg_points`` = their mean. Thresholds
on ``total_races`` apply before ranking, so an entity below the threshold
takes no rank however high its average. The yearly trend reports profile the
leaders (rank <= k, ties kept) season by season, with no yearly threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racelake.operators.ranking import leaders, rank_all
from racelake.plans.model import CALCULATED_RACE_RESULTS_SQL, Archive


def profile(scored: DataFrame, keys: list[str]) -> DataFrame:
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum("calculated_points").cast("long").alias("total_points"),
        F.avg("calculated_points").alias("avg_points"),
    )


def in_period(
    scored: DataFrame, entity: str, first_year: int = 2011, last_year: int = 2020, min_races: int = 50
) -> DataFrame:
    """Profile within a span of years (both ends included), best average first.

    The threshold counts only rows in the span. The year filter sits on a bare
    column, so it reaches the scan of a stored scored table.
    """
    span = scored.where(F.col("race_year").between(first_year, last_year))
    return (
        profile(span, [entity])
        .where(F.col("total_races") >= min_races)
        .orderBy(F.desc("avg_points"))
    )


def ranked(scored: DataFrame, entity: str, rank_name: str, min_races: int = 50) -> DataFrame:
    """All-time profile of entities with at least ``min_races`` rows, ranked by average."""
    kept = profile(scored, [entity]).where(F.col("total_races") >= min_races)
    return rank_all(kept, "avg_points", rank_name).orderBy(F.desc("avg_points"))


def by_year(
    scored: DataFrame, entity: str, rank_name: str, top_k: int, min_races: int = 50
) -> DataFrame:
    """Season-by-season profile of the all-time leaders (rank <= top_k, ties kept).

    Leaders are found from the k-th best average (``operators.ranking.leaders``)
    and applied as a semi join, so a repeated name never multiplies rows and a
    NULL name never matches. Ordered by year, then average descending.
    ``rank_name`` names the rank the leaders are cut on.
    """
    kept = profile(scored, [entity]).where(F.col("total_races") >= min_races)
    top = leaders(kept, "avg_points", top_k).select(entity)
    rows = scored.join(top, entity, "left_semi")
    return (
        profile(rows, [entity, "race_year"])
        .select(entity, "race_year", "total_races", "total_points", "avg_points")
        .orderBy(F.asc("race_year"), F.desc("avg_points"))
    )


def dominant_drivers(scored: DataFrame, min_races: int = 50) -> DataFrame:
    return ranked(scored, "driver_name", "driver_rank", min_races)


def dominant_teams(scored: DataFrame, min_races: int = 50) -> DataFrame:
    return ranked(scored, "team_name", "team_rank", min_races)


def dominant_drivers_in_period(
    scored: DataFrame, first_year: int = 2011, last_year: int = 2020, min_races: int = 50
) -> DataFrame:
    return in_period(scored, "driver_name", first_year, last_year, min_races)


def dominant_teams_in_period(
    scored: DataFrame, first_year: int = 2011, last_year: int = 2020, min_races: int = 50
) -> DataFrame:
    return in_period(scored, "team_name", first_year, last_year, min_races)


def dominant_drivers_by_year(scored: DataFrame, top_k: int = 10, min_races: int = 50) -> DataFrame:
    return by_year(scored, "driver_name", "driver_rank", top_k, min_races)


def dominant_teams_by_year(scored: DataFrame, top_k: int = 5, min_races: int = 50) -> DataFrame:
    return by_year(scored, "team_name", "team_rank", top_k, min_races)


# Reference SQL (DuckDB, over the raw tables registered under their names).


def _ranked_sql(entity: str, rank_name: str) -> str:
    return f"""
SELECT {entity}, count(*) AS total_races,
       CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points,
       CAST(rank() OVER (ORDER BY avg(calculated_points) DESC) AS INTEGER) AS {rank_name}
FROM ({CALCULATED_RACE_RESULTS_SQL})
GROUP BY {entity}
HAVING count(*) >= 50
ORDER BY avg_points DESC
"""


def _in_period_sql(entity: str) -> str:
    return f"""
SELECT {entity}, count(*) AS total_races,
       CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points
FROM ({CALCULATED_RACE_RESULTS_SQL})
WHERE race_year BETWEEN 2011 AND 2020
GROUP BY {entity}
HAVING count(*) >= 50
ORDER BY avg_points DESC
"""


def _by_year_sql(entity: str, rank_name: str, top_k: int) -> str:
    return f"""
SELECT {entity}, race_year, count(*) AS total_races,
       CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points
FROM ({CALCULATED_RACE_RESULTS_SQL})
WHERE {entity} IN (SELECT {entity} FROM ({_ranked_sql(entity, rank_name)}) WHERE {rank_name} <= {top_k})
GROUP BY {entity}, race_year
ORDER BY race_year, avg_points DESC
"""


DOMINANT_DRIVERS_SQL = _ranked_sql("driver_name", "driver_rank")
DOMINANT_TEAMS_SQL = _ranked_sql("team_name", "team_rank")
DOMINANT_DRIVERS_IN_PERIOD_SQL = _in_period_sql("driver_name")
DOMINANT_TEAMS_IN_PERIOD_SQL = _in_period_sql("team_name")
DOMINANT_DRIVERS_BY_YEAR_SQL = _by_year_sql("driver_name", "driver_rank", 10)
DOMINANT_TEAMS_BY_YEAR_SQL = _by_year_sql("team_name", "team_rank", 5)


# Jobs: scored finishes built from the deliveries under ``source``.


def _scored(spark: SparkSession, source: str, reread: bool = False) -> DataFrame:
    return Archive(spark, source).scored_results(reread)


def run_dominant_drivers(spark: SparkSession, source: str, min_races: int = 50) -> DataFrame:
    return dominant_drivers(_scored(spark, source), min_races)


def run_dominant_teams(spark: SparkSession, source: str, min_races: int = 50) -> DataFrame:
    return dominant_teams(_scored(spark, source), min_races)


def run_dominant_drivers_in_period(
    spark: SparkSession, source: str, first_year: int = 2011, last_year: int = 2020, min_races: int = 50
) -> DataFrame:
    return dominant_drivers_in_period(_scored(spark, source), first_year, last_year, min_races)


def run_dominant_teams_in_period(
    spark: SparkSession, source: str, first_year: int = 2011, last_year: int = 2020, min_races: int = 50
) -> DataFrame:
    return dominant_teams_in_period(_scored(spark, source), first_year, last_year, min_races)


def run_dominant_drivers_by_year(
    spark: SparkSession, source: str, top_k: int = 10, min_races: int = 50
) -> DataFrame:
    return dominant_drivers_by_year(_scored(spark, source, reread=True), top_k, min_races)


def run_dominant_teams_by_year(
    spark: SparkSession, source: str, top_k: int = 5, min_races: int = 50
) -> DataFrame:
    return dominant_teams_by_year(_scored(spark, source, reread=True), top_k, min_races)
