"""Why cars were not classified, per team and season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from racelake.operators.current import current_results
from racelake.plans.model import CURRENT_RESULTS_SQL, Archive
from racelake.sources.processed import results_snake


def retirement_causes(current: DataFrame, races: DataFrame, status: DataFrame) -> DataFrame:
    """Cars not classified per team, season and cause, their share, and the laps that the team drove per case.

    ``current`` holds current results with their status_id. Status codes with
    the same text are one cause; codes without a text are one cause, NULL.
    """
    rows = current.where(F.col("constructor_id").isNotNull()).join(races.select("race_id", "race_year"), "race_id")
    team = ["race_year", "constructor_id"]
    cases, laps = F.count(F.when(F.col("position").isNull(), True)), F.sum(F.coalesce("laps", F.lit(0)))
    # Added up per code first, so that only a few rows per team look up their text.
    by_code = rows.groupBy(*team, "status_id").agg(cases.alias("cars"), laps.alias("laps"))
    texts = status.select(F.col("statusId").cast("string").alias("status_id"), F.col("status").alias("cause"))
    by_cause = by_code.join(texts, "status_id", "left").groupBy(*team, "cause").agg(F.sum("cars").alias("cars"), F.sum("laps").alias("laps"))
    whole = Window.partitionBy(*team)
    shares = by_cause.withColumns({"all_cars": F.sum("cars").over(whole), "all_laps": F.sum("laps").over(whole)}).where(F.col("cars") > 0)
    return shares.select(
        *team, "cause", "cars", (F.col("cars") / F.col("all_cars")).alias("share"), (F.col("all_laps") / F.col("cars")).alias("laps_per_case")
    )


def run_retirement_causes(spark: SparkSession, source: str) -> DataFrame:
    archive = Archive(spark, source)
    current = current_results(results_snake(archive.deliveries.results()))
    return retirement_causes(current, archive.table("races"), archive.deliveries.status())


# Reference SQL (DuckDB, over the raw tables registered under their names).
RETIREMENT_CAUSES_SQL = f"""
WITH entries AS (
    SELECT r.year, c.constructorId, c.position, c.laps, s.status
    FROM ({CURRENT_RESULTS_SQL}) c JOIN races r ON r.raceId = c.raceId
    LEFT JOIN status s ON CAST(s.statusId AS VARCHAR) = c.statusId
    WHERE c.constructorId IS NOT NULL
), teams AS (
    SELECT year, constructorId, count(*) FILTER (WHERE position IS NULL) AS cars, sum(coalesce(laps, 0)) AS laps
    FROM entries GROUP BY year, constructorId
)
SELECT e.year AS race_year, e.constructorId AS constructor_id, e.status AS cause, count(*) AS cars,
       count(*) / any_value(t.cars) AS share, CAST(any_value(t.laps) AS DOUBLE) / count(*) AS laps_per_case
FROM entries e JOIN teams t ON t.year = e.year AND t.constructorId = e.constructorId
WHERE e.position IS NULL
GROUP BY e.year, e.constructorId, e.status
"""
