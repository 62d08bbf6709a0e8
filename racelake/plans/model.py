"""The presentation model: race_results, season standings and scored finishes.

``Archive`` gives the processed shape of every dataset, from a loaded lake or
straight from the deliveries, so every report runs with or without a load. The
presentation functions are pure DataFrame plans over those shapes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racelake.operators.current import current_results
from racelake.operators.ranking import rank_within
from racelake.sources.deliveries import Deliveries
from racelake.sources.lake import PRESENTATION, Lake, overwrite, path_exists, stored
from racelake.sources.processed import processed_columns, to_processed
from racelake.sources.stored import read_processed

# Modern championship points by finishing position (1st to 10th).
MODERN_POINTS = {1: 25, 2: 18, 3: 15, 4: 12, 5: 10, 6: 8, 7: 6, 8: 4, 9: 2, 10: 1}

RACE_RESULTS_COLUMNS = [
    "race_year",
    "race_name",
    "race_date",
    "circuit_location",
    "driver_name",
    "driver_number",
    "driver_nationality",
    "team",
    "grid",
    "fastest_lap",
    "race_time",
    "points",
    "position",
    "create_date",
]


class Archive:
    """Processed-shape views of what one folder holds: a loaded lake, tables, or raw delivery files.

    Reports that go by race dates need the deliveries: a processed race has
    only a start time, which is NULL where the delivered one was unreadable.
    """

    def __init__(self, spark: SparkSession, source: str, layout: str | None = None):
        self.spark = spark
        self._deliveries = Deliveries(spark, source, layout)
        self.lake = Lake(source) if path_exists(spark, Lake(source).processed("results")) else None

    @property
    def deliveries(self) -> Deliveries:
        if self.lake:
            raise ValueError(f"this report needs delivered fields that the lake {self.lake.root} does not keep")
        return self._deliveries

    def table(self, name: str) -> DataFrame:
        if self.lake:
            dated = ["file_date"] if name == "results" else []
            return read_processed(self.spark, self.lake, name).select(*processed_columns(name), *dated)
        if name == "results":
            return to_processed("results", self.deliveries.results(), keep=("file_date",))
        return to_processed(name, self.deliveries.read(name))

    def current_results(self) -> DataFrame:
        return current_results(self.table("results"))

    def _built(self, table: str) -> DataFrame | None:
        """A presentation table that the lake already holds."""
        if self.lake and self.lake.exists(self.spark, PRESENTATION, table):
            return self.lake.read(self.spark, PRESENTATION, table)
        return None

    def scored_results(self, reread: bool = False) -> DataFrame:
        """``calculated_race_results``; stored first if a report is going to read them more than once."""
        if built := self._built("calculated_race_results"):
            return built
        scored = calculated_race_results(self.race_results())
        return stored(scored) if reread else scored

    def race_results(self) -> DataFrame:
        if built := self._built("race_results"):
            return built
        return race_results(
            self.current_results(),
            self.table("races"),
            self.table("circuits"),
            self.table("drivers"),
            self.table("constructors"),
        )

    def register_views(self, prefix: str = "") -> list[str]:
        """Name every processed shape and the presentation tables as temp views.

        Reports can then be written in SQL (``spark.sql``) against
        ``circuits`` ... ``qualifying``, ``race_results``, ``driver_standings``,
        ``constructor_standings`` and ``calculated_race_results``. Views are
        plans, not copies: each query is optimised as a whole.
        """
        views = {name: self.table(name) for name in
                 ("circuits", "races", "constructors", "drivers", "results", "lap_times", "pit_stops", "qualifying")}
        built = self.race_results()
        views.update(
            race_results=built,
            driver_standings=driver_standings(built),
            constructor_standings=constructor_standings(built),
            calculated_race_results=calculated_race_results(built),
        )
        for name, df in views.items():
            df.createOrReplaceTempView(prefix + name)
        return [prefix + name for name in views]


def race_results(
    current: DataFrame,
    races: DataFrame,
    circuits: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
) -> DataFrame:
    """Every current result with its race, circuit, driver and team.

    Inner joins: a result missing any of the four is dropped. The dimensions
    are projected first so names never clash. Join strategy is left to Spark:
    it broadcasts a dimension only when its measured size is under the
    broadcast threshold and otherwise shuffles; ``current`` arrives hash
    partitioned by race_id, so the race join does not shuffle it again.
    """
    race_info = races.select(
        "race_id",
        "race_year",
        F.col("name").alias("race_name"),
        F.col("race_timestamp").alias("race_date"),
        "circuit_id",
    ).join(circuits.select("circuit_id", F.col("location").alias("circuit_location")), "circuit_id")
    driver_info = drivers.select(
        "driver_id",
        F.col("name").alias("driver_name"),
        F.col("nationality").alias("driver_nationality"),
    )
    team_info = constructors.select("constructor_id", F.col("name").alias("team"))
    facts = current.select(
        "race_id",
        "driver_id",
        "constructor_id",
        F.col("number").alias("driver_number"),
        "grid",
        "fastest_lap",
        F.col("time").alias("race_time"),
        "points",
        "position",
    )
    joined = facts.join(race_info, "race_id").join(driver_info, "driver_id").join(team_info, "constructor_id")
    return joined.withColumn("create_date", F.current_timestamp()).select(*RACE_RESULTS_COLUMNS)


def _season_standings(race_results_df: DataFrame, keys: list[str]) -> DataFrame:
    totals = race_results_df.groupBy("race_year", *keys).agg(
        F.sum("points").alias("total_points"),
        F.count(F.when(F.col("position") == 1, True)).alias("wins"),
    )
    return rank_within(
        totals, ["race_year"], [F.desc_nulls_last("total_points"), F.desc("wins")], "rank"
    )


def driver_standings(race_results_df: DataFrame) -> DataFrame:
    """Points, wins and season rank per year, driver name, nationality and team.

    A driver who changed team has one row per team; namesakes of the same
    nationality merge, as the standings group by display text.
    """
    return _season_standings(race_results_df, ["driver_name", "driver_nationality", "team"])


def constructor_standings(race_results_df: DataFrame) -> DataFrame:
    """Points, wins and season rank per year and team name."""
    return _season_standings(race_results_df, ["team"])


def rescored_driver_standings(race_results_df: DataFrame) -> DataFrame:
    """Driver standings with one modern points scale for every era.

    The scale: 1st 25, 2nd 18, 3rd 15, 4th 12, 5th 10, 6th 8, 7th 6, 8th 4,
    9th 2, 10th 1; anything else scores 0. Delivered points are ignored.
    """
    scale = F.create_map(*[F.lit(x) for pair in MODERN_POINTS.items() for x in pair])
    scored = race_results_df.withColumn(
        "__score", F.coalesce(F.element_at(scale, F.col("position")), F.lit(0))
    )
    totals = scored.groupBy("race_year", "driver_name", "driver_nationality", "team").agg(
        F.sum("__score").cast("long").alias("rescored_points"),
        F.count(F.when(F.col("position") == 1, True)).alias("wins"),
    )
    return rank_within(totals, ["race_year"], [F.desc("rescored_points"), F.desc("wins")], "rank")



def calculated_race_results(race_results_df: DataFrame, cutoff: int = 10) -> DataFrame:
    """Score finishes on one scale for all eras: ``cutoff + 1 - position``.

    Only positions 1..cutoff are kept; NULL and later positions drop out.
    Delivered points play no part, so a win scores ``cutoff`` in every era.
    """
    return race_results_df.where(F.col("position").between(1, cutoff)).select(
        "race_year",
        F.col("team").alias("team_name"),
        "driver_name",
        (F.lit(cutoff + 1) - F.col("position")).cast("int").alias("calculated_points"),
    )


def season(standings: DataFrame, year: int) -> DataFrame:
    """The standings rows of one season (pushes down to the partition or scan)."""
    return standings.where(F.col("race_year") == F.lit(year))


def champions(standings: DataFrame) -> DataFrame:
    """Rows ranked first in their season; ties on points and wins are all kept."""
    return standings.where(F.col("rank") == 1).drop("rank")


# Reference SQL (DuckDB, over the raw tables registered under their names).

CURRENT_RESULTS_SQL = """
SELECT DISTINCT * EXCLUDE (latest_file_date)
FROM (
    SELECT *, max(file_date) OVER (PARTITION BY raceId) AS latest_file_date
    FROM results
    WHERE raceId IS NOT NULL
)
WHERE file_date = latest_file_date
"""

RACE_DATE_SQL = """
CASE WHEN regexp_full_match(r.time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
     THEN CAST(r.date AS TIMESTAMP) + CAST(r.time AS INTERVAL) END
"""

RACE_RESULTS_SQL = f"""
SELECT r.year AS race_year,
       r.name AS race_name,
       {RACE_DATE_SQL} AS race_date,
       c.location AS circuit_location,
       d.name.forename || ' ' || d.name.surname AS driver_name,
       cr.number AS driver_number,
       d.nationality AS driver_nationality,
       k.name AS team,
       cr.grid,
       cr.fastestLap AS fastest_lap,
       cr.time AS race_time,
       cr.points,
       cr.position,
       current_timestamp AS create_date
FROM ({CURRENT_RESULTS_SQL}) cr
JOIN races r ON cr.raceId = r.raceId
JOIN circuits c ON r.circuitId = c.circuitId
JOIN drivers d ON cr.driverId = d.driverId
JOIN constructors k ON cr.constructorId = k.constructorId
"""

DRIVER_STANDINGS_SQL = f"""
SELECT race_year, driver_name, driver_nationality, team, total_points, wins,
       CAST(rank() OVER (PARTITION BY race_year
                         ORDER BY total_points DESC NULLS LAST, wins DESC) AS INTEGER) AS rank
FROM (
    SELECT race_year, driver_name, driver_nationality, team,
           sum(points) AS total_points,
           count(CASE WHEN position = 1 THEN 1 END) AS wins
    FROM ({RACE_RESULTS_SQL})
    GROUP BY race_year, driver_name, driver_nationality, team
)
"""

CONSTRUCTOR_STANDINGS_SQL = f"""
SELECT race_year, team, total_points, wins,
       CAST(rank() OVER (PARTITION BY race_year
                         ORDER BY total_points DESC NULLS LAST, wins DESC) AS INTEGER) AS rank
FROM (
    SELECT race_year, team,
           sum(points) AS total_points,
           count(CASE WHEN position = 1 THEN 1 END) AS wins
    FROM ({RACE_RESULTS_SQL})
    GROUP BY race_year, team
)
"""

RESCORED_DRIVER_STANDINGS_SQL = f"""
SELECT race_year, driver_name, driver_nationality, team, rescored_points, wins,
       CAST(rank() OVER (PARTITION BY race_year
                         ORDER BY rescored_points DESC, wins DESC) AS INTEGER) AS rank
FROM (
    SELECT race_year, driver_name, driver_nationality, team,
           CAST(sum(CASE position WHEN 1 THEN 25 WHEN 2 THEN 18 WHEN 3 THEN 15 WHEN 4 THEN 12
                                  WHEN 5 THEN 10 WHEN 6 THEN 8 WHEN 7 THEN 6 WHEN 8 THEN 4
                                  WHEN 9 THEN 2 WHEN 10 THEN 1 ELSE 0 END) AS BIGINT) AS rescored_points,
           count(CASE WHEN position = 1 THEN 1 END) AS wins
    FROM ({RACE_RESULTS_SQL})
    GROUP BY race_year, driver_name, driver_nationality, team
)
"""

CALCULATED_RACE_RESULTS_SQL = f"""
SELECT race_year, team AS team_name, driver_name,
       CAST(11 - position AS INTEGER) AS calculated_points
FROM ({RACE_RESULTS_SQL})
WHERE position BETWEEN 1 AND 10
"""

SEASON_DRIVER_STANDINGS_SQL = f"SELECT * FROM ({DRIVER_STANDINGS_SQL}) WHERE race_year = 2020"

SEASON_CONSTRUCTOR_STANDINGS_SQL = f"SELECT * FROM ({CONSTRUCTOR_STANDINGS_SQL}) WHERE race_year = 2020"

SEASON_CHAMPIONS_SQL = f"""
SELECT race_year, driver_name, driver_nationality, team, total_points, wins
FROM ({DRIVER_STANDINGS_SQL}) WHERE rank = 1
"""

CONSTRUCTOR_CHAMPIONS_SQL = f"""
SELECT race_year, team, total_points, wins
FROM ({CONSTRUCTOR_STANDINGS_SQL}) WHERE rank = 1
"""


# Jobs: read the deliveries under ``source``, build, store, return.


def _store(spark: SparkSession, df: DataFrame, table: str, lake: Lake | None) -> DataFrame:
    """Replace a presentation table and return it as stored."""
    lake = lake or Lake.scratch(spark, table)
    overwrite(df, lake.presentation(table))
    return spark.read.parquet(lake.presentation(table))


def run_race_results(spark: SparkSession, source: str, lake: Lake | None = None) -> DataFrame:
    """Build and store the race_results presentation table."""
    return _store(spark, Archive(spark, source).race_results(), "race_results", lake)


def run_driver_standings(spark: SparkSession, source: str, lake: Lake | None = None) -> DataFrame:
    """Build and store the driver_standings presentation table."""
    return _store(spark, driver_standings(Archive(spark, source).race_results()), "driver_standings", lake)


def run_constructor_standings(spark: SparkSession, source: str, lake: Lake | None = None) -> DataFrame:
    """Build and store the constructor_standings presentation table."""
    table = constructor_standings(Archive(spark, source).race_results())
    return _store(spark, table, "constructor_standings", lake)


def run_calculated_race_results(
    spark: SparkSession, source: str, cutoff: int = 10, lake: Lake | None = None
) -> DataFrame:
    """Build and store the scored finishes the dominance reports read."""
    table = calculated_race_results(Archive(spark, source).race_results(), cutoff)
    return _store(spark, table, "calculated_race_results", lake)


def run_rescored_driver_standings(spark: SparkSession, source: str) -> DataFrame:
    return rescored_driver_standings(Archive(spark, source).race_results())


def run_season_driver_standings(spark: SparkSession, source: str, year: int = 2020) -> DataFrame:
    return season(driver_standings(Archive(spark, source).race_results()), year)


def run_season_constructor_standings(spark: SparkSession, source: str, year: int = 2020) -> DataFrame:
    return season(constructor_standings(Archive(spark, source).race_results()), year)


def run_season_champions(spark: SparkSession, source: str) -> DataFrame:
    return champions(driver_standings(Archive(spark, source).race_results()))


def run_constructor_champions(spark: SparkSession, source: str) -> DataFrame:
    return champions(constructor_standings(Archive(spark, source).race_results()))
