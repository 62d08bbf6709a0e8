"""End-to-end runs: load a delivery date, catch up on all dates, export reports.

A delivery run loads the seven reference datasets whole, merges that date's
results batch by race (replace-by-race, so a rerun changes nothing), rebuilds
the four presentation tables from the processed layer and reports the rows now
held for each race of the batch.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racelake.operators.current import current_results
from racelake.operators.partitions import run_together
from racelake.plans import dominance
from racelake.plans.ingest import (
    DEFAULT_SOURCE,
    INGEST_RESULTS_REPLACE_RACES_SQL,
    load_dataset,
    load_results_backlog,
    load_results_batch,
)
from racelake.plans.model import (
    RACE_RESULTS_COLUMNS,
    RACE_RESULTS_SQL,
    Archive,
    calculated_race_results,
    constructor_standings,
    driver_standings,
    race_results,
)
from racelake.sources.deliveries import Deliveries
from racelake.sources.lake import PRESENTATION, Lake, overwrite, write_csv_report
from racelake.sources.stored import WITHDRAWN, log_event, read_processed, register_tables

REFERENCE_DATASETS = ("circuits", "races", "constructors", "drivers", "pit_stops", "lap_times", "qualifying")


def load_reference_data(deliveries: Deliveries, lake: Lake, file_date: str, data_source: str) -> None:
    """Replace the seven reference datasets; they are independent, so they load together."""
    run_together(
        [partial(load_dataset, deliveries, lake, dataset, data_source, file_date) for dataset in REFERENCE_DATASETS]
    )


def rebuild_presentation(spark: SparkSession, lake: Lake) -> None:
    """Rebuild race_results, then the tables derived from it, from the processed layer.

    race_results is stored first and the others read it back, so the joins run
    once per rebuild; the three derived tables are written together.
    """
    processed = {name: read_processed(spark, lake, name) for name in ("races", "circuits", "drivers", "constructors")}
    built = race_results(
        current_results(read_processed(spark, lake, "results")),
        processed["races"],
        processed["circuits"],
        processed["drivers"],
        processed["constructors"],
    )
    overwrite(built, lake.presentation("race_results"))
    stored = spark.read.parquet(lake.presentation("race_results"))
    run_together(
        [
            partial(overwrite, driver_standings(stored), lake.presentation("driver_standings")),
            partial(overwrite, constructor_standings(stored), lake.presentation("constructor_standings")),
            partial(overwrite, calculated_race_results(stored), lake.presentation("calculated_race_results")),
        ]
    )


def load_delivery_batch(
    spark: SparkSession, deliveries: Deliveries, lake: Lake, file_date: str, data_source: str = DEFAULT_SOURCE
) -> DataFrame:
    """One delivery run; returns race_id and result_count for the batch's races.

    The audit is a stored snapshot (one row per race of the batch), so later
    runs that rewrite the results table do not change what this run returned.
    """
    load_reference_data(deliveries, lake, file_date, data_source)
    load_results_batch(deliveries, lake, file_date, "merge", data_source)
    rebuild_presentation(spark, lake)
    return batch_audit(spark, deliveries, lake, file_date).checkpoint(eager=True)


def batch_audit(spark: SparkSession, deliveries: Deliveries, lake: Lake, file_date: str) -> DataFrame:
    """Rows the processed results hold for each race of one batch.

    The semi join on race_id keeps only the batch's races before counting.
    """
    batch_races = deliveries.results(file_date).where(F.col("raceId").isNotNull()).select(
        F.col("raceId").alias("race_id")
    )
    held = read_processed(spark, lake, "results").join(batch_races.distinct(), "race_id", "left_semi")
    return held.groupBy("race_id").agg(F.count(F.lit(1)).alias("result_count"))


def load_all_deliveries(
    spark: SparkSession, deliveries: Deliveries, lake: Lake, data_source: str = DEFAULT_SOURCE
) -> DataFrame:
    """Catch up: every results date once, oldest first, then one presentation rebuild.

    Reference data is replaced whole by every run, so only the latest date's
    copy survives a catch-up: it is loaded once. The results backlog is merged
    by race in one write (the same rows as one load per date, oldest first),
    and the presentation tables, which depend only on the final processed
    tables, are rebuilt once.
    """
    dates = deliveries.batch_dates()
    if dates:
        load_reference_data(deliveries, lake, dates[-1], data_source)
    load_results_backlog(deliveries, lake, dates, data_source)
    rebuild_presentation(spark, lake)
    return spark.read.parquet(lake.presentation("race_results")).select(*RACE_RESULTS_COLUMNS)


def withdraw_delivery(spark: SparkSession, lake: Lake, file_date: str) -> DataFrame:
    """Take a results delivery back out of a loaded lake; returns the processed results afterwards.

    Deliveries are stored side by side, so its races show their latest other
    delivery again and nothing is loaded. Loading the delivery again brings it
    back; a catch-up run leaves it out.
    """
    log_event(spark, lake, [file_date], WITHDRAWN)
    rebuild_presentation(spark, lake)
    return read_processed(spark, lake, "results")


def load_dominance_reports(spark: SparkSession, deliveries: Deliveries, lake: Lake, database: str) -> DataFrame:
    """Load all deliveries and report the leaders' seasons from the stored tables alone.

    Every table gets a name in ``database``, among them the all-time rankings
    ``dominant_drivers`` and ``dominant_teams``.
    """
    load_all_deliveries(spark, deliveries, lake)
    scored = lake.read(spark, PRESENTATION, "calculated_race_results")
    overwrite(dominance.dominant_drivers(scored), lake.presentation("dominant_drivers"))
    overwrite(dominance.dominant_teams(scored), lake.presentation("dominant_teams"))
    register_tables(spark, lake, database)
    return dominance_reports(spark, database)


def dominance_reports(spark: SparkSession, database: str, drivers: int = 10, teams: int = 5) -> DataFrame:
    """The yearly profiles of the leading drivers and teams, from the named tables of a loaded lake."""

    def leaders(report: str, entity: str, top: int) -> str:
        return f"""
            SELECT '{report}' AS report, {entity} AS name, race_year, {report}_rank AS overall_rank, count(*) AS total_races,
                   CAST(sum(calculated_points) AS BIGINT) AS total_points, avg(calculated_points) AS avg_points
            FROM {database}.calculated_race_results
            JOIN (SELECT {entity}, {report}_rank FROM {database}.dominant_{report}s WHERE {report}_rank <= {top}) USING ({entity})
            GROUP BY {entity}, race_year, {report}_rank"""

    return spark.sql(f"{leaders('driver', 'driver_name', drivers)} UNION ALL {leaders('team', 'team_name', teams)}")


def export_dominance_reports(scored: DataFrame, folder: str) -> tuple[str, str]:
    """Write the driver (top 10) and team (top 5) yearly trends as CSV with headers."""
    drivers_path = f"{folder.rstrip('/')}/dominant_drivers_by_year"
    teams_path = f"{folder.rstrip('/')}/dominant_teams_by_year"
    write_csv_report(dominance.dominant_drivers_by_year(scored), drivers_path)
    write_csv_report(dominance.dominant_teams_by_year(scored), teams_path)
    return drivers_path, teams_path


DRIVER_TREND_SCHEMA = "driver_name string, race_year int, total_races bigint, total_points bigint, avg_points double"


# Jobs over a delivery folder.


def run_load_delivery_batch(
    spark: SparkSession, source: str, file_date: str | None = None, data_source: str = DEFAULT_SOURCE
) -> DataFrame:
    """Run the delivery of ``file_date`` (default: the latest) on a lake holding the earlier ones."""
    deliveries = Deliveries(spark, source)
    dates = deliveries.batch_dates()
    file_date = file_date or dates[-1]
    lake = Lake.scratch(spark, "delivery")
    load_results_backlog(deliveries, lake, [d for d in dates if d < file_date], data_source)
    return load_delivery_batch(spark, deliveries, lake, file_date, data_source)


def run_load_all_deliveries(spark: SparkSession, source: str, data_source: str = DEFAULT_SOURCE) -> DataFrame:
    return load_all_deliveries(spark, Deliveries(spark, source), Lake.scratch(spark, "catch-up"), data_source)


def run_withdraw_delivery(spark: SparkSession, source: str, file_date: str | None = None, data_source: str = DEFAULT_SOURCE) -> DataFrame:
    """Load everything, then withdraw one delivery (default: the latest)."""
    deliveries = Deliveries(spark, source)
    lake = Lake.scratch(spark, "withdraw")
    dates = deliveries.batch_dates()
    tables = ("races", "circuits", "drivers", "constructors")
    run_together([partial(load_dataset, deliveries, lake, name, data_source, dates[-1]) for name in tables])
    load_results_backlog(deliveries, lake, dates, data_source)
    return withdraw_delivery(spark, lake, file_date or dates[-1])


def run_export_dominance_reports(spark: SparkSession, source: str) -> DataFrame:
    """Write both trend reports and return the driver trend as read back from its file."""
    lake = Lake.scratch(spark, "reports")
    scored = Archive(spark, source).scored_results(reread=True)
    drivers_path, _ = export_dominance_reports(scored, f"{lake.root}/reports")
    return spark.read.schema(DRIVER_TREND_SCHEMA).option("header", "true").csv(drivers_path)


# Reference SQL (DuckDB, over the raw tables registered under their names).

LOAD_DELIVERY_BATCH_SQL = """
SELECT raceId AS race_id, count(*) AS result_count
FROM results
WHERE file_date = (SELECT max(file_date) FROM results) AND raceId IS NOT NULL
GROUP BY raceId
"""

LOAD_ALL_DELIVERIES_SQL = RACE_RESULTS_SQL

WITHDRAW_DELIVERY_SQL = f"""
WITH results AS (SELECT * FROM results WHERE file_date < (SELECT max(file_date) FROM results))
{INGEST_RESULTS_REPLACE_RACES_SQL}
"""

EXPORT_DOMINANCE_REPORTS_SQL = dominance.DOMINANT_DRIVERS_BY_YEAR_SQL

DOMINANCE_REPORTS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{report}' AS report, {entity} AS name, race_year, {report}_rank AS overall_rank, y.total_races, y.total_points, y.avg_points
    FROM ({by_year}) y JOIN (SELECT {entity}, {report}_rank FROM ({ranking})) USING ({entity})
    """
    for report, entity, by_year, ranking in (
        ("driver", "driver_name", dominance.DOMINANT_DRIVERS_BY_YEAR_SQL, dominance.DOMINANT_DRIVERS_SQL),
        ("team", "team_name", dominance.DOMINANT_TEAMS_BY_YEAR_SQL, dominance.DOMINANT_TEAMS_SQL),
    )
)
