"""Data-quality jobs over results deliveries: validation with quarantine,
orphan detection, exact-duplicate removal, a keyed latest-version merge and
cross-checks of results against lap timing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from racelake.plans.ingest import DEFAULT_SOURCE, prepare, store_deliveries
from racelake.plans.model import CURRENT_RESULTS_SQL, Archive
from racelake.sources import schemas
from racelake.sources.batches import BatchTable
from racelake.sources.deliveries import Deliveries
from racelake.sources.lake import Lake, overwrite
from racelake.sources.processed import RESULTS_WITH_STATUS, results_snake


def _id_set(df: DataFrame, column: str, flag: str) -> DataFrame:
    """Distinct ids of a reference table with a marker column for left joins."""
    return df.where(F.col(column).isNotNull()).select(F.col(column).alias(f"__{flag}")).distinct().withColumn(
        flag, F.lit(True)
    )


def _flag_membership(results: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Results with race_ok, driver_ok, constructor_ok (TRUE when the id is known).

    Left joins against distinct id sets; Spark broadcasts an id set only when
    its measured size allows and otherwise shuffles, with skewed ids split
    by adaptive execution.
    """
    flagged = results
    for ids, key, flag in (
        (races, "raceId", "race_ok"),
        (drivers, "driverId", "driver_ok"),
        (constructors, "constructorId", "constructor_ok"),
    ):
        known = _id_set(ids, key, flag)
        flagged = flagged.join(known, flagged[key] == known[f"__{flag}"], "left").drop(f"__{flag}")
        flagged = flagged.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    return flagged


def validate_results(results: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Every raw results row with ``reason``: the first rule it fails, NULL if valid.

    Rules in order: missing_key, unknown_race, unknown_driver,
    unknown_constructor, bad_points (NULL or negative), bad_order (NULL or
    below 1).
    """
    flagged = _flag_membership(results, races, drivers, constructors)
    keys_missing = (
        F.col("resultId").isNull()
        | F.col("raceId").isNull()
        | F.col("driverId").isNull()
        | F.col("constructorId").isNull()
    )
    reason = (
        F.when(keys_missing, "missing_key")
        .when(~F.col("race_ok"), "unknown_race")
        .when(~F.col("driver_ok"), "unknown_driver")
        .when(~F.col("constructor_ok"), "unknown_constructor")
        .when(F.col("points").isNull() | (F.col("points") < 0), "bad_points")
        .when(F.col("positionOrder").isNull() | (F.col("positionOrder") < 1), "bad_order")
    )
    return flagged.withColumn("reason", reason).drop("race_ok", "driver_ok", "constructor_ok")


def quarantine(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNotNull()).select(
        F.col("resultId").alias("result_id"),
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"),
        "file_date",
        "reason",
    )


def orphan_results(results: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Results (with all three ids present) whose race, driver or team is unknown."""
    complete = results.where(
        F.col("raceId").isNotNull() & F.col("driverId").isNotNull() & F.col("constructorId").isNotNull()
    ).select("resultId", "raceId", "driverId", "constructorId")
    flagged = _flag_membership(complete, races, drivers, constructors)
    return (
        flagged.where(~(F.col("race_ok") & F.col("driver_ok") & F.col("constructor_ok")))
        .select(
            F.col("resultId").alias("result_id"),
            F.col("raceId").alias("race_id"),
            F.col("driverId").alias("driver_id"),
            F.col("constructorId").alias("constructor_id"),
            (~F.col("race_ok")).alias("missing_race"),
            (~F.col("driver_ok")).alias("missing_driver"),
            (~F.col("constructor_ok")).alias("missing_constructor"),
        )
        .distinct()
    )


def dedupe_results(results: DataFrame) -> DataFrame:
    """One copy of every exactly repeated results line (batch date included)."""
    return results_snake(results).distinct()


UPSERT_COLUMNS = [
    "result_id",
    "race_id",
    "driver_id",
    "constructor_id",
    "grid",
    "laps",
    "milliseconds",
    "number",
    "points",
    "position",
    "position_order",
    "position_text",
    "time",
    "fastest_lap",
    "fastest_lap_time",
    "fastest_lap_speed",
    "rank",
    "status_id",
    "file_date",
]


def latest_by_result(rows: DataFrame) -> DataFrame:
    """One row per non-NULL result_id: the newest delivery wins.

    Among rows of the newest delivery the smallest position_order, then the
    smallest race_id wins; the remaining columns only make the pick
    deterministic. Result ids are small groups, so the window is not skewed.
    """
    order = [F.desc("file_date"), F.asc_nulls_last("position_order"), F.asc_nulls_last("race_id")]
    order += [F.asc_nulls_last(c) for c in UPSERT_COLUMNS if c not in ("file_date", "position_order", "race_id")]
    w = Window.partitionBy("result_id").orderBy(*order)
    return (
        rows.where(F.col("result_id").isNotNull())
        .withColumn("__pick", F.row_number().over(w))
        .where(F.col("__pick") == 1)
        .select(*UPSERT_COLUMNS)
    )


def latest_results(lake: Lake) -> BatchTable:
    """The lake's table of results with one row per result_id, the newest delivery winning.

    Batches can be added in any order and repeatedly.
    """
    source = {dst: src for dst, src in RESULTS_WITH_STATUS}
    schema = StructType([StructField(c, schemas.RESULTS[source[c]].dataType) for c in UPSERT_COLUMNS])
    return BatchTable(lake.processed("results_latest"), schema, "result_id", latest_by_result)


def upsert_shape(raw_results: DataFrame) -> DataFrame:
    """Raw results in the upsert column order, snake case, values unchanged."""
    source = {dst: src for dst, src in RESULTS_WITH_STATUS}
    return raw_results.select(*[F.col(source[c]).alias(c) for c in UPSERT_COLUMNS])


def lap_count_check(current: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Cars whose reported lap count differs from the laps actually timed."""
    timed = lap_times.groupBy("race_id", "driver_id").agg(F.countDistinct("lap").alias("timed_laps"))
    reported = current.groupBy("race_id", "driver_id").agg(F.max("laps").alias("result_laps"))
    return (
        timed.join(reported, ["race_id", "driver_id"], "left")
        .where(F.col("result_laps").isNull() | (F.col("result_laps") != F.col("timed_laps")))
        .select("race_id", "driver_id", "result_laps", "timed_laps")
    )


def race_duration_check(current: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Cars whose race time differs from the sum of their timed laps."""
    laps = lap_times.select("race_id", "driver_id", "lap", "milliseconds").distinct()
    totals = laps.groupBy("race_id", "driver_id").agg(
        F.sum("milliseconds").cast("long").alias("__sum"),
        F.max(F.col("milliseconds").isNull().cast("int")).alias("__has_null"),
    ).select(
        "race_id",
        "driver_id",
        F.when(F.col("__has_null") == 0, F.col("__sum")).alias("lap_ms_total"),
    )
    candidates = current.where(
        F.col("milliseconds").isNotNull() & F.col("driver_id").isNotNull()
    ).select("race_id", "driver_id", F.col("milliseconds").alias("result_ms"))
    return (
        candidates.join(totals, ["race_id", "driver_id"])
        .where(F.col("lap_ms_total").isNull() | (F.col("lap_ms_total") != F.col("result_ms")))
        .select("race_id", "driver_id", "result_ms", "lap_ms_total")
        .distinct()
    )


# Jobs over a delivery folder.


def run_validate_results(spark: SparkSession, source: str, lake: Lake | None = None) -> DataFrame:
    """Validate every delivered row; quarantine the bad ones and load the others into the processed results.

    The valid rows of all deliveries are stored side by side, so that each race
    shows those of its latest delivery, and their dates are logged as loaded, so
    that later loads bring in new deliveries only.
    """
    d = Deliveries(spark, source)
    lake = lake or Lake.scratch(spark, "validate")
    validated = validate_results(d.results(), d.races(), d.drivers(), d.constructors()).checkpoint(eager=True)
    overwrite(quarantine(validated), lake.processed("results_quarantine"))
    valid = validated.where(F.col("reason").isNull()).drop("reason")
    store_deliveries(spark, lake, prepare("results", valid, DEFAULT_SOURCE, None), d.batch_dates())
    return spark.read.parquet(lake.processed("results_quarantine"))


def run_orphan_results(spark: SparkSession, source: str) -> DataFrame:
    d = Deliveries(spark, source)
    return orphan_results(d.results(), d.races(), d.drivers(), d.constructors())


def run_dedupe_results(spark: SparkSession, source: str) -> DataFrame:
    return dedupe_results(Deliveries(spark, source).results())


def run_results_upsert_latest(spark: SparkSession, source: str, lake: Lake | None = None) -> DataFrame:
    """Merge every delivery into the keyed target.

    Merging batches one at a time in any order gives the same table as merging
    them together, so the whole archive is merged as one batch.
    """
    target = latest_results(lake or Lake.scratch(spark, "upsert"))
    target.add(latest_by_result(upsert_shape(Deliveries(spark, source).results())), "archive")
    return target.rows(spark)


def run_lap_count_check(spark: SparkSession, source: str) -> DataFrame:
    a = Archive(spark, source)
    return lap_count_check(a.current_results(), a.table("lap_times"))


def run_race_duration_check(spark: SparkSession, source: str) -> DataFrame:
    a = Archive(spark, source)
    return race_duration_check(a.current_results(), a.table("lap_times"))


# Reference SQL (DuckDB, over the raw tables registered under their names).

VALIDATE_RESULTS_SQL = """
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id,
       constructorId AS constructor_id, file_date, reason
FROM (
    SELECT *,
        CASE
            WHEN resultId IS NULL OR raceId IS NULL OR driverId IS NULL OR constructorId IS NULL THEN 'missing_key'
            WHEN raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL) THEN 'unknown_race'
            WHEN driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL) THEN 'unknown_driver'
            WHEN constructorId NOT IN (SELECT constructorId FROM constructors WHERE constructorId IS NOT NULL)
                THEN 'unknown_constructor'
            WHEN points IS NULL OR points < 0 THEN 'bad_points'
            WHEN positionOrder IS NULL OR positionOrder < 1 THEN 'bad_order'
        END AS reason
    FROM results
)
WHERE reason IS NOT NULL
"""

ORPHAN_RESULTS_SQL = """
SELECT DISTINCT resultId AS result_id, raceId AS race_id, driverId AS driver_id,
       constructorId AS constructor_id,
       raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL) AS missing_race,
       driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL) AS missing_driver,
       constructorId NOT IN (SELECT constructorId FROM constructors WHERE constructorId IS NOT NULL)
           AS missing_constructor
FROM results
WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND constructorId IS NOT NULL
  AND (raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)
       OR driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)
       OR constructorId NOT IN (SELECT constructorId FROM constructors WHERE constructorId IS NOT NULL))
"""

DEDUPE_RESULTS_SQL = """
SELECT DISTINCT constructorId AS constructor_id, driverId AS driver_id, fastestLap AS fastest_lap,
       fastestLapSpeed AS fastest_lap_speed, fastestLapTime AS fastest_lap_time, grid, laps,
       milliseconds, number, points, position, positionOrder AS position_order,
       positionText AS position_text, raceId AS race_id, rank, resultId AS result_id,
       statusId AS status_id, time, file_date
FROM results
"""

RESULTS_UPSERT_LATEST_SQL = """
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id,
       constructorId AS constructor_id, grid, laps, milliseconds, number, points, position,
       positionOrder AS position_order, positionText AS position_text, time,
       fastestLap AS fastest_lap, fastestLapTime AS fastest_lap_time,
       fastestLapSpeed AS fastest_lap_speed, rank, statusId AS status_id, file_date
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY resultId
        ORDER BY file_date DESC, positionOrder ASC NULLS LAST, raceId ASC NULLS LAST,
                 driverId, constructorId, grid, laps, milliseconds, number, points, position,
                 positionText, time, fastestLap, fastestLapTime, fastestLapSpeed, rank, statusId
    ) AS pick
    FROM results
    WHERE resultId IS NOT NULL
)
WHERE pick = 1
"""

LAP_COUNT_CHECK_SQL = f"""
WITH timed AS (
    SELECT raceId, driverId, count(DISTINCT lap) AS timed_laps FROM lap_times GROUP BY raceId, driverId
), reported AS (
    SELECT raceId, driverId, max(laps) AS result_laps FROM ({CURRENT_RESULTS_SQL}) GROUP BY raceId, driverId
)
SELECT t.raceId AS race_id, t.driverId AS driver_id, r.result_laps, t.timed_laps
FROM timed t LEFT JOIN reported r ON t.raceId = r.raceId AND t.driverId = r.driverId
WHERE r.result_laps IS NULL OR r.result_laps <> t.timed_laps
"""

RACE_DURATION_CHECK_SQL = f"""
WITH laps AS (SELECT DISTINCT raceId, driverId, lap, milliseconds FROM lap_times),
totals AS (
    SELECT raceId, driverId,
           CASE WHEN count(*) = count(milliseconds) THEN CAST(sum(milliseconds) AS BIGINT) END AS lap_ms_total
    FROM laps GROUP BY raceId, driverId
)
SELECT DISTINCT c.raceId AS race_id, c.driverId AS driver_id, c.milliseconds AS result_ms, t.lap_ms_total
FROM ({CURRENT_RESULTS_SQL}) c JOIN totals t ON c.raceId = t.raceId AND c.driverId = t.driverId
WHERE c.milliseconds IS NOT NULL AND c.driverId IS NOT NULL
  AND (t.lap_ms_total IS NULL OR t.lap_ms_total <> c.milliseconds)
"""
