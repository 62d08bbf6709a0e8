"""Approximate summaries for dashboards: distinct drivers per season, lap-time
quantiles per circuit, the heaviest lap leaders and median pit-stop times.

Sketches are Spark's built-in mergeable aggregates (HyperLogLog++ for
distinct counts, the Greenwald-Khanna summary behind ``percentile_approx``),
so each runs as one pass with per-task partial sketches merged after the
shuffle; a circuit or team holding a large share of rows only grows its
sketch, not a partition of raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racelake.plans.careers import calendar
from racelake.plans.model import Archive
from racelake.plans.pits import stops_by_team

# Relative standard deviation of the distinct-count sketch; the reported
# estimates must stay within 5% of the truth.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000
# Heavy-hitter thresholds as shares of all laps led: everyone at or above the
# report share is listed, nobody below the ignore share.
REPORT_SHARE = 0.01
IGNORE_SHARE = 0.005


def approx_distinct_drivers_per_season(results: DataFrame, races: DataFrame) -> DataFrame:
    rows = results.where(F.col("driver_id").isNotNull()).join(races.select("race_id", "race_year"), "race_id")
    return rows.groupBy("race_year").agg(
        F.approx_count_distinct("driver_id", DISTINCT_RSD).cast("double").alias("drivers_estimate")
    )


def approx_lap_time_quantiles(lap_times: DataFrame, cal: DataFrame) -> DataFrame:
    laps = (
        lap_times.where(F.col("milliseconds").isNotNull())
        .select("race_id", "driver_id", "lap", "milliseconds")
        .distinct()
        .join(cal.select("race_id", "circuit_id"), "race_id")
    )
    quantiles = F.percentile_approx("milliseconds", [0.5, 0.9], QUANTILE_ACCURACY)
    return laps.groupBy("circuit_id").agg(F.count(F.lit(1)).alias("laps"), quantiles.alias("__q")).select(
        "circuit_id",
        "laps",
        F.col("__q")[0].cast("double").alias("p50_ms"),
        F.col("__q")[1].cast("double").alias("p90_ms"),
    )


def approx_laps_led_top_k(spark: SparkSession, lap_times: DataFrame) -> DataFrame:
    """Drivers who led a large share of laps, with their lap counts.

    Counts per driver are combined on every task before the shuffle, so memory
    is bounded by the number of distinct leaders, not by laps. The cut sits
    halfway between the two thresholds; counts are exact, which is within any
    allowed error.
    """
    led = lap_times.where(F.col("position") == 1).select("race_id", "lap", "driver_id").distinct()
    counts = led.groupBy("driver_id").agg(F.count(F.lit(1)).alias("__n")).checkpoint(eager=True)
    total = counts.agg(F.sum("__n")).first()[0] or 0
    cut = (REPORT_SHARE + IGNORE_SHARE) / 2 * total
    return counts.where(F.col("__n") >= F.lit(cut)).select(
        "driver_id", F.col("__n").cast("double").alias("laps_led_estimate")
    )


def approx_pit_stop_median(stops: DataFrame) -> DataFrame:
    return stops.groupBy("race_year", "constructor_id").agg(
        F.count(F.lit(1)).alias("stops"),
        F.percentile_approx("milliseconds", 0.5, QUANTILE_ACCURACY).cast("double").alias("median_ms_estimate"),
    )


# Jobs over a delivery folder.


def run_approx_distinct_drivers_per_season(spark: SparkSession, source: str) -> DataFrame:
    a = Archive(spark, source)
    return approx_distinct_drivers_per_season(a.table("results"), a.table("races"))


def run_approx_lap_time_quantiles(spark: SparkSession, source: str) -> DataFrame:
    a = Archive(spark, source)
    return approx_lap_time_quantiles(a.table("lap_times"), calendar(a))


def run_approx_laps_led_top_k(spark: SparkSession, source: str) -> DataFrame:
    return approx_laps_led_top_k(spark, Archive(spark, source).table("lap_times"))


def run_approx_pit_stop_median(spark: SparkSession, source: str) -> DataFrame:
    a = Archive(spark, source)
    return approx_pit_stop_median(stops_by_team(a.table("pit_stops"), a.current_results(), a.table("races")))
