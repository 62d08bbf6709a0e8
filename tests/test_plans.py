"""Physical plan properties: filters reach the scan, leaders are a semi join,
and no query falls back to Python evaluation, cross products or nested loops."""

from __future__ import annotations

import pytest

from racelake.plans import careers, dominance, laps, model, quality, seasons

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trend_leaders_are_a_semi_join(spark, sf01):
    plan = plan_of(dominance.run_dominant_drivers_by_year(spark, sf01))
    assert "LeftSemi" in plan


def test_year_span_reaches_the_races_scan(spark, sf01):
    plan = plan_of(dominance.run_dominant_drivers_in_period(spark, sf01, 2011, 2020))
    assert "GreaterThanOrEqual(year,2011)" in plan and "LessThanOrEqual(year,2020)" in plan


def test_scans_read_only_needed_columns(spark, sf01):
    plan = plan_of(laps.run_laps_led(spark, sf01))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "lap_times" in line][0]
    assert "milliseconds" not in scan.split("ReadSchema")[1]


@pytest.mark.parametrize(
    "job",
    [
        model.run_rescored_driver_standings,
        dominance.run_dominant_teams,
        careers.run_driver_career_summary,
        careers.run_hat_tricks,
        seasons.run_points_gap_to_leader,
        laps.run_lap_position_changes,
        quality.run_validate_results,
        quality.run_race_duration_check,
    ],
)
def test_no_python_or_cross_products(spark, sf01, job):
    plan = plan_of(job(spark, sf01))
    assert not [word for word in FORBIDDEN if word in plan]
