"""Presentation tables and dominance reports against their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from racelake.plans import dominance, model
from tests.compare import assert_same

PRESENTATION = [
    (model.run_driver_standings, model.DRIVER_STANDINGS_SQL),
    (model.run_constructor_standings, model.CONSTRUCTOR_STANDINGS_SQL),
    (model.run_calculated_race_results, model.CALCULATED_RACE_RESULTS_SQL),
    (model.run_rescored_driver_standings, model.RESCORED_DRIVER_STANDINGS_SQL),
    (model.run_season_driver_standings, model.SEASON_DRIVER_STANDINGS_SQL),
    (model.run_season_constructor_standings, model.SEASON_CONSTRUCTOR_STANDINGS_SQL),
    (model.run_season_champions, model.SEASON_CHAMPIONS_SQL),
    (model.run_constructor_champions, model.CONSTRUCTOR_CHAMPIONS_SQL),
    (dominance.run_dominant_drivers, dominance.DOMINANT_DRIVERS_SQL),
    (dominance.run_dominant_teams, dominance.DOMINANT_TEAMS_SQL),
    (dominance.run_dominant_drivers_in_period, dominance.DOMINANT_DRIVERS_IN_PERIOD_SQL),
    (dominance.run_dominant_teams_in_period, dominance.DOMINANT_TEAMS_IN_PERIOD_SQL),
    (dominance.run_dominant_drivers_by_year, dominance.DOMINANT_DRIVERS_BY_YEAR_SQL),
    (dominance.run_dominant_teams_by_year, dominance.DOMINANT_TEAMS_BY_YEAR_SQL),
]


@pytest.mark.parametrize("job,sql", PRESENTATION, ids=[j.__name__ for j, _ in PRESENTATION])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_reference_sql(spark, duck, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    assert_same(job(spark, source), duck(source, sql))


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_race_results(spark, duck, request, folder):
    source = request.getfixturevalue(folder)
    got = model.run_race_results(spark, source)
    assert_same(got, duck(source, model.RACE_RESULTS_SQL), ignore=("create_date",))
    # One load time for every row of the run.
    assert got.select(F.countDistinct("create_date")).first()[0] == 1
    assert got.where(F.col("create_date").isNull()).count() == 0
