"""Corrections, leaders as delivered, race pace, form and reliability against reference SQL;
driver and car levels against a direct solution."""

from __future__ import annotations

import numpy as np
import pytest

from racelake.plans import corrections, form, race_pace, reliability
from racelake.plans.driver_vs_car import driver_vs_car, run_driver_vs_car
from racelake.plans.model import CALCULATED_RACE_RESULTS_SQL
from tests.compare import assert_same

JOBS = [
    (corrections.run_results_corrections, corrections.RESULTS_CORRECTIONS_SQL),
    (corrections.run_season_leaders_as_delivered, corrections.SEASON_LEADERS_AS_DELIVERED_SQL),
    (race_pace.run_race_gap_by_lap, race_pace.RACE_GAP_BY_LAP_SQL),
    (race_pace.run_stint_pace, race_pace.STINT_PACE_SQL),
    (race_pace.run_race_pace, race_pace.RACE_PACE_SQL),
    (race_pace.run_safety_car_periods, race_pace.SAFETY_CAR_PERIODS_SQL),
    (reliability.run_retirement_causes, reliability.RETIREMENT_CAUSES_SQL),
    (form.run_pre_race_features, form.PRE_RACE_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_reference_sql(spark, duck, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    assert_same(job(spark, source), duck(source, sql))


def direct_levels(rows, penalty=5.0):
    """(driver level, car level) per driver name from the normal equations."""
    drivers = sorted({r[0] for r in rows}, key=str)
    cars = sorted({r[1:3] for r in rows}, key=str)
    at = {d: i for i, d in enumerate(drivers)}
    car_at = {c: len(drivers) + i for i, c in enumerate(cars)}
    left, right = penalty * np.eye(len(at) + len(car_at)), np.zeros(len(at) + len(car_at))
    mean = np.mean([r[3] for r in rows])
    for name, team, year, score in rows:
        pair = [at[name], car_at[team, year]]
        left[np.ix_(pair, pair)] += 1
        right[pair] += score - mean
    solved = np.linalg.solve(left, right)
    return {
        d: (mean + solved[at[d]], mean + np.mean([solved[car_at[r[1:3]]] for r in rows if r[0] == d])) for d in drivers
    }


def test_driver_and_car_levels(spark, duck, sf001):
    scored = duck(sf001, CALCULATED_RACE_RESULTS_SQL).astype(object)
    rows = [(r.driver_name, r.team_name, r.race_year, r.calculated_points) for r in scored.itertuples()]
    want = direct_levels(rows)
    got = {r.driver_name: (r.driver_level, r.car_level) for r in run_driver_vs_car(spark, sf001).collect()}
    assert got.keys() == want.keys()
    assert max(abs(a / b - 1) for name in want for a, b in zip(got[name], want[name])) < 1e-3


def test_driver_levels_with_null_names_and_without_rows(spark):
    rows = [(None, "A", 2001, 10), ("", "A", 2001, 2), ("x", None, 2001, 5), (None, None, 2001, 1), ("x", "A", 2002, 9)]
    schema = "driver_name string, team_name string, race_year int, calculated_points int"
    want = direct_levels(rows)
    got = {r.driver_name: (r.driver_level, r.car_level) for r in driver_vs_car(spark.createDataFrame(rows, schema)).collect()}
    assert got.keys() == want.keys()
    assert all(np.allclose(got[name], want[name], rtol=1e-3) for name in want)
    assert driver_vs_car(spark.createDataFrame([], schema)).count() == 0
