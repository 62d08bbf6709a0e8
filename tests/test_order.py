"""Row order of the ordered reports (set comparisons elsewhere ignore it)."""

from __future__ import annotations

import pytest

from racelake.plans import dominance, ingest


def _keys(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_results_per_race_highest_first_null_last(spark, request, folder):
    ids = [r.race_id for r in ingest.run_results_per_race(spark, request.getfixturevalue(folder)).collect()]
    present = [i for i in ids if i is not None]
    assert present == sorted(present, reverse=True)
    assert None not in ids or ids[-1] is None


@pytest.mark.parametrize(
    "job", [dominance.run_dominant_drivers, dominance.run_dominant_teams, dominance.run_dominant_drivers_in_period]
)
def test_profiles_best_average_first(spark, sf01, job):
    averages = [r.avg_points for r in job(spark, sf01).collect()]
    assert averages == sorted(averages, reverse=True)


@pytest.mark.parametrize("job", [dominance.run_dominant_drivers_by_year, dominance.run_dominant_teams_by_year])
def test_trends_by_year_then_average(spark, sf01, job):
    keys = _keys(job(spark, sf01), "race_year", "avg_points")
    assert keys == sorted(keys, key=lambda k: (k[0], -k[1]))
