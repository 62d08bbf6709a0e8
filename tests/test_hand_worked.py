"""A hand-worked season: ties share a rank and leave gaps, wins break point
ties, a team change splits a driver, thresholds apply before ranking and
top-k keeps ties. Plus the parallel global rank against pandas."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from racelake.operators.ranking import rank_all
from racelake.plans import dominance, model

# Invented rows at race_results grain, all of one nationality; None = not classified.
SEASON = [
    (2001, "R1", "Ada", "Red", 1, 10.0),
    (2001, "R1", "Bo", "Red", 2, 6.0),
    (2001, "R1", "Cy", "Blue", 3, 4.0),
    (2001, "R1", "Di", "Blue", 11, 0.0),
    (2001, "R2", "Ada", "Red", None, 0.0),
    (2001, "R2", "Bo", "Red", 3, 4.0),
    (2001, "R2", "Cy", "Blue", 2, 6.0),
    (2001, "R2", "Di", "Green", 10, 0.5),
    (2002, "R3", "Ed", "Green", 1, 10.0),
    (2002, "R3", "Ada", "Red", 4, 3.0),
    (2002, "R3", "Di", "Green", 5, 2.0),
]


@pytest.fixture(scope="module")
def results(spark):
    return spark.createDataFrame(
        [(y, r, d, "X", t, p, pts) for y, r, d, t, p, pts in SEASON],
        "race_year int, race_name string, driver_name string, driver_nationality string, team string, "
        "position int, points float",
    )


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_driver_standings(results):
    got = model.driver_standings(results).where("race_year = 2001")
    assert rows(got, ["driver_name", "team", "total_points", "wins", "rank"]) == sorted([
        ("Ada", "Red", 10.0, 1, 1), ("Bo", "Red", 10.0, 0, 2), ("Cy", "Blue", 10.0, 0, 2),
        ("Di", "Green", 0.5, 0, 4), ("Di", "Blue", 0.0, 0, 5),
    ])


def test_constructor_standings(results):
    got = model.constructor_standings(results).where("race_year = 2001")
    assert rows(got, ["team", "total_points", "wins", "rank"]) == sorted([
        ("Red", 20.0, 1, 1), ("Blue", 10.0, 0, 2), ("Green", 0.5, 0, 3),
    ])


def test_scoring_keeps_top_ten_only(results):
    assert model.calculated_race_results(results).count() == 9


def test_reports(results):
    scored = model.calculated_race_results(results)
    cols = ["total_races", "total_points", "avg_points"]
    assert rows(dominance.dominant_drivers_in_period(scored, 2001, 2001, 2), ["driver_name", *cols]) == [
        ("Bo", 2, 17, 8.5), ("Cy", 2, 17, 8.5),
    ]
    assert rows(dominance.dominant_drivers(scored, 2), ["driver_name", *cols, "driver_rank"]) == [
        ("Ada", 2, 17, 8.5, 1), ("Bo", 2, 17, 8.5, 1), ("Cy", 2, 17, 8.5, 1), ("Di", 2, 7, 3.5, 4),
    ]
    teams = rows(dominance.dominant_teams(scored, 2), ["team_name", *cols, "team_rank"])
    assert [(t, n, p, r) for t, n, p, _, r in teams] == [("Blue", 2, 17, 1), ("Green", 3, 17, 3), ("Red", 4, 34, 1)]
    assert rows(dominance.dominant_drivers_by_year(scored, 1, 2), ["driver_name", "race_year", *cols]) == [
        ("Ada", 2001, 1, 10, 10.0), ("Ada", 2002, 1, 7, 7.0), ("Bo", 2001, 2, 17, 8.5), ("Cy", 2001, 2, 17, 8.5),
    ]
    trend = dominance.dominant_teams_by_year(scored, 1, 2)
    assert [(r.team_name, r.race_year, r.total_races, r.total_points) for r in trend.collect()] == [
        ("Red", 2001, 3, 27), ("Blue", 2001, 2, 17), ("Red", 2002, 1, 7),
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_rank_all_matches_sql_rank(spark, seed):
    rng = random.Random(seed)
    values = [rng.randrange(40) / 4 if rng.random() > 0.05 else None for _ in range(3000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v double")
    got = {r.id: r.rk for r in rank_all(df, "v", "rk", ranges=16).collect()}
    pdf = pd.DataFrame({"v": values})
    want = pdf.v.rank(method="min", ascending=False, na_option="bottom").astype(int)
    assert got == dict(enumerate(want))


@pytest.mark.parametrize("k", [1, 3, 10, 5000])
def test_leaders_match_rank_cut(spark, k):
    from racelake.operators.ranking import leaders

    rng = random.Random(k)
    values = [rng.randrange(30) / 3 if rng.random() > 0.02 else None for _ in range(2000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v double")
    got = sorted(r.id for r in leaders(df, "v", k).collect())
    ranks = pd.Series(values, dtype="float64").rank(method="min", ascending=False, na_option="bottom")
    assert got == sorted(i for i, r in enumerate(ranks) if r <= k)
