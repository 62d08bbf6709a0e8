"""Career and record queries against reference SQL; streaks against brute force."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest

from racelake.operators.runs import longest_runs
from racelake.plans import careers
from tests.compare import assert_same

JOBS = [
    (careers.run_driver_career_summary, careers.DRIVER_CAREER_SUMMARY_SQL),
    (careers.run_constructor_career_summary, careers.CONSTRUCTOR_CAREER_SUMMARY_SQL),
    (careers.run_wins_by_nationality, careers.WINS_BY_NATIONALITY_SQL),
    (careers.run_race_winners, careers.RACE_WINNERS_SQL),
    (careers.run_podium_counts, careers.PODIUM_COUNTS_SQL),
    (careers.run_grid_vs_finish_gain, careers.GRID_VS_FINISH_GAIN_SQL),
    (careers.run_dnf_rate_by_constructor, careers.DNF_RATE_BY_CONSTRUCTOR_SQL),
    (careers.run_consecutive_wins_streak, careers.CONSECUTIVE_WINS_STREAK_SQL),
    (careers.run_points_scoring_streak, careers.POINTS_SCORING_STREAK_SQL),
    (careers.run_youngest_winners, careers.YOUNGEST_WINNERS_SQL),
    (careers.run_circuit_race_counts, careers.CIRCUIT_RACE_COUNTS_SQL),
    (careers.run_hat_tricks, careers.HAT_TRICKS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_reference_sql(spark, duck, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    assert_same(job(spark, source), duck(source, sql))


def _brute_force(events):
    """Longest run per entity by walking each entity's ordered events."""
    best = {}
    by_entity = {}
    for e in events:
        by_entity.setdefault(e[0], []).append(e)
    for entity, rows in by_entity.items():
        rows.sort(key=lambda r: (r[2], r[3]))
        run, start, top = 0, None, None
        for _, _, _, race, flag in rows:
            if flag:
                if run == 0:
                    start = race
                run += 1
                if top is None or run > top[0]:
                    top = (run, start)
            else:
                run = 0
        if top:
            best[entity] = top
    return best


def test_longest_runs_matches_brute_force(spark):
    rng = random.Random(7)
    events = []
    race = 0
    for entity in range(12):
        day = date(1990, 1, 1)
        # Entity 0 is long and mostly winning, so runs cross many seasons.
        for _ in range(rng.randint(1, 300 if entity == 0 else 60)):
            race += 1
            day += timedelta(days=rng.randint(1, 90))
            won = rng.random() < (0.9 if entity == 0 else 0.4)
            events.append((entity, day.year, day, race, won))
    df = spark.createDataFrame(events, "entity int, season int, day date, race long, flag boolean")
    got = longest_runs(df, "entity", "season", ["day", "race"], "flag", "race", "longest", "start")
    got = {r.entity: (r.longest, r.start) for r in got.collect()}
    assert got == _brute_force(events)
