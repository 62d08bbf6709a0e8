"""Lap, pit-stop, qualifying and season queries against reference SQL; the
approximate summaries against exact values and their allowed error."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from racelake.plans import approx, laps, pits, seasons


def _clinch_brute_force(progression):
    """Season by season: standings after every race, first race the champion is safe."""
    out = {}
    for year, season in progression.groupby("race_year"):
        races = season[["race_id", "race_date"]].drop_duplicates().sort_values(["race_date", "race_id"])
        finals = season.sort_values(["race_date", "race_id"]).groupby("driver_id").cumulative_points.last()
        top = finals.max()
        if (finals == top).sum() != 1:
            continue
        champion = finals.idxmax()
        most = season.points.max()
        standing = {}
        for i, race_id in enumerate(races.race_id):
            for row in season[season.race_id == race_id].itertuples():
                standing[row.driver_id] = row.cumulative_points
            rivals = [v for d, v in standing.items() if d != champion]
            lead = standing.get(champion, 0.0) - max(rivals, default=0.0)
            left = len(races) - i - 1
            if lead > left * most:
                out[year] = (champion, race_id, left, lead)
                break
    return out


def test_clinch_round_matches_brute_force(spark, sf01, duck):
    progression = duck(sf01, seasons.CHAMPIONSHIP_PROGRESSION_SQL)
    # A season with races still to come has no champion yet.
    planned = duck(sf01, "SELECT year, count(DISTINCT raceId) AS races FROM races GROUP BY year")
    held = progression.groupby("race_year").race_id.nunique()
    finished = {r.year for r in planned.itertuples() if held.get(r.year) == r.races}
    want = {year: clinched for year, clinched in _clinch_brute_force(progression).items() if year in finished}
    got = {
        r.race_year: (r.driver_id, r.clinch_race_id, r.races_remaining, r.lead_points)
        for r in seasons.run_championship_clinch_round(spark, sf01).collect()
    }
    assert got.keys() == want.keys()
    for year, (driver, race, left, lead) in want.items():
        assert got[year][:3] == (driver, race, left)
        assert abs(got[year][3] - lead) < 1e-9


def _exact_distinct(duck, folder):
    return duck(folder, """
        SELECT r.year AS race_year, count(DISTINCT x.driverId) AS n
        FROM results x JOIN races r ON x.raceId = r.raceId
        WHERE x.driverId IS NOT NULL GROUP BY r.year""")


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_approx_distinct_within_five_percent(spark, duck, request, folder):
    source = request.getfixturevalue(folder)
    exact = dict(_exact_distinct(duck, source).itertuples(index=False))
    got = {r.race_year: r.drivers_estimate for r in approx.run_approx_distinct_drivers_per_season(spark, source).collect()}
    assert set(got) == set(exact)
    for year, n in exact.items():
        assert abs(got[year] - n) <= 0.05 * n


def _position_within(values, estimate, q, slack):
    """The estimate is a value whose sorted position is near ceil(q * n)."""
    n = len(values)
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(values) if v == estimate]
    return positions and min(abs(p - target) for p in positions) <= slack


def test_approx_lap_time_quantiles(spark, duck, sf01):
    laps_df = duck(sf01, """
        SELECT r.circuitId, l.milliseconds FROM (SELECT DISTINCT * FROM lap_times) l
        JOIN races r ON l.raceId = r.raceId WHERE l.milliseconds IS NOT NULL""")
    by_circuit = {c: sorted(g.milliseconds.tolist()) for c, g in laps_df.groupby("circuitId")}
    got = approx.run_approx_lap_time_quantiles(spark, sf01).collect()
    assert {r.circuit_id for r in got} == set(by_circuit)
    for r in got:
        values = by_circuit[r.circuit_id]
        assert r.laps == len(values)
        assert _position_within(values, r.p50_ms, 0.5, 0.01 * len(values))
        assert _position_within(values, r.p90_ms, 0.9, 0.01 * len(values))


def test_approx_laps_led_top_k(spark, duck, sf01):
    exact = duck(sf01, """
        SELECT driverId, count(*) AS n FROM (SELECT DISTINCT raceId, lap, driverId FROM lap_times WHERE position = 1)
        GROUP BY driverId""")
    total = exact.n.sum()
    truth = dict(zip(exact.driverId, exact.n))
    got = {r.driver_id: r.laps_led_estimate for r in approx.run_approx_laps_led_top_k(spark, sf01).collect()}
    for driver, n in truth.items():
        if n >= 0.01 * total:
            assert driver in got
        if n < 0.005 * total:
            assert driver not in got
    for driver, est in got.items():
        assert abs(est - truth[driver]) <= 0.001 * total


def test_approx_pit_stop_median(spark, duck, sf01):
    stops = duck(sf01, f"SELECT race_year, constructor_id, milliseconds FROM ({pits.STOPS_BY_TEAM_SQL})")
    groups = {k: sorted(g.milliseconds.tolist()) for k, g in stops.groupby(["race_year", "constructor_id"], dropna=False)}
    got = approx.run_approx_pit_stop_median(spark, sf01).collect()
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r.race_year, r.constructor_id)]
        assert r.stops == len(values)
        assert _position_within(values, r.median_ms_estimate, 0.5, 0.01 * len(values) + 1)


def test_clinch_when_a_total_falls(spark):
    # Invented season: driver 2 leads early, then an invalid -20 drops him.
    rows = [
        (2001, 1, "2001-03-01", 1, 5.0), (2001, 1, "2001-03-01", 2, 10.0),
        (2001, 2, "2001-04-01", 1, 10.0), (2001, 2, "2001-04-01", 2, -20.0),
        (2001, 3, "2001-05-01", 1, 10.0), (2001, 3, "2001-05-01", 2, 0.0),
    ]
    df = spark.createDataFrame(rows, "race_year int, race_id long, race_date string, driver_id long, points double")
    df = df.withColumn("race_date", df.race_date.cast("date"))
    w = Window.partitionBy("race_year", "driver_id").orderBy("race_date", "race_id").rowsBetween(Window.unboundedPreceding, 0)
    progression = df.withColumn("cumulative_points", F.sum("points").over(w))
    want = _clinch_brute_force(progression.toPandas())
    got = {r.race_year: (r.driver_id, r.clinch_race_id, r.races_remaining, r.lead_points)
           for r in seasons.championship_clinch_round(progression).collect()}
    assert got == want and want[2001][:2] == (1, 2)


def test_gap_to_leader_when_a_total_falls(spark):
    # Invented season: driver 2 leads after race 1, then scores -8 (an invalid
    # score), so the leader after race 2 is driver 1, not driver 2's old total.
    rows = [
        (2001, 1, "2001-03-01", 1, 5.0),
        (2001, 1, "2001-03-01", 2, 10.0),
        (2001, 2, "2001-04-01", 1, 1.0),
        (2001, 2, "2001-04-01", 2, -8.0),
        (2001, 3, "2001-05-01", 1, 0.0),
    ]
    df = spark.createDataFrame(rows, "race_year int, race_id long, race_date string, driver_id long, points double")
    df = df.withColumn("race_date", df.race_date.cast("date"))

    from pyspark.sql import Window, functions as F

    w = Window.partitionBy("race_year", "driver_id").orderBy("race_date", "race_id").rowsBetween(Window.unboundedPreceding, 0)
    progression = df.withColumn("cumulative_points", F.sum("points").over(w))
    got = {(r.race_id, r.driver_id): (r.leader_points, r.gap) for r in seasons.points_gap_to_leader(progression).collect()}
    assert got == {
        (1, 1): (10.0, 5.0), (1, 2): (10.0, 0.0),
        (2, 1): (6.0, 0.0), (2, 2): (6.0, 4.0),
        (3, 1): (6.0, 0.0),
    }
