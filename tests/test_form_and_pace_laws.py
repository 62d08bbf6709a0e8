"""What must hold for form, relative pace, slowed periods and retirement causes whatever the data."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from racelake.operators.history import with_history
from racelake.plans import careers, form, race_pace, reliability
from racelake.plans.model import Archive


def test_history_matches_walk_through_events(spark):
    rng = random.Random(4)
    events = sorted({(who, 2000 + day // 10, day) for who in "abc" for day in rng.sample(range(60), 25)} | {("d", 2003, 31)})
    rows = [(*event, rng.choice([None, 1, 2, 7])) for event in events]
    df = spark.createDataFrame(rows, "who string, year int, day int, score int")
    got = with_history(df, "who", "year", ["day"], {"total": F.col("score")}, {"latest": F.col("score")}, 3).collect()
    earlier = {(who, day): [s or 0 for w, _, d, s in rows if w == who and d < day] for who, _, day, _ in rows}
    assert {(r.who, r.day): (r.total, r.latest) for r in got} == {key: (sum(past), sum(past[-3:])) for key, past in earlier.items()}


def test_later_races_change_no_form(spark, sf001):
    archive = Archive(spark, sf001)
    current, calendar = archive.current_results(), careers.calendar(archive)
    cut = calendar.where(F.col("race_date") < "2010-01-01")
    part = form.pre_race_features(current, cut)
    whole = form.pre_race_features(current, calendar).join(cut.select("race_id"), "race_id", "left_semi")
    assert part.count() > 0
    assert part.exceptAll(whole).isEmpty() and whole.exceptAll(part).isEmpty()


@pytest.mark.parametrize("job", [race_pace.race_pace, race_pace.safety_car_periods])
def test_doubled_times_change_nothing(spark, sf001, job):
    laps = Archive(spark, sf001).table("lap_times")
    once, twice = job(laps), job(laps.withColumn("milliseconds", F.col("milliseconds") * 2))
    assert once.count() > 0
    assert once.exceptAll(twice).isEmpty()


def test_slowed_laps_end_at_a_gap(spark):
    times = {1: 900, 2: 100, 3: 130, 4: 120, 5: 100, 6: 150, 8: 150, 9: 100, 10: 100, 11: 100, 12: None}
    rows = [(1, car, lap, ms) for lap, ms in times.items() for car in (1, 2)]
    laps = spark.createDataFrame(rows, "race_id long, driver_id long, lap int, milliseconds int")
    got = race_pace.safety_car_periods(laps).orderBy("first_lap").collect()
    assert [(r.first_lap, r.last_lap, r.laps, r.slowdown) for r in got] == [(3, 4, 2, 1.25), (6, 6, 1, 1.5), (8, 8, 1, 1.5)]


def test_causes_add_up_to_all_cars_not_classified(spark, odd):
    causes = reliability.run_retirement_causes(spark, odd).groupBy("race_year", "constructor_id").agg(F.sum("cars").alias("cars"), F.sum("share").alias("share"))
    got = {(r.race_year, r.constructor_id): r.cars for r in causes.collect() if abs(r.share - 1) < 1e-9}
    rates = careers.run_dnf_rate_by_constructor(spark, odd).where("not_classified > 0").collect()
    assert got == {(r.race_year, r.constructor_id): r.not_classified for r in rates}
