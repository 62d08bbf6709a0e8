"""Laws the jobs must keep: replaying a delivery changes nothing, and yearly
trends add up to the all-time profiles of the leaders."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from racelake.plans import dominance, ingest, pipeline, quality
from racelake.sources.deliveries import Deliveries
from racelake.sources.lake import Lake
from racelake.sources.stored import WITHDRAWN, log_event, read_processed, register_tables
from tests.compare import assert_same, spark_rows


def _snapshot(spark, lake):
    results = read_processed(spark, lake, "results").drop("ingestion_date")
    standings = spark.read.parquet(lake.presentation("driver_standings"))
    return spark_rows(results), spark_rows(standings)


def test_replaying_a_delivery_changes_nothing(spark, sf001):
    deliveries = Deliveries(spark, sf001)
    first, second = deliveries.batch_dates()[:2]
    lake = Lake.scratch(spark, "replay")
    pipeline.load_delivery_batch(spark, deliveries, lake, first)
    audit = pipeline.load_delivery_batch(spark, deliveries, lake, second)
    results, standings = _snapshot(spark, lake)
    again = pipeline.load_delivery_batch(spark, deliveries, lake, second)
    assert_same(again, spark_rows(audit))
    results_after, standings_after = _snapshot(spark, lake)
    assert_same(read_processed(spark, lake, "results").drop("ingestion_date"), results)
    assert_same(spark.read.parquet(lake.presentation("driver_standings")), standings)
    assert len(results_after) == len(results) and len(standings_after) == len(standings)


def test_trends_add_up_to_profiles(spark, sf01):
    for ranked, trend, entity in (
        (dominance.run_dominant_drivers, dominance.run_dominant_drivers_by_year, "driver_name"),
        (dominance.run_dominant_teams, dominance.run_dominant_teams_by_year, "team_name"),
    ):
        totals = trend(spark, sf01).groupBy(entity).agg(
            F.sum("total_races").alias("total_races"), F.sum("total_points").alias("total_points")
        )
        profile = ranked(spark, sf01).select(entity, "total_races", "total_points")
        assert_same(totals, spark_rows(profile.join(totals.select(entity), entity, "left_semi")))


def test_appending_a_batch_twice_doubles_it(spark, sf001):
    deliveries = Deliveries(spark, sf001)
    date = deliveries.batch_dates()[1]
    lake = Lake.scratch(spark, "append-twice")
    ingest.load_results_batch(deliveries, lake, date, "append")
    once = read_processed(spark, lake, "results").count()
    ingest.load_results_batch(deliveries, lake, date, "append")
    assert read_processed(spark, lake, "results").count() == 2 * once == 2 * deliveries.results(date).count()


def test_driver_and_team_points_agree_per_season(spark, sf01):
    from racelake.plans.model import Archive, constructor_standings, driver_standings

    built = Archive(spark, sf01).race_results()
    drivers = driver_standings(built).groupBy("race_year").agg(F.sum("total_points").alias("p"))
    teams = constructor_standings(built).groupBy("race_year").agg(F.sum("total_points").alias("p"))
    assert_same(drivers, spark_rows(teams))


def test_shuffle_partitioning_does_not_change_results(spark, sf01):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        three = spark_rows(dominance.run_dominant_drivers_by_year(spark, sf01))
        spark.conf.set("spark.sql.shuffle.partitions", "29")
        assert_same(dominance.run_dominant_drivers_by_year(spark, sf01), three)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_deliveries_load_in_any_order_and_in_several_runs(spark, sf001):
    """Old deliveries loaded late or again leave corrections in place, and later runs find new deliveries."""
    deliveries = Deliveries(spark, sf001)
    dates = deliveries.batch_dates()
    rows = lambda lake: sorted(
        tuple(r) for r in ingest.read_processed(spark, lake, "results").select("result_id", "position_order", "file_date").collect()
        if r.result_id is not None
    )
    in_order, mixed = Lake.scratch(spark, "in-order"), Lake.scratch(spark, "mixed")
    ingest.load_results_backlog(deliveries, in_order, dates)
    ingest.load_results_backlog(deliveries, mixed, dates[-3:])
    ingest.load_results_backlog(deliveries, mixed, dates)
    assert rows(mixed) == rows(in_order)
    ingest.load_results_batch(deliveries, mixed, dates[0], "merge")
    assert rows(mixed) == rows(in_order)
    some, rest = Lake.scratch(spark, "some"), dates[-5:]
    assert ingest.load_results(deliveries, some, "append", dates=rest[:2]) == rest[:2]
    assert ingest.load_results(deliveries, some, "append", dates=rest) == rest[2:]
    assert ingest.read_processed(spark, some, "results").count() == deliveries.results_batches(rest).count()


def test_an_append_cut_off_before_its_log_entry_is_not_doubled(spark, sf001, monkeypatch):
    deliveries = Deliveries(spark, sf001)
    dates = deliveries.batch_dates()[:3]
    lake = Lake.scratch(spark, "append-cut")
    ingest.load_results(deliveries, lake, "append", dates=dates[:1])
    with monkeypatch.context() as cut, pytest.raises(OSError):
        cut.setattr(ingest, "log_event", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        ingest.load_results(deliveries, lake, "append", dates=dates)
    assert ingest.load_results(deliveries, lake, "append", dates=dates) == dates[1:]
    assert read_processed(spark, lake, "results").count() == deliveries.results_batches(dates).count()


def _files(spark, folder):
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return {(r.path, r.modificationTime) for r in found.select("path", "modificationTime").collect()}


def test_a_small_batch_leaves_stored_files_alone(spark, sf001):
    deliveries = Deliveries(spark, sf001)
    *earlier, last = deliveries.batch_dates()
    lake = Lake.scratch(spark, "beside")
    ingest.load_results_backlog(deliveries, lake, earlier)
    latest = quality.latest_results(lake)
    latest.add(quality.upsert_shape(deliveries.results_batches(earlier)), "earlier")
    before = {path: _files(spark, path) for path in (lake.processed("results"), latest.path)}
    ingest.load_results_batch(deliveries, lake, last, "merge")
    latest.add(quality.upsert_shape(deliveries.results(last)), last)
    for path, files in before.items():
        assert files < _files(spark, path)


def test_a_withdrawn_delivery_is_as_if_it_had_never_come(spark, duck, sf001):
    got = pipeline.run_withdraw_delivery(spark, sf001)
    assert_same(got, duck(sf001, pipeline.WITHDRAW_DELIVERY_SQL), ignore=("ingestion_date",))

    deliveries = Deliveries(spark, sf001)
    dates = deliveries.batch_dates()
    faulty = dates[len(dates) // 2]
    lake, without = Lake.scratch(spark, "withdraw"), Lake.scratch(spark, "never")
    pipeline.load_all_deliveries(spark, deliveries, lake)
    results, standings = _snapshot(spark, lake)
    ingest.load_results_backlog(deliveries, without, [d for d in dates if d != faulty])
    never = spark_rows(read_processed(spark, without, "results").drop("ingestion_date"))
    for date in (faulty, faulty, "1999-01-01"):
        assert_same(pipeline.withdraw_delivery(spark, lake, date).drop("ingestion_date"), never)
    assert ingest.load_results_backlog(deliveries, lake, dates) == []
    pipeline.load_delivery_batch(spark, deliveries, lake, faulty)
    assert_same(read_processed(spark, lake, "results").drop("ingestion_date"), results)
    assert_same(spark.read.parquet(lake.presentation("driver_standings")), standings)


def test_sql_reads_the_rows_in_force(spark, sf001):
    deliveries = Deliveries(spark, sf001)
    lake = Lake.scratch(spark, "named")
    ingest.load_results_backlog(deliveries, lake, deliveries.batch_dates())
    log_event(spark, lake, [deliveries.batch_dates()[-1]], WITHDRAWN)
    register_tables(spark, lake, "in_force")
    assert_same(spark.table("in_force.results"), spark_rows(read_processed(spark, lake, "results")))
    spark.sql("DROP DATABASE in_force CASCADE")
