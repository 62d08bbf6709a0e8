"""Loaders and delivery runs against their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from racelake.plans import ingest, pipeline
from racelake.sources import schemas
from racelake.sources.deliveries import Deliveries
from racelake.sources.lake import Lake
from tests.compare import assert_same, spark_rows

LOADERS = [
    (ingest.run_ingest_circuits, ingest.INGEST_CIRCUITS_SQL),
    (ingest.run_ingest_races, ingest.INGEST_RACES_SQL),
    (ingest.run_ingest_constructors, ingest.INGEST_CONSTRUCTORS_SQL),
    (ingest.run_ingest_drivers, ingest.INGEST_DRIVERS_SQL),
    (ingest.run_ingest_pit_stops, ingest.INGEST_PIT_STOPS_SQL),
    (ingest.run_ingest_lap_times, ingest.INGEST_LAP_TIMES_SQL),
    (ingest.run_ingest_qualifying, ingest.INGEST_QUALIFYING_SQL),
]


def _one_load_time(df, column="ingestion_date"):
    assert df.select(F.countDistinct(column)).first()[0] == 1
    assert df.where(F.col(column).isNull()).count() == 0


@pytest.mark.parametrize("job,sql", LOADERS, ids=[j.__name__ for j, _ in LOADERS])
def test_loader(spark, duck, odd, job, sql):
    got = job(spark, odd)
    assert_same(got, duck(odd, sql), ignore=("ingestion_date",))
    _one_load_time(got)


def test_results_append(spark, duck, sf001):
    got = ingest.run_ingest_results_append(spark, sf001)
    assert_same(got, duck(sf001, ingest.INGEST_RESULTS_APPEND_SQL), ignore=("ingestion_date",))
    # One load time per batch.
    per_batch = got.groupBy("file_date").agg(F.countDistinct("ingestion_date").alias("n"))
    assert per_batch.where("n != 1").count() == 0


def test_results_replace_races(spark, duck, sf001):
    got = ingest.run_ingest_results_replace_races(spark, sf001)
    assert_same(got, duck(sf001, ingest.INGEST_RESULTS_REPLACE_RACES_SQL), ignore=("ingestion_date",))


def test_results_per_race(spark, duck, odd):
    assert_same(ingest.run_results_per_race(spark, odd), duck(odd, ingest.RESULTS_PER_RACE_SQL))


def test_load_delivery_batch(spark, duck, sf001):
    got = pipeline.run_load_delivery_batch(spark, sf001)
    assert_same(got, duck(sf001, pipeline.LOAD_DELIVERY_BATCH_SQL))


def test_load_all_deliveries(spark, duck, odd):
    got = pipeline.run_load_all_deliveries(spark, odd)
    assert_same(got, duck(odd, pipeline.LOAD_ALL_DELIVERIES_SQL), ignore=("create_date",))


def test_export_reports_round_trip(spark, duck, sf01):
    got = pipeline.run_export_dominance_reports(spark, sf01)
    assert_same(got, duck(sf01, pipeline.EXPORT_DOMINANCE_REPORTS_SQL))
    rows = [(r.race_year, r.avg_points) for r in got.collect()]
    assert rows == sorted(rows, key=lambda r: (r[0], -r[1]))


def test_loads_into_one_lake_replace_its_tables(spark, sf001):
    lake = Lake.scratch(spark, "lasting")
    for _ in range(2):
        races = ingest.run_ingest_races(spark, sf001, lake=lake)
        circuits = ingest.run_ingest_circuits(spark, sf001, lake=lake)
        lake.register_all(spark, "lasting_tables")
    assert_same(spark.table("lasting_tables.races").select(*races.columns), spark_rows(races))
    assert_same(spark.table("lasting_tables.circuits"), spark_rows(circuits))
    assert races.count() == spark.read.parquet(f"{sf001}/races.parquet").count()
    spark.sql("DROP DATABASE lasting_tables CASCADE")


def _delivered(spark, rows):
    """A folder of deliveries with these results rows; columns that they lack are null."""
    root = f"{Lake.scratch(spark, 'delivered').root}/tables"
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.RESULTS.fields if f.name not in rows.columns]
    rows.select("*", *missing).select(*schemas.RESULTS.names).write.parquet(f"{root}/results.parquet")
    return root


@pytest.mark.parametrize("mode", ["append", "replace"])
def test_many_races_are_written_by_several_tasks(spark, mode):
    rows = spark.range(9_000).selectExpr("id AS resultId", "id % 90 AS raceId", "if(id < 8990, '2021-03-21', '2021-03-28') AS file_date")
    root = _delivered(spark, rows)
    lake = Lake.scratch(spark, "several-tasks")
    assert ingest.load_results(Deliveries(spark, root), lake, mode) == ["2021-03-21", "2021-03-28"]
    stored = ingest.read_processed(spark, lake, "results")
    assert stored.count() == (9_000 if mode == "append" else 8_010)
    tasks = spark.read.parquet(lake.processed("results")).select(F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).alias("task"))
    assert tasks.distinct().count() > 1


def test_pending_deliveries_replace_their_races_in_one_write(spark):
    first, second, third = "2021-03-21", "2021-03-28", "2021-04-04"
    sent = [(1, 1, first), (2, 2, first), (3, 3, first), (4, None, first), (5, 1, second), (6, 2, third), (6, 2, third), (7, None, third)]
    deliveries = Deliveries(spark, _delivered(spark, spark.createDataFrame(sent, "resultId bigint, raceId bigint, file_date string")))
    lake = Lake.scratch(spark, "one-write")
    assert ingest.load_results(deliveries, lake, "replace", dates=[second]) == [second]
    assert ingest.load_results(deliveries, lake, "replace") == [first, third]
    stored = ingest.read_processed(spark, lake, "results")
    # The late first delivery leaves the correction of race 1 in place.
    assert sorted(row.result_id for row in stored.collect()) == [3, 5, 6, 6, 7]
    _one_load_time(stored.where(F.col("file_date") != second))
    assert ingest.load_results(deliveries, lake, "replace") == []
