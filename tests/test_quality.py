"""Quality jobs against their reference SQL, plus the upsert merge laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from racelake.plans import quality
from racelake.plans.ingest import load_results_backlog, run_results_per_race
from racelake.sources import batches
from racelake.sources.deliveries import Deliveries
from racelake.sources.lake import Lake
from racelake.sources.stored import delivered_results, read_processed
from tests.compare import assert_same, spark_rows

JOBS = [
    (quality.run_validate_results, quality.VALIDATE_RESULTS_SQL),
    (quality.run_orphan_results, quality.ORPHAN_RESULTS_SQL),
    (quality.run_dedupe_results, quality.DEDUPE_RESULTS_SQL),
    (quality.run_results_upsert_latest, quality.RESULTS_UPSERT_LATEST_SQL),
    (quality.run_lap_count_check, quality.LAP_COUNT_CHECK_SQL),
    (quality.run_race_duration_check, quality.RACE_DURATION_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_reference_sql(spark, duck, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    assert_same(job(spark, source), duck(source, sql))


def test_upsert_batch_by_batch_in_any_order_equals_one_merge(spark, sf001, monkeypatch):
    deliveries = Deliveries(spark, sf001)
    dates = deliveries.batch_dates()
    whole = quality.run_results_upsert_latest(spark, sf001)

    monkeypatch.setattr(batches, "COMPACT_AFTER", 4)
    target = quality.latest_results(Lake.scratch(spark, "upsert-steps"))
    # Newest first, then every batch again: order and repeats must not matter.
    for file_date in list(reversed(dates)) + dates:
        target.add(quality.upsert_shape(deliveries.results(file_date)), file_date)
    stepwise = target.rows(spark)
    assert_same(stepwise, spark_rows(whole))
    assert stepwise.groupBy("result_id").count().where("count > 1").count() == 0


def test_valid_rows_are_the_rest(spark, odd):
    lake = Lake.scratch(spark, "validate-check")
    bad = quality.run_validate_results(spark, odd, lake)
    valid = delivered_results(spark, lake)
    total = Deliveries(spark, odd).results().count()
    assert bad.count() + valid.count() == total
    assert valid.where((F.col("points") < 0) | F.col("ingestion_date").isNull()).count() == 0
    per_race = run_results_per_race(spark, odd, lake)
    assert per_race.agg(F.sum("result_count")).first()[0] == read_processed(spark, lake, "results").count() < valid.count()
    # Their deliveries count as loaded, so a later load does not bring the bad rows in.
    assert load_results_backlog(Deliveries(spark, odd), lake, Deliveries(spark, odd).batch_dates()) == []


def test_validating_an_old_delivery_leaves_corrections_in_place(spark, sf001):
    """Only the first delivery is validated, into a lake that holds all of them."""
    deliveries, lake = Deliveries(spark, sf001), Lake.scratch(spark, "validate-old")
    load_results_backlog(deliveries, lake, deliveries.batch_dates())
    columns = ["result_id", "position", "points", "file_date"]
    before = read_processed(spark, lake, "results").select(*columns)
    newest = spark_rows(before.where(F.col("file_date") > deliveries.batch_dates()[0]))
    old = Lake.scratch(spark, "first-delivery").root
    deliveries.results(deliveries.batch_dates()[0]).write.parquet(f"{old}/results.parquet")
    for name in ("races", "drivers", "constructors"):
        deliveries.read(name).write.parquet(f"{old}/{name}.parquet")
    quality.run_validate_results(spark, old, lake)
    after = read_processed(spark, lake, "results").select(*columns)
    assert_same(after.where(F.col("file_date") > deliveries.batch_dates()[0]), newest)
