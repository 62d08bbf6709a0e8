"""Streaming jobs: final targets against reference SQL, and the laws that the
result does not depend on micro-batch sizes or on stopping and restarting."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from racelake.plans import quality
from racelake.sources import schemas
from racelake.sources.lake import Lake
from racelake.streaming import laps as lap_streams
from racelake.streaming import results as result_streams
from racelake.streaming.common import read_stream
from tests.compare import assert_same, spark_rows

JOBS = [
    (result_streams.run_stream_results_ingest, result_streams.STREAM_RESULTS_INGEST_SQL),
    (result_streams.run_stream_live_driver_standings, result_streams.STREAM_LIVE_DRIVER_STANDINGS_SQL),
    (result_streams.run_stream_late_results, result_streams.STREAM_LATE_RESULTS_SQL),
    (lap_streams.run_stream_lap_leader, lap_streams.STREAM_LAP_LEADER_SQL),
    (lap_streams.run_stream_race_progress, lap_streams.STREAM_RACE_PROGRESS_SQL),
    (lap_streams.run_stream_pit_stop_alerts, lap_streams.STREAM_PIT_STOP_ALERTS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_final_target_matches_reference_sql(spark, duck, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    assert_same(job(spark, source), duck(source, sql))


@pytest.fixture(scope="module")
def split_results(spark, sf001):
    """The results deliveries split into one file per delivery date, oldest
    first, in a landing folder of their own."""
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = spark.read.schema(schemas.RESULTS).parquet(os.path.join(sf001, "results.parquet"))
    dates = sorted(r.file_date for r in raw.select("file_date").distinct().collect())
    folder = os.path.join(landing, "results.parquet")
    for i, d in enumerate(dates):
        raw.where(F.col("file_date") == d).coalesce(1).write.parquet(os.path.join(landing, f"part{i:03d}"))
        part = [f for f in os.listdir(os.path.join(landing, f"part{i:03d}")) if f.endswith(".parquet")][0]
        os.makedirs(folder, exist_ok=True)
        os.rename(os.path.join(landing, f"part{i:03d}", part), os.path.join(folder, f"{i:03d}.parquet"))
    return landing


def test_upserts_do_not_depend_on_micro_batches_or_restarts(spark, sf001, split_results):
    whole = quality.run_results_upsert_latest(spark, sf001)
    lake = Lake.scratch(spark, "stream-law")
    path = os.path.join(split_results, "{results.parquet}")
    stream = quality.upsert_shape(
        spark.readStream.schema(schemas.RESULTS).option("maxFilesPerTrigger", 2).parquet(path)
    )
    # Run twice on the same checkpoint: the second run resumes and finds nothing new.
    result_streams.ingest_upserts(spark, stream, lake)
    target = result_streams.ingest_upserts(spark, stream, lake)
    assert_same(target.rows(spark), spark_rows(whole))


def test_live_standings_with_one_delivery_per_micro_batch(spark, duck, sf001, split_results):
    from racelake.plans.model import Archive

    lake = Lake.scratch(spark, "stream-standings-law")
    stream = read_stream(spark, os.path.join(split_results, "{results.parquet}"), "results", max_files=1)
    path = result_streams.live_driver_standings(spark, stream, Archive(spark, sf001), lake)
    got = spark.read.parquet(path).select(*result_streams.STANDINGS_COLUMNS)
    assert_same(got, duck(sf001, result_streams.STREAM_LIVE_DRIVER_STANDINGS_SQL))


def test_continuous_run_keeps_going_and_resumes(spark, sf001, split_results):
    whole = quality.run_results_upsert_latest(spark, sf001)
    lake = Lake.scratch(spark, "stream-continuous")
    path = os.path.join(split_results, "{results.parquet}")
    stream = quality.upsert_shape(
        spark.readStream.schema(schemas.RESULTS).option("maxFilesPerTrigger", 3).parquet(path)
    )
    target = result_streams.ingest_upserts(spark, stream, lake, every="1 second")
    name = f"{lake.root.rstrip('/').split('/')[-1]}-results_ingest"
    query = [q for q in spark.streams.active if q.name == name][0]
    query.processAllAvailable()
    query.stop()
    assert_same(target.rows(spark), spark_rows(whole))
