"""Reports read a loaded lake as they read the deliveries it was loaded from."""

from __future__ import annotations

import os
import tempfile

import pytest

from racelake.__main__ import main
from racelake.plans import dominance, laps, model, pipeline, seasons
from racelake.sources.deliveries import Deliveries
from racelake.sources.lake import Lake
from tests.compare import assert_same, spark_rows


def test_reports_over_a_lake_equal_those_over_deliveries(spark, sf01):
    lake = Lake.scratch(spark, "reports")
    pipeline.load_all_deliveries(spark, Deliveries(spark, sf01), lake)
    for job in (dominance.run_dominant_drivers_by_year, model.run_constructor_champions, laps.run_laps_led):
        assert_same(job(spark, lake.root), spark_rows(job(spark, sf01)))
    with pytest.raises(ValueError, match="does not keep"):
        seasons.run_points_gap_to_leader(spark, lake.root)
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "trend")
    assert main(["report", "dominant_teams_by_year", "--lake", lake.root, "--out", out]) == 0
    assert_same(spark.read.parquet(out), spark_rows(dominance.run_dominant_teams_by_year(spark, sf01)))
    # The stored scores are read; nothing is joined again.
    plan = dominance.run_dominant_teams_by_year(spark, lake.root)._jdf.queryExecution().optimizedPlan().toString()
    assert "circuit" not in plan
