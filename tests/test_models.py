"""Predictions meet their acceptance rules against simple baselines."""

from __future__ import annotations

import math

import pytest

from racelake.plans import models
from racelake.plans.model import CURRENT_RESULTS_SQL


def _scored_rows(duck, folder):
    return duck(folder, f"""
        SELECT c.raceId, c.driverId, c.positionOrder, c.grid, c.position, r.year,
               count(*) OVER (PARTITION BY c.raceId) AS field
        FROM ({CURRENT_RESULTS_SQL}) c JOIN races r ON c.raceId = r.raceId
        WHERE c.driverId IS NOT NULL""")


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_finish_order_beats_grid(spark, duck, request, folder):
    source = request.getfixturevalue(folder)
    rows = _scored_rows(duck, source)
    later = rows[(rows.year > 2020) & rows.positionOrder.notna() & rows.grid.notna()]
    got = models.run_predict_finish_position(spark, source).toPandas()
    assert len(got) == len(later)
    truth = later.groupby(["raceId", "driverId"]).agg(order=("positionOrder", "min"), grid=("grid", "min"),
                                                       field=("field", "max")).reset_index()
    merged = got.merge(truth, left_on=["race_id", "driver_id"], right_on=["raceId", "driverId"])
    baseline = merged.apply(lambda r: r.grid if r.grid > 0 else r.field, axis=1)
    model_mae = (merged.predicted_order - merged.order).abs().mean()
    base_mae = (baseline - merged.order).abs().mean()
    assert model_mae <= base_mae + 1e-9


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_retirement_beats_base_rate(spark, duck, request, folder):
    source = request.getfixturevalue(folder)
    rows = _scored_rows(duck, source)
    train, later = rows[rows.year <= 2020], rows[rows.year > 2020]
    base = train.position.isna().mean()
    got = models.run_predict_retirement(spark, source).toPandas()
    assert len(got) == len(later)
    assert got.p_not_classified.between(0, 1).all()
    labels = later.groupby(["raceId", "driverId"]).position.apply(lambda s: float(s.isna().all())).reset_index()
    merged = got.merge(labels, left_on=["race_id", "driver_id"], right_on=["raceId", "driverId"])

    def loss(p, y):
        p = min(max(p, 1e-9), 1 - 1e-9)
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))

    model_loss = sum(loss(p, y) for p, y in zip(merged.p_not_classified, merged.position)) / len(merged)
    base_loss = sum(loss(base, y) for y in merged.position) / len(merged)
    assert model_loss <= base_loss + 1e-9
