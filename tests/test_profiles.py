"""Lap-profile clusters: one assignment per qualifying car, and clusters that
explain the feature spread better than a single group."""

from __future__ import annotations

import numpy as np

from racelake.plans import profiles


def test_profile_clusters(spark, sf01, duck):
    got = profiles.run_lap_profile_clusters(spark, sf01).toPandas()
    eligible = duck(sf01, f"""
        SELECT count(*) AS n FROM (
            SELECT raceId, driverId FROM (SELECT DISTINCT raceId, driverId, lap, milliseconds FROM lap_times
                                          WHERE milliseconds IS NOT NULL) l
            WHERE NOT EXISTS (SELECT 1 FROM pit_stops p WHERE p.raceId = l.raceId AND p.driverId = l.driverId
                              AND p.lap = l.lap)
            GROUP BY raceId, driverId)""").n[0]
    assert len(got) == eligible
    assert got.groupby(["race_id", "driver_id"]).size().max() == 1
    assert set(got.cluster) <= set(range(profiles.CLUSTERS))
    x = got[profiles.FEATURES].to_numpy()
    x = (x - x.mean(axis=0)) / np.where(x.std(axis=0) > 0, x.std(axis=0), 1)
    total = ((x - x.mean(axis=0)) ** 2).sum()
    within = sum(((g - g.mean(axis=0)) ** 2).sum() for _, g in
                 ((c, x[got.cluster.to_numpy() == c]) for c in set(got.cluster)))
    labels = np.random.default_rng(1).permutation(got.cluster.to_numpy())
    shuffled = sum(((x[labels == c] - x[labels == c].mean(axis=0)) ** 2).sum() for c in set(labels))
    assert within < 0.8 * shuffled <= 0.8 * total
