"""Graph jobs against brute-force versions computed in plain Python."""

from __future__ import annotations

import numpy as np

from racelake.plans import graphs
from racelake.plans.model import CURRENT_RESULTS_SQL


def _places(duck, folder):
    return duck(folder, f"""
        SELECT c.raceId, c.driverId, min(c.position) AS place, any_value(r.year) AS year
        FROM ({CURRENT_RESULTS_SQL}) c JOIN races r ON c.raceId = r.raceId
        WHERE c.driverId IS NOT NULL AND c.position IS NOT NULL
        GROUP BY c.raceId, c.driverId""")


def test_components_match_union_find(spark, duck, sf01):
    rows = duck(sf01, f"""
        SELECT DISTINCT c.driverId, r.year, c.constructorId
        FROM ({CURRENT_RESULTS_SQL}) c JOIN races r ON c.raceId = r.raceId
        WHERE c.driverId IS NOT NULL AND c.constructorId IS NOT NULL""")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_in_group = {}
    for d, y, k in rows.itertuples(index=False):
        find(d)
        g = first_in_group.setdefault((y, k), d)
        a, b = find(d), find(g)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = {}
    for d in parent:
        members.setdefault(find(d), []).append(d)
    want = {d: (min(ms), len(ms)) for ms in members.values() for d in ms}
    got = {r.driver_id: (r.component_id, r.component_size) for r in graphs.run_teammate_components(spark, sf01).collect()}
    assert got == want


def test_pagerank_matches_power_iteration(spark, duck, sf001):
    places = _places(duck, sf001)
    drivers = sorted(places.driverId.unique())
    index = {d: i for i, d in enumerate(drivers)}
    n = len(drivers)
    weights = np.zeros((n, n))
    for _, race in places.groupby("raceId"):
        for a, pa in zip(race.driverId, race.place):
            for b, pb in zip(race.driverId, race.place):
                if pa > pb:
                    weights[index[a], index[b]] += 1
    out = weights.sum(axis=1)
    pr = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = pr[out == 0].sum()
        flow = np.divide(pr, out, out=np.zeros(n), where=out > 0) @ weights
        new = 0.15 / n + 0.85 * (flow + dangling / n)
        if np.abs(new - pr).sum() < 1e-14:
            pr = new
            break
        pr = new
    got = {r.driver_id: r.score for r in graphs.run_finish_order_pagerank(spark, sf001).collect()}
    assert set(got) == set(drivers)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for d in drivers:
        assert abs(got[d] - pr[index[d]]) < 1e-9


def test_components_match_reference_sql(spark, duck, odd):
    from tests.compare import assert_same

    assert_same(graphs.run_teammate_components(spark, odd), duck(odd, graphs.TEAMMATE_COMPONENTS_SQL))
