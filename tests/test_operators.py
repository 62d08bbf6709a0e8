"""Table-wide operators against plain Python."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from racelake.operators.components import connected_components
from racelake.operators.partitions import spread


def _components(pairs):
    label = {x: x for p in pairs for x in p if p[0] != p[1]}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            if a != b and label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


def test_components_of_chains_stars_and_random_links(spark):
    rng = random.Random(4)
    chain = list(range(1000, 1200))
    rng.shuffle(chain)
    pairs = list(zip(chain, chain[1:], strict=False))
    pairs += [(5000, 5000 + i) for i in range(300)] + [(7, 7), (7, 8), (8, 7)]
    pairs += [(rng.randrange(20000, 20400), rng.randrange(20000, 20400)) for _ in range(250)]
    rows = spark.createDataFrame([*pairs, (None, 3), (4, None)], "a long, b long")
    got = {r.node: r.component for r in connected_components(rows, "a", "b").collect()}
    want = _components(pairs)
    roots = set(want.values())
    assert got == {n: c for n, c in want.items() if n not in roots}


def test_components_without_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_more_rows_make_more_tasks_not_larger_ones(spark):
    for rows in (1_000, 8_000):
        parts = spread(spark.range(rows).selectExpr("id % 500 AS race_id"), "race_id", rows=1_000).withColumn("part", F.spark_partition_id())
        assert parts.groupBy("part").count().agg(F.max("count")).first()[0] <= 2_000
        assert parts.distinct().count() == 500
