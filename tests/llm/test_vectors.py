"""Near-duplicate vectors against the cosine of every pair."""

from __future__ import annotations

import numpy as np
import pytest

from racelake.llm import vectors


def brute(rows, similarity):
    ok = [v is not None and g is not None and len(v) > 0 and None not in v and np.isfinite(np.array(v, float)).all() and any(v) for _, v, g in rows]
    links, label = [0] * len(rows), list(range(len(rows)))
    for i, (_, v, g) in enumerate(rows):
        for j, (_, w, h) in enumerate(rows[:i]):
            if ok[i] and ok[j] and g == h and len(v) == len(w):
                a, b = np.array(v, float), np.array(w, float)
                if a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= similarity:
                    links[i] += 1
                    links[j] += 1
                    x, y = sorted((label[i], label[j]))
                    label = [x if k == y else k for k in label]
    first = {k: min(r[0] for r, own in zip(rows, label, strict=True) if own == k) for k in label}
    return sorted((r[0], n, first[k], r[0] == first[k]) for r, n, k in zip(rows, links, label, strict=True))


@pytest.mark.parametrize(("block_rows", "parts"), [(vectors.BLOCK_ROWS, vectors.PARTS), (8, 2)])
def test_links_and_components(spark, monkeypatch, block_rows, parts):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(vectors, "PARTS", parts)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 10))
    rows = []
    for i in range(360):
        v = centres[rng.integers(12)] + rng.normal(size=10) * rng.choice([0.05, 0.25, 0.6])
        rows.append((int(i * 7 % 360), np.float32(v * rng.uniform(0.1, 9)).tolist(), int(rng.integers(3))))
    rows += [(400 + i, rows[0][1], rows[0][2]) for i in range(40)]
    odd = [None, [], [0.0] * 10, [1.0, None] * 5, [float("nan")] * 10, [float("inf")] + [1.0] * 9, [1.0, 2.0], [1.0, 2.1], [1e-30] * 10, [3e30] * 10]
    rows += [(500 + i, v, 1) for i, v in enumerate(odd)] + [(600, rows[0][1], None), (601, None, None)]
    df = spark.createDataFrame([(*r, 5) for r in rows], "vec_id long, embedding array<float>, label int, row int").repartition(3)
    assert sorted(map(tuple, vectors.near_vectors(df).collect())) == brute(rows, vectors.SIMILARITY)


def test_empty_table(spark):
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 5])
def test_vectors_with_few_components(spark, size):
    rng = np.random.default_rng(size)
    rows = [(i, np.float32(rng.normal(size=size)).tolist(), i % 2) for i in range(60)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    assert sorted(map(tuple, vectors.near_vectors(df).collect())) == brute(rows, vectors.SIMILARITY)


def test_runs_within_a_block(spark):
    """More vectors than one run holds, most of them near copies of a few."""
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(5, 20))
    rows = [(i, np.float32(centres[i % 5] + rng.normal(size=20) * (0.05 if i % 3 else 0.5)).tolist(), 0) for i in range(700)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    assert sorted(map(tuple, vectors.near_vectors(df).collect())) == brute(rows, vectors.SIMILARITY)
