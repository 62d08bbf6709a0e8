"""Vector codes against a search of every entry, on vectors made up for the test."""

import math

import numpy as np

from racelake.llm import vector_codes as vc


def test_search_finds_the_nearest_entry_with_ties_to_the_lower_number():
    rng = np.random.default_rng(5)
    for spread in (3, 40, 5000):  # a small spread gives many ties and repeated entries
        entries, points = rng.integers(-spread, spread, (200, 4)), rng.integers(-spread, spread, (3000, 4))
        entry, distance = vc.Codebook(entries).nearest(points)
        every = np.square(points[:, None] - entries[None]).sum(2)
        assert (entry == every.argmin(1)).all() and (distance == every.min(1)).all()


def _expected(rows):
    """Codes and errors by plain Python, from the definition."""
    kept = sorted((i, v) for i, v, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    steps = {i: [math.floor(1024 * x) for x in v] for i, v in kept}
    width = len(kept[0][1]) // 4
    parts = {i: [v[p * width : (p + 1) * width] for p in range(4)] for i, v in steps.items()}
    books = [[parts[i][p] for i, _ in kept[:256]] for p in range(4)]

    def assign(p, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, e, strict=True)), k) for k, e in enumerate(books[p]))

    for _ in range(4):
        found = [{} for _ in range(4)]
        for p in range(4):
            for x in parts.values():
                found[p].setdefault(assign(p, x[p])[1], []).append(x[p])
        for p in range(4):
            for k, members in found[p].items():
                books[p][k] = [sum(c) // len(members) for c in zip(*members, strict=True)]
    out = {}
    for i, x in parts.items():
        nearest = [assign(p, x[p]) for p in range(4)]
        out[i] = (bytes(k for _, k in nearest), sum(d for d, _ in nearest))
    return out, books


def test_codes_match_the_definition(spark):
    rng = np.random.default_rng(8)
    rows = [(int(i), [float(x) for x in rng.normal(0, 0.3, 8)], int(i % 3) if i % 5 else None) for i in range(400)]
    rows += [(900, None, 1), (901, [0.1] * 7 + [None], 1), (902, [0.1] * 7 + [float("nan")], 1), (903, [float("inf")] * 8, 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    floats = [(r.vec_id, r.embedding, r.label) for r in frame.collect()]
    want, books = _expected(floats)
    codes, codebooks = vc.compressed(frame.repartition(5).withColumn("code", frame.vec_id))
    assert {r.vec_id: (bytes(r.code), r.error) for r in codes.collect()} == want
    assert codebooks.tolist() == books


def test_odd_tables(spark):
    schema = "vec_id long, embedding array<float>, label int"
    codes, codebooks = vc.compressed(spark.createDataFrame([], schema))
    assert codes.count() == 0 and codebooks.shape[1] == 0
    uneven = [(None, [1e30, 2.0], 1), (2, [], None), (2, [0.5] * 5, None), (3, [0.5] * 5, 4)]
    codes, codebooks = vc.compressed(spark.createDataFrame(uneven, schema))
    assert codes.count() == 4 and codebooks.shape == (4, 4, 2)
    assert {r.error for r in codes.collect()} == {0}
