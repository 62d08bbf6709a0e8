"""The shuffle into shards is a permutation with even shards and gapless slots."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from racelake.llm.sharding import SHARDS, feistel, shard_documents


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000, 4097])
def test_feistel_is_a_reproducible_permutation(size):
    out = feistel(np.arange(size), size)
    assert sorted(out.tolist()) == list(range(size))
    assert (feistel(np.arange(size), size) == out).all()
    if size > 100:
        assert (feistel(np.arange(size), size, seed=1) != out).any()
        assert abs(np.corrcoef(np.arange(size), out)[0, 1]) < 0.1


def test_shards(spark):
    texts = [None, "", "é", "same", "same", "long " * 5000]
    rows = [(i if i % 9 else None, texts[i % 6], "x") for i in range(501)] + [(7, "same", "x")] * 3
    df = spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(4)
    got = shard_documents(df).collect()
    data = lambda t: (t or "").encode()
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in got) == sorted((i or -1, len(data(t)) + 1, zlib.crc32(data(t))) for i, t, _ in rows)
    slots = [sorted(r.slot for r in got if r.shard == s) for s in range(SHARDS)]
    assert all(s == list(range(len(s))) for s in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    # Anyone can compute a row's place from its number.
    places = feistel(np.array([r.row_number for r in got]), len(got))
    assert [(r.shard, r.slot) for r in got] == [(p % SHARDS, p // SHARDS) for p in places.tolist()]
    assert shard_documents(df.where("false")).count() == 0
