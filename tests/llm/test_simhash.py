"""Fingerprints and near-duplicate groups against direct computation over all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash

from racelake.llm import simhash


def plain(text, n=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def groups(values, distance=2):
    label = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if ((values[i] ^ values[j]) & (1 << 64) - 1).bit_count() <= distance and label[i] != label[j]:
                a, b = label[i], label[j]
                label = [min(a, b) if x in (a, b) else x for x in label]
    return label


TEXTS = [None, "", " \n\t", "one", "One two", "one two THREE", "é ß x\x0by \x0c z", "a b c " * 9000, "lap time " * 40]


@pytest.mark.parametrize("text", TEXTS)
def test_fingerprint(text):
    assert simhash.simhash(text) == plain(text)


@pytest.mark.parametrize("cell_pairs", [simhash.CELL_PAIRS, 1])
def test_links_connect_the_same_fingerprints_as_all_pairs(spark, monkeypatch, cell_pairs):
    monkeypatch.setattr(simhash, "CELL_PAIRS", cell_pairs)
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(260):
        values.append(values[rng.randrange(len(values))] ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 5))))
    values = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    df = spark.createDataFrame([(v,) for v in values], "fp long")
    found = {r.fp: r.root for r in simhash._groups(df, 2).collect()}
    want = groups(values)
    assert found == {v: values[label] for v, label in zip(values, want, strict=True)}


def test_near_duplicates(spark):
    rng = random.Random(5)
    words = ["box", "lap", "pit", "car", "the", "of", "tyre", "wing"]
    base = [" ".join(rng.choice(words) for _ in range(400)) for _ in range(12)]
    texts = [b + f" end{rng.randrange(3)}" for b in base for _ in range(5)] + TEXTS + TEXTS
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(3, texts[3], 1), (None, None, 1), (None, "alone with no id", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int").repartition(4)
    fps = [plain(t) for _, t, _ in rows]
    label = groups(fps)
    smallest = {g: min((r[0] for r, x in zip(rows, label, strict=True) if x == g and r[0] is not None), default=None) for g in label}
    want = sorted(((r[0], f, smallest[g]) for r, f, g in zip(rows, fps, label, strict=True)), key=str)
    assert sorted(map(tuple, simhash.near_duplicates(docs).collect()), key=str) == want
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted(smallest.values(), key=str)


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(none).count() == simhash.keep_one_per_group(none).count() == 0
