"""Benchmark passages in documents against a plain search of every window."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from racelake.llm import decontamination
from racelake.llm.decontamination import find_contamination, without_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def brute(text, items, window=10):
    words = WORD.findall(lower(text))
    hit, found = set(), set()
    for item, passage in items:
        own = WORD.findall(lower(passage))
        width = min(window, len(own))
        windows = {tuple(own[i : i + width]) for i in range(len(own) - width + 1)} if width else ()
        for i in range(len(words) - width + 1):
            if tuple(words[i : i + width]) in windows:
                hit.update(range(i, i + width))
                found.add(item)
    return len(words), len(hit), sorted(found)


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(1)
    vocabulary = ["an", "Of", "it", "été", "x1", "über", "to"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    items = [(i, text(rng.randrange(8, 40))) for i in range(25)] + [(90, "Only three Words"), (91, ""), (92, None), (93, "an an"), (93, text(12))]
    docs = [(i, text(rng.randrange(0, 200))) for i in range(120)]
    docs += [(200 + i, f"{text(5)}{passage}{text(9)}") for i, (_, passage) in enumerate(items) if passage]
    docs += [(300, None), (301, ""), (302, "only three"), (303, "words only three WORDS"), (303, "only-three.words"), (304, items[0][1] * 400)]
    schema = "text string, items string, matches int"  # the extra columns clash with names of the result
    return docs, items, spark.createDataFrame([(i, t, "x", 0) for i, t in docs], f"doc_id long, {schema}").repartition(3)


@pytest.mark.parametrize("part_bytes", [None, 300])
def test_matches_equal_a_plain_search(spark, tables, monkeypatch, part_bytes):
    if part_bytes:
        monkeypatch.setattr(decontamination, "BENCHMARK_BYTES", part_bytes)
    docs, items, df = tables
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = sorted((r.doc_id, r.n_words, r.n_hit, sorted(r["items"])) for r in find_contamination(df, benchmark).collect())
    assert got == sorted((i, *brute(t, items)) for i, t in docs)
    clean = without_contaminated(df, benchmark)
    assert clean.columns == df.columns
    assert sorted(r.doc_id for r in clean.collect()) == sorted(i for i, t in docs if not brute(t, items)[2])


def test_matches_are_the_longest_and_verbatim(spark, tables, monkeypatch):
    docs, items, df = tables
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    read = lambda: {(r.doc_id, r.n_words): {tuple(m) for m in r.matches} for r in find_contamination(df, benchmark).collect()}
    whole = read()
    own = [WORD.findall(lower(text)) for _, text in items]
    for i, text in docs:
        words = WORD.findall(lower(text))
        for a, b in whole[i, len(words)]:
            occurs = lambda a, b: any(w[k : k + b - a + 1] == words[a : b + 1] for w in own for k in range(len(w) - (b - a)))
            assert occurs(a, b)
    assert whole[200, len(WORD.findall(docs[120][1]))] >= {(5, 4 + len(own[0]))}
    monkeypatch.setattr(decontamination, "BENCHMARK_BYTES", 500)
    assert read() == whole


def test_empty_tables(spark, tables):
    _, items, df = tables
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(df, none).where("contaminated").count() == 0
    assert find_contamination(df.where(F.lit(False)), spark.createDataFrame(items, none.schema)).count() == 0
