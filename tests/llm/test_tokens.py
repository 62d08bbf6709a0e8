"""Tokenizing operators: counts, token files and packing, against direct encoding of whole texts."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from racelake.llm import packing, token_counts, token_files
from racelake.llm.tokens import encoder, tokenizer_json
from racelake.sources.lake import checkpoint_root

# Made up for these tests, odd white space and special strings included.
TEXTS = [
    None, "", " ", "  ", "a  b", "a   b", "x \n y\n  z ", "\n \n", "word, word. don't 'tis 12.5 a.,b", "Straße  ÉCOLE İI",
    "tail   end", "<|endoftext|> in text", "é ́", "\x1c  \x1d a", "one\ttwo \t three", "lap " * 3000, "same", "same",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3 if i % 5 else i, t, None if i % 7 == 0 else f"s{i % 3}", "x") for i, t in enumerate(TEXTS * 8)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, part string").repartition(5)


def direct(name: str, end: int | None = None):
    library = Tokenizer.from_str(tokenizer_json(None, name))
    library.encode_special_tokens = True
    return lambda text: library.encode(text or "", add_special_tokens=False).ids + ([] if end is None else [end])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cut_texts_have_the_ids_of_whole_texts(name, spark, sf01):
    ids, whole = encoder(tokenizer_json(None, name)).ids, direct(name)
    real = [r.text for r in spark.read.parquet(f"{sf01}/documents.parquet").limit(150).collect()]
    for text in TEXTS + real:
        assert np.frombuffer(ids(text), "<u4").tolist() == whole(text), repr(text)[:80]


def test_length_totals(docs):
    histogram = token_counts.length_histogram(docs, tokenizer_json(None, token_counts.TOKENIZER)).cache()
    ids = direct(token_counts.TOKENIZER)
    lengths = sorted(len(ids(t)) for t in TEXTS * 8)
    rows = {r.n_tokens: r for r in histogram.collect()}
    assert set(rows) == set(lengths)
    for limit, r in rows.items():
        assert r.n_docs == lengths.count(limit)
        assert r.tokens_within == sum(min(n, limit) for n in lengths)
        assert r.share_within == pytest.approx(sum(n <= limit for n in lengths) / len(lengths))
    assert token_counts.tokens_at_limit(histogram, 5) == sum(min(n, 5) for n in lengths)
    assert token_counts.length_quantile(histogram, 0.5) == lengths[len(lengths) // 2 - 1]


def test_token_files_round_trip(spark, docs):
    folder = f"{checkpoint_root(spark)}/token-files-test-{id(docs)}"
    token_files.write_token_files(docs, folder, tokenizer_json(None, token_files.TOKENIZER))
    ids = direct(token_files.TOKENIZER, token_files.END_ID)
    want = sorted((r.doc_id, tuple(ids(r.text))) for r in docs.collect())
    read = token_files.read_token_files(spark, folder).orderBy("part", "block", "place").collect()
    assert [r.doc_id for r in read] == [k for k, _ in want]
    assert sorted((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in read) == want
    index = token_files.token_index(spark, folder).orderBy("start").collect()
    assert [r.start for r in index] == [0, *np.cumsum([r.n_tokens for r in index])[:-1].tolist()]
    assert sorted((r.doc_id, r.ids_crc32) for r in index) == sorted((k, zlib.crc32(np.array(v, "<u4").tobytes())) for k, v in want)
    one = token_files.read_token_files(spark, folder, [want[9][0]]).collect()
    assert {r.doc_id for r in one} == {want[9][0]}


def test_packing_places_every_id_once_and_keeps_the_mix(spark, docs):
    pieces = packing.pack_documents(docs, tokenizer_json(None, packing.TOKENIZER)).collect()
    ids = direct(packing.TOKENIZER, packing.END_ID)
    sequences, texts = defaultdict(list), defaultdict(int)
    for p in pieces:
        assert len(p.ids) == 4 * p.length and zlib.crc32(p.ids) == p.ids_crc32
        sequences[p.sequence_id].append(p)
        texts[p.doc_id] += p.length
    want = defaultdict(int)
    for r in docs.collect():
        want[r.doc_id] += len(ids(r.text))
    assert texts == want
    total = sum(want.values())
    for number, held in sequences.items():
        held.sort(key=lambda p: p.offset)
        assert [p.offset for p in held] == [0, *np.cumsum([p.length for p in held])[:-1].tolist()]
        assert sum(p.length for p in held) == min(packing.SEQUENCE, total - number * packing.SEQUENCE)
    shares, seen, sent = defaultdict(int), defaultdict(int), 0
    for p in pieces:
        shares[p.source] += p.length
    for number in sorted(sequences)[:-1]:
        for p in sequences[number]:
            seen[p.source] += p.length
        sent += packing.SEQUENCE
        for source, tokens in shares.items():
            assert abs(seen[source] - sent * tokens / total) <= 3 * packing.SLICE


def test_many_small_queues_keep_the_mix_to_the_last_window(spark):
    # Made up for this test: each of 30 partitions holds less than a slice of every source.
    rows = [(part * 100 + i, "lap time " * (20 + i), f"s{i}") for part in range(30) for i in range(6)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 30), "doc_id long, text string, source string")
    pieces = packing.pack_documents(docs, tokenizer_json(None, packing.TOKENIZER), keep_ids=False).collect()
    total, seen = sum(p.length for p in pieces), defaultdict(int)
    shares = {source: sum(p.length for p in pieces if p.source == source) / total for source in {p.source for p in pieces}}
    assert len(shares) == 6 and total > 3 * packing.SEQUENCE
    for number in range(total // packing.SEQUENCE):
        for p in pieces:
            if p.sequence_id == number:
                seen[p.source] += p.length
        for source, share in shares.items():
            assert abs(seen[source] - (number + 1) * packing.SEQUENCE * share) <= packing.SLICE


def test_empty_tables(spark, docs):
    none = docs.where(F.lit(False))
    assert packing.pack_documents(none, tokenizer_json(None, packing.TOKENIZER)).count() == 0
    assert token_counts.length_histogram(none, tokenizer_json(None, token_counts.TOKENIZER)).count() == 0
    folder = f"{checkpoint_root(spark)}/token-files-empty-{id(docs)}"
    token_files.write_token_files(none, folder, tokenizer_json(None, token_files.TOKENIZER))
    assert token_files.token_index(spark, folder).count() == 0
