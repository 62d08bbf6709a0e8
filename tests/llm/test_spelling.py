"""Spelling variants against a comparison of all pairs, on words made up for the test."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from racelake.llm import spelling


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _expected(found: list[str]) -> dict[str, tuple]:
    n = {w: c for w, c in Counter(w for w in found if w and len(w) >= 7).items() if c >= 2}
    near = {w: [v for v in n if _near(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None
    out = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, n[w], len(near[w]), n.get(form[w]))
    return out


def _made_up(seed: int, letters: str, size: int) -> list[str]:
    """Words with typing errors of several degrees, some of them anagrams."""
    rng = random.Random(seed)
    found = []
    for _ in range(size):
        word = "".join(rng.choices(letters, k=rng.randint(7, 10)))
        for count in (400, 40, 3, 2):
            found += [word] * rng.choice((1, count))
            at, letter = rng.randrange(len(word)), rng.choice(letters)
            word = rng.choice((word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :], word[::-1]))
    return found


@pytest.mark.parametrize("length, other", [(7, 7), (7, 6)])
def test_tree_search_finds_all_pairs(monkeypatch, length, other):
    monkeypatch.setattr(spelling, "LEAF_WORDS", 4)
    rng = random.Random(length + other)
    held, asking = (["".join(rng.choices("abcdé", k=k)) for _ in range(1500)] for k in (length, other))
    rows = [spelling.letter_rows(pa.array(words)) for words in (held, asking)]
    got = {(int(p), int(q)) for found in spelling.near_pairs(*rows) for p, q in zip(*found, strict=True)}
    assert got == {(p, q) for p, a in enumerate(held) for q, b in enumerate(asking) if _near(a, b)} and got


@pytest.mark.parametrize("cell", [1 << 14, 20])
def test_matches_a_comparison_of_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell)
    found = _made_up(3, "abc", 60) + _made_up(4, "abcdefghßéÿ", 150) + ["", None, "short", "x" * 3000, "x" * 3000, "x" * 3001, "x" * 3001]
    frame = spark.createDataFrame([(w, i) for i, w in enumerate(found)], "word string, n long").repartition(4)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(frame).collect()}
    assert got == _expected(found)
    assert len({root for _, root, *_ in got.values()}) < len(got)


def test_words_are_whole_runs_with_only_plain_letters_lowered(spark):
    texts = ["Sagenhaft! sagenhaftes, ÉTUDIANTS x9abcdefgh9 sechs_siebenacht", None, "", "×ABCDEF÷ abcdef"]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "word long, text string")
    assert sorted(r.word for r in spelling.words(frame).collect()) == sorted(
        ["sagenhaft", "sagenhaftes", "Étudiants", "abcdefgh", "siebenacht", "×abcdef÷"]
    )


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
