"""Byte-level views of batches of text for numpy: words, word hashes, n-grams.

Texts are joined into one buffer of at most ``BLOCK_BYTES`` (one longer text
is a block of its own), so memory stays bounded however many rows a batch has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK_BYTES = 1 << 20
#: Separates texts in a buffer; wide enough that no n-gram spans two texts.
GAP = b"\n" * 8

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def encoded(texts) -> list[bytes]:
    """UTF-8 of each text; null is empty."""
    return [t.encode("utf-8", "surrogatepass") if isinstance(t, str) else b"" for t in texts]


def blocks(texts: list[bytes], block_bytes: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """The texts in order, in runs of bounded total size."""
    run: list[bytes] = []
    size = 0
    for text in texts:
        if run and size + len(text) > block_bytes:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def buffer(run: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts (A-Z in lower case) with gaps around each, and each text's start and end."""
    data = _LOWER[np.frombuffer(GAP + GAP.join(run) + GAP, np.uint8)]
    sizes = np.fromiter(map(len, run), np.int64, len(run))
    starts = np.cumsum(sizes + len(GAP)) - sizes
    return data, starts, starts + sizes


class WordHasher:
    """64-bit hashes of the words of a buffer; ``is_word`` marks the 256 byte values of which words consist."""

    def __init__(self, is_word: np.ndarray, seed: int = 20_240_601):
        rng = np.random.default_rng(seed)
        self.is_word = is_word
        self._value = np.where(is_word, rng.integers(1, 1 << 63, 256, dtype=np.uint64), np.uint64(0))
        self._base = np.uint64(int(rng.integers(1, 1 << 62)) * 2 + 1)
        self._powers = np.ones(1, np.uint64)

    def __call__(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(first byte, hash) of each word, in order."""
        inside = self.is_word[data]
        starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1  # a buffer begins with a gap
        if not len(starts):
            return starts, np.zeros(0, np.uint64)
        widths = np.diff(starts, append=len(data))
        if widths.max() > len(self._powers):
            steps = np.full(int(widths.max()) * 2, self._base)
            steps[0] = 1
            self._powers = np.cumprod(steps, dtype=np.uint64)
        place = np.arange(starts[0], len(data)) - np.repeat(starts, widths)
        values = self._value[data[starts[0] :]] * self._powers[place]
        return starts, np.add.reduceat(values, starts - starts[0])


def bytes_outside(*ranges: tuple[int, int]) -> np.ndarray:
    """Marks all byte values but those in the given inclusive ranges."""
    marks = np.ones(256, bool)
    for low, high in ranges:
        marks[low : high + 1] = False
    return marks
