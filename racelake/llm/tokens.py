"""Exact tokenizer ids of whole texts, with repeated words encoded once.

A byte-pair tokenizer never merges across the space before a word. A text is
therefore cut before its spaces, and each distinct piece goes through the
``tokenizers`` library once per worker. Texts with runs of mixed white space,
where such a cut could change the ids, are encoded whole.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import pairwise

import numpy as np

#: Memory for known pieces per Python worker. Common words come early; those met after it is full are encoded again.
REMEMBERED_BYTES = 80 << 20
#: What a piece takes beside its text and ids, and the length up to which pieces are remembered.
PIECE_BYTES, PIECE_LENGTH = 120, 100
ID_BYTES = 4

# A space with white space before it, and white space or the end after it.
_UNSAFE_CUT = re.compile(r" (?<=\s )(?!\S)")
# A word, ASCII marks behind it, and the start of the next line: tokenizers split between these.
_WORD = re.compile(r"([^\W\d_]+)([!-/:-@\[-`{-~]*)(?:\n(\S.*))?", re.DOTALL)


def tokenizer_json(path: str | None, name: str) -> str:
    """Contents of a tokenizer file, read on the driver and shipped with the tasks.

    ``path`` is a file or the folder holding ``name``; the default is the
    folder named by the environment variable TOKENIZER_DIR.
    """
    path = path or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(path, name) if os.path.isdir(path) else path, encoding="utf-8") as file:
        return file.read()


class Encoder:
    """Ids of texts as little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self._known: dict[str, bytes] = {}  # pieces that follow a space
        self._free = REMEMBERED_BYTES
        self._short = lru_cache(1 << 15)(self._whole)  # pieces that follow none
        # Each word has one token that opens it with its space, or one that closes it.
        vocabulary = self._tokenizer.get_vocab()
        closing = any(token.endswith("</w>") for token in vocabulary)
        self._edge = np.zeros(max(vocabulary.values()) + 1, bool)
        self._edge[[i for token, i in vocabulary.items() if (token.endswith("</w>") if closing else token[0] == "Ġ")]] = True
        self._closing = closing

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _start(self, text: str) -> bytes:
        return self._short(text) if len(text) <= PIECE_LENGTH else self._whole(text)

    def _words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of words of letters, each after a space, from one call."""
        ids = np.frombuffer(self._whole("".join(f" {word}" for word in words)), "<u4")
        edges = np.flatnonzero(self._edge[ids])
        if not words or len(edges) != len(words):
            return {word: self._whole(f" {word}") for word in words}
        ends = (edges + 1 if self._closing else np.append(edges[1:], len(ids))) * ID_BYTES
        data = ids.tobytes()
        return {word: data[a:b] for word, (a, b) in zip(words, pairwise([0, *ends.tolist()]), strict=True)}

    def _new(self, pieces: set[str]) -> dict[str, bytes]:
        """Ids of pieces that follow a space and are not known yet."""
        cut = {piece: _WORD.fullmatch(piece) for piece in pieces}
        cut = {piece: parts.groups() if parts and parts[1].isalpha() else None for piece, parts in cut.items()}
        words = self._words([word for word in {parts[0] for parts in cut.values() if parts} if word not in self._known])
        found = {}
        for piece, parts in cut.items():
            if parts:
                word, marks, line = parts
                found[piece] = self._known.get(word) or words[word]
                if marks:
                    found[piece] += self._start(marks)
                if line:
                    found[piece] += self._start("\n") + self._start(line)
            else:
                found[piece] = self._whole(f" {piece}")
        if self._free > 0:
            new = words | {p: ids for p, ids in found.items() if p and not p[0].isspace() and "\n" not in p}
            new = {p: ids for p, ids in new.items() if len(p) <= PIECE_LENGTH}
            self._known |= new
            self._free -= sum(len(p) + len(ids) + PIECE_BYTES for p, ids in new.items())
        return found

    def ids(self, text: str | None) -> bytes:
        """Ids of a whole text; null is empty."""
        if not text:
            return b""
        first, *rest = text.split(" ")
        found = list(map(self._known.get, rest))
        if None in found:
            # Pieces that begin with white space are never remembered, so no such text gets past here.
            if _UNSAFE_CUT.search(text):
                return self._whole(text)
            new = self._new({piece for piece, ids in zip(rest, found, strict=True) if ids is None})
            found = [new[piece] if ids is None else ids for piece, ids in zip(rest, found, strict=True)]
        return self._start(first) + b"".join(found)


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """The worker's encoder for a tokenizer file's contents, kept between tasks."""
    return Encoder(definition)
