"""Token ids of whole texts from a tokenizer file, fast on words seen before.

Byte-level and word-end BPE tokenizers never merge text across the boundary
in front of a word, so a text's ids are the ids of its white-space-delimited
pieces, one after the other.  Each worker remembers the pieces it has encoded;
running text repeats its words, so few pieces reach the tokenizer.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np

# Characters with the Unicode property White_Space (Python's own \s has four more).
WHITE = "\t-\r \x85\xa0  -     　"
# A word with the one space before it, or white space up to that space.
PIECE = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
# Pieces kept per worker, and the longest piece worth keeping.
KEPT_PIECES = 600_000
KEPT_CHARS = 48


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The contents of a tokenizer file in ``folder`` (default: ``$TOKENIZER_DIR``).

    The text travels with the job, so executors need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


@functools.lru_cache(maxsize=2)
def load_tokenizer(spec: str):
    """The tokenizer of a file's contents; special-token text counts as ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(spec)
    tokenizer.encode_special_tokens = True
    return tokenizer


class PieceCache(dict):
    """Remembers a value of each piece of text, worked out when first asked for."""

    def value(self, piece: str) -> bytes:
        raise NotImplementedError

    def __missing__(self, piece: str) -> bytes:
        value = self.value(piece)
        if len(piece) <= KEPT_CHARS:
            if len(self) >= KEPT_PIECES:
                self.clear()
            self[piece] = value
        return value


class IdCache(PieceCache):
    """Ids of pieces as little-endian unsigned 32-bit integers.

    Most new pieces are words of Latin letters, perhaps with punctuation
    behind.  The tokenizer's slow steps, normalization and splitting, treat
    each such letter by itself, so they run once per letter, and the words go
    straight to the model.
    """

    def __init__(self, spec: str):
        super().__init__()
        self.tokenizer = load_tokenizer(spec)
        self.tokenize = self.tokenizer.model.tokenize
        self.letters = {}
        for code in range(ord("A"), 0x250):
            if chr(code).isalpha() and len(parts := self._split(chr(code))) == 1:
                self.letters[code] = parts[0]
        self.letters[ord(" ")] = self._split(" a")[0].removesuffix(self._split("a")[0])
        letters = "".join(chr(c) for c in self.letters if c != ord(" "))
        self.word = re.compile(f"( ?[{letters}]+)([.,;:!?%&$#*]*)").fullmatch

    def _split(self, text: str) -> list[str]:
        normalizer = self.tokenizer.normalizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def value(self, piece: str) -> bytes:
        found = self.word(piece)
        if found is None:
            return np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()
        if found[2]:
            return self[found[1]] + self[found[2]]
        tokens = self.tokenize(piece.translate(self.letters))
        return b"".join([t.id.to_bytes(4, "little") for t in tokens])


@functools.lru_cache(maxsize=2)
def _id_cache(spec: str) -> IdCache:
    return IdCache(spec)


def encode(spec: str, text: str | None, end_id: int | None = 0) -> bytes:
    """Ids of ``text`` as little-endian unsigned 32-bit integers, ``end_id`` appended.

    Null counts as the empty text.
    """
    end = b"" if end_id is None else end_id.to_bytes(4, "little")
    return b"".join(map(_id_cache(spec).__getitem__, PIECE.findall(text or ""))) + end
