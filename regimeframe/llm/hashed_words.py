"""Vectorised splitting and hashing of the white-space separated words of many texts.

Words are maximal runs of characters other than space, tab, newline, vertical tab, form feed
and carriage return. A word's hash is a polynomial over random 64-bit values of its bytes, so
all words of a batch are hashed with a few array operations instead of a loop over words.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np

# Texts are hashed in pieces of about this many bytes; longer texts are cut between words.
PIECE_BYTES = 1 << 20

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_RANDOM = np.random.default_rng(20240229)
_BASE = int(_RANDOM.integers(1 << 62)) | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_VALUE = _RANDOM.integers(1 << 63, size=256, dtype=np.uint64)
_BYTE_VALUE[_IS_SPACE] = 0
_FOLDED_VALUE = _BYTE_VALUE.copy()
_FOLDED_VALUE[ord("A") : ord("Z") + 1] = _BYTE_VALUE[ord("a") : ord("z") + 1]
_POSITION = _RANDOM.integers(1 << 63, size=16, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the polynomial base and of its inverse, extended on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def grow(self, n: int) -> None:
        if len(self.up) < n:
            size = max(n, PIECE_BYTES + (PIECE_BYTES >> 3))
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                powers = np.full(size, base, dtype=np.uint64)
                powers[0] = 1
                setattr(self, name, np.multiply.accumulate(powers))


_POWERS = _Powers()


def _hash_piece(data: bytes, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """Start offsets and hashes of the words of one piece, which ends with white space."""
    raw = np.frombuffer(data, dtype=np.uint8)
    _POWERS.grow(len(raw) + 1)
    edge = np.flatnonzero(np.diff(_IS_SPACE[raw].view(np.int8), prepend=np.int8(1)))
    starts, ends = edge[::2], edge[1::2]
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum((_FOLDED_VALUE if fold_case else _BYTE_VALUE)[raw] * _POWERS.up[: len(raw)], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * _POWERS.down[starts])


def _pieces(texts: Iterable[str | None]) -> Iterator[tuple[int, bytes]]:
    for row, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        at = 0
        while len(data) - at > PIECE_BYTES and (cut := _SPACE.search(data, at + PIECE_BYTES)):
            yield row, data[at : cut.end()]
            at = cut.end()
        yield row, data[at:] + b" "


def word_hashes(texts: list[str | None], fold_case: bool = False) -> Iterator[np.ndarray]:
    """One array of word hashes per text, in word order; null and blank texts give empty arrays.

    `fold_case` treats A to Z as a to z and leaves every other character as it is.
    """
    waiting: list[np.ndarray] = []
    current = 0
    for rows, hashes, bounds in _hashed_groups(texts, fold_case):
        for row, part in zip(rows, np.split(hashes, bounds), strict=True):
            if row != current:
                yield np.concatenate(waiting)
                waiting, current = [], row
            waiting.append(part)
    if waiting:
        yield np.concatenate(waiting)


def _hashed_groups(texts: list[str | None], fold_case: bool) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Hashes of about PIECE_BYTES of text at a time, with the rows they belong to and their bounds."""
    group: list[tuple[int, bytes]] = []
    size = 0

    def hashed():
        starts, hashes = _hash_piece(b"".join(data for _, data in group), fold_case)
        ends = np.cumsum([len(data) for _, data in group])[:-1]
        return [row for row, _ in group], hashes, np.searchsorted(starts, ends)

    for piece in _pieces(texts):
        if group and size + len(piece[1]) > PIECE_BYTES:
            yield hashed()
            group, size = [], 0
        group.append(piece)
        size += len(piece[1])
    if group:
        yield hashed()


def shingle_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of `length` words; a shorter text is one single run."""
    if not len(words):
        return words
    length = min(length, len(words))
    total = np.zeros(len(words) - length + 1, dtype=np.uint64)
    for k in range(length):
        total += words[k : len(words) - length + 1 + k] * _POSITION[k]
    return np.unique(mix(total + np.uint64(length)))
