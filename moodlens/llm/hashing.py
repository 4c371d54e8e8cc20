"""Hashes of words and of runs of characters, computed for whole texts at once in numpy.

A text is read in pieces of bounded size, so that memory does not grow with
its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes, or characters, of a text that are hashed together.
PIECE = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_U = np.uint64


def _powers(base: int) -> np.ndarray:
    steps = np.full(PIECE + 1, base & (2**64 - 1), np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


_POWERS = _powers(_BASE)
_INVERSES = _powers(pow(_BASE, -1, 2**64))

#: Bytes that belong to words: ASCII letters and digits, and all of non-ASCII characters.
WORD_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
#: Bytes that are not white space.
VISIBLE_BYTES = np.array([not chr(b).isspace() or b >= 128 for b in range(256)])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of them can be used alone."""
    h = h ^ (h >> _U(32))
    h = h * _U(0xD6E8FEB86659FD93)
    h = h ^ (h >> _U(32))
    h = h * _U(0xD6E8FEB86659FD93)
    return h ^ (h >> _U(32))


def _pieces(data: np.ndarray, belongs: np.ndarray) -> Iterator[np.ndarray]:
    """Cut ``data`` between words into pieces; only a word longer than half a piece is cut itself."""
    at = 0
    while len(data) - at > PIECE:
        tail = np.flatnonzero(~belongs[data[at + PIECE // 2: at + PIECE]])
        end = at + (PIECE // 2 + int(tail[-1]) + 1 if len(tail) else PIECE)
        yield data[at:end]
        at = end
    yield data[at:]


def word_edges(data: np.ndarray, belongs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of ``belongs`` bytes."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = belongs[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: bytes, belongs: np.ndarray = WORD_BYTES) -> np.ndarray:
    """A 64-bit hash of each word of a UTF-8 text, in order; words are runs of ``belongs`` bytes."""
    found = []
    for piece in _pieces(np.frombuffer(text, np.uint8), belongs):
        starts, ends = word_edges(piece, belongs)
        # A polynomial of the word's bytes: a difference of two prefix sums, moved to power 0.
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum((piece + _U(1)) * _POWERS[:len(piece)], out=sums[1:])
        found.append((sums[ends] - sums[starts]) * _INVERSES[starts])
    return mix(np.concatenate(found))


def runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` neighbouring items; none if there are fewer."""
    count = len(hashes) - n + 1
    if count <= 0:
        return hashes[:0]
    total = hashes[:count].copy()
    for i in range(1, n):
        total = total * _U(_BASE) + hashes[i:i + count]
    return mix(total)
