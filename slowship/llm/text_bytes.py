"""Texts of an Arrow column as one NumPy byte array, in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on at a time; a longer text is a piece of its own.
PIECE_BYTES = 1 << 20
#: Translation of A-Z to lower case.
LOWER = bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode())
#: Bytes of words: ASCII letters and digits, and all beyond ASCII.
LETTERS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def pieces(texts: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (data, bounds) for runs of rows: row i of a run is ``data[bounds[i]:bounds[i + 1]]``.

    Nulls count as empty texts.
    """
    flat = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(flat):
        return
    bounds = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset:flat.offset + len(flat) + 1]
    data = np.frombuffer(flat.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(flat):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        yield data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def word_bounds(data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all words: runs of bytes b with ``in_word[b]`` inside one text."""
    inside = np.concatenate(([False], in_word[data], [False]))
    change = inside[1:] != inside[:-1]
    start = change & inside[1:]
    end = change & inside[:-1]
    cut = bounds[1:-1]
    cut = cut[inside[cut] & inside[cut + 1]]  # a word ends with its text, the next begins one
    start[cut] = end[cut] = True
    return np.flatnonzero(start), np.flatnonzero(end)


class _Powers:
    """Powers of an odd number modulo 2^64, and of its inverse, as far as they were asked for."""

    def __init__(self, base: int):
        self.base, self.up, self.down = base, np.ones(1, np.uint64), np.ones(1, np.uint64)

    def reach(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < size:
            ones = np.ones(size, np.uint64)
            ones[1:] = self.base
            self.up = np.cumprod(ones, dtype=np.uint64)
            ones[1:] = pow(self.base, -1, 2 ** 64)
            self.down = np.cumprod(ones, dtype=np.uint64)
        return self.up, self.down


_BYTE_POWERS, _RANGE_POWERS = _Powers(0x9E3779B97F4A7C15), _Powers(0xC2B2AE3D27D4EB4F)
_BYTE_VALUE = np.random.default_rng(7).integers(0, 2 ** 64, 256, dtype=np.uint64)[np.frombuffer(bytes(range(256)).translate(LOWER), np.uint8)]


def hash_ranges(values: np.ndarray, start: np.ndarray, end: np.ndarray, powers: _Powers = _RANGE_POWERS) -> np.ndarray:
    """64-bit polynomial hash of ``values[start:end]`` for every range, whatever its place."""
    up, down = powers.reach(len(values) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * up[:len(values)], dtype=np.uint64)))
    mixed = (sums[end] - sums[start]) * down[start]
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(_RANGE_POWERS.base)


def hash_words(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each word ``data[start:end]``, A-Z as lower case."""
    return hash_ranges(_BYTE_VALUE[data], start, end, _BYTE_POWERS)
