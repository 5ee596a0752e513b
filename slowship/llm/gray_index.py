"""Hamming-distance links between fingerprints through a Gray-ordered hierarchy.

Sorted by Gray rank, neighbouring fingerprints share most bits.  Runs of them
form nodes, and a node keeps the bits that all its members share as a mask and a
pattern; nodes of nodes do the same.  Two nodes whose shared bits differ in more
places than allowed have no close members, so the whole pair of groups is
dropped at once; the others are opened, down to single fingerprints.
"""

from __future__ import annotations

import numpy as np

FANOUT = 16
#: Pairs that are compared at a time.
CHUNK = 1 << 18


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Place of each 64-bit value in the reflected Gray order."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class _Level:
    """Nodes of one height: shared bits, and the range of nodes below each."""

    def __init__(self, mask: np.ndarray, pattern: np.ndarray, group: np.ndarray, start: np.ndarray, end: np.ndarray):
        self.mask, self.pattern, self.group, self.start, self.end = mask, pattern, group, start, end

    def above(self) -> _Level:
        """Up to ``FANOUT`` neighbours of a group make one node."""
        first = np.flatnonzero(np.r_[True, self.group[1:] != self.group[:-1]])
        size = np.diff(np.r_[first, len(self.group)])
        place = np.arange(len(self.group)) - np.repeat(first, size)
        start = np.flatnonzero(place % FANOUT == 0)
        ones = np.bitwise_and.reduceat(self.mask & self.pattern, start)
        zeros = np.bitwise_and.reduceat(self.mask & ~self.pattern, start)
        return _Level(ones | zeros, ones, self.group[start], start, np.r_[start[1:], len(self.group)])


def _roots(parent: np.ndarray) -> np.ndarray:
    while not np.array_equal(up := parent[parent], parent):
        parent = up
    return parent


def _join(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``parent``, as roots, after linking each of ``a`` with its partner in ``b``."""
    while True:
        a, b = parent[a], parent[b]
        apart = a != b
        if not apart.any():
            return parent
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        parent = _roots(parent)


def _pairs_below(level: _Level, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of children of the node pairs (a, b), each pair once."""
    wide = level.end[b] - level.start[b]
    count = (level.end[a] - level.start[a]) * wide
    at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    wide = np.repeat(wide, count)
    left, right = np.repeat(level.start[a], count) + at // wide, np.repeat(level.start[b], count) + at % wide
    once = left <= right
    return left[once], right[once]


def link_groups(values: np.ndarray, group: np.ndarray, max_bits: int) -> np.ndarray:
    """For each of ``values`` the index of its component's first member.

    Two values are linked when they are in the same ``group`` and differ in at
    most ``max_bits`` bits.  Node pairs inside one component are dropped too, so
    a large cluster isn't compared all with all.
    """
    if not len(values):
        return np.zeros(0, np.int64)
    order = np.lexsort((gray_rank(values), group))
    leaves = _Level(np.full(len(values), ~np.uint64(0)), values[order], group[order],
                    np.arange(len(values)), np.arange(1, len(values) + 1))
    levels = [leaves]
    while len(levels[-1].group) > len(np.unique(levels[-1].group)):
        levels.append(levels[-1].above())
    parent = np.arange(len(values))
    top = np.arange(len(levels[-1].group))
    todo = [(len(levels) - 1, top, top)]
    while todo:
        height, a, b = todo.pop()
        if len(a) > (room := max(1, CHUNK // FANOUT ** 2 if height else CHUNK)):
            todo += [(height, a[i:i + room], b[i:i + room]) for i in range(0, len(a), room)][::-1]
            continue
        level = levels[height]
        close = np.bitwise_count((level.pattern[a] ^ level.pattern[b]) & level.mask[a] & level.mask[b]) <= max_bits
        a, b = a[close], b[close]
        if not height:
            parent = _join(parent, a, b)
            continue
        low, high = parent, parent
        for below in levels[1:height + 1]:
            low, high = np.minimum.reduceat(low, below.start), np.maximum.reduceat(high, below.start)
        apart = (low[a] != high[a]) | (low[b] != high[b]) | (low[a] != low[b])
        if apart.any():
            todo.append((height - 1, *_pairs_below(level, a[apart], b[apart])))
    out = np.empty(len(values), np.int64)
    out[order] = order[parent]
    return out
