"""Multiway hyperplane tree over whole-number vectors, for exact searches within a window of inner products.

A node holds a few split points and hands each vector to the nearest one (GNAT;
Brin, 1995).  Beside them it keeps the least and greatest distance from every
split point to the vectors below every other.  The inner products that a search
still accepts bound a vector's distance from the query, so they form a ring; a
subtree whose distances from some split point miss that ring is never read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from math import ceil

import numpy as np

#: Split points of a node at most.
SPLITS = 16
#: Vectors that a leaf should hold.
LEAF_ROWS = 4096
#: Relative rounding error that distances are granted.
_SLACK = 1e-9
_NO_ID = np.iinfo(np.int64).max


def squares(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distance of every row of ``a`` from every row of ``b``."""
    return np.sqrt(np.maximum(squares(a)[:, None] + squares(b) - 2 * a @ b.T, 0))


@dataclass
class Node:
    """Split points, what lies below each, and the ranges of the vectors there."""

    points: np.ndarray
    below: list[Node | int]  #: a number is a leaf
    nearest: np.ndarray = field(init=False)  #: [i, j]: least distance from point i to a vector below j
    farthest: np.ndarray = field(init=False)
    shortest: np.ndarray = field(init=False)  #: least squared length of a vector below j
    longest: np.ndarray = field(init=False)

    def __post_init__(self):
        size = len(self.points)
        self.nearest, self.farthest = np.full((size, size), np.inf), np.full((size, size), -np.inf)
        self.shortest, self.longest = np.full(size, np.inf), np.full(size, -np.inf)


class Tree:
    """The tree without its vectors; ``pieces`` tells into how many files each leaf is cut."""

    def __init__(self, sample: np.ndarray, rows: int, leaf_rows: int = LEAF_ROWS, splits: int = SPLITS, file_rows: int = 1 << 18):
        """Choose split points for ``rows`` vectors from a ``sample`` of them in random order."""
        self.pieces: list[int] = []
        self.paths: list[list[tuple[Node, int]]] = []
        share = rows / max(len(sample), 1)

        def grow(inside: np.ndarray) -> Node | int:
            wanted = min(splits, ceil(len(inside) * share / leaf_rows))
            points = self._spread(inside, wanted) if wanted > 1 else inside[:0]
            if len(points) < 2:
                self.pieces.append(max(1, ceil(len(inside) * share / file_rows)))
                return len(self.pieces) - 1
            home = distances(inside, points).argmin(1)
            return Node(points, [grow(inside[home == i]) for i in range(len(points))])

        self.root = grow(sample)
        self.paths = [[] for _ in self.pieces]

        def trace(place: Node | int, path: list[tuple[Node, int]]) -> None:
            if isinstance(place, int):
                self.paths[place] = path
            else:
                for i, child in enumerate(place.below):
                    trace(child, [*path, (place, i)])

        trace(self.root, [])

    @staticmethod
    def _spread(inside: np.ndarray, wanted: int) -> np.ndarray:
        """Up to ``wanted`` different vectors far from each other, out of three times as many."""
        pool = np.unique(inside[:max(3 * wanted, 64)], axis=0)
        gap, chosen = distances(pool, pool[:1])[:, 0], [0]
        while len(chosen) < wanted and gap.max() > 0:
            chosen.append(int(gap.argmax()))
            gap = np.minimum(gap, distances(pool, pool[chosen[-1:]])[:, 0])
        return pool[chosen]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of every vector."""
        found = np.zeros(len(vectors), np.int32)

        def descend(place: Node | int, rows: np.ndarray) -> None:
            if isinstance(place, int):
                found[rows] = place
            elif len(rows):
                home = distances(vectors[rows], place.points).argmin(1)
                for i, child in enumerate(place.below):
                    descend(child, rows[home == i])

        descend(self.root, np.arange(len(vectors)))
        return found

    def ranges(self, leaf: int, vectors: np.ndarray) -> np.ndarray:
        """Least and greatest (2 rows) distances and squared lengths of a leaf's vectors, for each node above it."""
        values = [np.column_stack((distances(vectors, node.points), squares(vectors))) for node, _ in self.paths[leaf]]
        return np.array([[x for v in values for x in v.min(0)], [x for v in values for x in v.max(0)]])

    def widen(self, leaf: int, ranges: np.ndarray) -> None:
        """Let the nodes above ``leaf`` cover ``ranges``."""
        at = 0
        for node, i in self.paths[leaf]:
            low, high = ranges[:, at:at + len(node.points) + 1]
            node.nearest[:, i], node.farthest[:, i] = np.minimum(node.nearest[:, i], low[:-1]), np.maximum(node.farthest[:, i], high[:-1])
            node.shortest[i], node.longest[i] = min(node.shortest[i], low[-1]), max(node.longest[i], high[-1])
            at += len(node.points) + 1

    def search(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray, count: int,
               read: Callable[[int], Iterator[tuple]], allowed: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The ``count`` best inner products between ``low`` and ``high``, and the ids they belong to.

        ``low`` and ``high`` hold one window or more for each query (queries x
        windows).  ``read`` yields the (ids, labels, vectors) of a leaf in bounded
        pieces, and ``allowed`` tells which labels each query takes.  Equal
        products are ordered by id.  Places that nothing fills hold minus infinity.
        """
        size, windows = low.shape
        scores = np.full((size, windows, count), -np.inf)
        ids = np.full((size, windows, count), _NO_ID)
        length = squares(queries)

        def reachable(node: Node, i: int, active: np.ndarray, gap: np.ndarray) -> np.ndarray:
            """Queries whose ring meets the vectors below split point ``i``."""
            least = np.maximum(low[active], scores[active, :, -1]).min(1)
            outer = np.sqrt(np.maximum(length[active] + node.longest[i] - 2 * least, 0))[:, None]
            inner = np.sqrt(np.maximum(length[active] + node.shortest[i] - 2 * high[active].max(1), 0))[:, None]
            slack = _SLACK * (gap + outer)
            return ((node.nearest[:, i] <= gap + outer + slack)
                    & (node.farthest[:, i] >= np.maximum(gap - outer, inner - gap) - slack)).all(1)

        def visit(place: Node | int, active: np.ndarray) -> None:
            if isinstance(place, int):
                for piece in read(place):
                    scan(active, *piece)
                return
            gap = distances(queries[active], place.points)
            for i in gap.mean(0).argsort():
                if place.longest[i] >= 0 and (near := reachable(place, i, active, gap)).any():
                    visit(place.below[i], active[near])

        def scan(active: np.ndarray, row_ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
            products = np.where(allowed(labels)[active], queries[active] @ vectors.T, -np.inf)
            for window in range(windows):
                last, last_id = scores[active, window, -1, None], ids[active, window, -1, None]
                better = (products > last) | ((products == last) & (row_ids < last_id))
                query, row = np.nonzero(better & (products >= low[active, window, None]) & (products <= high[active, window, None])
                                        & (products > -np.inf))
                if len(query):
                    merge(active[query], window, products[query, row], row_ids[row])

        def merge(query: np.ndarray, window: int, score: np.ndarray, row_id: np.ndarray) -> None:
            held = np.unique(query)
            query = np.concatenate((np.repeat(held, count), query))
            score = np.concatenate((scores[held, window].ravel(), score))
            row_id = np.concatenate((ids[held, window].ravel(), row_id))
            order = np.lexsort((row_id, -score, query))
            first = np.searchsorted(query[order], held)
            best = order[first[:, None] + np.arange(count)]
            scores[held, window], ids[held, window] = score[best], row_id[best]

        visit(self.root, np.arange(size))
        return scores, ids
