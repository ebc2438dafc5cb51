"""Splitting a space into cells, and telling which cells can hold a near row.

A binary tree cuts the space at medians of its widest coordinate, so that its
leaves hold about equally many rows.  Each leaf is a box, open towards the
sides that no cut limits.  No row in a box is nearer to a point than the box
itself, under any of the distances, so a search may pass over boxes that are
farther away than the k-th neighbour known so far.
"""

from __future__ import annotations

import numpy as np

# Elements of the (points x boxes x coordinates) gaps held at once.
CHUNK_ELEMENTS = 4_000_000


def placed(rows: np.ndarray, metric: str) -> np.ndarray:
    """The coordinates that cells divide: unit vectors for cosine, a zero vector staying zero."""
    if metric != "cosine":
        return rows
    norms = np.sqrt((rows * rows).sum(1, keepdims=True))
    return rows / np.where(norms == 0, 1, norms)


def box_distances(rows: np.ndarray, low: np.ndarray, high: np.ndarray, metric: str, p: float = 2.0) -> np.ndarray:
    """No point of a box is nearer to a (placed) row than this; a column per box from ``low`` to ``high``."""
    x = rows[:, None]
    gap = np.maximum(np.maximum(low - x, x - high), 0)
    if metric == "cosine":  # for unit vectors, 1 - cos is half the squared distance
        return (gap * gap).sum(2) / 2
    if metric == "euclidean":
        return np.sqrt((gap * gap).sum(2))
    return gap.sum(2) if metric == "manhattan" else (gap**p).sum(2) ** (1 / p)


class Cells:
    """The cells that a tree of cuts makes: node ``i`` cuts coordinate ``dims[i]`` at ``cuts[i]``."""

    def __init__(self, dims: np.ndarray, cuts: np.ndarray):
        self.dims, self.cuts = np.asarray(dims, np.int64), np.asarray(cuts, float)
        inner = len(self.dims)
        self.depth, self.first_leaf = (inner + 1).bit_length() - 1, inner
        low = np.full((2 * inner + 1, self.dims.max(initial=0) + 1), -np.inf)
        high = -low
        for node, (dim, cut) in enumerate(zip(self.dims, self.cuts)):
            below, above = 2 * node + 1, 2 * node + 2
            low[[below, above]], high[[below, above]] = low[node], high[node]
            high[below, dim] = min(high[node, dim], cut)
            low[above, dim] = max(low[node, dim], cut)
        limited = np.unique(self.dims)
        self.limited, self.low, self.high = limited, low[inner:, limited], high[inner:, limited]

    @classmethod
    def fitted(cls, sample: np.ndarray, depth: int) -> Cells:
        """``2 ** depth`` cells fitted to a sample of (placed) rows."""
        inner = 2**depth - 1
        dims, cuts = np.zeros(inner, np.int64), np.zeros(inner)
        members = [sample]
        for node in range(inner):
            own = members[node]
            if len(own):
                dims[node] = np.ptp(own, axis=0).argmax()
                cuts[node] = np.median(own[:, dims[node]])
            right = own[:, dims[node]] > cuts[node]
            members += [own[~right], own[right]]
            members[node] = None
        return cls(dims, cuts)

    def of(self, rows: np.ndarray) -> np.ndarray:
        """The cell of each row."""
        node = np.zeros(len(rows), np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (rows[np.arange(len(rows)), self.dims[node]] > self.cuts[node])
        return node - self.first_leaf

    def within(self, rows: np.ndarray, radius: np.ndarray, metric: str, p: float = 2.0) -> list[np.ndarray]:
        """For each row the cells that may hold others no farther than its radius."""
        found = []
        step = max(1, CHUNK_ELEMENTS // max(1, self.low.size))
        for at in range(0, len(rows), step):
            bound = box_distances(rows[at:at + step, self.limited], self.low, self.high, metric, p)
            # The allowance is far above the rounding of either side.
            near = bound <= radius[at:at + step, None] * (1 + 1e-9) + 1e-12
            found += [np.flatnonzero(row) for row in near]
        return found
