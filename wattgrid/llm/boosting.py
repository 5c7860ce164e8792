"""Gradient-boosted trees for two classes, small enough to read: histogram splits,
monotonic constraints, and flat node arrays that score a whole table at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """All trees' nodes in one set of arrays; a leaf's children are itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    base: float
    depth: int

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        at = np.tile(self.roots, (len(x), 1))
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            below = x[rows, self.feature[at]] <= self.threshold[at]
            at = np.where(below, self.left[at], self.right[at])
        return 1 / (1 + np.exp(-np.clip(self.base + self.value[at].sum(axis=1), -500, 500)))


def fit(x: np.ndarray, y: np.ndarray, monotone: list[int], trees: int = 60, depth: int = 3,
        rate: float = 0.2, bins: int = 64, smallest_leaf: int = 20, ridge: float = 1.0) -> Trees:
    """Fit trees to rows ``x`` and classes ``y`` (0 or 1).

    ``monotone`` has one entry per feature: 1 if the probability may only rise with it, -1
    if it may only fall, 0 for any.  A split against the constraint is not made, and the
    leaves below a split stay on their side of its middle value.
    """
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)], axis=1)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    score = np.full(len(y), base)
    nodes: list[list] = []  # feature, threshold, left, right, value
    roots = []

    def weight(g, h, low, high):
        return np.clip(-g / (h + ridge), low, high)

    def grow(rows: np.ndarray, level: int, low: float, high: float) -> int:
        g, h = gradient[rows], curvature[rows]
        own = len(nodes)
        value = float(weight(g.sum(), h.sum(), low, high))
        nodes.append([0, 0.0, own, own, rate * value])
        best = (1e-6, None)
        for f, edge in enumerate(edges) if level < depth and len(rows) >= 2 * smallest_leaf else ():
            b = binned[rows, f]
            gl, hl, nl = (np.cumsum(np.bincount(b, w, len(edge) + 1))[:-1] for w in (g, h, None))
            gr, hr = g.sum() - gl, h.sum() - hl
            wl, wr = weight(gl, hl, low, high), weight(gr, hr, low, high)
            # Loss saved by giving each side its own value instead of the node's.
            loss = lambda w, g, h: g * w + 0.5 * (h + ridge) * w * w
            gain = loss(value, g.sum(), h.sum()) - loss(wl, gl, hl) - loss(wr, gr, hr)
            fits = (nl >= smallest_leaf) & (len(rows) - nl >= smallest_leaf) & ((wr - wl) * monotone[f] >= 0)
            gain = np.where(fits, gain, -np.inf)
            if len(gain) and gain.max() > best[0]:
                k = int(gain.argmax())
                best = (gain[k], (f, k, wl[k], wr[k]))
        if best[1] is None:
            score[rows] += rate * value
            return own
        f, k, wl, wr = best[1]
        middle = (wl + wr) / 2
        goes_left = binned[rows, f] <= k
        left_low, left_high, right_low, right_high = low, high, low, high
        if monotone[f] > 0:
            left_high = right_low = middle
        elif monotone[f] < 0:
            left_low = right_high = middle
        left = grow(rows[goes_left], level + 1, left_low, left_high)
        right = grow(rows[~goes_left], level + 1, right_low, right_high)
        nodes[own][:4] = [f, float(edges[f][k]), left, right]
        return own

    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, curvature = p - y, p * (1 - p)
        roots.append(grow(np.arange(len(y)), 0, -np.inf, np.inf))
    feature, threshold, left, right, value = map(np.array, zip(*nodes))
    return Trees(np.array(roots), feature, threshold, left, right, value, base, depth)
