"""Small gradient-boosted trees in numpy, with monotonic constraints.

The trees are complete binary trees of one depth, kept as flat arrays of split
features, thresholds and leaf values, so scoring is a few array lookups per
tree for all rows at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """``feature`` and ``threshold`` hold each tree's inner nodes level by level
    (a node goes right where the value exceeds the threshold); ``leaf`` its
    leaves.  The score is ``base`` plus the leaves reached, in log-odds."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        total, each = np.full(len(rows), self.base), np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[each, feature[node]] > threshold[node])
            total += leaf[node - inner] if len(node) else 0.0
        return total


def _best_split(bins, slope, curve, members, cuts, signs, low, high, ridge):
    """The split of one node with the largest gain that keeps the constraints:
    (gain, feature, cut, left value, right value), or None."""
    best, g, h = None, slope[members], curve[members]
    g_all, h_all = g.sum(), h.sum()
    for f, sign in enumerate(signs):
        n = len(cuts[f])
        if not n:
            continue
        own = bins[members, f]
        gl = np.cumsum(np.bincount(own, g, n + 1))[:-1]
        hl = np.cumsum(np.bincount(own, h, n + 1))[:-1]
        left = np.clip(-gl / (hl + ridge), low, high)
        right = np.clip(-(g_all - gl) / (h_all - hl + ridge), low, high)
        fall = lambda v, gs, hs: -(gs * v + 0.5 * (hs + ridge) * v * v)
        whole = np.clip(-g_all / (h_all + ridge), low, high)
        gain = fall(left, gl, hl) + fall(right, g_all - gl, h_all - hl) - fall(whole, g_all, h_all)
        gain[(hl < 1) | (h_all - hl < 1) | (sign * (right - left) < 0)] = 0
        k = int(gain.argmax())
        if gain[k] > 1e-6 and (best is None or gain[k] > best[0]):
            best = gain[k], f, k, left[k], right[k]
    return best


def fit_trees(rows: np.ndarray, target: np.ndarray, signs: list[int], trees: int = 60,
              depth: int = 3, rate: float = 0.2, bins: int = 64, ridge: float = 1.0) -> Trees:
    """Fit a classifier for ``target`` (0 or 1) by boosting on the logistic loss.

    ``signs`` has 1 for a feature that may only raise the score, -1 for one that
    may only lower it and 0 for a free one.  Both classes weigh the same.  With
    fewer than two classes nothing is learned: the score is then constant.
    """
    inner = 2 ** depth - 1
    positive = float(target.sum())
    if not 0 < positive < len(target):
        base = 0.0 if not len(target) else 5.0 if positive else -5.0
        return Trees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)), base)
    weight = np.where(target > 0, len(target) / (2 * positive), len(target) / (2 * (len(target) - positive)))
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(rows.shape[1])]
    binned = np.column_stack([np.searchsorted(c, rows[:, f], "left") for f, c in enumerate(cuts)])
    score, out = np.zeros(len(rows)), ([], [], [])
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = weight * (p - target), weight * p * (1 - p)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        value = np.zeros(2 * inner + 1)
        value[0] = -slope.sum() / (curve.sum() + ridge)
        limits = {0: (-np.inf, np.inf)}
        node = np.zeros(len(rows), np.int64)
        for k in range(inner):
            low, high = limits[k]
            members = np.flatnonzero(node == k)
            split = _best_split(binned, slope, curve, members, cuts, signs, low, high, ridge) if len(members) else None
            limits[2 * k + 1] = limits[2 * k + 2] = (low, high)
            value[2 * k + 1] = value[2 * k + 2] = value[k]
            if split is None:
                node[members] = 2 * k + 1
                continue
            _, f, cut, left, right = split
            feature[k], threshold[k] = f, cuts[f][cut]
            value[2 * k + 1], value[2 * k + 2] = left, right
            node[members] = 2 * k + 1 + (binned[members, f] > cut)
            if signs[f]:
                middle = (left + right) / 2
                below, above = (low, middle), (middle, high)
                limits[2 * k + 1], limits[2 * k + 2] = (below, above) if signs[f] > 0 else (above, below)
        leaf = rate * value[inner:]
        score += leaf[node - inner]
        for rows_of, new in zip(out, (feature, threshold, leaf)):
            rows_of.append(new)
    return Trees(np.array(out[0]), np.array(out[1]), np.array(out[2]), 0.0)
