"""Gradient-boosted regression trees for one station's series, in numpy.

Used inside ``applyInPandas``: Spark groups the rows by station and ships
each group to a Python worker as one Arrow batch; the fit is vectorised per
tree level (one histogram per feature for all nodes of the level). The
model is a few arrays, serialised to bytes so it can be stored in a table
and scored later.
"""

from __future__ import annotations

import io
import math
from dataclasses import dataclass, replace

import numpy as np


# Rows scored at once.
BLOCK = 4096
# Leaves of a tree that fit in the bits of one number.
MOST_LEAVES = 64


@dataclass
class BoostParams:
    """Squared-error boosting. Defaults suit a few hundred to tens of thousands of rows."""

    n_trees: int = 100
    max_depth: int = 4
    learning_rate: float = 0.1
    reg_lambda: float = 1.0
    min_child_weight: float = 5.0
    max_bins: int = 64


@dataclass
class Booster:
    """A fitted ensemble: base value, split candidates and per-tree node arrays."""
    base: float
    edges: list[np.ndarray]  # split candidates per feature (upper edges of bins)
    feature: np.ndarray  # (trees, nodes) int16, -1 for a leaf
    threshold: np.ndarray  # (trees, nodes) float64: go left when x <= threshold
    value: np.ndarray  # (trees, nodes) float64 leaf values (learning rate applied)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Rows that no split tells apart are scored once."""
        x = np.asarray(x, dtype=np.float64)
        if not len(self.feature) or not len(x):
            return np.full(len(x), self.base)
        bins = [np.where(np.isnan(x[:, j]), len(e) + 1, np.searchsorted(e, x[:, j], side="left")) for j, e in enumerate(self.edges)]
        first, cell = _cells(bins, [len(e) + 2 for e in self.edges])
        few = self.feature.shape[1] <= 2 * MOST_LEAVES
        blocks = (first[i:i + BLOCK] for i in range(0, len(first), BLOCK))
        return np.concatenate([self._score([b[rows] for b in bins]) if few else self._walk(x[rows]) for rows in blocks])[cell]

    def _score(self, bins: list[np.ndarray]) -> np.ndarray:
        """All trees at once, for the bins of some rows. A row starts with every leaf of a tree, one bit for each.

        A split takes from it the leaves on the other side. It does so bin by
        bin, whatever the number of rows. Values of leaves further up count for
        all leaves below them.
        """
        trees, n_nodes = self.feature.shape
        depth, value = int(np.log2(n_nodes + 1)) - 1, self.value[:, :1]
        side = np.zeros((2, n_nodes), np.uint64)  # leaves below each node's left and right child
        for level in range(depth):
            start, width, half = 2 ** level - 1, 2 ** level, 2 ** (depth - level - 1)
            side[:, start:start + width] = [[(2 ** half - 1) << (2 * k + right) * half for k in range(width)] for right in (0, 1)]
            above = np.repeat(self.feature[:, start:start + width] < 0, 2, axis=1)
            value = np.where(above, np.repeat(value, 2, axis=1), self.value[:, start + width:start + 3 * width])
        left = np.full((len(bins[0]), trees), 2 ** 64 - 1, np.uint64)
        for j, e in enumerate(self.edges):
            tree, node = np.nonzero(self.feature == j)
            if len(tree):
                upper = np.concatenate((np.where(np.isnan(e), np.inf, e), (np.inf, -np.inf)))
                lost = np.where(upper > self.threshold[tree, node, None], side[0, node, None], side[1, node, None])
                start, kept = np.flatnonzero(np.diff(tree, prepend=-1)), np.full((len(upper), trees), 2 ** 64 - 1, np.uint64)
                kept[:, tree[start]] = ~np.bitwise_or.reduceat(lost, start).T
                left &= kept[bins[j]]
        leaf = np.bitwise_count(~left & (left - np.uint64(1)))  # the lowest bit that is set
        values = np.ascontiguousarray(value.ravel()[np.arange(trees) * value.shape[1] + leaf].T)
        return np.concatenate((np.full((1, values.shape[1]), self.base), values)).sum(axis=0)

    def _walk(self, x: np.ndarray) -> np.ndarray:
        """The same for deeper trees: ``node`` has a row per tree and a column per row of ``x``."""
        trees, n_nodes = self.feature.shape
        root = np.arange(trees)[:, None] * n_nodes
        feature, threshold, rows = self.feature.ravel().astype(np.int64), self.threshold.ravel(), np.arange(len(x)) * x.shape[1]
        node = np.zeros((trees, len(x)), np.int64)
        for _ in range(int(np.log2(n_nodes + 1)) - 1):
            f = feature[root + node]
            go_right = x.ravel()[rows + np.maximum(f, 0)] > threshold[root + node]
            node = np.where(f >= 0, 2 * node + 1 + go_right, node)
        return np.concatenate((np.full((1, len(x)), self.base), self.value.ravel()[root + node])).sum(axis=0)

    def first_trees(self, n_trees: int) -> "Booster":
        """The ensemble as it was after its first ``n_trees`` trees."""
        return replace(self, feature=self.feature[:n_trees], threshold=self.threshold[:n_trees], value=self.value[:n_trees])

    def to_bytes(self) -> bytes:
        buf = io.BytesIO()
        edges = {f"edge{i}": e for i, e in enumerate(self.edges)}
        np.savez_compressed(buf, base=np.array([self.base]), feature=self.feature, threshold=self.threshold,
                            value=self.value, **edges)
        return buf.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "Booster":
        z = np.load(io.BytesIO(data))
        n_edges = len([k for k in z.files if k.startswith("edge")])
        return cls(float(z["base"][0]), [z[f"edge{i}"] for i in range(n_edges)], z["feature"], z["threshold"],
                   z["value"])


def constant(value: float) -> Booster:
    """An ensemble without trees: it predicts ``value`` everywhere."""
    return Booster(float(value), [], np.zeros((0, 1), np.int16), np.zeros((0, 1)), np.zeros((0, 1)))


def _bin_edges(col: np.ndarray, max_bins: int) -> np.ndarray:
    values = np.unique(col)
    if len(values) > max_bins:
        values = np.unique(np.quantile(col, np.linspace(0, 1, max_bins + 1)[1:]))
    return values


def _cells(bins: list[np.ndarray], n_bins: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Rows with equal bins form a cell: a row of each cell, and the cell of each row."""
    code, size = np.zeros(len(bins[0]), np.int64), 1
    for b, n in zip(bins, n_bins):
        if size * n >= 2 ** 62:
            code = np.unique(code, return_inverse=True)[1]
            size = len(code)
        code, size = code * n + b, size * n
    _, first, cell = np.unique(code, return_index=True, return_inverse=True)
    return first, cell


def fit(x: np.ndarray, y: np.ndarray, params: BoostParams | None = None) -> Booster:
    """Fit boosted trees on features ``x`` (rows x features) and targets ``y``."""
    return fit_each(x, y, np.ones((1, len(y)), bool), params)[0]


def fit_each(x: np.ndarray, y: np.ndarray, chosen: np.ndarray, params: BoostParams | None = None) -> list[Booster]:
    """One ensemble for each row of ``chosen``, fitted to the rows of ``x`` and ``y`` that it marks.

    Rows with equal bins stay together in every tree, so the trees are grown
    on cells of such rows, weighted by their number. All ensembles grow side
    by side, each from its own rows alone.
    """
    p = params or BoostParams()
    x = np.asarray(x, dtype=np.float64)
    y = np.asarray(y, dtype=np.float64)
    own = [[_bin_edges(x[rows, j], p.max_bins) for j in range(x.shape[1])] for rows in chosen]
    shared = [np.unique(np.concatenate(e)) for e in zip(*own)]
    if len(own) > 1 and any(len(e) > p.max_bins for e in shared):
        return [fit(x[rows], y[rows], p) for rows in chosen]
    n_models, n_feat, n_bins = len(chosen), x.shape[1], [len(e) for e in shared]
    first, cell = _cells([np.searchsorted(e, x[:, j], side="left") for j, e in enumerate(shared)], [n + 1 for n in n_bins])
    cells, most = len(first), max(n_bins, default=0)
    size, n_nodes = n_feat * most, 2 ** (p.max_depth + 1) - 1
    edges = np.stack([np.pad(e, (0, most - len(e))) for e in shared])
    bins = np.stack([np.minimum(np.searchsorted(e, x[first, j], side="left"), len(e) - 1) for j, e in enumerate(shared)])
    slot = bins + np.arange(n_feat)[:, None] * most  # where each bin counts in a node's histograms
    closed = np.arange(most) >= np.array(n_bins)[:, None] - 1  # no split after a feature's last bin
    weight = np.stack([np.bincount(cell[rows], minlength=cells) for rows in chosen]).astype(np.float64)
    total = np.stack([np.bincount(cell[rows], weights=y[rows], minlength=cells) for rows in chosen])
    base = np.array([y[rows].mean() if rows.any() else 0.0 for rows in chosen])
    feature = np.full((n_models, p.n_trees, n_nodes), -1, dtype=np.int16)
    threshold, value = np.zeros(feature.shape), np.zeros(feature.shape)
    lam, mcw = p.reg_lambda, p.min_child_weight
    model, each, flat_bins = np.arange(n_models)[:, None], np.arange(cells), bins.ravel()
    # Features alternate, so that neighbouring additions go to different sums.
    at, weights = np.zeros((n_models, cells, n_feat), np.int64), np.repeat(weight, n_feat, axis=1)

    def sums(at: np.ndarray, weights: np.ndarray, *shape: int) -> np.ndarray:
        return np.bincount(at.ravel(), weights.ravel(), math.prod(shape)).reshape(shape)

    pred = np.repeat(base[:, None], cells, axis=1)
    for t in range(p.n_trees if cells else 0):
        grad = pred * weight - total
        grads = np.repeat(grad, n_feat, axis=1)
        # Each cell's node in this level, the models one after another. Cells of a node that is not split go on to its
        # left child, which has the same sums and so is not split either.
        node = np.repeat(model, cells, axis=1)
        for level in range(p.max_depth + 1):
            start, width = 2 ** level - 1, 2 ** level
            g_node = sums(node, grad, n_models, width)
            if level < p.max_depth:
                shift = node * size
                for j in range(n_feat):
                    np.add(slot[j], shift, out=at[..., j])
                gl, hl = (sums(at, w, n_models, width, n_feat, most).cumsum(axis=3) for w in (grads, weights))
                h_node = hl[:, :, 0, -1]  # counts of rows, exact in any order
            else:
                h_node = sums(node, weight, n_models, width)
            leaf = 0.0 - g_node / (h_node + lam) * p.learning_rate
            value[:, t, start:start + width] = leaf
            if level == p.max_depth:
                break
            gr, hr = g_node[..., None, None] - gl, h_node[..., None, None] - hl
            gain = gl * gl / (hl + lam) + gr * gr / (hr + lam) - (g_node * g_node / (h_node + lam))[..., None, None]
            gain[(hl < mcw) | (hr < mcw) | closed] = 0.0
            best = gain.max(axis=3)
            top = best.max(axis=2)
            split = top > 1e-12
            if not split.any():
                break
            best_feat = (best >= top[..., None] - 1e-12).argmax(axis=2)
            best_bin = gain[model, np.arange(width), best_feat].argmax(axis=2)
            feature[:, t, start:start + width] = np.where(split, best_feat, -1)
            threshold[:, t, start:start + width] = np.where(split, edges[best_feat, best_bin], 0.0)
            right = flat_bins[(best_feat * cells).ravel()[node] + each] > np.where(split, best_bin, most).ravel()[node]
            node = 2 * node + right
        pred = pred + leaf.ravel()[node]
    for level in range(p.max_depth):
        start, width = 2 ** level - 1, 2 ** level
        value[..., start + width:start + 3 * width][np.repeat(feature[..., start:start + width] < 0, 2, axis=2)] = 0.0  # not reached
    return [Booster(float(base[k]), own[k], feature[k], threshold[k], value[k]) for k in range(n_models)]
