"""Random forest classifier on NumPy, sized for one symbol's training rows.

Breiman's forest: each tree is grown on a bootstrap sample (kept as per-row weights)
with Gini splits, trying a random subset of ``max_features`` non-constant features at
each node and growing until leaves are pure or cannot be split. A tree's class
probabilities are the weighted class shares of the leaf; the forest averages them.

All trees grow together, one depth level at a time: the split search for every open
node of every tree is a handful of array operations over (node, sample) slots sorted
by node and feature value, so the cost is a few NumPy calls per level instead of
several per node. Slots are sorted once, at the roots; splits keep their order.

Classes are fixed to (-1, 0, 1), so a class missing from the training rows simply
gets probability 0. Randomness comes from ``(seed, crc32(symbol))``, so a symbol's
forest does not depend on how rows were partitioned (callers sort rows by date).
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

CLASSES = np.array([-1, 0, 1])
K = len(CLASSES)
# Feature values closer than this are treated as equal when looking for split points.
FEATURE_EPS = 1e-7
# The counts of the three classes are packed into one integer, so that one running sum adds all.
COUNT_BITS = 21
COUNT_MASK = (1 << COUNT_BITS) - 1


@dataclass
class Tree:
    feature: np.ndarray    # split feature per node, -1 for a leaf
    threshold: np.ndarray  # go left when x[feature] <= threshold
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray      # (nodes, 3) class shares for -1, 0, 1


def symbol_rng(seed: int, symbol: str) -> np.random.Generator:
    return np.random.default_rng([int(seed), zlib.crc32(symbol.encode("utf-8"))])


def class_index(labels: np.ndarray) -> np.ndarray:
    """Maps labels -1, 0, 1 to 0, 1, 2."""
    return np.asarray(labels, dtype=np.int64) + 1


def _shares(counts: np.ndarray) -> np.ndarray:
    """(len, 3) class shares of packed counts."""
    apart = np.stack([counts & COUNT_MASK, (counts >> COUNT_BITS) & COUNT_MASK, counts >> 2 * COUNT_BITS],
                     axis=1).astype("float64")
    return apart / apart.sum(axis=1, keepdims=True)


def _mixed(counts: np.ndarray) -> np.ndarray:
    """True where packed counts hold more than one class."""
    present = [(counts >> k * COUNT_BITS) & COUNT_MASK > 0 for k in range(K)]
    return (present[0] & present[1]) | (present[2] & (present[0] | present[1]))


def _purity(counts: np.ndarray) -> np.ndarray:
    """Sum of squared class counts over their total, per packed count."""
    a = (counts & COUNT_MASK).astype("float64")
    b = ((counts >> COUNT_BITS) & COUNT_MASK).astype("float64")
    c = (counts >> 2 * COUNT_BITS).astype("float64")
    total = a + b
    total += c
    a *= a
    b *= b
    c *= c
    a += b
    a += c
    a /= total
    return a


def grow_forest(X: np.ndarray, y: np.ndarray, n_trees: int, rng: np.random.Generator,
                max_features: int = 2) -> list[Tree]:
    """Grows ``n_trees`` fully grown Gini trees on bootstrap samples of (X, y).

    y holds class indices 0..2. Returns one :class:`Tree` per tree.
    """
    X = np.asarray(X, dtype="float64")
    n, n_features = X.shape
    if n > COUNT_MASK:
        raise ValueError(f"{n} rows are too many for one forest")
    max_features = min(max_features, n_features)
    draws = np.stack([np.bincount(rng.integers(0, n, n), minlength=n) for _ in range(n_trees)])
    # Slot t * n + i is sample i in tree t: its packed weight, and its value of every feature.
    weight = (draws << (COUNT_BITS * y)).ravel()
    n_slots = n_trees * n
    value = np.tile(X.T, (1, n_trees)).ravel()
    first_slot = np.arange(n_trees)[:, None] * n
    # Row f holds the drawn slots by node and then by feature f, so a node is the same stretch of
    # every row. Sorted here once; a split keeps the order of what it moves.
    by_value = np.argsort(X, axis=0, kind="stable").T
    slots = np.stack([(first_slot + order)[draws[:, order] > 0] for order in by_value])

    # Stretches of the open nodes, and the number of each node among those of its level.
    size = np.count_nonzero(draws, axis=1)
    total = weight.reshape(n_trees, n).sum(axis=1)
    level_total, level_tree = total, np.arange(n_trees)
    number = np.flatnonzero(_mixed(total))
    if len(number) < n_trees:
        slots = slots[:, np.repeat(_mixed(total), size)]
        size, total = size[number], total[number]
    levels, offset = [], 0
    side = np.zeros(n_slots, dtype=np.uint8)

    while True:
        m, width = len(level_total), slots.shape[1]
        feature, threshold = np.full(m, -1, dtype=np.int32), np.zeros(m)
        left, right = np.full(m, -1, dtype=np.int32), np.full(m, -1, dtype=np.int32)
        levels.append((level_tree, feature, threshold, left, right, _shares(level_total)))
        draw = rng.random((m, n_features))
        if not len(number):
            break
        end = np.cumsum(size) - 1
        start = end - size + 1
        node, place = np.repeat(np.arange(len(size)), size), np.arange(width)
        flat = slots.ravel()

        # Features tried per node: a random order, keeping the first max_features that
        # are not constant in the node.
        order = np.argsort(draw[number], axis=1)
        shift = np.arange(n_features)[:, None] * n_slots
        varies = (value[slots[:, end] + shift] > value[slots[:, start] + shift] + FEATURE_EPS).T
        nth = np.cumsum(np.take_along_axis(varies, order, axis=1), axis=1)

        best = np.full(len(size), -np.inf)
        best_feature, cut = np.zeros(len(size), dtype=np.int64), end.copy()
        best_left, best_threshold = np.zeros(len(size), dtype=np.int64), np.zeros(len(size))
        for k in range(max_features):
            tried = order[np.arange(len(size)), np.argmax(nth == k + 1, axis=1)]
            slot = flat[np.repeat(tried * width, size) + place]
            w = weight[slot]
            before = np.cumsum(w)
            before -= np.repeat(before[start] - w[start], size)
            x = value[slot + np.repeat(tried * n_slots, size)]
            with np.errstate(divide="ignore", invalid="ignore"):
                score = _purity(before)
                score += _purity(np.repeat(total, size) - before)
            score[:-1][x[1:] <= x[:-1] + FEATURE_EPS] = -np.inf
            score[end] = -np.inf
            top = np.maximum.reduceat(score, start)
            # The first place among ties: written last.
            hits = np.flatnonzero(score == np.repeat(top, size))[::-1]
            at = np.empty(len(size), dtype=np.int64)
            at[node[hits]] = hits
            better = np.flatnonzero((nth[:, -1] > k) & (top > best))
            at = at[better]
            low, high = x[at], x[at + 1]
            middle = (low + high) / 2.0
            best[better], best_feature[better], cut[better] = top[better], tried[better], at
            best_left[better], best_threshold[better] = before[at], np.where(middle >= high, low, middle)

        # Children are numbered after this level, in the order of their parents.
        split = np.isfinite(best)
        parents = number[split]
        feature[parents], threshold[parents] = best_feature[split], best_threshold[split]
        is_parent = feature >= 0
        offset += m
        left[is_parent] = offset + 2 * np.arange(len(parents))
        right[is_parent] = left[is_parent] + 1
        level_tree = np.repeat(level_tree[is_parent], 2)
        if not len(parents):
            break
        to_left, to_right = best_left, total - best_left
        level_total = np.empty(2 * len(parents), dtype=np.int64)
        level_total[left[parents] - offset] = to_left[split]
        level_total[right[parents] - offset] = to_right[split]

        # Slots of mixed children move on, those of left children first; the others are done.
        open_left, open_right = split & _mixed(to_left), split & _mixed(to_right)
        parts = np.stack([cut - start + 1, end - cut], axis=1)
        goes = np.stack([open_left, 2 * open_right], axis=1).astype(np.uint8)
        side[flat[np.repeat(best_feature * width, size) + place]] = np.repeat(goes.ravel(), parts.ravel())
        sides = side[flat]
        slots = np.concatenate([flat[np.flatnonzero(sides == s)].reshape(n_features, -1) for s in (1, 2)], axis=1)
        size = np.r_[parts[open_left, 0], parts[open_right, 1]]
        total = np.r_[to_left[open_left], to_right[open_right]]
        number = np.r_[left[number[open_left]], right[number[open_right]]] - offset

    return _split_trees(*(np.concatenate(part) for part in zip(*levels)), n_trees)


def _split_trees(node_tree, feature, threshold, left, right, value, n_trees) -> list[Tree]:
    """Per-tree node arrays with local ids (root first) from the forest-wide table."""
    ids = np.argsort(node_tree, kind="stable")
    sizes = np.bincount(node_tree, minlength=n_trees)
    starts = np.cumsum(sizes) - sizes
    local_id = np.empty(len(ids), dtype=np.int32)
    local_id[ids] = np.arange(len(ids)) - np.repeat(starts, sizes)
    left, right = (np.where(child >= 0, local_id[child], np.int32(-1)) for child in (left, right))
    parts = [part[ids] for part in (feature, threshold, left, right, value)]
    return [Tree(*(part[a:a + k] for part in parts)) for a, k in zip(starts, sizes)]


def fit_forest(X: np.ndarray, labels: np.ndarray, seed: int, symbol: str,
               n_trees: int = 100, max_features: int = 2) -> list[Tree]:
    return grow_forest(X, class_index(labels), n_trees, symbol_rng(seed, symbol), max_features)


def forest_proba(trees: list[Tree], X: np.ndarray) -> np.ndarray:
    """(rows, 3) mean class shares for labels -1, 0, 1.

    All rows go down all trees together, one level at a time.
    """
    X = np.asarray(X, dtype="float64")
    sizes = np.array([len(t.feature) for t in trees])
    roots = np.cumsum(sizes) - sizes
    shift = np.repeat(roots, sizes)
    feature, threshold = (np.concatenate([getattr(t, c) for t in trees]) for c in ("feature", "threshold"))
    left, right = (np.concatenate([getattr(t, c) for t in trees]) + shift for c in ("left", "right"))
    leaf = np.repeat(roots, len(X))
    moving = np.flatnonzero(feature[leaf] >= 0)
    first_value = moving % max(len(X), 1) * X.shape[1]
    node, values = leaf[moving], X.ravel()
    while len(moving):
        node = np.where(values[first_value + feature[node]] <= threshold[node], left[node], right[node])
        leaf[moving] = node
        inner = feature[node] >= 0
        moving, first_value, node = moving[inner], first_value[inner], node[inner]
    shares = np.concatenate([t.value for t in trees])[leaf]
    return shares.reshape(len(trees), len(X), K).sum(axis=0) / len(trees)


def predict_labels(proba: np.ndarray) -> np.ndarray:
    """Label with the largest probability; ties go to the lowest label."""
    return CLASSES[np.argmax(proba, axis=1)]
