"""Vantage-point trees over 64-bit fingerprints under the Hamming distance.

A node cuts its points by their distance to a vantage point. If p is inside the
cut and q outside it, and both are within `radius` of each other, the triangle
inequality puts p in the last `radius` distances before the cut. Sending that
boundary to both halves therefore keeps every close pair together in some leaf.
"""

from __future__ import annotations

import numpy as np

#: A fingerprint's distance to a random point is binomial around 32 of 64 bits.
RANDOM_CUT = 31
BLOCK = 256


def halves(distance: np.ndarray, cut: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the inner half, and of the outer half with the inner one's boundary."""
    return distance <= cut, distance > cut - radius


def shards(prints: np.ndarray, levels: int, radius: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and the shard of each, a boundary row being in several of 2**levels shards.

    The upper tree's vantage points are seeded random codes, so every task cuts alike
    without having seen the other tasks' points.
    """
    rows, node = np.arange(len(prints)), np.zeros(len(prints), np.int64)
    for level in range(levels):
        vantage = np.random.default_rng([seed, level]).integers(0, 2**64, 2**level, dtype=np.uint64)
        inner, outer = halves(np.bitwise_count(prints[rows] ^ vantage[node]), RANDOM_CUT, radius)
        rows, node = np.concatenate([rows[inner], rows[outer]]), np.concatenate([2 * node[inner], 2 * node[outer] + 1])
    return rows, node


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked points the smallest label of their group; labels point at smaller points."""
    while (labels[a] != labels[b]).any():
        low = np.minimum(labels[a], labels[b])
        np.minimum.at(labels, labels[a], low)
        np.minimum.at(labels, labels[b], low)
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def groups(prints: np.ndarray, radius: int, leaf: int = 512) -> np.ndarray:
    """For each point, the smallest row number reachable over steps of at most `radius` bits.

    Splits the points at the median distance to one of them until a leaf is small,
    or so dense that a cut no longer separates it, and compares all points of a leaf.
    """
    labels, todo = np.arange(len(prints)), [np.arange(len(prints))]
    while todo:
        rows = todo.pop()
        own = prints[rows]
        if len(rows) > leaf:
            distance = np.bitwise_count(own ^ own[len(own) // 2])
            inner, outer = halves(distance, int(np.median(distance)), radius)
            if max(inner.sum(), outer.sum()) < 0.9 * len(rows):
                todo += [rows[inner], rows[outer]]
                continue
        for start in range(0, len(rows), BLOCK):
            a, b = np.nonzero(np.bitwise_count(own[start : start + BLOCK, None] ^ own[None, start:]) <= radius)
            join_labels(labels, rows[start + a[a != b]], rows[start + b[a != b]])
    return labels
