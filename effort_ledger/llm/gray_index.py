"""Hierarchical index over binary fingerprints in Gray order, for links at a small distance.

Neighbours in Gray order share most bits. Each node of the index holds the bits that all
fingerprints below it share. Comparing two nodes gives the differences that every pair below
them has at least, and going down only adds differences on bits fixed further down. So whole
groups drop out as soon as the sum passes the limit, and whole groups are linked at once when
even their open bits cannot pass it.
"""

from __future__ import annotations

import numpy as np

FAN_OUT = 8
PAIRS_AT_ONCE = 1 << 18


def join_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the groups of each pair; a group's label is its smallest index."""
    while True:
        a, b = labels[left], labels[right]
        if (a == b).all():
            return labels
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels[labels] != labels).any():
            labels = labels[labels]


def _levels(prints: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per level, from single fingerprints up: the shared bits and the open bits of each node."""
    levels = [(prints, np.zeros_like(prints))]
    while len(levels[-1][0]) > 1:
        shared, open_bits = levels[-1]
        cuts = np.arange(0, len(shared), FAN_OUT)
        ones = np.bitwise_and.reduceat(shared, cuts)
        any_one = np.bitwise_or.reduceat(shared | open_bits, cuts)
        levels.append((ones, any_one & ~ones))
    return levels


def link_groups(prints: np.ndarray, distance: int) -> np.ndarray:
    """Label fingerprints sorted in Gray order: equal labels mark those that are connected by
    steps of at most ``distance`` differing bits. The label is the first position in the group.
    """
    levels = _levels(prints)
    labels = np.arange(len(prints))
    top = len(levels) - 1
    root = np.zeros(1, np.int64)
    stack = [(top, root, root, np.zeros(1, np.int64), ~np.zeros(1, np.uint64))]
    while stack:
        level, left, right, differing, still_open = stack.pop()
        if len(left) > PAIRS_AT_ONCE:
            half = len(left) // 2
            for part in (slice(half, None), slice(half)):
                stack.append((level, left[part], right[part], differing[part], still_open[part]))
            continue
        shared, open_bits = levels[level]
        now_open = open_bits[left] | open_bits[right]
        newly_fixed = still_open & ~now_open
        differing = differing + np.bitwise_count((shared[left] ^ shared[right]) & newly_fixed)
        near = differing <= distance
        left, right, differing, now_open = (x[near] for x in (left, right, differing, now_open))
        size = FAN_OUT ** level
        if level:
            cuts = np.arange(0, len(prints), size)
            low, high = np.minimum.reduceat(labels, cuts), np.maximum.reduceat(labels, cuts)
            settled = (np.minimum(low[left], low[right]) == np.maximum(high[left], high[right]))
            whole = ~settled & (differing + np.bitwise_count(now_open) <= distance)
            for node in np.unique(np.concatenate((left[whole], right[whole]))):
                members = np.arange(node * size, min((node + 1) * size, len(prints)))
                labels = join_labels(labels, members, np.full(len(members), members[0]))
            labels = join_labels(labels, left[whole] * size, right[whole] * size)
            more = ~settled & ~whole
            left, right, differing, now_open = (x[more] for x in (left, right, differing, now_open))
            a, b = (x.reshape(-1) for x in np.meshgrid(np.arange(FAN_OUT), np.arange(FAN_OUT)))
            left, right = (left[:, None] * FAN_OUT + a), (right[:, None] * FAN_OUT + b)
            real = (left <= right) & (right < len(levels[level - 1][0]))
            fan = real.sum(axis=1)
            stack.append((level - 1, left[real], right[real], np.repeat(differing, fan),
                          np.repeat(now_open, fan)))
        else:
            labels = join_labels(labels, left, right)
    return labels
