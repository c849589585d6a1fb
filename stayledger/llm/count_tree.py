"""A packed R-tree over points of counts, joined with itself."""

from __future__ import annotations

import numpy as np

#: Children of a node.
FANOUT = 16

#: Neighbouring cells that are counted together for a first, quick bound.
JOINED = 8


def similar(overlap: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets whose sizes add up to `sizes` reach the Jaccard similarity `percent` with this overlap."""
    return 100 * overlap >= percent * (sizes - overlap)


class CountTree:
    """Trees over points in order of `group`, one for each group.

    A point counts the members of a set that fall into each cell, so the minima of two
    points' coordinates add up to at least their overlap. A node keeps the greatest
    coordinates and the least set size of its points, which bounds all pairs at once.
    Points of one `colour` are not paired; order them by colour within a group.
    """

    def __init__(self, group: np.ndarray, colour: np.ndarray, points: np.ndarray, sizes: np.ndarray) -> None:
        self.levels = [(points, sizes, colour, colour)]
        self.children: list[np.ndarray] = []
        while len(group) > 1 and (group[1:] == group[:-1]).any():
            first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
            place = np.arange(len(group)) - np.repeat(first, np.diff(np.append(first, len(group))))
            starts = np.flatnonzero(place % FANOUT == 0)
            points, sizes, low, high = self.levels[-1]
            self.children.append(np.append(starts, len(group)))
            self.levels.append((
                np.maximum.reduceat(points, starts),
                np.minimum.reduceat(sizes, starts),
                np.minimum.reduceat(low, starts),
                np.maximum.reduceat(high, starts),
            ))
            group = group[starts]

    def close_pairs(self, percent: int, at_once: int = 1 << 16):
        """Yields arrays (a, b) of points of a group whose bound allows the similarity `percent`."""
        top = np.arange(len(self.levels[-1][1]))
        waiting = [(len(self.levels) - 1, top, top)]
        while waiting:
            level, a, b = waiting.pop()
            if len(a) > at_once:
                waiting.extend((level, a[k : k + at_once], b[k : k + at_once]) for k in range(0, len(a), at_once))
                continue
            points, sizes, low, high = self.levels[level]
            one_colour = (low[a] == high[b]) & (high[a] == low[b])
            a, b = a[~one_colour], b[~one_colour]
            # Counts of joined cells bound less closely, but rule most pairs out.
            joined = points.reshape(len(points), -1, min(JOINED, points.shape[1])).sum(axis=2, dtype=np.uint32)
            for counts in (joined, points):
                bound = np.minimum(counts[a], counts[b]).sum(axis=1, dtype=np.int64)
                near = similar(bound, sizes[a] + sizes[b], percent)
                a, b = a[near], b[near]
            if level == 0:
                yield a, b
            elif len(a):
                starts = self.children[level - 1]
                wide, high_ = starts[a + 1] - starts[a], starts[b + 1] - starts[b]
                count = wide * high_
                pair = np.repeat(np.arange(len(a)), count)
                place = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
                left = starts[a][pair] + place // high_[pair]
                right = starts[b][pair] + place % high_[pair]
                once = left < right if level == 1 else left <= right
                waiting.append((level - 1, left[once], right[once]))
