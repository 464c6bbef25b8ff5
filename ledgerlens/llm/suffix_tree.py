"""Suffix trees of word sequences, and the longest common extensions they answer.

The tree is built word by word (Ukkonen's method) in time that grows with the
length. A tour of its leaves in sorted order, with the depth at which each leaf
parts from the one before, turns "how far do the texts from i and from j on
agree" into the smallest depth between two places of the tour. A table of
minima over powers of two answers each such question with two look-ups.
"""

from __future__ import annotations

import numpy as np


def _build(words: list[int], width: int) -> tuple[dict[int, int], list[int], list[int]]:
    """Children by ``node * width + first word``, and where each node's edge starts and stops (0: at the end)."""
    child: dict[int, int] = {}
    start, stop, link = [0], [0], [0]
    node = edge = length = waiting = 0
    for at, word in enumerate(words):
        waiting += 1
        parted = 0  # the inner node that still needs its suffix link
        while waiting:
            if not length:
                edge = at
            key = node * width + words[edge]
            below = child.get(key)
            if below is None:
                child[key] = len(start)
                start.append(at)
                stop.append(0)
                link.append(0)
                if parted:
                    link[parted] = node
                    parted = 0
            else:
                begin = start[below]
                size = (stop[below] or at + 1) - begin
                if length >= size:
                    edge += size
                    length -= size
                    node = below
                    continue
                if words[begin + length] == word:
                    if parted:
                        link[parted] = node
                    length += 1
                    break
                middle = len(start)
                child[key] = middle
                child[middle * width + words[begin + length]] = below
                child[middle * width + word] = middle + 1
                start += (begin, at)
                stop += (begin + length, 0)
                link += (0, 0)
                start[below] = begin + length
                if parted:
                    link[parted] = middle
                parted = middle
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = at - waiting + 1
    return child, start, stop


class Suffixes:
    """The suffixes of ``words`` in sorted order. The words are numbers from 0; the last one occurs once."""

    def __init__(self, words: np.ndarray):
        width = int(words.max()) + 1
        child, start, stop = _build(words.tolist(), width)
        keys = np.fromiter(child.keys(), np.int64, len(child))
        below = np.fromiter(child.values(), np.int64, len(child))
        order = np.argsort(keys)
        parents, below = keys[order] // width, below[order]
        first = np.searchsorted(parents, np.arange(len(start) + 1)).tolist()
        below = below.tolist()

        # Children are pushed last to first, so the tour meets them in order. A node that isn't the
        # first child of its parent parts there from all leaves before it.
        leaves, parts = [], []
        waiting, parted = [(0, 0, -1)], 0
        while waiting:
            node, depth, above = waiting.pop()
            if above >= 0:
                parted = above
            a, b = first[node], first[node + 1]
            if a == b:
                leaves.append(start[node] - depth)
                parts.append(parted)
                continue
            depth += stop[node] - start[node]
            waiting += [(x, depth, depth) for x in below[b - 1 : a : -1]]
            waiting.append((below[a], depth, -1))
        self.parts = np.array(parts, np.int64)
        self.rank = np.empty(len(words), np.int64)
        self.rank[leaves] = np.arange(len(words))

    def agree(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many words the suffixes from ``i`` and from ``j`` (not equal) share at their start."""
        a, b = self.rank[i], self.rank[j]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        power = np.frexp(high - low)[1] - 1
        out = np.zeros(len(low), np.int64)
        least = self.parts  # of the 2 ** k places from each place on; one row of the table is held at a time
        for k in range(int(power.max(initial=-1)) + 1):
            asked = np.flatnonzero(power == k)
            out[asked] = np.minimum(least[low[asked]], least[high[asked] - 2**k])
            least = np.minimum(least[: -(2**k)], least[2**k :])
        return out


def next_smaller(values: list[int]) -> np.ndarray:
    """For each place the next one with a smaller value; the length where there is none."""
    out = [len(values)] * len(values)
    open_places: list[int] = []
    for at, value in enumerate(values):
        while open_places and values[open_places[-1]] > value:
            out[open_places.pop()] = at
        open_places.append(at)
    return np.array(out, np.int64)
