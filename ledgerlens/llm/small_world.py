"""A hierarchical navigable small-world graph over unit vectors, kept as flat neighbour arrays.

Each vector stands in the lowest layer and, with a chance that falls by a
constant factor, in the ones above it. A search walks the top layer to the
nearest vector, goes on from there one layer below, and widens to a beam in the
lowest. Many searches and many insertions advance together, step by step, so
that numpy works on all of them at once.

Vectors are numbered so that those of higher layers come first: a layer is a
table with one line of neighbours for each of the first so many vectors.
"""

from __future__ import annotations

import numpy as np

NEIGHBOURS = 16  # in the lowest layer twice as many
BEAM = 64
TOGETHER = 512
STEPS = 4  # vectors of the beam whose neighbours are looked at together


def layer_sizes(count: int, neighbours: int = NEIGHBOURS) -> list[int]:
    """How many vectors each layer holds, lowest first; the top one holds few enough to compare them all."""
    sizes = [count]
    while sizes[-1] > 2 * neighbours:
        sizes.append(sizes[-1] // neighbours)
    return sizes


def search(
    vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each query the ``beam`` nearest vectors found in one layer and their cosines, nearest first (-1: none).

    ``links`` has a last line of -1, which a missing vector leads to.
    """
    count, every = len(queries), np.arange(len(queries))
    found = np.full((count, beam), -1)
    cosine = np.full((count, beam), -np.inf, np.float32)
    found[:, 0], cosine[:, 0] = entry, np.einsum("qd,qd->q", queries, vectors[entry])
    visited = np.zeros((count, beam), bool)
    seen = np.zeros((count, len(links)), bool)
    seen[every, entry] = seen[:, -1] = True
    active = every
    while len(active):
        left = np.where(visited[active] | (found[active] < 0), -np.inf, cosine[active])
        steps = min(STEPS, beam)
        best = np.argpartition(-left, steps - 1, axis=1)[:, :steps]
        open_ = np.take_along_axis(left, best, 1) > -np.inf
        going = open_.any(axis=1)
        active, best, open_ = active[going], best[going], open_[going]
        if not len(active):
            break
        visited[active[:, None], best] = True
        near = links[np.where(open_, found[active[:, None], best], -1)].reshape(len(active), -1)
        near.sort(axis=1)
        fresh = ~seen[active[:, None], near]
        fresh[:, 1:] &= near[:, 1:] != near[:, :-1]
        seen[active[:, None], near] = True
        row, column = np.nonzero(fresh)
        new = np.full(near.shape, -np.inf, np.float32)
        new[row, column] = np.einsum("pd,pd->p", queries[active[row]], vectors[near[row, column]])
        joined = np.concatenate([cosine[active], new], axis=1)
        stay = np.argpartition(-joined, beam - 1, axis=1)[:, :beam]
        cosine[active] = np.take_along_axis(joined, stay, 1)
        ids = np.take_along_axis(np.concatenate([found[active], near], axis=1), stay, 1)
        found[active] = np.where(cosine[active] > -np.inf, ids, -1)
        old = np.concatenate([visited[active], np.zeros(near.shape, bool)], axis=1)
        visited[active] = np.take_along_axis(old, stay, 1)
    order = np.argsort(-cosine, axis=1, kind="stable")
    return np.take_along_axis(found, order, 1), np.take_along_axis(cosine, order, 1)


def choose(vectors: np.ndarray, near: np.ndarray, cosine: np.ndarray, width: int) -> np.ndarray:
    """``width`` neighbours for each line of candidates (nearest first, -1: none), spread over all directions.

    A candidate that is closer to a chosen one than to the vector itself only
    fills up what the others leave free.
    """
    between = vectors[near] @ vectors[near].transpose(0, 2, 1)
    chosen, covered = np.zeros(near.shape, bool), near < 0
    for k in range(near.shape[1]):
        takes = ~covered[:, k] & (chosen.sum(axis=1) < width)
        chosen[takes, k] = True
        covered[takes] |= between[takes, k] > cosine[takes]
    order = np.argsort(np.where(near < 0, 2, ~chosen), axis=1, kind="stable")[:, :width]
    return np.take_along_axis(near, order, 1)


def _point_back(vectors: np.ndarray, links: np.ndarray, new: np.ndarray) -> None:
    """Make each vector that ``new`` vectors chose choose among them and its own neighbours."""
    width = links.shape[1]
    source, target = np.repeat(new, width), links[new].ravel()
    source, target = source[target >= 0], target[target >= 0]
    closeness = np.einsum("pd,pd->p", vectors[source], vectors[target])
    order = np.lexsort((-closeness, target))
    source, target = source[order], target[order]
    chosen, first, many = np.unique(target, return_index=True, return_counts=True)
    place = np.arange(len(target)) - np.repeat(first, many)
    offered = np.full((len(chosen), 2 * width), -1)
    offered[:, :width] = links[chosen]
    fits = place < width
    offered[np.repeat(np.arange(len(chosen)), many)[fits], width + place[fits]] = source[fits]
    for at in range(0, len(chosen), TOGETHER):
        own, near = chosen[at : at + TOGETHER], offered[at : at + TOGETHER]
        cosine = np.where(near < 0, -np.inf, np.einsum("qd,qkd->qk", vectors[own], vectors[near]))
        order = np.argsort(-cosine, axis=1, kind="stable")
        near, cosine = np.take_along_axis(near, order, 1), np.take_along_axis(cosine, order, 1)
        full = near[:, width] >= 0
        links[own[~full]] = near[~full, :width]
        if full.any():
            links[own[full]] = choose(vectors, near[full], cosine[full], width)


def build(vectors: np.ndarray, neighbours: int = NEIGHBOURS, beam: int = BEAM) -> list[np.ndarray]:
    """The layers, lowest first, over ``vectors`` (unit length, in any random order)."""
    layers: list[np.ndarray] = []
    for size in reversed(layer_sizes(len(vectors), neighbours)):
        links = np.full((size + 1, 2 * neighbours), -1)
        if layers:
            done = len(layers[0]) - 1
            links[:done] = layers[0][:-1]
        else:
            links[:size, :size] = np.arange(size)  # all of the top layer, which has no more than fit
            done = size
        while done < size:
            new = np.arange(done, min(size, 2 * done, done + TOGETHER))
            entry = descend(vectors, layers, vectors[new])
            near, cosine = search(vectors, links, vectors[new], entry, beam)
            links[new] = choose(vectors, near, cosine, neighbours * 2)
            _point_back(vectors, links, new)
            done = int(new[-1]) + 1
        layers.insert(0, links)
    return layers


def descend(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """The vector nearest to each query that the layers lead to, from the top one down."""
    entry = np.zeros(len(queries), np.int64)
    for links in reversed(layers):
        entry = search(vectors, links, queries, entry, STEPS)[0][:, 0]
    return entry


def nearest(
    vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam: int = BEAM
) -> np.ndarray:
    """For each query ``beam`` vectors near it, nearest first (-1: none)."""
    found = [np.zeros((0, beam), np.int64)]
    for at in range(0, len(queries), TOGETHER):
        some = queries[at : at + TOGETHER]
        found.append(search(vectors, layers[0], some, descend(vectors, layers[1:], some), beam)[0])
    return np.concatenate(found)
