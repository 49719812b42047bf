"""Navigable small-world graphs over vectors, as flat arrays of neighbours.

Each layer is an array with the neighbours of every point, nearest first
where room was short. The top layer has a few points; every layer below has 16
times as many and starts as a copy of the one above. A search walks down from the top,
one step at a time towards the query, and opens a wide beam on the lowest layer.

All work is done for many points at once: a batch of new points, or of queries,
takes each step together. All points are expected to have the same length, so
that the largest inner product is also the nearest point.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

WIDTH = 32      # neighbours of a point
FORWARD = 16    # neighbours that a new point chooses itself
THINNING = 16   # a layer has so many times the points of the one above
BUILD_BEAM = 96
SEARCH_BEAM = 128
STEP = 4        # points opened at once
MARKS = 1 << 24  # marks of visited points, four bytes each


class Graph(NamedTuple):
    points: np.ndarray
    layers: list[np.ndarray]  # top first; layer[i] has the neighbours of point i, -1 where there is none


def _beam(points: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray,
          width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query the nearest points found from its start, nearest first, and their inner products."""
    n = len(queries)
    ids = np.full((n, width), -1, np.int32)
    near = np.full((n, width), -np.inf, np.float32)
    opened = np.zeros((n, width), bool)
    marks = np.zeros(n * len(links), np.int32)
    ids[:, 0], near[:, 0] = start, np.einsum("ij,ij->i", points[start], queries)
    marks[np.arange(n) * len(links) + start] = 1
    active = np.arange(n)
    while len(active):
        waiting = (ids[active] >= 0) & ~opened[active]
        take = waiting & (np.cumsum(waiting, 1) <= STEP)
        more = take.any(1)
        active, take = active[more], take[more]
        if not len(active):
            break
        row, place = np.nonzero(take)
        opened[active[row], place] = True
        found = links[ids[active[row], place]]
        who, to = np.repeat(row, found.shape[1]), found.ravel()
        spot = active[who] * len(links) + to
        fresh = np.flatnonzero((to >= 0) & (marks.take(spot, mode="clip") == 0))
        spot, turn = spot[fresh], np.arange(1, len(fresh) + 1, dtype=np.int32)
        marks[spot] = turn  # a point that several opened ones lead to keeps one turn
        fresh = fresh[marks.take(spot) == turn]
        who, to = who[fresh], to[fresh]
        score = np.einsum("ij,ij->i", points[to], queries[active[who]])
        good = score > near[active[who], -1]
        who, to, score = who[good], to[good], score[good]
        counts = np.bincount(who, minlength=len(active))
        column = np.arange(len(who)) - np.repeat(np.cumsum(counts) - counts, counts)
        room = int(counts.max(initial=0))
        if not room:
            continue
        new_ids = np.full((len(active), room), -1, np.int32)
        new_near = np.full((len(active), room), -np.inf, np.float32)
        new_ids[who, column], new_near[who, column] = to, score
        all_near = np.concatenate([near[active], new_near], 1)
        order = np.argsort(-all_near, 1, "stable")[:, :width]
        near[active] = np.take_along_axis(all_near, order, 1)
        ids[active] = np.take_along_axis(np.concatenate([ids[active], new_ids], 1), order, 1)
        opened[active] = np.take_along_axis(
            np.concatenate([opened[active], np.zeros((len(active), room), bool)], 1), order, 1)
    return ids, near


def _spread(points: np.ndarray, found: np.ndarray, near: np.ndarray, width: int) -> np.ndarray:
    """Up to ``width`` of each row's points (nearest first): first those that no chosen one is nearer to, then the rest."""
    vectors = points[found]
    between = vectors @ vectors.transpose(0, 2, 1)
    chosen = np.zeros(found.shape, bool)
    closest = np.full(found.shape, -np.inf, np.float32)  # to any chosen point
    for j in range(found.shape[1]):
        take = (found[:, j] >= 0) & (closest[:, j] < near[:, j]) & (chosen.sum(1) < width)
        chosen[take, j] = True
        closest[take] = np.maximum(closest[take], between[take, j])
    order = np.argsort(np.where(found < 0, 2, ~chosen), 1, "stable")[:, :width]
    return np.take_along_axis(found, order, 1)


def _link_back(points: np.ndarray, links: np.ndarray, new: np.ndarray, chosen: np.ndarray) -> None:
    """Add the new points to the neighbours of those they chose; where room is short, keep a spread of the nearest."""
    source, target = np.repeat(new, chosen.shape[1]), chosen.ravel()
    source, target = source[target >= 0], target[target >= 0]
    near = np.einsum("ij,ij->i", points[source], points[target])
    order = np.lexsort((-near, target))
    source, target = source[order], target[order]
    touched, counts = np.unique(target, return_counts=True)
    column = np.arange(len(target)) - np.repeat(np.cumsum(counts) - counts, counts)
    keep = column < WIDTH
    added = np.full((len(touched), WIDTH), -1, np.int32)
    added[np.repeat(np.arange(len(touched)), counts)[keep], column[keep]] = source[keep]
    for a in range(0, len(touched), 2048):
        base = touched[a:a + 2048]
        found = np.concatenate([links[base], added[a:a + 2048]], 1)
        near = np.where(found < 0, -np.inf, np.einsum("ijk,ik->ij", points[found], points[base]))
        order = np.argsort(-near, 1, "stable")
        links[base] = _spread(points, np.take_along_axis(found, order, 1), np.take_along_axis(near, order, 1), WIDTH)


def build(points: np.ndarray) -> Graph:
    """A graph over the rows of ``points``, which should be in random order."""
    n = len(points)
    sizes = [n]
    while sizes[0] > 4 * THINNING:
        sizes.insert(0, -(-sizes[0] // THINNING))
    links, layers, done = np.full((n, WIDTH), -1, np.int32), [], 0
    for size in sizes:
        while done < size:
            new = np.arange(done, min(size, done + max(64, min(done // 2, 2048, MARKS // n))))
            vectors = points[new]
            among = vectors @ vectors.T  # new points do not see each other in the graph yet
            np.fill_diagonal(among, -np.inf)
            best = np.argsort(-among, 1, "stable")[:, :FORWARD]
            ids = np.where(np.take_along_axis(among, best, 1) > -np.inf, new[best], -1).astype(np.int32)
            near = np.take_along_axis(among, best, 1)
            if done:
                start = _descend(points, layers, vectors)
                old_ids, old_near = _beam(points, links[:done], vectors, start, BUILD_BEAM)
                ids, near = np.concatenate([old_ids, ids], 1), np.concatenate([old_near, near], 1)
                order = np.argsort(-near, 1, "stable")[:, :2 * WIDTH]
                ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
            chosen = _spread(points, ids, near, FORWARD)
            links[new, :chosen.shape[1]] = chosen
            _link_back(points, links, new, chosen)
            done = int(new[-1]) + 1
        layers.append(links[:size].copy())
    return Graph(points, layers)


def _descend(points: np.ndarray, layers: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """The point to start from on the next layer."""
    start = np.zeros(len(queries), np.int32)
    for links in layers:
        start = _beam(points, links, queries, start, STEP)[0][:, 0]
    return start


def search(graph: Graph, queries: np.ndarray, beam: int = SEARCH_BEAM) -> np.ndarray:
    """Up to ``beam`` near points of every query, nearest first; -1 where there are fewer."""
    found, at_once = [], max(1, min(2048, MARKS // max(1, len(graph.points))))
    for a in range(0, len(queries), at_once):
        part = queries[a:a + at_once]
        start = _descend(graph.points, graph.layers[:-1], part)
        found.append(_beam(graph.points, graph.layers[-1], part, start, beam)[0])
    return np.concatenate(found)
