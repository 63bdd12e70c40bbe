"""Exact inner-product search in a cover tree.

Candidates get one more coordinate that brings all of them to one norm, so they
lie on a sphere and the angle between two of them is a distance. A node covers
its points within an angle around one of them, at most half that of its parent;
nodes of a level are further apart than that. The angle between a query and
the node's middle then bounds the inner products of all points below.

A search descends level by level past the nodes whose bounds lie outside its
window, takes up the remaining leaves from the most promising one on, and
computes their inner products exactly.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LEAF = 256  # nodes of no more points aren't split
CENTRES = 32  # a node has so many children at most; sparse points between them share a leaf
FEWEST = 16  # a child covers so many points at least
SLACK = 1e-6  # for rounding in angles
SCORES = 1 << 22  # inner products computed at a time


class Tree(NamedTuple):
    """Points in tree order, and for each node its points, covering angle, middle and children."""

    points: np.ndarray  # whole numbers
    order: np.ndarray  # of each point, its place in the input
    first: np.ndarray
    last: np.ndarray
    angle: np.ndarray
    middle: np.ndarray  # place of the point in the middle
    child: np.ndarray  # first child
    children: np.ndarray  # how many, 0 for a leaf


def _augmented(points: np.ndarray) -> np.ndarray:
    """Unit vectors: the points with a coordinate more, which brings them all to the largest norm."""
    points = points.astype(float)
    norms = (points ** 2).sum(axis=1)
    largest = norms.max(initial=0.0) or 1.0
    return np.column_stack([points, np.sqrt(np.maximum(largest - norms, 0))]) / np.sqrt(largest)


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def build(points: np.ndarray) -> Tree:
    """The tree over the rows of ``points``."""
    sphere = _augmented(points)
    order = np.arange(len(points))
    nodes: list[list] = [[0, len(points), 0.0, 0, 0, 0]]
    at = 0
    while at < len(nodes) and len(points):
        first, last = nodes[at][:2]
        here = order[first:last]
        from_middle = _angles(sphere[here] @ sphere[here[0]])
        reach = float(from_middle.max())
        nodes[at][2:4] = [reach, here[0]]
        at += 1
        if len(here) <= LEAF or reach <= SLACK:
            continue
        # Points within half the angle of a centre go to it; each new centre is one that no other covers.
        part = np.full(len(here), -1)
        free = np.ones(len(here), bool)
        groups = 0
        for _ in range(CENTRES):
            centre = int(free.argmax())
            if not free[centre]:
                break
            near = (part < 0) & (_angles(sphere[here] @ sphere[here[centre]]) <= reach / 2)
            free[centre] = False
            if near.sum() >= FEWEST:
                part[near], free[near] = groups, False
                groups += 1
        if not groups:
            continue
        rest = part < 0
        part[rest] = groups
        groups += bool(rest.any())
        order[first:last] = here[np.argsort(part, kind="stable")]
        bounds = first + np.append(0, np.cumsum(np.bincount(part, minlength=groups)))
        nodes[at - 1][4:] = [len(nodes), groups]
        nodes += [[int(a), int(b), 0.0, 0, 0, 0] for a, b in zip(bounds[:-1], bounds[1:])]
    table = np.array(nodes)
    first, last, middle, child, children = (table[:, k].astype(np.int64) for k in (0, 1, 3, 4, 5))
    return Tree(points[order], order, first, last, table[:, 2], np.argsort(order)[middle], child, children)


def _leaves(tree: Tree, queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of a query and a leaf that may hold scores in its window, with the largest such score possible."""
    largest = np.sqrt((tree.points.astype(float) ** 2).sum(axis=1).max(initial=0.0))
    length = np.sqrt((queries.astype(float) ** 2).sum(axis=1)) * largest
    unit = 1 / np.maximum(length, 1e-300)
    who, node = np.arange(len(queries)), np.zeros(len(queries), np.int64)
    found = []
    while len(who):
        score = np.einsum("ij,ij->i", queries[who].astype(float), tree.points[tree.middle[node]].astype(float))
        angle, reach = _angles(score * unit[who]), tree.angle[node] + SLACK
        most = (np.cos(np.maximum(angle - reach, 0)) + SLACK ** 2) * length[who]
        least = (np.cos(np.minimum(angle + reach, np.pi)) - SLACK ** 2) * length[who]
        near = (most >= low[who]) & (least <= high[who])
        who, node, most = who[near], node[near], most[near]
        leaf = tree.children[node] == 0
        found.append((who[leaf], node[leaf], most[leaf]))
        who, node = who[~leaf], node[~leaf]
        count = tree.children[node]
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        who, node = np.repeat(who, count), np.repeat(tree.child[node], count) + within
    return tuple(np.concatenate(some) for some in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def search(tree: Tree, queries: np.ndarray, low: np.ndarray, high: np.ndarray, count: int, ids: np.ndarray,
           allowed) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``count`` best points of each query whose score lies in [low, high]: query, place in the input, score.

    Better means a higher score, then a smaller number in ``ids``. ``allowed``
    takes an array of queries and the places of a leaf's points and returns a
    matrix that marks the pairs that count. Scores are exact up to 2 ** 53.
    """
    who, leaf, most = _leaves(tree, queries, low, high)
    order = np.lexsort((-most, who))
    who, leaf, most = who[order], leaf[order], most[order]
    turn = np.arange(len(who)) - np.searchsorted(who, who)
    best = (np.zeros(0, np.int64),) * 3
    least = low.astype(float)  # the score that a further point has to reach
    # Products of such sizes are exact as floating-point numbers, which multiply faster.
    sizes = [float(np.abs(m.astype(float)).max(initial=0)) for m in (queries, tree.points)]
    kind = float if sizes[0] * sizes[1] * queries.shape[1] < 1 << 53 else np.int64
    queries, points = queries.astype(kind), tree.points.astype(kind)
    start, width = 0, 1
    while start <= turn.max(initial=-1):
        now = (turn >= start) & (turn < start + width) & (most >= least[who])
        gathered = [best]
        for one in np.unique(leaf[now]):
            inside = slice(tree.first[one], tree.last[one])
            places, all_asked = tree.order[inside], who[now & (leaf == one)]
            for asked in np.array_split(all_asked, -(-len(all_asked) * len(places) // SCORES)):
                scores = queries[asked] @ points[inside].T
                fits = (scores >= least[asked, None]) & (scores <= high[asked, None]) & allowed(asked, places)
                if len(places) > count:
                    # Of each query's scores, only those that reach its count-th best here matter.
                    kept = np.where(fits, scores, np.iinfo(np.int64).min if kind is np.int64 else -np.inf)
                    fits &= scores >= np.partition(kept, -count, axis=1)[:, -count, None]
                row, column = np.nonzero(fits)
                gathered.append((asked[row], places[column], scores[row, column].astype(np.int64)))
        query, place, score = (np.concatenate(some) for some in zip(*gathered))
        order = np.lexsort((ids[place], -score, query))
        query, place, score = query[order], place[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        best = tuple(some[rank < count] for some in (query, place, score))
        full = rank == count - 1
        least[query[full]] = score[full]
        start, width = start + width, width * 2
    return best
