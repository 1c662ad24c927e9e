"""A directed neighbour graph with robust pruning, built and searched with numpy.

A new node searches the graph greedily for candidates and keeps a diverse few: the
nearest candidate stays and removes all others that are much nearer to it than to
the node.  Among near copies no candidate removes another, and their edges would all
stay inside the group.  So each node also has edges to far regions, and a search
starts from entry points spread over all vectors.  Searches run for many nodes or
queries at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEGREE = 24
# Edges of each node to random regions; a region counts once, however many vectors it holds.
FAR = 8
ENTRIES = 64
BEAM = 48
# A candidate goes if it is this many times nearer to a kept one than to the node.
RELAXED = 1.2
BATCH = 512


def spread(x: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` rows of ``x``, each the farthest from those before it, and which of them is nearest to every row."""
    chosen: list[int] = []
    region = np.zeros(len(x), np.int64)
    away = np.full(len(x), np.inf)
    new = int(np.argmax(x @ x.mean(0))) if len(x) else 0
    while len(chosen) < min(count, len(x)) and away[new] > 0:
        distance = np.maximum(2 - 2 * x @ x[new], 0)
        distance[new] = 0
        region[distance < away] = len(chosen)
        away = np.minimum(away, distance)
        away[new] = 0
        chosen.append(new)
        new = int(np.argmax(away))
    return np.array(chosen, np.int64), region


@dataclass
class NeighbourGraph:
    """Unit vectors ``x`` and, for each, up to DEGREE neighbours (-1: none) and FAR edges to other regions."""

    x: np.ndarray
    edges: np.ndarray
    entries: np.ndarray

    @classmethod
    def build(cls, x: np.ndarray) -> NeighbourGraph:
        draw = np.random.default_rng(5)
        n = len(x)
        edges = np.full((n, DEGREE + FAR), -1, np.int32)
        entries, region = spread(x, ENTRIES)
        if n > 1:
            some = min(DEGREE // 2, n - 1)
            edges[:, :some] = (np.arange(n)[:, None] + draw.integers(1, n, (n, some))) % n
            members, counts = np.argsort(region, kind="stable"), np.bincount(region)
            drawn = draw.integers(0, len(counts), (n, FAR))
            edges[:, DEGREE:] = members[(np.cumsum(counts) - counts)[drawn] + draw.integers(0, counts[drawn])]
        graph = cls(x, edges, entries)
        for _ in range(2):
            for batch in np.array_split(draw.permutation(n), -(-n // BATCH)):
                near = graph.search(x[batch])
                graph._connect(batch, np.hstack([near, graph.edges[batch, :DEGREE]]))
        return graph

    def _connect(self, nodes: np.ndarray, candidates: np.ndarray) -> None:
        """Choose neighbours of ``nodes``, and offer each node to the neighbours it chose."""
        self.edges[nodes, :DEGREE] = self._pruned(nodes, candidates)
        source = np.repeat(nodes, DEGREE)
        target = self.edges[nodes, :DEGREE].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        names, first, counts = np.unique(target, return_index=True, return_counts=True)
        offered = np.full((len(names), min(int(counts.max(initial=1)), 2 * BEAM)), -1, np.int32)
        place = np.arange(len(target)) - np.repeat(first, counts)
        fits = place < offered.shape[1]
        offered[np.repeat(np.arange(len(names)), counts)[fits], place[fits]] = source[fits]
        for at in range(0, len(names), BATCH):
            part = names[at : at + BATCH]
            self.edges[part, :DEGREE] = self._pruned(part, np.hstack([self.edges[part, :DEGREE], offered[at : at + BATCH]]))

    def _pruned(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        candidates = np.sort(candidates, axis=1)
        candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
        candidates[candidates == nodes[:, None]] = -1
        away = np.where(candidates < 0, np.inf, self._distances(self.x[nodes], candidates))
        order = np.argsort(away, axis=1)[:, : 2 * BEAM]
        candidates, away = np.take_along_axis(candidates, order, 1), np.take_along_axis(away, order, 1)
        vectors = self.x[candidates]
        kept = np.full((len(nodes), DEGREE), -1, np.int32)
        rows = np.arange(len(nodes))
        left = away.copy()
        for slot in range(DEGREE):
            best = left.argmin(1)
            open_ = np.isfinite(left[rows, best])
            if not open_.any():
                break
            kept[open_, slot] = candidates[open_, best[open_]]
            between = 2 - 2 * np.einsum("bcd,bd->bc", vectors, vectors[rows, best])
            left[(RELAXED**2 * between <= away) & open_[:, None]] = np.inf
            left[rows, best] = np.inf
        return kept

    def _distances(self, q: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return 2 - 2 * np.einsum("bd,bcd->bc", q, self.x[nodes])

    def search(self, q: np.ndarray, beam: int = BEAM) -> np.ndarray:
        """For each row of ``q`` the ``beam`` nearest nodes that a search from the entries finds, nearest first (-1: none)."""
        if len(q) > BATCH:
            return np.vstack([self.search(q[at : at + BATCH], beam) for at in range(0, len(q), BATCH)])
        rows = np.arange(len(q))
        found = np.full((len(q), beam), -1, np.int32)
        away = np.full((len(q), beam), np.inf, np.float32)
        open_ = np.zeros((len(q), beam), bool)
        seen = np.zeros((len(q), len(self.x)), bool)
        start = 2 - 2 * q @ self.x[self.entries].T
        order = np.argsort(start, axis=1, kind="stable")[:, :beam]
        first = slice(order.shape[1])
        found[:, first], away[:, first], open_[:, first] = self.entries[order], np.take_along_axis(start, order, 1), True
        seen[:, self.entries] = True
        while True:
            active = rows[open_.any(1)]
            if not len(active):
                return found
            # Both lists are sorted by distance, so the first open place is the nearest one.
            best = open_[active].argmax(1)
            open_[active, best] = False
            # A far edge can lead to a neighbour too.
            near = np.sort(self.edges[found[active, best]], axis=1)
            fresh = (near >= 0) & ~seen[active[:, None], near]
            fresh[:, 1:] &= near[:, 1:] != near[:, :-1]
            seen[active[:, None], np.where(fresh, near, self.entries[0])] = True
            distance = np.where(fresh, self._distances(q[active], near), np.inf).astype(np.float32)
            everything = np.hstack([away[active], distance])
            order = np.argsort(everything, axis=1, kind="stable")[:, :beam]
            away[active] = np.take_along_axis(everything, order, 1)
            found[active] = np.where(np.isfinite(away[active]), np.take_along_axis(np.hstack([found[active], near]), order, 1), -1)
            open_[active] = np.take_along_axis(np.hstack([open_[active], fresh]), order, 1) & np.isfinite(away[active])
