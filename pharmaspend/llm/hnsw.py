"""A hierarchical navigable small-world graph over unit vectors."""

from __future__ import annotations

import heapq
import math

import numpy as np


class NavigableGraph:
    """Vectors linked in layers; a search descends from the sparsest layer and widens in the last."""

    def __init__(self, vectors: np.ndarray, links: int = 12, build_beam: int = 40, seed: int = 1):
        self.vectors = np.ascontiguousarray(vectors, np.float32)
        self.links = links
        n = len(vectors)
        draws = np.random.default_rng(seed).random(n)
        self.levels = np.minimum((-np.log(1 - draws) / math.log(links)).astype(int), 12)
        self.layers: list[dict[int, np.ndarray]] = [{} for _ in range(int(self.levels.max(initial=0)) + 1)]
        self.top = 0
        self._seen = np.zeros(n, np.int64)
        self._turn = 0
        for node in range(n):
            self._add(node, build_beam)

    def _beam(self, query: np.ndarray, starts: list[tuple[float, int]], width: int, layer: int) -> list[tuple[float, int]]:
        """The ``width`` nearest found nodes as ``(similarity, node)``, the farthest first in heap order."""
        links, seen, vectors = self.layers[layer], self._seen, self.vectors
        self._turn += 1
        turn = self._turn
        best = list(starts)
        heapq.heapify(best)
        queue = [(-s, node) for s, node in starts]
        heapq.heapify(queue)
        for _, node in starts:
            seen[node] = turn
        while queue:
            similarity, node = heapq.heappop(queue)
            if len(best) >= width and -similarity < best[0][0]:
                break
            near = links[node]
            near = near[seen[near] != turn]
            if not len(near):
                continue
            seen[near] = turn
            found = vectors[near] @ query
            for s, to in zip(found.tolist(), near.tolist(), strict=True):
                if len(best) < width:
                    heapq.heappush(best, (s, to))
                    heapq.heappush(queue, (-s, to))
                elif s > best[0][0]:
                    heapq.heapreplace(best, (s, to))
                    heapq.heappush(queue, (-s, to))
        return best

    def _spread(self, nodes: np.ndarray, similarities: np.ndarray, limit: int) -> np.ndarray:
        """Up to ``limit`` of the nodes, near ones first, without those that a chosen one already leads to."""
        order = np.argsort(-similarities, kind="stable")
        nodes, similarities = nodes[order], similarities[order]
        between = self.vectors[nodes] @ self.vectors[nodes].T
        chosen: list[int] = []
        nearest = np.full(len(nodes), -np.inf, np.float32)
        for i in range(len(nodes)):
            if similarities[i] > nearest[i]:
                chosen.append(i)
                if len(chosen) == limit:
                    break
                np.maximum(nearest, between[i], out=nearest)
        if len(chosen) < limit:
            taken = set(chosen)
            chosen += [i for i in range(len(nodes)) if i not in taken][:limit - len(chosen)]
        return nodes[chosen]

    def _add(self, node: int, width: int) -> None:
        query, level = self.vectors[node], int(self.levels[node])
        empty = np.zeros(0, np.int64)
        if node:
            starts = [(float(self.vectors[self.top] @ query), self.top)]
            for layer in range(int(self.levels[self.top]), -1, -1):
                found = self._beam(query, starts, width if layer <= level else 1, layer)
                starts = found if layer <= level else [max(found)]
                if layer <= level:
                    s, near = (np.array(side) for side in zip(*found, strict=True))
                    chosen = self._spread(near, s, self.links)
                    self.layers[layer][node] = chosen
                    for to in chosen.tolist():
                        self._link_back(to, node, layer)
        for layer in range(level + 1):
            self.layers[layer].setdefault(node, empty)
        if not node or level > self.levels[self.top]:
            self.top = node

    def _link_back(self, node: int, to: int, layer: int) -> None:
        near = np.append(self.layers[layer][node], to)
        limit = 2 * self.links if layer == 0 else self.links
        if len(near) > limit + 8:  # shorten now and then, not at every link
            near = self._spread(near, self.vectors[near] @ self.vectors[node], limit)
        self.layers[layer][node] = near

    def within(self, query: np.ndarray, least: float, width: int) -> np.ndarray:
        """Nodes found at a similarity of ``least`` or more; the beam widens while all of it qualifies."""
        if not len(self.vectors):
            return np.zeros(0, np.int64)
        starts = [(float(self.vectors[self.top] @ query), self.top)]
        for layer in range(int(self.levels[self.top]), 0, -1):
            starts = [max(self._beam(query, starts, 1, layer))]
        while True:
            found = self._beam(query, starts, width, 0)
            if found[0][0] < least or len(found) < width:
                return np.array([node for s, node in found if s >= least], np.int64)
            starts, width = found, 4 * width
