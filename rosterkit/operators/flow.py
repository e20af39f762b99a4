"""Minimum-cost flow on a small graph (successive shortest paths with Dijkstra potentials).

Used inside one task for one team's assignment problem; graphs have a few thousand edges.
"""

from __future__ import annotations

import heapq


class FlowGraph:
    def __init__(self, n: int):
        self.adj: list[list[list[int]]] = [[] for _ in range(n)]

    def add_node(self) -> int:
        self.adj.append([])
        return len(self.adj) - 1

    def add_edge(self, u: int, v: int, cap: int, cost: int) -> tuple[int, int]:
        """Adds u -> v and returns its handle (u, index) for reading the flow later."""
        self.adj[u].append([v, cap, cost, len(self.adj[v]), cap])
        self.adj[v].append([u, 0, -cost, len(self.adj[u]) - 1, 0])
        return u, len(self.adj[u]) - 1

    def used(self, handle: tuple[int, int]) -> int:
        u, i = handle
        e = self.adj[u][i]
        return e[4] - e[1]

    def min_cost_flow(self, s: int, t: int, max_flow: int) -> int:
        """Sends up to ``max_flow`` units at least cost; returns the units sent.

        All edge costs must be non-negative.  Neighbours are scanned in insertion order, so
        equal inputs give equal flows.
        """
        n = len(self.adj)
        potential = [0] * n
        sent = 0
        inf = float("inf")
        while sent < max_flow:
            dist = [inf] * n
            prev: list[tuple[int, int] | None] = [None] * n
            dist[s] = 0
            heap = [(0, s)]
            while heap:
                d, u = heapq.heappop(heap)
                if d > dist[u]:
                    continue
                for i, (v, cap, cost, _, _) in enumerate(self.adj[u]):
                    if cap <= 0:
                        continue
                    nd = d + cost + potential[u] - potential[v]
                    if nd < dist[v]:
                        dist[v] = nd
                        prev[v] = (u, i)
                        heapq.heappush(heap, (nd, v))
            if dist[t] == inf:
                break
            for v in range(n):
                if dist[v] < inf:
                    potential[v] += dist[v]
            push = max_flow - sent
            v = t
            while v != s:
                u, i = prev[v]
                push = min(push, self.adj[u][i][1])
                v = u
            v = t
            while v != s:
                u, i = prev[v]
                e = self.adj[u][i]
                e[1] -= push
                self.adj[v][e[3]][1] += push
                v = u
            sent += push
        return sent
