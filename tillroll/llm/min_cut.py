"""Minimum-cost binary labelling of a small graph, solved as a minimum cut with Dinic's max-flow algorithm."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

ResidualGraph = list[dict[int, int]]


def min_cut_labels(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Select the nodes that maximize the sum of ``gains`` minus the weight of every cut edge ``(u, v, weight)``.

    A positive gain is a capacity from the source, and a negative gain is a capacity to the sink. Ties are broken by
    returning the smallest selection.
    """
    source, sink = len(gains), len(gains) + 1
    residual: ResidualGraph = [{} for _ in range(sink + 1)]
    for node, gain in enumerate(gains):
        tail, head = (source, node) if gain > 0 else (node, sink)
        residual[tail][head], residual[head][tail] = abs(gain), 0
    for u, v, weight in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + weight
    while (depths := _bfs_depths(residual, source))[sink] >= 0:
        _saturate_shortest_paths(residual, depths, source, sink)
    return [depth >= 0 for depth in depths[:source]]


def _bfs_depths(residual: ResidualGraph, source: int) -> list[int]:
    depths = [-1] * len(residual)
    depths[source], queue = 0, [source]
    for node in queue:
        for head, capacity in residual[node].items():
            if capacity and depths[head] < 0:
                depths[head] = depths[node] + 1
                queue.append(head)
    return depths


def _saturate_shortest_paths(
    residual: ResidualGraph, depths: list[int], source: int, sink: int
) -> None:
    level_graph = [
        [head for head in edges if depths[head] == depths[node] + 1]
        for node, edges in enumerate(residual)
    ]
    path = [source]
    while path:
        node = path[-1]
        if node == sink:
            path_edges = list(zip(path, path[1:]))
            flow = min(residual[tail][head] for tail, head in path_edges)
            for tail, head in path_edges:
                residual[tail][head] -= flow
                residual[head][tail] += flow
            path = [source]
        elif not level_graph[node]:
            path.pop()
            if path:
                level_graph[path[-1]].pop()
        elif residual[node][level_graph[node][-1]]:
            path.append(level_graph[node][-1])
        else:
            level_graph[node].pop()
