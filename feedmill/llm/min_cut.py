"""Minimum-cost binary labelling of graph nodes, solved as a minimum s-t cut."""

from collections.abc import Iterable, Sequence


def solve_min_cut(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the boolean node labels that minimize the total cut cost.

    A positive terminal capacity is the capacity from the source, i.e. the cost of labelling the
    node false; a negative one is the capacity to the sink. An edge ``(u, v, cost)`` adds its cost
    if its endpoints get different labels. Ties are broken in favour of the fewest true labels. The
    maximum flow is computed with an iterative version of Dinic's algorithm.
    """
    supply = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in supply]
    for u, v, cost in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + cost
    while True:
        sources = [node for node, amount in enumerate(supply) if amount > 0]
        level_graph = _build_level_graph(sources, residual)
        if all(supply[node] >= 0 for node in level_graph):
            return [node in level_graph for node in range(len(supply))]
        for source in sources:
            _push_blocking_flow(source, supply, residual, level_graph)


def _build_level_graph(
    sources: list[int], residual: list[dict[int, int]]
) -> dict[int, list[int]]:
    """Map each reachable node to its neighbours in the next BFS level, over unsaturated edges."""
    depth = dict.fromkeys(sources, 0)
    level_graph = {}
    queue = list(sources)
    for node in queue:
        level_graph[node] = []
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in depth:
                depth[neighbour] = depth[node] + 1
                queue.append(neighbour)
            if capacity and depth[neighbour] == depth[node] + 1:
                level_graph[node].append(neighbour)
    return level_graph


def _push_blocking_flow(
    source: int,
    supply: list[int],
    residual: list[dict[int, int]],
    level_graph: dict[int, list[int]],
) -> None:
    path = [source]
    while path and supply[source] > 0:
        node = path[-1]
        if supply[node] < 0:
            edges = list(zip(path, path[1:]))
            flow = min(
                supply[source], -supply[node], *(residual[u][v] for u, v in edges)
            )
            supply[source] -= flow
            supply[node] += flow
            for u, v in edges:
                residual[u][v] -= flow
                residual[v][u] += flow
            path = [source]
        elif not level_graph[node]:
            path.pop()
            if path:
                level_graph[path[-1]].pop()
        elif residual[node][level_graph[node][-1]]:
            path.append(level_graph[node][-1])
        else:
            level_graph[node].pop()
