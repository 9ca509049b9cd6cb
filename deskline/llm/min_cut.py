"""Binary labelling of graph nodes by minimum s-t cut."""

from collections.abc import Iterable, Sequence


def solve_min_cut(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the binary labels that minimise the total capacity of the cut terminal and node-to-node edges.

    A positive terminal capacity is an edge from the source to the node; a negative one is an edge from the node to the
    sink. Flow is pushed from each node along shortest augmenting paths until it is maximal. Nodes still reachable from
    the source in the residual graph are labelled true. Ties resolve to the labelling with the fewest true labels.
    """
    excess = list(terminal_capacities)
    residual = [{} for _ in terminal_capacities]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    on_source_side = [False] * len(excess)
    for start_node in range(len(excess)):
        while excess[start_node] > 0 and not on_source_side[start_node]:
            parents, end_node = _find_augmenting_path(
                start_node, excess, residual, on_source_side
            )
            if end_node is None:
                # No later augmenting path can leave the visited nodes either, so skip them in future searches.
                for node in parents:
                    on_source_side[node] = True
                break
            path, node = [], end_node
            while node != start_node:
                path.append((parents[node], node))
                node = parents[node]
            flow = min(
                excess[start_node],
                -excess[end_node],
                *(residual[tail][head] for tail, head in path)
            )
            excess[start_node] -= flow
            excess[end_node] += flow
            for tail, head in path:
                residual[tail][head] -= flow
                residual[head][tail] += flow
    return on_source_side


def _find_augmenting_path(
    start_node: int,
    excess: list[int],
    residual: list[dict[int, int]],
    on_source_side: list[bool],
) -> tuple[dict[int, int], int | None]:
    parents = {start_node: start_node}
    queue = [start_node]
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in parents and not on_source_side[neighbour]:
                parents[neighbour] = node
                if excess[neighbour] < 0:
                    return parents, neighbour
                queue.append(neighbour)
    return parents, None
