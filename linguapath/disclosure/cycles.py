"""Secondary cell suppression for a single table of counts and totals.

The table is modelled as a flow network: each cell is an arc, and each published total is a flow
conservation constraint on a node. A suppressed count cannot be derived if one unit of flow can be
pushed around a cycle of suppressed arcs containing it, since that yields a different table with
the same published cells.
See Castro, "A shortest-paths heuristic for statistical data protection in positive tables", 2007.
"""

import heapq
from collections import defaultdict

import pandas as pd

NO_PATH_RESULT = (float("inf"), ())


def hide_cycles(cells: pd.DataFrame) -> pd.DataFrame:
    """Set ``suppressed`` along the minimum-cost cycle through each primary-suppressed cell.

    ``cells`` holds each arc's ``tail``, ``head`` and count (``referred``), plus flags for whether
    that count could plausibly be one higher (``can_rise``) or one lower (``can_fall``). The cost of
    suppressing a cell is its count, so small cells are chosen before totals. Raises ``ValueError``
    if a suppressed cell is not on any feasible cycle.
    """
    cells = cells.sort_values(["referred", "tail", "head"], ignore_index=True)
    costs = cells["referred"].where(~cells["suppressed"], 0).tolist()
    edges_by_cell = [
        [(arc.tail, arc.head)] * arc.can_rise + [(arc.head, arc.tail)] * arc.can_fall
        for arc in cells.itertuples()
    ]
    adjacency = defaultdict(list)
    for cell, edges in enumerate(edges_by_cell):
        for start, end in edges:
            adjacency[start].append((end, cell))

    protected = set()
    for cell in cells.index[cells["suppressed"]]:
        if cell in protected:
            continue
        paths = (
            _find_shortest_path(adjacency, costs, end, start, cell)
            for start, end in edges_by_cell[cell]
        )
        _, return_path = min(paths, default=NO_PATH_RESULT)
        if not return_path:
            raise ValueError(f"the cell {cells.at[cell, 'head']} cannot be protected")
        for cycle_cell in (cell, *return_path):
            protected.add(cycle_cell)
            costs[cycle_cell] = 0
    return cells.assign(suppressed=cells.index.isin(protected))


def _find_shortest_path(adjacency, costs, start, goal, excluded_cell):
    """Return the cost and cells of the shortest path that avoids ``excluded_cell`` (Dijkstra)."""
    frontier, visited = [(0, 0, start, ())], set()
    while frontier:
        cost, length, node, path = heapq.heappop(frontier)
        if node == goal:
            return cost, path
        if node in visited:
            continue
        visited.add(node)
        for neighbour, cell in adjacency[node]:
            if cell != excluded_cell and neighbour not in visited:
                heapq.heappush(
                    frontier, (cost + costs[cell], length + 1, neighbour, (*path, cell))
                )
    return NO_PATH_RESULT
