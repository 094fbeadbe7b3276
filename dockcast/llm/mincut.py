"""Two labels for the nodes of a small graph, at the least total cost."""

from __future__ import annotations

from collections import deque


def _settled(evidence: list[float], near: list[dict[int, float]]) -> list[bool | None]:
    """Labels of nodes whose evidence outweighs all their edges; None where the cut has to decide.

    Such a node has the same label in a cheapest cut whatever its neighbours
    get, so it leaves the graph and its edges become evidence for them.
    """
    labels: list[bool | None] = [None] * len(evidence)
    waiting = deque(range(len(evidence)))
    while waiting:
        node = waiting.popleft()
        if labels[node] is not None or abs(evidence[node]) < sum(near[node].values()):
            continue
        labels[node] = evidence[node] > 0
        for other, weight in near[node].items():
            evidence[other] += weight if labels[node] else -weight
            del near[other][node]
            waiting.append(other)
        near[node] = {}
    return labels


def _levels(room: list[dict[int, float]], source: int) -> list[int]:
    """Distance of each node from the source along edges with room left; -1 out of reach."""
    level = [-1] * len(room)
    level[source] = 0
    queue = deque([source])
    while queue:
        node = queue.popleft()
        for other, left in room[node].items():
            if left > 1e-9 and level[other] < 0:
                level[other] = level[node] + 1
                queue.append(other)
    return level


def _saturate(room: list[dict[int, float]], source: int, sink: int) -> list[int]:
    """Send the greatest flow from source to sink; returns the levels of the last, blocked search."""
    while (level := _levels(room, source))[sink] >= 0:
        ends = [list(edges) for edges in room]
        turn = [0] * len(room)
        path = [source]
        while path:
            node = path[-1]
            if node == sink:
                steps = list(zip(path, path[1:]))
                flow = min(room[a][b] for a, b in steps)
                for a, b in steps:
                    room[a][b] -= flow
                    room[b][a] = room[b].get(a, 0.0) + flow
                del path[next(i for i, (a, b) in enumerate(steps) if room[a][b] <= 1e-9) + 1:]
                continue
            while turn[node] < len(ends[node]):
                other = ends[node][turn[node]]
                if level[other] == level[node] + 1 and room[node][other] > 1e-9:
                    path.append(other)
                    break
                turn[node] += 1
            else:
                path.pop()
                if path:
                    turn[path[-1]] += 1
    return level


def labelled(evidence: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """True or False for each node so that the total cost is least.

    A node costs its evidence if it gets the other label (positive: True,
    negative: False), an edge (a, b, weight) costs its weight if its ends
    differ. Costs are the capacities of a flow network, whose minimum cut is
    found by maximum flow. Of equally cheap labellings, undecided nodes get False.
    """
    evidence = list(evidence)
    near: list[dict[int, float]] = [{} for _ in evidence]
    for a, b, weight in edges:
        if a != b:
            near[a][b] = near[b][a] = near[a].get(b, 0.0) + weight
    labels = _settled(evidence, near)
    source, sink = len(evidence), len(evidence) + 1
    room: list[dict[int, float]] = [*near, {}, {}]
    for node, value in enumerate(evidence):
        if labels[node] is None:
            if value > 0:
                room[source][node], room[node][source] = value, 0.0
            else:
                room[node][sink], room[sink][node] = -value, 0.0
    level = _saturate(room, source, sink)
    return [level[node] >= 0 if label is None else label for node, label in enumerate(labels)]
