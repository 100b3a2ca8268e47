"""Simple single-machine reference implementations for checking the library's results."""

from collections import defaultdict
from collections.abc import Hashable, Iterable


def find_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> list[set]:
    """Return the connected components of an undirected graph using breadth-first search."""
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    unvisited, components = set(nodes), []
    while unvisited:
        frontier = {unvisited.pop()}
        components.append(set(frontier))
        while frontier:
            frontier = {
                neighbour for node in frontier for neighbour in adjacency[node]
            } & unvisited
            unvisited -= frontier
            components[-1] |= frontier
    return components
