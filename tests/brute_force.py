"""Brute-force reference implementations of the graph algorithms, for small inputs."""

from collections import Counter, defaultdict


def components(edges) -> list[set]:
    """Return the connected components of the undirected ``edges`` as sets of nodes."""
    neighbours = defaultdict(set)
    for source, target in edges:
        neighbours[source].add(target)
        neighbours[target].add(source)
    result, unvisited = [], set(neighbours)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - component
        result.append(component)
        unvisited -= component
    return result


def core(edges, min_degree: int) -> set:
    """Return the edges in the k-core of a bipartite graph, where k is ``min_degree``."""
    edges = set(edges)
    left_degrees = Counter(left for left, _ in edges)
    right_degrees = Counter(right for _, right in edges)
    remaining_edges = {
        (left, right)
        for left, right in edges
        if min(left_degrees[left], right_degrees[right]) >= min_degree
    }
    return edges if remaining_edges == edges else core(remaining_edges, min_degree)


def page_rank(edges, damping: float, iterations: int) -> dict:
    """Compute PageRank scores by power iteration over ``(source, target, weight)`` edges."""
    nodes = {node for edge in edges for node in edge[:2]}
    out_weights = Counter()
    for source, _, weight in edges:
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_weights
        )
        new_scores = dict.fromkeys(
            nodes, (1 - damping + damping * dangling_mass) / len(nodes)
        )
        for source, target, weight in edges:
            new_scores[target] += (
                damping * scores[source] * weight / out_weights[source]
            )
        scores = new_scores
    return scores
