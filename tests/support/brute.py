"""Brute-force reference implementations used to verify results in tests."""

from collections import defaultdict


def indel_distance(left: str, right: str) -> int:
    """Compute the insertion/deletion edit distance with standard dynamic programming."""
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                prev_row[j]
                if left_char == right_char
                else 1 + min(row[-1], prev_row[j + 1])
            )
    return row[-1]


def score(left: str, right: str) -> float:
    return 100 * (1 - indel_distance(left, right) / (len(left) + len(right)))


def build_adjacency(edges) -> dict[str, set[str]]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    return adjacency


def components(edges) -> set[frozenset[str]]:
    adjacency = build_adjacency(edges)
    result = set()
    visited = set()
    for start in adjacency:
        if start not in visited:
            component, frontier = {start}, {start}
            while frontier:
                frontier = (
                    set().union(*[adjacency[node] for node in frontier]) - component
                )
                component |= frontier
            visited |= component
            result.add(frozenset(component))
    return result


def group_nodes_by_label(labels) -> set[frozenset[str]]:
    """Group (node, label) pairs into one set of nodes per label."""
    groups = defaultdict(set)
    for node, label in labels:
        groups[label].add(node)
    return set(map(frozenset, groups.values()))


def pagerank(edges) -> dict[str, float]:
    adjacency = build_adjacency(edges)
    ranks = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(150):
        contributions = {
            node: rank / len(adjacency[node]) for node, rank in ranks.items()
        }
        ranks = {
            node: 0.15 / len(ranks)
            + 0.85 * sum(contributions[src] for src in neighbours)
            for node, neighbours in adjacency.items()
        }
    return ranks


def modularity(edges, communities) -> float:
    adjacency = build_adjacency(edges)
    total_degree = sum(map(len, adjacency.values()))
    return sum(
        sum(len(adjacency[node] & community) for node in community) / total_degree
        - (sum(len(adjacency[node]) for node in community) / total_degree) ** 2
        for community in communities
    )
