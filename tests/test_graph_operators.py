import random
from collections import defaultdict
from itertools import combinations, pairwise

import pytest

from carespine.operators.chains import follow_pointers, find_roots_breaking_cycles
from carespine.operators.communities import modularity_communities
from carespine.operators.components import connected_components
from carespine.operators.overlap import overlapping_sets
from carespine.operators.pagerank import pagerank
from carespine.runtime.scratch import materialize
from tests.support import brute
from tests.support.compare import to_sorted_rows

PATH_EDGES = list(pairwise(f"p{i:03d}" for i in range(300)))
STAR_EDGES = [("hub", f"leaf{i}") for i in range(200)]
CLIQUE_EDGES = list(combinations([f"c{i}" for i in range(12)], 2))
MIXED_EDGES = [*PATH_EDGES, *STAR_EDGES, *CLIQUE_EDGES, ("c0", "leaf0"), ("", "é")]

CHAIN_EDGES = list(pairwise(f"n{i:02d}" for i in range(42)))
CYCLE_WITH_TAIL_EDGES = [
    ("a", "b"),
    ("b", "y"),
    ("x", "y"),
    ("y", "z"),
    ("z", "w"),
    ("w", "x"),
]
POINTERS = [
    *CHAIN_EDGES,
    *CYCLE_WITH_TAIL_EDGES,
    ("self", "self"),
    *[(f"m{i}", "n20") for i in range(30)],
]


def create_edges_df(spark, edges):
    return spark.createDataFrame(edges, "one string, other string")


def walk(pointers, node):
    hops = 0
    while node in pointers and hops <= len(pointers):
        node, hops = pointers[node], hops + 1
    return (None, None) if node in pointers else (node, hops)


def generate_planted_partition_graph(size, count, inner_degree, outer_degree):
    rng = random.Random(5)
    groups = [[f"g{group}n{node}" for node in range(size)] for group in range(count)]
    all_nodes = [node for group in groups for node in group]
    edges = [
        rng.sample(group, 2)
        for group in groups
        for _ in range(size * inner_degree // 2)
    ]
    edges += [
        rng.sample(all_nodes, 2) for _ in range(len(all_nodes) * outer_degree // 2)
    ]
    return sorted({tuple(sorted(edge)) for edge in edges}), [
        set(group) for group in groups
    ]


def test_connected_components_of_paths_stars_and_cliques(spark, any_scale):
    edges = [*MIXED_EDGES, *STAR_EDGES, ("alone", "alone"), ("p001", "p000")]
    labels = to_sorted_rows(connected_components(create_edges_df(spark, edges)))
    assert brute.group_nodes_by_label(labels) == brute.components(edges)
    assert len(labels) == len(brute.build_adjacency(edges))


def test_follow_pointers_returns_terminal_node_or_null_for_cycles(spark, any_scale):
    pointers = dict(POINTERS)
    expected = sorted((node, *walk(pointers, node)) for node in pointers)
    assert to_sorted_rows(follow_pointers(create_edges_df(spark, POINTERS))) == expected


def test_cycle_is_broken_at_its_min_node_excluding_tail_nodes(spark, any_scale):
    pointers = {node: target for node, target in POINTERS if node not in ("w", "self")}
    expected = sorted((node, *walk(pointers, node)) for node in pointers)
    assert (
        to_sorted_rows(find_roots_breaking_cycles(create_edges_df(spark, POINTERS)))
        == expected
    )


def test_pagerank_is_within_tolerance_for_every_node(spark, any_scale):
    exact_ranks = brute.pagerank(MIXED_EDGES)
    adjacency = brute.build_adjacency(MIXED_EDGES)
    expected = [
        (node, len(adjacency[node]), pytest.approx(rank, rel=0.01))
        for node, rank in sorted(exact_ranks.items())
    ]
    assert to_sorted_rows(pagerank(create_edges_df(spark, MIXED_EDGES))) == expected


def test_communities_recover_planted_partition(spark, any_scale):
    edges, planted_groups = generate_planted_partition_graph(
        size=30, count=12, inner_degree=10, outer_degree=2
    )
    communities_df = modularity_communities(create_edges_df(spark, edges)).select(
        "node", "community"
    )
    assert brute.modularity(edges, planted_groups) >= 0.7
    assert (
        brute.modularity(
            edges, brute.group_nodes_by_label(to_sorted_rows(communities_df))
        )
        >= 0.65
    )


def test_communities_form_in_dense_graphs_with_low_initial_modularity_gain(spark):
    cliques = [[f"c{clique}n{node}" for node in range(220)] for clique in range(4)]
    edges = [pair for clique in cliques for pair in combinations(clique, 2)]
    edges += pairwise(clique[0] for clique in cliques)
    communities_df = modularity_communities(
        materialize(create_edges_df(spark, edges), "edges")
    )
    labels = to_sorted_rows(communities_df.select("node", "community"))
    assert brute.group_nodes_by_label(labels) == set(map(frozenset, cliques))


def test_overlapping_sets_with_high_frequency_members(spark, any_scale):
    rng, sets = random.Random(2), defaultdict(set)
    for name in [f"set{i}" for i in range(60)]:
        hubs = [hub for hub in ("hub1", "hub2", "hub3") if rng.random() < 0.5]
        sets[name] = {
            *hubs,
            *[f"m{rng.randrange(40)}" for _ in range(rng.randrange(5))],
        }
    overlaps = [
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2)
    ]
    memberships_df = create_edges_df(
        spark, [(name, member) for name in sets for member in sets[name]]
    )
    assert to_sorted_rows(overlapping_sets(memberships_df)) == [
        pair for pair in overlaps if pair[2] > 1
    ]


@pytest.mark.parametrize(
    "operator",
    [
        connected_components,
        follow_pointers,
        pagerank,
        modularity_communities,
        overlapping_sets,
    ],
)
def test_empty_graph_produces_no_rows(spark, operator):
    assert to_sorted_rows(operator(create_edges_df(spark, []))) == []
