"""Tests for convoy detection and graph algorithms on the companion network."""

import random
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations, pairwise

import pytest

from cotravel.graph import cores
from cotravel.graph.cliques import find_maximal_cliques
from cotravel.graph.communities import detect_communities
from cotravel.graph.components import connected_components
from cotravel.graph.convoys import convoys
from cotravel.graph.cores import compute_core_numbers
from cotravel.graph.links import degrees, to_edges
from cotravel.graph.networks import breadth_first_search
from cotravel.keys import PAIR_KEY
from cotravel.plans.inputs import load_report_links
from tests import brute_force
from tests.compare import collect_sorted_rows
from tests.samples import LARGEST, PAIRS_SCHEMA, SMALLEST, generate_mixed_topology_pairs

REPORT = [(1, 2, 9), (3, 2, 9), (3, 4, 9), (4, 3, 9), (7, 8, 9), (4, 5, 6), (1, 9, 3)]


def make_chain_pairs(cars) -> list[tuple]:
    return [(a, b, 21) for a, b in pairwise(cars)]


def test_convoys_merge_only_pairs_with_equal_counts(frame):
    expected = [(3, 1, [1, 9]), (6, 4, [4, 5]), (9, 1, [1, 2, 3, 4]), (9, 7, [7, 8])]
    assert collect_sorted_rows(convoys(frame(REPORT, PAIRS_SCHEMA))) == expected
    assert (
        collect_sorted_rows(convoys(frame(REPORT, PAIRS_SCHEMA), keep_lowest=False))
        == expected[1:]
    )


def test_convoys_have_no_size_limit(frame):
    cars = random.Random(1).sample(range(5_000), 5_000)
    assert collect_sorted_rows(
        convoys(frame(make_chain_pairs(cars), PAIRS_SCHEMA))
    ) == [(21, 0, sorted(cars))]


def test_connected_components_are_exact_with_multilevel_contraction(frame):
    rng = random.Random(2)
    pairs = make_chain_pairs(rng.sample(range(1_000, 1_600), 600)) + make_chain_pairs(
        range(2_000, 2_200)
    )
    pairs += [
        (LARGEST, car, 21) for car in (SMALLEST, *range(3_000, 3_300))
    ] + generate_mixed_topology_pairs()
    components_df = connected_components(frame(pairs, PAIRS_SCHEMA), links_per_task=150)
    assert collect_sorted_rows(components_df) == sorted(
        brute_force.smallest_connected(pairs).items()
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_core_numbers_match_brute_force(frame, seed):
    pairs = generate_mixed_topology_pairs(seed) + make_chain_pairs(
        [9, *range(400, 420)]
    )
    cores_df = compute_core_numbers(to_edges(frame(pairs, PAIRS_SCHEMA))).select(
        "car_id", "core_no"
    )
    assert collect_sorted_rows(cores_df) == sorted(
        brute_force.core_numbers(pairs).items()
    )


def test_core_numbers_match_brute_force_on_realistic_report(spark, data_root):
    edges_df = load_report_links(spark, str(data_root / "sf0.01"))
    neighbors = brute_force.neighbor_sets(collect_sorted_rows(edges_df))
    expected_cores = brute_force.core_numbers(collect_sorted_rows(edges_df))
    assert collect_sorted_rows(compute_core_numbers(edges_df)) == sorted(
        (car, len(neighbors[car]), expected_cores[car]) for car in expected_cores
    )


def test_prune_trees_removes_deep_tree_in_few_iterations(frame, monkeypatch):
    rng, degree_calls = random.Random(3), []
    tree = [(car, max(0, car - rng.randint(1, 3)), 21) for car in range(1, 2_000)]
    edges_df = to_edges(frame(tree + make_chain_pairs([0, -1, -2, 0]), PAIRS_SCHEMA))
    monkeypatch.setattr(
        cores, "degrees", lambda df: degree_calls.append(df) or degrees(df)
    )
    assert collect_sorted_rows(cores.prune_trees(edges_df).select(*PAIR_KEY)) == [
        (-2, -1),
        (-2, 0),
        (-1, 0),
    ]
    assert len(degree_calls) <= 6


def test_finds_large_maximal_clique_without_its_subsets(frame):
    pairs = [(a, b, 21 + a) for a, b in combinations(range(50), 2)] + [
        (0, 99, 500),
        (1, 99, 5),
    ]
    assert collect_sorted_rows(
        find_maximal_cliques(to_edges(frame(pairs, PAIRS_SCHEMA)))
    ) == [
        (list(range(50)), 50, 21, 69),
        ([0, 1, 99], 3, 5, 500),
    ]


def test_bfs_breaks_ties_by_smallest_predecessor(frame):
    edges_df = to_edges(
        frame(
            make_chain_pairs([5, 3, 9, 8, 5])
            + make_chain_pairs([9, 1])
            + make_chain_pairs([70, 71]),
            PAIRS_SCHEMA,
        )
    )
    assert collect_sorted_rows(breadth_first_search(edges_df, 5)) == [
        (1, 3, 9),
        (3, 1, 5),
        (5, 0, None),
        (8, 1, 5),
        (9, 2, 3),
    ]
    assert collect_sorted_rows(breadth_first_search(edges_df, 6)) == []


def test_communities_have_high_modularity_and_are_deterministic(spark, data_root):
    edges_df = load_report_links(spark, str(data_root / "sf0.01"))
    actual = collect_sorted_rows(detect_communities(edges_df))
    community_by_car = {car: community for car, community, _ in actual}
    component_by_car = brute_force.smallest_connected(collect_sorted_rows(edges_df))

    assert len(actual) == len(component_by_car)
    assert (
        brute_force.modularity(collect_sorted_rows(edges_df), community_by_car) >= 0.88
    )
    for car, community in community_by_car.items():
        assert community == community_by_car[community] <= car
        assert component_by_car[community] == component_by_car[car]
    assert collect_sorted_rows(detect_communities(edges_df.repartition(5))) == actual


def test_communities_separate_fleets_connected_by_hub(frame):
    fleets = [range(start_id, start_id + 6) for start_id in range(10, 130, 10)]
    pairs = [(a, b, 21) for fleet in fleets for a, b in combinations(fleet, 2)]
    pairs += [(999, fleet[0], 21) for fleet in fleets]
    communities_df = detect_communities(to_edges(frame(pairs, PAIRS_SCHEMA))).filter(
        "car_id <> 999"
    )
    expected = [(car, fleet[0]) for fleet in fleets for car in fleet]
    assert (
        collect_sorted_rows(communities_df.select("car_id", "community_id")) == expected
    )


def generate_planted_fleets(
    seed, n_fleets, fleet_size, avg_degree, mixing_fraction
) -> list[tuple]:
    """Generate sparse, nearly triangle-free intra-fleet edges plus random edges between any two cars."""
    rng = random.Random(seed)
    n_intra_edges = n_fleets * fleet_size * avg_degree // 2
    start_ids = (fleet_size * rng.randrange(n_fleets) for _ in range(n_intra_edges))
    id_ranges = [range(start_id, start_id + fleet_size) for start_id in start_ids]
    id_ranges += [range(n_fleets * fleet_size)] * round(
        n_intra_edges * mixing_fraction / (1 - mixing_fraction)
    )
    return [(*rng.sample(id_range, 2), 21) for id_range in id_ranges]


def test_communities_recover_large_sparse_fleets(frame):
    graph_params = [
        (20, 1_000, 6, 0.09),
        (30, 300, 4, 0.1),
        (30, 200, 6, 0.1),
        (60, 50, 4, 0.12),
    ]
    graphs = [
        generate_planted_fleets(seed, *params)
        for seed, params in enumerate(graph_params)
    ]
    with ThreadPoolExecutor() as pool:
        results = pool.map(
            lambda pairs: collect_sorted_rows(
                detect_communities(to_edges(frame(pairs, PAIRS_SCHEMA)))
            ),
            graphs,
        )
    for pairs, assignments in zip(graphs, results):
        community_by_car = {car: community for car, community, _ in assignments}
        assert brute_force.modularity(pairs, community_by_car) >= 0.8
        intra_edges = [
            (a, b) for a, b, _ in pairs if community_by_car[a] == community_by_car[b]
        ]
        assert (
            brute_force.smallest_connected(intra_edges).items()
            <= community_by_car.items()
        )
