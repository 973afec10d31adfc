"""Brute-force Python reference implementations used to validate the operators."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations

import numpy as np


def pair_counts(sightings: Iterable[tuple], window_s: int = 90) -> Counter:
    by_road = defaultdict(list)
    for car, road, ts in sightings:
        if None not in (car, road, ts):
            by_road[road].append((car, ts))
    return Counter(
        (car, other_car)
        for road_sightings in by_road.values()
        for (car, ts), (other_car, other_ts) in combinations(sorted(road_sightings), 2)
        if car != other_car and abs(ts - other_ts) < window_s
    )


def companions(
    sightings: Iterable[tuple], threshold: int, window_s: int = 90
) -> list[tuple]:
    counts = pair_counts(sightings, window_s)
    return sorted((*pair, n) for pair, n in counts.items() if n > threshold)


def pruning_steps(
    sightings: Iterable[tuple], n_roads: int, min_daily: int
) -> tuple[list, list]:
    """Return the rows left after each daily filter: busiest roads, then infrequent cars."""
    by_day = defaultdict(list)
    after_road_filter = []
    after_car_filter = []
    for row in sightings:
        if None not in row:
            by_day[row[2] // 86_400].append(row)
    for day_rows in by_day.values():
        road_counts = Counter(road for _, road, _ in day_rows)
        busiest_roads = sorted(
            road_counts, key=lambda road: (-road_counts[road], road)
        )[:n_roads]
        remaining_rows = [row for row in day_rows if row[1] not in busiest_roads]
        car_counts = Counter(car for car, _, _ in remaining_rows)
        after_road_filter += remaining_rows
        after_car_filter += [
            row for row in remaining_rows if car_counts[row[0]] >= min_daily
        ]
    return after_road_filter, after_car_filter


def frequent_sets(baskets: Iterable[Iterable[int]], min_count: int) -> dict[tuple, int]:
    baskets = [sorted(basket) for basket in baskets]
    support = Counter(car for basket in baskets for car in basket)
    counts = Counter()
    for basket in baskets:
        frequent_cars = [car for car in basket if support[car] >= min_count]
        for size in range(1, len(frequent_cars) + 1):
            counts.update(combinations(frequent_cars, size))
    return {itemset: n for itemset, n in counts.items() if n >= min_count}


def neighbor_sets(edges: Iterable[tuple]) -> dict[int, set[int]]:
    adjacency = defaultdict(set)
    for a, b, *_ in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return dict(adjacency)


def smallest_connected(edges: Iterable[tuple]) -> dict[int, int]:
    adjacency, labels = neighbor_sets(edges), {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = root
                stack += adjacency[node]
    return labels


def core_numbers(edges: Iterable[tuple]) -> dict[int, int]:
    adjacency, cores, k = neighbor_sets(edges), {}, 0
    while adjacency:
        node = min(adjacency, key=lambda node: len(adjacency[node]))
        cores[node] = k = max(k, len(adjacency[node]))
        for neighbor in adjacency.pop(node):
            adjacency[neighbor].remove(node)
    return cores


def modularity(edges: Iterable[tuple], communities: dict[int, int]) -> float:
    adjacency = neighbor_sets(edges)
    community_pairs = [
        (communities[a], communities[b]) for a in adjacency for b in adjacency[a]
    ]
    volumes = Counter(src for src, _ in community_pairs)
    intra_fraction = sum(src == dst for src, dst in community_pairs) / len(
        community_pairs
    )
    return intra_fraction - sum(
        (volume / len(community_pairs)) ** 2 for volume in volumes.values()
    )


def area_under_roc(positives: Sequence[float], negatives: Sequence[float]) -> float:
    """Return the probability that a positive scores above a negative, counting ties as half."""
    sorted_neg = np.sort(negatives)
    ranks = np.searchsorted(sorted_neg, positives) + np.searchsorted(
        sorted_neg, positives, "right"
    )
    return ranks.mean() / (2 * len(negatives))
