"""Tests for sessionization, baskets, frequent itemset mining and association rules."""

import random

import pytest

from cotravel.operators import groups
from cotravel.operators.rules import mine_association_rules, predict_missing_members
from cotravel.operators.sessions import basket_members, build_road_sessions
from tests import brute_force
from tests.compare import collect_sorted_rows

LOG = [
    *((1, 1, 1000), (1, 1, 1000), (2, 1, 1059), (3, 1, 1118)),
    (4, 1, 1178),
    *((5, 1, 1300), (5, 1, 1310)),
    *((2, 1, 1400), (1, 1, 1410), (2, 1, 1420)),
    *((1, 1, 1600), (2, 1, 1610)),
    *((7, 2, 1000), (7, 2, 1000), (8, 2, 2000)),
]


@pytest.fixture
def members(frame):
    def make_members_df(baskets):
        rows = [
            (1, start_ts, car)
            for start_ts, basket in enumerate(baskets)
            for car in basket
        ]
        return frame(rows, "road_id BIGINT, start_ts BIGINT, car_id BIGINT")

    return make_members_df


def generate_mixed_baskets(seed: int) -> list[set[int]]:
    """Generate baskets, some very large, with overlapping groups and one very frequent car."""
    rng = random.Random(seed)
    baskets = []
    for index in range(90):
        first_car = rng.choice([1, 4, 10, 10, 20, 26, 32])
        basket = {
            car for car in (0, *range(first_car, first_car + 6)) if rng.random() < 0.7
        }
        noise_cars = range(
            100 * index + 100, 100 * index + 101 + groups.LARGE_BASKET_SIZE
        )
        baskets.append(basket | set(noise_cars) if rng.random() < 0.4 else basket)
    return baskets


def as_dict(itemsets_df) -> dict[tuple, int]:
    rows = collect_sorted_rows(itemsets_df.select("cars", "freq"))
    freq_by_itemset = {tuple(cars): freq for cars, freq in rows}
    assert len(freq_by_itemset) == len(rows)
    return freq_by_itemset


def test_sessions_split_at_60_second_gap_but_not_59(frame):
    assert collect_sorted_rows(build_road_sessions(frame(LOG))) == [
        (1, 1, 1000, 1118, 3, 3),
        (1, 2, 1178, 1178, 1, 1),
        (1, 3, 1300, 1310, 2, 1),
        (1, 4, 1400, 1420, 3, 2),
        (1, 5, 1600, 1610, 2, 2),
        (2, 1, 1000, 1000, 1, 1),
        (2, 2, 2000, 2000, 1, 1),
    ]


def test_basket_requires_two_distinct_sightings_but_only_one_car(frame):
    members_df = basket_members(frame(LOG)).select("start_ts", "car_id", "is_closed")
    closed_members = [(1000, 1), (1000, 2), (1000, 3), (1300, 5), (1400, 1), (1400, 2)]
    open_members = [(1600, 1), (1600, 2)]
    assert collect_sorted_rows(members_df) == [
        (*member, member in closed_members) for member in closed_members + open_members
    ]


@pytest.mark.parametrize(("closed_only", "freq"), [(False, 3), (True, 2)])
def test_closed_only_excludes_last_session_per_road(frame, closed_only, freq):
    baskets = basket_members(frame(LOG), closed_only=closed_only)
    assert as_dict(groups.mine_groups_by_support(baskets, 0.5)) == {
        (1,): freq,
        (2,): freq,
        (1, 2): freq,
    }
    assert collect_sorted_rows(groups.find_frequent_cars(baskets, 3)) == (
        [] if closed_only else [(1, 3), (2, 3)]
    )


def test_support_threshold_uses_all_baskets_and_double_precision(members):
    baskets = [{1}] * 7 + [{2}] * 8 + [{car} for car in range(100, 185)]
    assert 0.07 * len(baskets) > 7
    assert as_dict(groups.mine_groups_by_support(members(baskets), 0.07)) == {(2,): 8}


@pytest.mark.parametrize(("seed", "min_count"), [(1, 5), (2, 3)])
def test_mining_by_support_and_by_count_matches_brute_force(members, seed, min_count):
    baskets = [basket for basket in generate_mixed_baskets(seed) if basket]
    expected = brute_force.frequent_sets(baskets, min_count)
    min_support = (min_count - 0.5) / len(baskets)
    assert (
        as_dict(groups.mine_groups_by_support(members(baskets), min_support))
        == expected
    )
    assert as_dict(groups.mine_groups_by_count(members(baskets), min_count)) == expected


@pytest.mark.parametrize(("seed", "min_count"), [(3, 5), (4, 2)])
def test_maximal_groups_are_frequent_itemsets_without_frequent_supersets(
    members, seed, min_count
):
    frequent_itemsets = brute_force.frequent_sets(
        generate_mixed_baskets(seed), min_count
    )
    expected = {
        cars: freq
        for cars, freq in frequent_itemsets.items()
        if len(cars) >= 2
        and not any(set(cars) < set(other) for other in frequent_itemsets)
    }
    assert (
        as_dict(
            groups.mine_maximal_groups(members(generate_mixed_baskets(seed)), min_count)
        )
        == expected
    )


def test_mines_large_maximal_groups_without_enumerating_subsets(members):
    fleet = tuple(range(60))
    baskets = [(*fleet, 70)] * 5 + [(*fleet, 71)] * 5 + [(70,), (71,)] * 9
    assert as_dict(groups.mine_maximal_groups(members(baskets))) == {
        (*fleet, 70): 5,
        (*fleet, 71): 5,
    }


def test_rule_confidence_threshold_is_inclusive(members):
    baskets = [{1, 2}] * 8 + [{1}] * 2 + [{2}] * 3 + [{9}] * 9
    assert collect_sorted_rows(mine_association_rules(members(baskets))) == [
        ([1], 2, 8, 0.8, 1.6)
    ]


def test_missing_members_are_predicted_from_earlier_baskets_only(members):
    train_baskets = [{1, 2, 3}] * 5 + [{1}] * 5 + [{2}] * 5
    test_baskets = [{1, 2}, {1}, {1, 2, 3}, {7}] + [{7, 8}] * 9
    assert collect_sorted_rows(
        predict_missing_members(
            members(train_baskets + test_baskets), len(train_baskets)
        )
    ) == [(1, 15, 3, 1.0)]
