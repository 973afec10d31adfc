"""Tests for encounter detection and companion pair search in sparse and dense traffic."""

import random
from collections import Counter, defaultdict

import pytest

from cotravel.operators import density, encounters
from cotravel.operators.calibration import pruning_loss
from cotravel.operators.companions import find_constant_companions
from cotravel.operators.encounters import (
    find_all_encounters,
    count_pairs,
    find_pair_encounters,
)
from cotravel.operators.pairs import (
    find_companion_encounters,
    companion_pairs,
    estimate_companion_pairs,
)
from cotravel.operators.pruning import prune
from cotravel.operators.sightings import deduplicate_with_counts
from cotravel.operators.views import register_views
from tests import brute_force
from tests.compare import collect_sorted_rows
from tests.samples import (
    DAY,
    EDGE_CASE_SIGHTINGS,
    PAIRS_SCHEMA,
    generate_town_sightings,
)

BAND_BOUNDARY_SIGHTINGS = [
    *((1, 1, 1000), (2, 1, 1089), (3, 1, 1090), (4, 2, 1000)),
    *((5, 3, 2000), (5, 3, 2000), (5, 3, 2010), (6, 3, 2020)),
]


def generate_rush_hour_sightings(seed: int) -> list[tuple]:
    """Generate two dense roads and a sparse one, with followers, stationary cars and duplicate rows."""
    rng = random.Random(seed)

    def sample_road_and_ts() -> tuple[int, int]:
        return rng.choice([1, 1, 1, 2, 2, 3]), rng.randrange(-2_000, 6_000)

    sightings = [(1_000 + car, *sample_road_and_ts()) for car in range(500)] + [
        (0, *sample_road_and_ts()) for _ in range(150)
    ]
    for car in range(1, 80, 2):
        for _ in range(rng.choice([1, 2, 4, 8, 20])):
            road, ts = sample_road_and_ts()
            for member in (car, car + 1):
                n_reads = rng.choice([1, 1, 1, 1, 1, 1, 2, 2, 5])
                sightings += [
                    (member, road, ts + rng.choice([0, 1, 88, 176]))
                    for _ in range(n_reads)
                ]
    return sightings + [(99, 1, 500)] * 21 + [(98, 1, 3_000)] * 20 + EDGE_CASE_SIGHTINGS


def generate_slot_boundary_sightings(seed: int) -> list[tuple]:
    """Generate thousands of pairs, one per road, with random timestamps spanning slot boundaries."""
    rng = random.Random(seed)
    return [
        (car, road, rng.randrange(300))
        for road in range(10_000, 14_000)
        for car in (2 * road, 2 * road + 1)
        for _ in range(rng.choice([1, 1, 2, 3, 4, 9]))
    ]


def generate_commuter_sightings(seed: int) -> list[tuple]:
    """Generate 60 cars in 40 short traffic bursts. In some bursts, each even ID is followed by ID + 1."""
    rng, sightings = random.Random(seed), []
    for car in range(0, 60, 2):
        for burst in range(40):
            ts, other_ts = (burst * 50_000 + rng.randrange(600) for _ in range(2))
            follower_ts = (
                ts + rng.choice([-90, -89, 0, 89, 90]) if burst < car else other_ts
            )
            sightings += [(car, 17, ts), (car + 1, 17, follower_ts)]
    return sightings + rng.sample(sightings, 40)


def test_window_is_exclusive_and_duplicates_multiply_counts(frame):
    assert collect_sorted_rows(companion_pairs(frame(BAND_BOUNDARY_SIGHTINGS), 0)) == [
        (1, 2, 1),
        (2, 3, 1),
        (5, 6, 3),
    ]


def test_threshold_is_exclusive(frame):
    assert collect_sorted_rows(companion_pairs(frame(BAND_BOUNDARY_SIGHTINGS), 2)) == [
        (5, 6, 3)
    ]
    assert collect_sorted_rows(companion_pairs(frame(BAND_BOUNDARY_SIGHTINGS), 3)) == []


@pytest.mark.parametrize("window_s", [1, 2, 90])
def test_encounters_are_counted_exactly_once_at_every_slot_offset(frame, window_s):
    starts = range(-4 * window_s - 1, 4 * window_s + 1)
    offsets = {1: 0, 2: window_s - 1, 3: 1 - window_s, 4: window_s, 5: -window_s}
    sightings = [
        (car, start, start + offset)
        for start in starts
        for car, offset in offsets.items()
    ]
    counts_df = count_pairs(
        find_all_encounters(deduplicate_with_counts(frame(sightings)), window_s)
    )
    assert collect_sorted_rows(counts_df) == brute_force.companions(
        sightings, 0, window_s
    )


@pytest.mark.parametrize(
    ("seed", "threshold"), [(1, 20), (2, 20), (3, 10), (4, 4), (5, 0)]
)
def test_companion_pairs_match_brute_force_in_dense_traffic(frame, seed, threshold):
    sightings = generate_rush_hour_sightings(seed)
    assert collect_sorted_rows(
        companion_pairs(frame(sightings), threshold)
    ) == brute_force.companions(sightings, threshold)


@pytest.mark.parametrize("threshold", [20, 3])
def test_commuter_pairs_match_brute_force_when_slots_are_split(
    frame, monkeypatch, threshold
):
    monkeypatch.setattr(density, "DENSE_ROWS", 8)
    monkeypatch.setattr(encounters, "ROWS_PER_PART", 12)
    sightings = generate_commuter_sightings(threshold)
    assert collect_sorted_rows(
        companion_pairs(frame(sightings), threshold)
    ) == brute_force.companions(sightings, threshold)


def test_finds_all_companion_encounters_in_dense_traffic(frame):
    sightings = generate_rush_hour_sightings(6)
    pairs_df = frame(brute_force.companions(sightings, 20), PAIRS_SCHEMA).drop(
        "repeat_num"
    )
    expected_df = find_all_encounters(deduplicate_with_counts(frame(sightings))).join(
        pairs_df, pairs_df.columns
    )
    actual_df = (
        find_companion_encounters(frame(sightings), 20)
        .groupBy(*expected_df.columns[:-1])
        .sum("weight")
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("max_error", [1, 3, 8])
def test_estimates_stay_within_error_bound(frame, monkeypatch, max_error):
    monkeypatch.setattr(density, "DENSE_ROWS", 0)
    sightings = (
        generate_rush_hour_sightings(max_error)
        + generate_slot_boundary_sightings(max_error)
        + generate_commuter_sightings(max_error)
    )
    exact_counts = brute_force.pair_counts(sightings)
    actual = collect_sorted_rows(
        estimate_companion_pairs(frame(sightings), max_error, threshold=0)
    )
    estimated_counts = Counter({(a, b): n for a, b, n in actual})
    assert estimated_counts < exact_counts
    assert max((exact_counts - estimated_counts).values()) <= max_error


def test_unrelated_dense_traffic_does_not_affect_estimates(frame):
    sightings = [(car, 1, hour * 3_600) for hour in range(30) for car in (1, 2)]
    sightings += [
        (100 * slot + car, 1, slot * 3_600) for slot in range(1, 6) for car in range(40)
    ]
    dense_traffic = [(car, 2, 0) for car in range(1_000, 1_400)]
    [(_, _, estimate)] = baseline = collect_sorted_rows(
        estimate_companion_pairs(frame(sightings), 8)
    )
    assert 22 <= estimate < 30
    assert (
        collect_sorted_rows(
            estimate_companion_pairs(frame(sightings + dense_traffic), 8)
        )
        == baseline
    )


def test_finds_encounters_for_requested_pairs(frame):
    sightings = generate_town_sightings()
    requested_pairs_df = frame(
        [(1, 2), (10, 11), (1, 777)], "car_id1 BIGINT, car_id2 BIGINT"
    )
    exact_counts = brute_force.pair_counts(sightings)
    counts_df = count_pairs(
        find_pair_encounters(
            requested_pairs_df, deduplicate_with_counts(frame(sightings))
        )
    )
    assert collect_sorted_rows(counts_df) == [
        (1, 2, exact_counts[1, 2]),
        (10, 11, exact_counts[10, 11]),
    ]


def test_constant_companions_match_brute_force(frame):
    sightings = generate_rush_hour_sightings(10)
    tracks = defaultdict(set)
    for car, road, ts in (row for row in sightings if None not in row):
        tracks[car].add((road, ts))

    def count_matches(track, other_track):
        return sum(
            any(
                road == other_road and abs(ts - other_ts) < 90
                for other_road, other_ts in other_track
            )
            for road, ts in track
        )

    expected = [
        (car, other_car, len(track), n, n / len(track))
        for car, track in sorted(tracks.items())
        for other_car, other_track in sorted(tracks.items())
        if car != other_car
        and len(track) >= 10
        and 5 * (n := count_matches(track, other_track)) >= 4 * len(track)
    ]
    assert len(expected) > 5
    assert collect_sorted_rows(find_constant_companions(frame(sightings))) == expected


@pytest.mark.parametrize(("own_s", "companion_s"), [(0, -89), (359, 448), (100, 100)])
def test_constant_companions_match_across_dense_slot_boundaries(
    frame, own_s, companion_s
):
    starts = range(-5 * DAY, 5 * DAY, DAY)
    sightings = [(1, 7, start + own_s) for start in starts]
    sightings += [(2, 7, start + companion_s) for start in starts]
    sightings += [
        (start + car, 7, start + 180) for start in starts for car in range(100, 140)
    ]
    assert collect_sorted_rows(find_constant_companions(frame(sightings))) == [
        (1, 2, 10, 10, 1.0),
        (2, 1, 10, 10, 1.0),
    ]


def test_constant_companions_ignore_nulls_and_duplicates(frame):
    sightings = [
        (car, 7, day * DAY)
        for car, n_days in ((11, 10), (12, 8))
        for day in range(n_days)
    ]
    sightings += [(12, 7, 0)] * 50 + [(12, None, 0), (12, 7, None)]
    sightings += [(None, 7, day * DAY) for day in range(10)]
    assert collect_sorted_rows(
        find_constant_companions(frame(sightings + EDGE_CASE_SIGHTINGS))
    ) == [(11, 12, 10, 8, 0.8)]
    assert collect_sorted_rows(find_constant_companions(frame([]))) == []


def test_prune_filters_roads_before_cars_and_pairs_span_midnight(frame):
    first_day = [
        (3, 1, 100),
        (4, 1, 200),
        (5, 1, 300),
        (6, 1, 400),
        (3, 2, 500),
        (1, 2, 600),
    ]
    first_day += [(2, 2, 900), (1, 3, 86_390)]
    second_day = [(7, 2, 90_000), (8, 2, 91_000), (2, 3, 86_410), (2, 3, 95_000)]
    pruned_df = prune(frame(first_day + second_day), n_roads=1, min_daily=2)
    assert collect_sorted_rows(pruned_df) == [
        (1, 2, 600, 0),
        (1, 3, 86_390, 0),
        (2, 3, 86_410, 1),
        (2, 3, 95_000, 1),
    ]
    assert collect_sorted_rows(companion_pairs(pruned_df, 0)) == [(1, 2, 1)]


def test_counts_all_duplicates_at_dense_slot_boundaries(frame):
    sightings = [(car, 7, 180) for car in range(100, 140)] + [(None, 7, -1)] * 30
    sightings += (
        [(1, 7, -1)] * 7 + [(2, 7, 0)] * 3 + [(3, 7, 359)] * 2 + [(4, 7, 448)] * 11
    )
    sightings += [(5, 7, 449)] * 2
    expected = [(1, 2, 21), (3, 4, 22), (4, 5, 22)]
    assert collect_sorted_rows(companion_pairs(frame(sightings))) == expected
    assert (
        collect_sorted_rows(count_pairs(find_companion_encounters(frame(sightings))))
        == expected
    )


def test_pruning_loss_matches_recount_after_each_step(frame):
    sightings = generate_rush_hour_sightings(7)
    road_pruned_counts, car_pruned_counts = map(
        brute_force.pair_counts, brute_force.pruning_steps(sightings, 1, 8)
    )
    unpruned_pairs = brute_force.companions(sightings, 10)
    expected = [
        (a, b, n, road_pruned_counts[a, b], car_pruned_counts[a, b])
        for a, b, n in unpruned_pairs
    ]
    actual = collect_sorted_rows(
        pruning_loss(frame(sightings), threshold=10, n_roads=1, min_daily=8)
    )
    assert [row[:-1] for row in actual] == expected
    assert {row[-1] for row in actual} == {"lost_by_roads", "lost_by_cars", "kept"}


def test_registered_views_support_ad_hoc_sql(spark, frame):
    register_views(frame(BAND_BOUNDARY_SIGHTINGS), threshold=2)
    counts_df = spark.sql(
        "SELECT car_id1, car_id2, count(*) FROM encounters GROUP BY ALL HAVING count(*) > 2"
    )
    assert (
        collect_sorted_rows(counts_df)
        == collect_sorted_rows(spark.table("pairs"))
        == [(5, 6, 3), (6, 5, 3)]
    )
    assert collect_sorted_rows(
        spark.sql("SELECT * FROM sightings WHERE car_id = 1")
    ) == [(1, 1, 1000)]


@pytest.mark.parametrize("threshold", ["20", "0 OR true", 2.5, True, None])
def test_register_views_rejects_non_integer_threshold(frame, threshold):
    with pytest.raises(TypeError, match="integer"):
        register_views(frame(BAND_BOUNDARY_SIGHTINGS), threshold)
