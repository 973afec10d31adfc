"""Test that approximate queries stay within their error bounds of the exact results."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from cotravel.operators import sketches
from cotravel.operators.sketches import (
    build_car_sketches,
    estimate_distinct_cars,
    find_heavy_hitters,
)
from cotravel.operators.tracks import find_similar_tracks
from cotravel.plans import estimates
from tests import brute_force
from tests.compare import collect_sorted_rows, run_sql
from tests.samples import DAY, make_edge_case_tables, write_tables


@pytest.fixture(params=["realistic", "odd"])
def data_dir(request, data_root, tmp_path):
    if request.param == "odd":
        return write_tables(tmp_path, make_edge_case_tables())
    return str(data_root / "sf0.01")


@pytest.fixture
def log(data_dir):
    return [
        row
        for row in collect_sorted_rows(run_sql(data_dir, "FROM sightings"))
        if None not in row
    ]


def test_approx_distinct_cars_within_error_bound_for_each_scope(spark, data_dir, log):
    cars_by_scope = defaultdict(list)
    for car, road, ts in log:
        for scope in (("road", road), ("day", ts // DAY), ("all", 0)):
            cars_by_scope[scope].append(car)
    actual = collect_sorted_rows(estimates.approx_distinct_cars(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(
        (*scope, len(ids)) for scope, ids in cars_by_scope.items()
    )
    for scope, scope_id, _, n_cars in actual:
        exact_count = len(set(cars_by_scope[scope, scope_id]))
        assert abs(n_cars - exact_count) <= 0.05 * exact_count


def test_merged_sketches_estimate_union_cardinality(spark):
    sightings_df = spark.range(300_000).selectExpr(
        "id % 200000 AS car_id", "id % 3 AS road_id", "id AS ts"
    )
    [(n_rows, n_cars)] = collect_sorted_rows(
        estimate_distinct_cars(build_car_sketches(sightings_df).filter("road_id < 2"))
    )
    assert n_rows == 200_000
    exact_count = len({i % 200_000 for i in range(300_000) if i % 3 < 2})
    assert n_cars == pytest.approx(exact_count, rel=0.05)


def test_approx_heavy_cars_within_error_bound(spark, data_dir, log):
    exact_counts = Counter(car for car, _, _ in log)
    max_error = len(log) / 2_000
    actual = dict(collect_sorted_rows(estimates.approx_heavy_cars(spark, data_dir)))
    assert {car for car, n in exact_counts.items() if n > 2 * max_error} <= set(actual)
    assert all(
        exact_counts[car] >= max_error and 0 <= n - exact_counts[car] <= max_error
        for car, n in actual.items()
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(
    spark, monkeypatch
):
    monkeypatch.setattr(sketches, "SKETCHES_PER_MERGE", 2)
    car_id_expr = "CASE WHEN id % 990 = 0 THEN -1 WHEN id % 2020 = 1 THEN -2 ELSE id END AS car_id"
    [(car_id, n)] = collect_sorted_rows(
        find_heavy_hitters(
            spark.range(990_000).selectExpr(car_id_expr, "1 road_id", "id ts")
        )
    )
    assert car_id == -1
    assert 1_000 <= n <= 1_495


def test_approx_gap_quantiles_within_rank_error_bound(spark, data_dir, log):
    timestamps_by_road = defaultdict(list)
    for _, road, ts in set(log):
        timestamps_by_road[road].append(ts)
    gaps_by_road = {
        road: sorted(b - a for a, b in pairwise(sorted(ts)))
        for road, ts in timestamps_by_road.items()
    }
    actual = collect_sorted_rows(estimates.approx_gap_quantiles(spark, data_dir))
    assert [row[0] for row in actual] == sorted(
        road for road, gaps in gaps_by_road.items() if gaps
    )
    for road, n_gaps, n_short, *quantiles in actual:
        gaps = gaps_by_road[road]
        assert (n_gaps, n_short) == (len(gaps), sum(gap < 60 for gap in gaps))
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [rank for rank, gap in enumerate(gaps, start=1) if gap == estimate]
            assert any(
                abs(rank - probability * n_gaps) <= 0.01 * n_gaps + 1 for rank in ranks
            )


def test_approx_companion_pairs_within_error_bound(spark, data_dir, log):
    exact_counts = brute_force.pair_counts(log)
    actual = {
        (a, b): n
        for a, b, n in collect_sorted_rows(
            estimates.approx_companion_pairs(spark, data_dir)
        )
    }
    assert {pair for pair, n in exact_counts.items() if n > 28} <= set(actual)
    assert all(
        n > 20 and 0 <= exact_counts[pair] - n <= 8 for pair, n in actual.items()
    )


def test_approx_similar_tracks_has_high_recall_and_no_false_positives(
    spark, data_dir, log
):
    tracks = defaultdict(set)
    for car, road, ts in log:
        tracks[car].add((road, ts // 600))
    eligible_cars = sorted(car for car, track in tracks.items() if len(track) >= 10)
    overlaps = (
        (a, b, len(tracks[a] & tracks[b]), len(tracks[a] | tracks[b]))
        for a, b in combinations(eligible_cars, 2)
    )
    expected = {
        (a, b, n_shared, n_shared / n_union)
        for a, b, n_shared, n_union in overlaps
        if 2 * n_shared >= n_union
    }
    actual = collect_sorted_rows(estimates.approx_similar_tracks(spark, data_dir))
    assert set(actual) <= expected
    assert len(set(actual)) == len(actual) >= 0.95 * len(expected) > 0


def test_similar_tracks_includes_identical_tracks_and_excludes_short_tracks(frame):
    sightings = [(car, road, car) for car in (1, 2, 3) for road in range(10)]
    sightings += [(car, road, car) for car in (4, 4, 5, 5) for road in range(9)]
    sightings += [(2, 77, 0), (2, 78, 0)]
    expected = [(1, 2, 10, 10 / 12), (1, 3, 10, 1.0), (2, 3, 10, 10 / 12)]
    assert collect_sorted_rows(find_similar_tracks(frame(sightings))) == expected
