"""Test regular route mining against hand-computed results and a brute-force reference."""

import random
from collections import defaultdict

import pytest

from cotravel.operators import regular_routes
from cotravel.operators.regular_routes import mine_maximal_routes, build_trip_paths
from tests import volume
from tests.compare import collect_sorted_rows
from tests.samples import DAY

ENCOUNTERS_SCHEMA = (
    "car_id1 BIGINT, car_id2 BIGINT, road_id BIGINT, ts1 BIGINT, ts2 BIGINT"
)
PATHS_SCHEMA = (
    "car_id1 BIGINT, car_id2 BIGINT, start_ts BIGINT, pos BIGINT, road_id BIGINT"
)


@pytest.fixture
def routes_of(frame):
    """Return a helper that mines routes from paths keyed by ``(car_id1, car_id2, start_ts)``."""

    def mine_routes(paths):
        stops = [
            (*trip, *stop)
            for trip, path in paths.items()
            for stop in enumerate(path, 1)
        ]
        return collect_sorted_rows(mine_maximal_routes(frame(stops, PATHS_SCHEMA)))

    return mine_routes


def brute_force_routes(paths):
    trips_by_route = defaultdict(set)
    for trip, path in paths.items():
        for start in range(len(path)):
            for end in range(start + 3, len(path) + 1):
                trips_by_route[bytes(path[start:end])].add(trip)
    n_days = {
        route: len({trip[2] // DAY for trip in trips})
        for route, trips in trips_by_route.items()
    }
    recurring_routes = {
        route: trips for route, trips in trips_by_route.items() if n_days[route] > 1
    }
    return sorted(
        (list(route), len(trips), len({trip[:2] for trip in trips}), n_days[route])
        for route, trips in recurring_routes.items()
        if sum(route in other for other in recurring_routes) == 1
    )


def test_paths_collapse_repeats_break_ties_by_road_and_split_on_gap(frame):
    visits = [
        (9, 0),
        (9, 0),
        (9, 10),
        (8, 20),
        (7, 20),
        (8, 30),
        (9, 1_829),
        (9, 3_629),
    ]
    paths_df = build_trip_paths(
        frame([(1, 2, road, ts + 5, ts) for road, ts in visits], ENCOUNTERS_SCHEMA)
    )
    expected = [(0, 1, 9), (0, 2, 7), (0, 3, 8), (0, 4, 9), (3_629, 1, 9)]
    assert (
        collect_sorted_rows(paths_df.select("start_ts", "pos", "road_id")) == expected
    )


def test_reports_only_maximal_routes_seen_on_multiple_days(routes_of):
    paths = {
        (1, 2, -1): [1, 2, 3, 4, 1, 2, 3, 4],
        (3, 4, 0): [9, 1, 2, 3, 4],
        (3, 4, DAY): [2, 3, 4, 8, 9],
        (5, 6, 0): [5, 6, 7, 8, 9],
        (5, 6, DAY - 1): [5, 6, 7],
    }
    assert routes_of(paths) == [([1, 2, 3, 4], 2, 2, 2)]


def test_overlapping_and_cyclic_paths_match_brute_force(routes_of):
    rng = random.Random(3)
    shared_path = rng.choices(range(3), k=90)
    paths = {}
    for i in range(40):
        start = rng.randrange(80)
        cyclic_path = [7, 8, 9] * rng.randrange(12)
        prefix = (
            shared_path[start : start + rng.randrange(35)] if i % 4 else cyclic_path
        )
        paths[i % 5, 9, i * DAY // 14] = prefix + rng.choices(range(4), k=6)
    assert routes_of(paths) == brute_force_routes(paths)


def test_long_route_takes_few_iterations_and_linear_work(routes_of, monkeypatch):
    original_fn = regular_routes._judge
    row_counts = []
    path = list(range(1_500))

    def record_row_count(segments_df, longest):
        row_counts.append(segments_df.count())
        return original_fn(segments_df, longest)

    monkeypatch.setattr(regular_routes, "_judge", record_row_count)
    assert routes_of({(1, 2, 0): path, (1, 2, 5 * DAY): path}) == [(path, 2, 1, 2)]
    assert len(row_counts) == 5 and sum(row_counts) < 10 * len(path)


def test_route_mining_limits_bytes_written_per_path_row(spark, frame, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    routes = [list(range(6 * i, 6 * i + 6)) for i in range(1_000)]
    stops = [
        (car, -car, day * DAY + car, *stop)
        for day in range(8)
        for car, route in enumerate(routes, 1)
        for stop in enumerate(route, 1)
    ]
    result_df, n_bytes = volume.measure_bytes_written(
        spark, lambda: mine_maximal_routes(frame(stops, PATHS_SCHEMA))
    )
    assert collect_sorted_rows(result_df) == [(route, 8, 1, 8) for route in routes]
    assert n_bytes / len(stops) < 150


def test_paths_continue_across_midnight_until_inactivity_gap(frame):
    timestamps = {
        2: [DAY - 1_799, DAY, DAY + 1],
        3: [DAY - 2, DAY - 1, DAY + 1_798],
        4: [DAY - 1_801, DAY - 1_800, DAY],
        5: list(range(-DAY - 5_000, DAY + 5_000, 1_700)),
    }
    encounters = [
        (1, car, n // 2, ts, ts)
        for car in timestamps
        for n, ts in enumerate(timestamps[car])
    ]
    expected = {
        (
            (car, DAY, 1, road)
            if (car, ts) == (4, DAY)
            else (car, timestamps[car][0], road + 1, road)
        )
        for _, car, road, ts, _ in encounters
    }
    assert collect_sorted_rows(
        build_trip_paths(frame(encounters, ENCOUNTERS_SCHEMA)).drop("car_id1")
    ) == sorted(expected)


def test_path_building_limits_bytes_written_per_encounter(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    columns = (
        "car_id AS car_id1",
        "car_id + 1 AS car_id2",
        "road_id",
        "ts AS ts1",
        "ts AS ts2",
    )
    encounters_df = volume.generate_commuter_pair_sightings(spark).selectExpr(*columns)
    paths_df, n_bytes = volume.measure_bytes_written(
        spark, lambda: build_trip_paths(encounters_df)
    )
    assert (
        paths_df.filter(f"pos = road_id % {volume.N_ROADS} + 1").count()
        == volume.N_SIGHTINGS
    )
    assert n_bytes / volume.N_SIGHTINGS < 120
