"""Tests for tracking moving convoys across roads."""

import random
from collections import defaultdict

from cotravel.graph import moving
from cotravel.graph.moving import compute_miss_rates, moving_convoys
from cotravel.operators import density, quality
from cotravel.operators.quality import drop_invalid_car_ids
from cotravel.plans import network
from tests import volume
from tests.compare import collect_sorted_rows, run_sql
from tests.samples import DAY, EDGE_CASE_SIGHTINGS


def drive(car: int, roads, start_ts: int = 0) -> list[tuple]:
    return [(car, road, start_ts + 300 * road + car) for road in roads]


def test_tracks_convoy_member_status_at_each_stop(frame):
    sightings = (
        drive(1, [1, 2, 3, 4, 5]) + drive(2, range(1, 9)) + drive(3, [4, 5, 7, 8])
    )
    short_trip = drive(4, [2, 3, 4])
    unread_plates = drive(0, range(1, 9))
    next_day = drive(1, [1, 2, 3, 4], DAY) + drive(2, [1, 2, 3, 4], DAY)
    noise = sightings[:3] + short_trip + unread_plates + EDGE_CASE_SIGHTINGS
    convoys_df = moving_convoys(frame(sightings + next_day + noise))

    status_history = defaultdict(list)
    for convoy, stop_no, road, _, car, seen_ts, status in collect_sorted_rows(
        convoys_df
    ):
        assert stop_no == road
        assert (seen_ts is None) == (status == "missed")
        status_history[convoy, car].append(f"{road} {status}")
    first_convoy, second_convoy = sorted({convoy for convoy, _ in status_history})
    assert status_history == {
        (first_convoy, 1): ["1 joins", "2 stays", "3 stays", "4 stays", "5 leaves"],
        (first_convoy, 2): [
            "1 joins",
            *(f"{road} stays" for road in range(2, 8)),
            "8 leaves",
        ],
        (first_convoy, 3): ["4 joins", "5 stays", "6 missed", "7 stays", "8 leaves"],
        (second_convoy, 1): ["1 joins", "2 stays", "3 stays", "4 leaves"],
        (second_convoy, 2): ["1 joins", "2 stays", "3 stays", "4 leaves"],
    }


def test_miss_rate_when_camera_misses_one_of_two_companions(frame):
    sightings = drive(1, [1, 2, 3, 4, 5]) + drive(2, [1, 2, 4, 5]) + EDGE_CASE_SIGHTINGS
    expected = [(2, 2, 0, 0.0), (3, 2, 1, 0.5), (4, 2, 0, 0.0)]
    assert (
        collect_sorted_rows(compute_miss_rates(moving_convoys(frame(sightings))))
        == expected
    )


def test_convoys_are_consistent_with_realistic_input_sightings(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    actual = collect_sorted_rows(network.moving_convoys(spark, data_dir))
    convoy_sightings = [
        (car, road, ts) for _, _, road, _, car, ts, _ in actual if ts is not None
    ]
    assert len(set(convoy_sightings)) == len(convoy_sightings)
    assert set(convoy_sightings) <= set(
        collect_sorted_rows(run_sql(data_dir, "FROM sightings"))
    )
    assert {row[-1] for row in actual} == {"joins", "stays", "missed", "leaves"}

    stops_by_convoy = defaultdict(lambda: defaultdict(set))
    for convoy, stop_no, _, _, car, _, _ in actual:
        stops_by_convoy[convoy][stop_no].add(car)
    for cars_by_stop in stops_by_convoy.values():
        assert list(cars_by_stop) == list(range(1, len(cars_by_stop) + 1))
        assert len(cars_by_stop) >= 4
        assert all(len(cars) >= 2 for cars in cars_by_stop.values())


def test_invalid_car_id_filter_uses_jump_ratio_and_is_opt_in(frame):
    jumps = [
        (car, road, day * DAY) for car in (1, 2) for day in range(12) for road in (1, 2)
    ]
    long_history = [(2, 3, 1_000 * step + 500) for step in range(1_200)]
    joint_trip = drive(1, range(10, 14), -DAY) + drive(3, range(10, 14), -DAY)
    sightings_df = frame(jumps + long_history + joint_trip)
    assert collect_sorted_rows(
        drop_invalid_car_ids(sightings_df).select("car_id").distinct()
    ) == [(2,), (3,)]
    assert (
        drop_invalid_car_ids(sightings_df, max_jump_share=1).count()
        == sightings_df.count()
    )
    assert collect_sorted_rows(
        moving_convoys(sightings_df).select("car_id").distinct()
    ) == [(1,), (3,)]


def test_detects_trips_across_midnight_and_at_window_boundary(frame):
    sightings, expected = [], set()
    for i, offset_s in enumerate(range(-800, 100, 7)):
        car = 2 * i + 1
        other_car = 2 * i + 2
        lag = (89, -89, 90)[i % 3]
        for step, road in enumerate((2, 0, 3, 1)):
            road = road + 10 * i
            ts = DAY + offset_s + 1_799 * (step - 1)
            sightings += [(car, road, ts), (other_car, road, ts + lag)]
        expected |= {(car,), (other_car,)} if abs(lag) < 90 else set()
    assert (
        set(collect_sorted_rows(moving_convoys(frame(sightings)).select("car_id")))
        == expected
    )


def test_convoy_tracking_limits_bytes_written_per_sighting(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    sightings_df = volume.generate_commuter_pair_sightings(spark)
    convoys_df, n_bytes = volume.measure_bytes_written(
        spark, lambda: moving_convoys(sightings_df)
    )
    assert convoys_df.count() == volume.N_SIGHTINGS
    assert (
        convoys_df.select("convoy_id").distinct().count()
        == volume.N_PAIRS * volume.N_DAYS
    )
    assert n_bytes / volume.N_SIGHTINGS < 650


def test_convoy_tracking_does_not_shuffle_every_leg(spark):
    sightings_df = volume.generate_commuter_pair_sightings(spark)
    convoys_df, n_bytes = volume.measure_bytes_written(
        spark, lambda: moving_convoys(sightings_df)
    )
    assert convoys_df.count() == volume.N_SIGHTINGS
    assert n_bytes / volume.N_SIGHTINGS < 260


def test_convoys_are_independent_of_density_threshold_and_task_size(frame, monkeypatch):
    rng, sightings = random.Random(5), []
    for car in range(1, 61):
        start_ts = car % 12 * 20_000 + rng.randrange(100)
        roads = [road for road in range(5 + car % 12) if rng.random() < 0.8]
        sightings += drive(car, roads, start_ts) * (1 + car % 2)
    expected = collect_sorted_rows(moving_convoys(frame(sightings)))
    assert len({row[0] for row in expected}) >= 10

    monkeypatch.setattr(density, "DENSE_ROWS", 3)
    monkeypatch.setattr(moving, "SIGHTINGS_PER_TASK", 40)
    assert collect_sorted_rows(moving_convoys(frame(sightings))) == expected


def test_detects_trips_with_any_number_of_dense_roads(frame):
    sightings = []
    for day, dense_roads in enumerate([[], [2], [1, 2, 4], [1, 2, 3, 4]]):
        sightings += drive(1, range(1, 5), day * DAY) + drive(2, range(1, 5), day * DAY)
        dense_stops = drive(0, dense_roads, day * DAY)
        sightings += [
            (100 * road + n, road, ts) for _, road, ts in dense_stops for n in range(40)
        ]
    stop_counts_df = (
        moving_convoys(frame(sightings)).groupBy("convoy_id", "car_id").count()
    )
    assert collect_sorted_rows(stop_counts_df) == [
        (convoy, car, 4) for convoy in range(1, 5) for car in (1, 2)
    ]


def test_drop_invalid_car_ids_uses_single_shuffle(spark):
    sightings_df = volume.generate_commuter_pair_sightings(spark)
    valid_df, n_bytes = volume.measure_bytes_written(
        spark, lambda: drop_invalid_car_ids(sightings_df)
    )
    assert valid_df.count() == volume.N_SIGHTINGS
    assert n_bytes / volume.N_SIGHTINGS < 45


def test_grouping_valid_cars_needs_no_extra_shuffle(spark):
    sightings_df = volume.generate_commuter_pair_sightings(spark)
    car_roads_df = (
        drop_invalid_car_ids(sightings_df).select("car_id", "road_id").distinct()
    )
    assert len(car_roads_df.collect()) == 2 * volume.N_PAIRS * volume.N_ROADS
    assert (
        "Exchange hashpartitioning"
        not in car_roads_df._jdf.queryExecution().executedPlan().toString()
    )


def test_skewed_shared_id_is_dropped_before_partitioning_by_car(spark, monkeypatch):
    original_stored_by_car = quality.stored_by_car
    captured_dfs = []
    monkeypatch.setattr(
        quality,
        "stored_by_car",
        lambda df: captured_dfs.append(df) or original_stored_by_car(df),
    )
    ts_expr = "id * (1 + id % 2 * 99) AS ts"
    sightings_df = spark.range(60_000).selectExpr(
        "1 + id % 2 AS car_id", "id % 7 AS road_id", ts_expr
    )
    assert collect_sorted_rows(
        drop_invalid_car_ids(sightings_df).groupBy("car_id").count()
    ) == [(2, 30_000)]
    assert collect_sorted_rows(captured_dfs[0].select("car_id").distinct()) == [(2,)]
