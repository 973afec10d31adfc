"""Tests against hand-computed results for one synthetic night from Sunday to Monday.

The log covers boundary values: 89 and 90 seconds for encounters, 59 and 60 for sessions, 1799 and
1800 for trips, 9 and 10 daily rows for pruning, midnight, the start of the week, and ties.
"""

from concurrent.futures import ThreadPoolExecutor
from itertools import count

import pytest

from cotravel.operators.companions import find_pairs_by_pass, find_top_companions
from cotravel.operators.quality import find_shared_id_suspects
from cotravel.operators.routes import compute_travel_times
from cotravel.operators.traffic import find_inactive_periods
from cotravel.plans import named_queries
from cotravel.scratch import scratch_scope
from tests.compare import collect_sorted_rows
from tests.samples import AUGUST_13, DAY, write_tables

MONDAY = AUGUST_13 + DAY
WEEK = 2_798

REPORT = ["[1,2,100]", "[2,1,100]", "[3,2,100]", "[3,4,100]", "[1,3,101]", "[5,6,20]"]
REPORT += ["[7,8,1001]", "[4,7,21]"]

EXPECTED = {
    "pair_profiles": [
        (1, 2, 32, 3, 2, 2, MONDAY - 6_030, MONDAY + 14_969, 31, 1, 60.0),
        (3, 4, 100, 1, 1, 1, MONDAY + 30_000, MONDAY + 30_009, 45, 45, 0.0),
    ],
    "joint_trips": [
        (1, 2, MONDAY - 6_030, 1, MONDAY + 1_769, 1, 12, 3),
        (1, 2, MONDAY + 3_569, 1, MONDAY + 14_969, 2, 20, 2),
    ],
    "weekly_pair_changes": [
        (1, 2, WEEK, 21, 11, "new"),
        (1, 2, WEEK + 1, 0, 21, "ended"),
        (3, 4, WEEK, 100, 0, "new"),
        (3, 4, WEEK + 1, 0, 100, "ended"),
    ],
    "companion_hotspots": [
        *(
            (1, hour, n, 1, 1.0)
            for hour, n in {0: 2, 1: 3, 2: 3, 3: 3, 22: 3, 23: 2}.items()
        ),
        *(
            (2, hour, n, 1, 1.0)
            for hour, n in {1: 3, 2: 3, 3: 3, 4: 1, 22: 2, 23: 3}.items()
        ),
        (3, 23, 1, 1, 1.0),
        (4, 8, 100, 1, 100 / 102),
    ],
    "pair_chance_lift": [
        (1, 2, 32, 273 * 179 / DAY, 32 * DAY / (273 * 179)),
        (3, 4, 100, 100 * 179 / DAY, DAY / 179),
    ],
    "pruning_loss": [
        (1, 2, 32, 32, 32, "kept"),
        (3, 4, 100, 100, 100, "kept"),
        (6, 7, 90, 90, 0, "lost_by_cars"),
        (8, 9, 21, 0, 0, "lost_by_roads"),
    ],
    "pair_parameter_sweep": [
        *((30, 20, 1, 2, 100), (60, 20, 1, 2, 100), (90, 20, 2, 4, 100)),
        *(
            (window_s, threshold, 0, 0, None)
            for window_s in (30, 60, 90)
            for threshold in (100, 1_000, 10_000)
        ),
    ],
    "method_agreement": [
        (1, 2, 32, 11, "both"),
        (3, 4, 100, 1, "pairs"),
        (10, 11, 10, 5, "baskets"),
    ],
    "top_companions_per_car": [
        *(
            (1, 1, 2, 32, True),
            (2, 1, 1, 32, True),
            (10, 1, 11, 10, True),
            (11, 1, 10, 10, True),
        ),
        *(
            (3, 1, 4, 100, True),
            (3, 2, 7, 1, True),
            (4, 1, 3, 100, True),
            (4, 2, 7, 1, True),
        ),
        *((7, 1, 3, 1, True), (7, 2, 4, 1, True)),
    ],
    "companion_pairs_by_pass": [(1, 2, 32, 3)],
    "convoy_passages": [
        (
            repeat_num,
            convoy_id,
            road,
            MONDAY + offset_s,
            MONDAY + offset_s + duration_s,
            2,
            leader,
        )
        for repeat_num, convoy_id, road, offset_s, duration_s, leader in [
            *((32, 1, 1 + step % 2, 600 * step - 6_030, 20, 1) for step in range(10)),
            *(
                (32, 1, 3, -30, 89, 1),
                (32, 1, 1, 1_769, 59, 2),
                (100, 3, 4, 30_000, 9, 3),
            ),
            *((32, 1, 1 + step % 2, 600 * step + 3_569, 60, 1) for step in range(20)),
        ]
    ],
    "convoy_cohesion": [
        *((20, 5, 2, 1, 1, 1.0), (21, 4, 2, 1, 1, 1.0), (100, 1, 4, 3, 4, 4 / 6)),
        *((101, 1, 2, 1, 1, 1.0), (1_001, 7, 2, 1, 1, 1.0)),
    ],
    "convoy_hierarchy": [
        (20, 1, 6, 6, None),
        (100, 1, 2, 1, 1),
        (100, 7, 2, 1, 1),
        (1_000, 7, 2, 1, 7),
    ],
}


def make_overnight_sightings() -> list[tuple]:
    def make_pair_sightings(car, road, offset_s, lag_s):
        return [
            (car, road, MONDAY + offset_s),
            (car + 1, road, MONDAY + offset_s + lag_s),
        ]

    def make_stationary_sightings(car, road, offset_s, n_reads):
        return [(car, road, MONDAY + offset_s + second) for second in range(n_reads)]

    noise_car_ids = count(1_000)
    timestamps = range(MONDAY - DAY, MONDAY + DAY, 1_800)
    rows = [
        (next(noise_car_ids), road, ts) for road in range(101, 107) for ts in timestamps
    ]
    for step in range(10):
        rows += make_pair_sightings(1, 1 + step % 2, 600 * step - 6_030, lag_s=20)
        rows += make_pair_sightings(10, 6, 600 * step + 50_000, lag_s=59 + step % 2)
    rows += (
        make_pair_sightings(1, 3, -30, lag_s=89)
        + make_pair_sightings(1, 1, 1_828, lag_s=-59)
        + make_pair_sightings(1, 3, 20_000, 90)
    )
    for step in range(20):
        rows += make_pair_sightings(1, 1 + step % 2, 600 * step + 3_569, lag_s=60)
    rows += (
        make_stationary_sightings(3, 4, 30_000, 10)
        + make_stationary_sightings(4, 4, 30_000, 10)
        + make_stationary_sightings(7, 4, 29_911, 1)
    )
    rows += make_stationary_sightings(6, 5, 40_000, 9) + make_stationary_sightings(
        7, 5, 40_000, 10
    )
    return (
        rows
        + make_stationary_sightings(8, 101, 500, 3)
        + make_stationary_sightings(9, 101, 500, 7)
    )


@pytest.fixture(scope="module")
def results(session, tmp_path_factory):
    tables = {
        "sightings": make_overnight_sightings(),
        "pair_lines": list(enumerate(REPORT)),
    }
    data_dir = write_tables(tmp_path_factory.mktemp("night"), tables)

    def run_query(name):
        with scratch_scope(session):
            return collect_sorted_rows(named_queries()[name](session, data_dir))

    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {name: pool.submit(run_query, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(results, name):
    expected = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in sorted(EXPECTED[name])
    ]
    assert results[name].result() == expected


def test_top_companion_breaks_ties_by_lowest_id_and_need_not_be_mutual(frame):
    sightings_df = frame([(3, 1, 0), (3, 1, 1), (4, 1, 0), (4, 1, 1), (7, 1, -89)])
    expected = [(3, 1, 4, 4, True), (4, 1, 3, 4, True), (7, 1, 3, 1, False)]
    assert collect_sorted_rows(find_top_companions(sightings_df, n=1)) == expected


def test_60_second_gap_starts_new_pass(frame):
    sightings_df = frame(
        [(1, 1, 0), (1, 1, 59), (2, 1, 30), (1, 2, 500), (1, 2, 560), (2, 2, 530)]
    )
    assert collect_sorted_rows(find_pairs_by_pass(sightings_df, threshold=0)) == [
        (1, 2, 3, 2)
    ]


def test_inactive_periods_last_at_least_four_hours_and_are_clipped_to_range(frame):
    sightings_df = frame(
        [(1, 1, 14_400), (2, 1, 28_799), (1, 2, -1), (1, 2, 35_601), (1, 3, 50_000)]
    )
    expected = [
        (1, 0, 14_400, 14_400),
        (1, 28_799, 50_000, 21_201),
        (2, 0, 35_601, 35_601),
    ]
    assert (
        collect_sorted_rows(find_inactive_periods(sightings_df, 0, 50_000)) == expected
    )


def test_flags_road_changes_under_30_seconds_including_across_midnight(frame):
    rows = [
        (1, 1, DAY - 1),
        (1, 2, DAY + 28),
        (1, 2, DAY + 28),
        (2, 1, 0),
        (2, 2, 30),
        (2, 2, 31),
    ]
    rows += [(3, 1, 100), (3, 2, 100), (3, 1, 110)]
    assert collect_sorted_rows(find_shared_id_suspects(frame(rows))) == [
        (1, 2, 2, 1, DAY - 1),
        (3, 3, 2, 2, 100),
    ]


def test_travel_times_use_only_legs_within_same_trip(frame):
    rows = [(1, 1, DAY - 50), (1, 2, DAY + 50), (2, 1, 0), (2, 1, 10), (2, 2, 211)]
    rows += [(3, 1, 0), (3, 3, 1_499), (3, 4, 2_999)]
    assert collect_sorted_rows(compute_travel_times(frame(rows))) == [
        (1, 2, 2, 150.5, 2 / 3),
        (1, 3, 1, 1_499, 1 / 3),
    ]
