"""Small logs and tables for the tests. All data is synthetic, including the malformed lines."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cotravel.sources.tables import SCHEMAS

DAY = 86_400
AUGUST_13 = 1_691_884_800
SMALLEST, LARGEST = -(2**63), 2**63 - 1
PAIRS_SCHEMA = "car_id1 BIGINT, car_id2 BIGINT, repeat_num BIGINT"

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
}

EDGE_CASE_SIGHTINGS = [
    (None, 1, AUGUST_13),
    (1, None, AUGUST_13),
    (1, 1, None),
    (None, None, None),
    *(
        (car, 9, ts)
        for car in (1, SMALLEST, LARGEST)
        for ts in (SMALLEST, -1, 0, LARGEST)
    ),
    (2, 9, LARGEST - 89),
    (2, 9, SMALLEST + 90),
    (-5, -7, -DAY - 1),
    (-5, SMALLEST, -DAY),
]

EDGE_CASE_LOG_LINES = [
    *(
        "",
        "   ",
        ",",
        ",,,",
        "1,2",
        "1,2,",
        ",2,3",
        "1,,3",
        "car,road,time",
        '"1","2","3"',
    ),
    *(
        "001,+2,0003",
        " +1 , -2 , -3 ",
        "1,2,3,extra,,",
        "1,2,3 4",
        "1 0,2,3",
        "1,\t2,3",
        "1;2;3",
    ),
    *("1,2,3.0", "1,2,1e9", "１,2,3", "1,2,3 ", "1,2,3 ", "1,2,3\U0001f697", "+,-,+-1"),
    f"1,2,{LARGEST + 1}",
    f"{SMALLEST - 1},2,3",
    "1,2," + "0" * 40 + "7",
    "x" * 20_000,
]

EDGE_CASE_PAIR_LINES = [
    *(
        "",
        "\r",
        "[1,2]",
        "1,2,30",
        "[1,2,30",
        "[1, 2, 30]",
        "[1,2,30] \r",
        "[1,2,30][2,1,30]",
    ),
    *(
        "[+1,2,30]",
        "[１,2,30]",
        "[1,2,30] ",
        "[5,5,3]",
        "[007,008,0030]\r",
        "[-3,-4,-9]",
    ),
    f"[1,2,{LARGEST + 1}]",
    f"[{SMALLEST},{LARGEST},{LARGEST}]",
]


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[sql_type])
        for name, sql_type in map(str.split, schema.split(","))
    ]
    records = [
        {name: value for (name, _), value in zip(fields, row, strict=True)}
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(fields))


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every source table as Parquet, using an empty table for any not provided."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def generate_town_sightings(
    seed: int = 1, n_days: int = 4
) -> list[tuple[int, int, int]]:
    """Generate random traffic on six busy roads and three overnight convoys on the other roads.

    The output is shuffled and has missed and duplicate sightings.
    """
    rng = random.Random(seed)
    rows = []
    for day_start in range(AUGUST_13, AUGUST_13 + n_days * DAY, DAY):
        for road in range(1, 7):
            rows += [
                (rng.randrange(60), road, day_start + rng.randrange(DAY))
                for _ in range(70)
            ]
        for group in ((1, 2, 3), (10, 11), (20, 21, 22, 23)):
            ts = day_start + DAY - rng.randrange(5_000, 6_000)
            for _ in range(26):
                road, ts = rng.randrange(7, 15), ts + rng.randrange(150, 400)
                detected_cars = [car for car in group if rng.random() < 0.93]
                rows += [(car, road, ts + rng.randrange(95)) for car in detected_cars]
    rows += rng.sample(rows, len(rows) // 30)
    rng.shuffle(rows)
    return rows


def deliveries(sightings: Iterable[tuple], seed: int = 1) -> list[tuple]:
    """Return feed rows in arrival order, some early, late, at the lateness limit or duplicated."""
    rng = random.Random(seed)
    delays = [-1, 0, 0, 5, 20, 20, 40, 40, 900, 900, 3_599, 3_600, 3_601, 2 * DAY]
    arrivals = [
        (
            (ts if ts and 0 < ts < 2**40 else AUGUST_13) + rng.choice(delays),
            car,
            road,
            ts,
        )
        for car, road, ts in sightings
        for _ in range(rng.choice([1, 1, 1, 2]))
    ]
    arrivals.sort(key=lambda row: row[0])
    ids = rng.sample(range(len(arrivals)), len(arrivals))
    return [(delivery_id, *row) for delivery_id, row in zip(ids, arrivals)]


def generate_mixed_topology_pairs(seed: int = 1) -> list[tuple[int, int, int]]:
    """Generate edges for overlapping dense clusters, a hub, a chain, a cycle and a linking path."""
    rng = random.Random(seed)
    edges = [(0, car) for car in range(1, 80, 3)]
    for first_car in range(1, 60, 7):
        cluster = range(first_car, first_car + 9)
        edges += [
            (a, b) for a in cluster for b in cluster if a < b and rng.random() < 0.7
        ]
    for cars in (
        rng.sample(range(100, 200), 30),
        [*range(200, 207), 200],
        [5, 300, 301, 40],
    ):
        edges += zip(cars, cars[1:])
    return [(a, b, rng.choice([20, 21, 21, 100, 101, 1_001, 10_001])) for a, b in edges]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build all tables with valid rows, nulls, duplicates, extreme values and malformed lines."""
    sightings = generate_town_sightings() + EDGE_CASE_SIGHTINGS
    lines = [",".join(map(str, row)) for row in sightings]
    pairs = generate_mixed_topology_pairs()
    pairs += [(b, a, n + (a % 11 == 0)) for a, b, n in pairs[5:]] + pairs[::9]
    report_lines = [
        f"[{a},{b},{n}]" + "\r" * (a % 2) for a, b, n in pairs
    ] + EDGE_CASE_PAIR_LINES
    return {
        "sightings": sightings,
        "sighting_feed": deliveries(sightings),
        "log_lines": [
            (index, ("a.csv", "A.csv", "")[index % 3], line)
            for index, line in enumerate(lines + EDGE_CASE_LOG_LINES)
        ],
        "day_lines": list(
            enumerate([f"{line};" for line in lines] + EDGE_CASE_LOG_LINES)
        ),
        "pair_lines": list(enumerate(report_lines)),
        "pair_reviews": [
            (1, 1, 2, 1, False),
            (2, 2, 1, 0, False),
            (3, 1, 50, 0, False),
            (4, 7, 7, None, True),
            (5, LARGEST, 999, 1, True),
        ],
    }
