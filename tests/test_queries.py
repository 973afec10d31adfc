"""Test named queries against their reference SQL on realistic, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cotravel.plans import named_queries
from cotravel.scratch import scratch_scope
from tests.compare import (
    assert_results_equal,
    get_reference_sql,
    collect_sorted_rows,
    run_sql,
)
from tests.samples import make_edge_case_tables, write_tables

QUERIES = named_queries()
REFERENCE_SQL = get_reference_sql()

# Queries that cannot be expressed in SQL, mapped to their (unique key, non-key) columns.
EXPECTED_COLUMNS = {
    "approx_companion_pairs": ("car_id1 car_id2", "repeat_num"),
    "approx_distinct_cars": ("scope scope_id", "n_rows n_cars"),
    "approx_gap_quantiles": ("road_id", "n_gaps n_short p50 p90 p99"),
    "approx_heavy_cars": ("car_id", "n_sightings"),
    "approx_similar_tracks": ("car_id1 car_id2", "n_shared similarity"),
    "camera_miss_rates": ("road_id", "n_expected n_missed miss_rate"),
    "car_embeddings": ("car_id", "support embedding"),
    "car_habit_clusters": ("car_id", "n_sightings profile cluster_no"),
    "companion_classifier": ("review_id", "car_id1 car_id2 score"),
    "companion_communities": ("car_id", "community_id n_companions"),
    "companion_cores": ("car_id", "n_companions core_no"),
    "moving_convoys": ("convoy_id stop_no car_id", "road_id start_ts seen_ts status"),
    "pair_recurrence_forecast": ("car_id1 car_id2", "n_past score"),
    "unread_plate_recovery": (
        "road_id ts read_no",
        "car_id score evidence n_candidates",
    ),
}

CASES = [
    *(("realistic", name) for name in REFERENCE_SQL),
    *((dataset, name) for dataset in ("odd", "empty") for name in QUERIES),
]


@pytest.fixture(scope="module")
def data_dirs(data_root, tmp_path_factory):
    return {
        "realistic": str(data_root / "sf0.01"),
        "odd": write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables()),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def results(request, session, data_dirs):
    """Run the selected cases concurrently, since each small query uses only one core."""

    def run_query(dataset, name):
        with scratch_scope(session):
            return QUERIES[name](session, data_dirs[dataset]).toArrow()

    selected_cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query(results, data_dirs, tables, name):
    result = results[tables, name].result()
    if name in REFERENCE_SQL:
        assert_results_equal(result, run_sql(data_dirs[tables], REFERENCE_SQL[name]))
    else:
        key_columns, value_columns = (
            columns.split() for columns in EXPECTED_COLUMNS[name]
        )
        assert sorted(result.column_names) == sorted(key_columns + value_columns)
        assert (
            len(set(collect_sorted_rows(result.select(key_columns).drop_null())))
            == result.num_rows
        )
        assert (result.num_rows == 0) == (tables == "empty")
    if tables == "realistic":
        assert result.num_rows > 0
