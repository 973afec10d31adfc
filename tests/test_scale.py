"""Tests for data skew and query plans. The hot keys have too many pairs to enumerate in a test."""

import re
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from cotravel import scratch
from cotravel.graph.cliques import find_maximal_cliques, count_triangles
from cotravel.graph.links import to_edges
from cotravel.jobs.pair_totals import PairTotals
from cotravel.operators import density, pair_bounds, sessions
from cotravel.operators.calibration import pruning_loss
from cotravel.operators.companions import find_constant_companions
from cotravel.operators.encounters import nearby
from cotravel.operators.groups import mine_groups_by_count
from cotravel.operators.ordering import repeat_rows, sort_into_slices, with_position
from cotravel.operators.pairs import companion_pairs
from cotravel.operators.sessions import (
    basket_members,
    basket_size_distribution,
    build_road_sessions,
)
from cotravel.operators.traffic import compute_encounter_load
from cotravel.plans import named_queries
from tests import brute_force, volume
from tests.compare import (
    assert_results_equal,
    get_reference_sql,
    collect_sorted_rows,
    run_sql,
)
from tests.samples import DAY, PAIRS_SCHEMA

LARGE_CAR_COUNT = 200_000
QUERIES = named_queries()


@pytest.fixture
def frozen_clock(spark, frame):
    """Build a log with one hot (road, timestamp) key; cars 1 and 2 also meet 20 times elsewhere."""
    hot_key_df = spark.range(LARGE_CAR_COUNT).selectExpr(
        "id AS car_id", "17L AS road_id", "0L AS ts"
    )
    pair_sightings_df = frame(
        [(car, 5, day * DAY) for day in range(1, 21) for car in (1, 2)]
    )
    return scratch.materialize(hot_key_df.union(pair_sightings_df))


def get_physical_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_companion_pairs_handles_hot_key_with_duplicates(frozen_clock):
    log_df = frozen_clock.union(frozen_clock.filter("car_id % 10 = 9"))
    assert collect_sorted_rows(companion_pairs(log_df)) == [(1, 2, 21)]


def test_companion_pairs_prunes_most_random_encounters(spark, monkeypatch):
    ts_expr = "id DIV 4000 * 43200 + pmod(xxhash64(id - CAST(id % 4000 = 1 AS INT)), 7200) AS ts"
    log_df = spark.range(4_000 * 44).selectExpr(
        "id % 4000 AS car_id", "17L AS road_id", ts_expr
    )
    join_row_counts = []

    def track_row_counts(join_fn):
        def join_and_count(*args):
            join_row_counts.append(join_fn(*args).count())
            return join_fn(*args)

        return join_and_count

    for name in ("nearby", "shared_legs"):
        monkeypatch.setattr(
            pair_bounds, name, track_row_counts(getattr(pair_bounds, name))
        )
    assert collect_sorted_rows(companion_pairs(log_df)) == [(0, 1, 44)]
    [(n_encounters,)] = collect_sorted_rows(
        compute_encounter_load(log_df).agg(F.sum("n_encounters"))
    )
    assert 0 < sum(join_row_counts) < n_encounters / 10


def test_dense_slot_join_is_spread_across_partitions(spark):
    hot_key_df = spark.range(13_000).selectExpr(
        "id AS car_id", "17L AS road_id", "100L AS ts"
    )
    matches_df = nearby(
        hot_key_df.filter("car_id < 100"),
        hot_key_df,
        90,
        crowds=density.find_dense_slots(hot_key_df, 90),
    )
    partition_sizes = [
        n
        for _, n in collect_sorted_rows(
            matches_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 100 * 12_999
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_constant_companions_handles_hot_key(frozen_clock):
    assert collect_sorted_rows(find_constant_companions(frozen_clock)) == [
        (1, 2, 21, 21, 1.0),
        (2, 1, 21, 21, 1.0),
    ]


def test_constant_companions_takes_five_scans_on_sparse_traffic(spark):
    log_df = scratch.materialize(volume.generate_commuter_pair_sightings(spark))
    result_df, rows_scanned = volume.measure_rows_scanned(
        lambda: find_constant_companions(log_df)
    )
    assert (
        result_df.filter("share = 1").count() == result_df.count() == 2 * volume.N_PAIRS
    )
    assert rows_scanned.total() < 5.5 * volume.N_SIGHTINGS


def test_pruning_loss_scans_log_at_most_five_times(spark):
    log_df = scratch.materialize(volume.generate_commuter_pair_sightings(spark))
    result_df, rows_scanned = volume.measure_rows_scanned(lambda: pruning_loss(log_df))
    assert collect_sorted_rows(result_df.groupBy("n_full").count()) == [
        (48, volume.N_PAIRS)
    ]
    assert (
        0
        < sum(rows_scanned[file] for file in log_df.inputFiles())
        <= 5 * volume.N_SIGHTINGS
    )
    assert rows_scanned.total() < 6.5 * volume.N_SIGHTINGS


def test_hot_key_encounters_are_counted_without_enumerating_pairs(frozen_clock):
    load_df = compute_encounter_load(frozen_clock).filter("road_id = 17")
    assert collect_sorted_rows(load_df) == [
        (
            0,
            17,
            LARGE_CAR_COUNT,
            LARGE_CAR_COUNT * (LARGE_CAR_COUNT - 1) // 2,
            LARGE_CAR_COUNT,
        )
    ]


def test_hot_key_forms_single_basket(frozen_clock):
    assert collect_sorted_rows(
        build_road_sessions(frozen_clock).filter("road_id = 17")
    ) == [(17, 1, 0, 0, LARGE_CAR_COUNT, LARGE_CAR_COUNT)]
    groups_df = mine_groups_by_count(basket_members(frozen_clock)).select(
        "cars", "freq"
    )
    assert collect_sorted_rows(groups_df) == [([1], 21), ([1, 2], 21), ([2], 21)]


def test_duplicate_rows_are_counted_without_join_explosion(spark):
    duplicates_df = spark.range(2 * LARGE_CAR_COUNT).selectExpr(
        "id % 2 AS car_id", "1L AS road_id", "0L AS ts"
    )
    assert collect_sorted_rows(companion_pairs(duplicates_df)) == [
        (0, 1, LARGE_CAR_COUNT * LARGE_CAR_COUNT)
    ]


def test_redelivered_sightings_are_counted_without_join_explosion(spark, tmp_path):
    redelivered_df = spark.range(2 * LARGE_CAR_COUNT).selectExpr(
        "id AS received_ts", "id % 2 AS car_id", "1L AS road_id", "0L AS ts"
    )
    totals = PairTotals(spark, str(tmp_path))
    totals.apply(1, redelivered_df)
    assert collect_sorted_rows(totals.companions()) == [
        (0, 1, LARGE_CAR_COUNT * LARGE_CAR_COUNT, 1, 1, 1)
    ]


def test_high_degree_vertex_does_not_enumerate_neighbor_pairs(spark, frame):
    hub_pairs_df = spark.range(1, LARGE_CAR_COUNT + 1).selectExpr("0L", "id", "21L")
    edges_df = to_edges(frame([(1, 2, 30)], PAIRS_SCHEMA).union(hub_pairs_df))
    assert collect_sorted_rows(find_maximal_cliques(edges_df)) == [
        ([0, 1, 2], 3, 21, 30)
    ]
    assert collect_sorted_rows(
        count_triangles(edges_df).filter("car_id = 0").drop("closure")
    ) == [(0, LARGE_CAR_COUNT, 1)]


def test_skewed_group_is_numbered_across_balanced_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = spark.range(LARGE_CAR_COUNT).selectExpr(
        "least(id, 2) AS key", "-id AS value"
    )
    partition_sizes = [
        n
        for _, n in collect_sorted_rows(
            sort_into_slices(skewed_df, ["key", "value"]).groupBy("slice").count()
        )
    ]
    assert max(partition_sizes) < LARGE_CAR_COUNT / 4
    expected = F.when(F.col("key") < 2, 1).otherwise(LARGE_CAR_COUNT + F.col("value"))
    numbered_df = with_position(skewed_df, ["key"], ["value"])
    assert numbered_df.filter(F.col("pos") == expected).count() == LARGE_CAR_COUNT


@pytest.mark.parametrize(
    "name",
    [
        "road_timelines",
        "road_daily_ranking",
        "basket_members",
        "daily_split_job",
        "pruning_loss",
        "joint_trips",
    ],
)
def test_large_data_code_paths_match_reference_sql(
    spark, data_root, setting, monkeypatch, name
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(density, "DENSE_ROWS", 2)
    data_dir = str(data_root / "sf0.001")
    assert_results_equal(
        QUERIES[name](spark, data_dir), run_sql(data_dir, get_reference_sql()[name])
    )


def test_repeat_rows_is_exact_at_chunk_boundaries(frame):
    counts = [(n, n) for n in (1, 9_999, 10_000, 10_001, 20_000, 34_567)]
    repeated_df = repeat_rows(frame(counts, "key BIGINT, n BIGINT"), "n")
    assert collect_sorted_rows(repeated_df.groupBy("key").count()) == counts


def test_pair_join_is_keyed_by_time_slot_and_runs_in_jvm(spark, data_root, capsys):
    plan = get_physical_plan(
        QUERIES["companion_pairs"](spark, str(data_root / "sf0.001")), capsys
    )
    assert re.search(r"xxhash64\(road_id#\d+L, slot#\d+L", plan)
    assert not re.search("Cartesian|NestedLoop|Python|Arrow", plan)


def test_car_lookup_uses_predicate_pushdown(spark, data_root, capsys):
    plan = get_physical_plan(
        QUERIES["car_lookup"](spark, str(data_root / "sf0.001"), 7), capsys
    )
    assert re.search(r"PushedFilters: \[.*EqualTo\(car_id,7\)", plan)


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    with scratch.scratch_scope(spark):
        part_file = Path(
            scratch.materialize(spark.range(1)).inputFiles()[0].removeprefix("file:")
        )
        assert part_file.exists()
    assert part_file.is_relative_to(
        scratch.get_shared_folder(spark).removeprefix("file:")
    )
    assert not part_file.exists()


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
