"""Test that incremental stores apply each batch exactly once, even if a run is interrupted."""

import pytest

from cotravel import commands
from cotravel.jobs.pair_totals import PairTotals
from cotravel.jobs.sighting_store import PrunedLog, SightingStore
from cotravel.sources.batches import BatchLog, KeyedTable
from cotravel.sources.tables import FEED_SCHEMA
from tests.compare import collect_sorted_rows
from tests.samples import DAY, write_tables

VALUES = "key BIGINT, value BIGINT"


@pytest.fixture
def delivered(frame):
    return lambda *sightings: frame(
        [(n, 0, *row) for n, row in enumerate(sightings)], FEED_SCHEMA
    )


def test_batch_is_invisible_before_commit_and_immutable_after(
    spark, frame, tmp_path, stop_at
):
    log = BatchLog(spark, str(tmp_path), VALUES)
    stop_at("_finished/1")
    with pytest.raises(InterruptedError):
        log.write(1, frame([(1, 1)], VALUES))
    assert collect_sorted_rows(log.read()) == []
    log.write(1, frame([(2, 2)], VALUES))
    log.write(1, frame([(3, 3)], VALUES))
    assert collect_sorted_rows(log.read()) == [(2, 2)]


def test_upserts_and_deletes_across_snapshots(spark, frame, tmp_path):
    table = KeyedTable(spark, str(tmp_path), VALUES, ["key"], snapshot_every=3)
    expected = {}
    for batch_no in range(5):
        upserts, deleted_key = {
            0: batch_no,
            batch_no + 1: None,
            10 + batch_no: 7,
        }, 8 + batch_no
        table.upsert(
            batch_no, frame(upserts.items(), VALUES), frame([(deleted_key, 0)], VALUES)
        )
        expected = {
            key: value
            for key, value in (expected | upserts).items()
            if key != deleted_key
        }
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert {path.split("/")[-3] for path in table.read().inputFiles()} == {
        "batch-3",
        "batch-4",
    }
    assert collect_sorted_rows(
        table.read(before=2, matching=frame([(0,)], "key BIGINT"))
    ) == [(0, 1)]
    with pytest.raises(ValueError, match="after batch 4"):
        table.upsert(-1, frame([], VALUES))


def test_bucket_snapshots_are_staggered(spark, frame, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), VALUES, ["key"], snapshot_every=4, n_buckets=4
    )
    for batch_no in range(6):
        table.upsert(
            batch_no, frame([(batch_no * 40 + n, batch_no) for n in range(50)], VALUES)
        )
    assert collect_sorted_rows(table.read()) == [
        (key, min(key // 40, 5)) for key in range(250)
    ]
    assert all(
        50 < table.changes.facts(batch_no)["n_rows"] < 180 for batch_no in (4, 5)
    )
    assert {path.split("/")[-3] for path in table.read().inputFiles()} == {
        "batch-4",
        "batch-5",
    }
    with pytest.raises(ValueError, match="4 buckets"):
        KeyedTable(spark, str(tmp_path), VALUES, ["key"]).read()


def test_merge_is_idempotent_and_preserves_unaffected_partitions(
    spark, frame, delivered, tmp_path, stop_at
):
    store = SightingStore(spark, str(tmp_path))
    store.load(frame([(1, 1, 10), (1, 1, DAY)]))
    first_day_files = set(tmp_path.glob("days/day_no=0/**/*"))
    batch_df = delivered((1, 1, 10), (2, 1, DAY), (2, 1, DAY), (None, 1, 5))

    stop_at("merges/_finished/1")
    with pytest.raises(InterruptedError):
        store.merge(1, batch_df)
    with pytest.raises(ValueError, match="batch 1 was stopped"):
        store.merge(2, batch_df)
    store.merge(1, batch_df)
    store.merge(1, batch_df)
    assert collect_sorted_rows(store.balance()) == [(0, 1, 0, 1, 1), (1, 1, 1, 1, 2)]
    assert collect_sorted_rows(store.quarantine.read()) == [(3, 0, None, 1, 5)]

    store.merge(2, batch_df)
    assert collect_sorted_rows(store.read()) == [
        (1, 1, 10, 0),
        (1, 1, DAY, 1),
        (2, 1, DAY, 1),
    ]
    assert set(tmp_path.glob("days/day_no=0/**/*")) == first_day_files


def test_late_rows_can_empty_pruned_log_partition(
    spark, frame, delivered, tmp_path, stop_at
):
    daily_rows = [(7, 1, 1), (8, 1, 2), (9, 1, 3), (1, 2, 4), (1, 2, 5)]
    store = SightingStore(spark, str(tmp_path / "store"))
    store.load(
        frame(daily_rows + [(car, road, ts + DAY) for car, road, ts in daily_rows])
    )
    pruned_log = PrunedLog(
        spark, str(tmp_path / "pruned"), store, n_roads=1, min_daily=2
    )
    pruned_log.rebuild()
    second_day_files = set(tmp_path.glob("pruned/days/day_no=1/*"))
    late_df = delivered((2, 2, 6), (3, 2, 7))

    stop_at("changes/_finished/1")
    with pytest.raises(InterruptedError):
        pruned_log.refresh(1, late_df)
    assert collect_sorted_rows(pruned_log.refresh(1, late_df)) == [(0, 1, 2, 0)]
    assert collect_sorted_rows(pruned_log.refresh(2, late_df)) == []
    assert collect_sorted_rows(pruned_log.read()) == [
        (1, 2, DAY + 4, 1),
        (1, 2, DAY + 5, 1),
    ]
    assert set(tmp_path.glob("pruned/days/day_no=1/*")) == second_day_files


def test_pair_totals_count_late_rows_exactly_once_after_interruption(
    spark, delivered, tmp_path, stop_at
):
    def open_totals():
        return PairTotals(spark, str(tmp_path), threshold=2)

    open_totals().apply(1, delivered((1, 1, 100), (2, 1, 100), (3, 2, 100)))
    open_totals().apply(2, delivered((1, 1, 5 * DAY)))
    late_df = delivered((2, 1, 189), (2, 1, 189), (4, 2, 189), (5, 2, 190))
    stop_at("totals/_finished/4")
    with pytest.raises(InterruptedError):
        open_totals().apply(4, late_df)
    for batch_no in (3, 5):
        with pytest.raises(ValueError, match="out of order"):
            open_totals().apply(batch_no, late_df)
    open_totals().apply(4, late_df)
    open_totals().apply(4, late_df)

    assert open_totals().applied_batches() == [1, 2, 4]
    assert collect_sorted_rows(open_totals().companions()) == [(1, 2, 3, 1, 4, 4)]
    assert [row[:3] for row in collect_sorted_rows(open_totals().table.read())] == [
        (1, 2, 3),
        (3, 4, 1),
        (4, 5, 1),
    ]


def test_small_batch_reads_only_affected_totals_bucket(
    spark, delivered, tmp_path, stop_at
):
    totals = PairTotals(spark, str(tmp_path), threshold=1)
    totals.apply(1, delivered(*((car, 1, 100) for car in range(40))))
    [(target_bucket,)] = collect_sorted_rows(
        totals.table.changes.read().filter("car_id2 = 1").select("bucket")
    )
    part_files = tmp_path.glob("totals/batch-1/*/part-*")
    other_bucket_files = {
        path: path.read_bytes()
        for path in part_files
        if path.parent.name != f"bucket={target_bucket}"
    }
    assert len(other_bucket_files) == 31
    for path in other_bucket_files:
        path.write_bytes(b"made unreadable by the test")

    small_batch_df = delivered((0, 2, DAY), (1, 2, DAY))
    stop_at("qualified/_finished/2")
    with pytest.raises(InterruptedError):
        totals.apply(2, small_batch_df)
    PairTotals(spark, str(tmp_path), threshold=1).apply(2, small_batch_df)
    assert collect_sorted_rows(totals.companions()) == [(0, 1, 2, 1, 2, 2)]

    for path, content in other_bucket_files.items():
        path.write_bytes(content)
    assert collect_sorted_rows(totals.table.read().groupBy("repeat_num").count()) == [
        (1, 779),
        (2, 1),
    ]


def test_commands_persist_stores_at_given_paths(spark, tmp_path):
    tables = {
        "sightings": [(1, 1, 1)],
        "sighting_feed": [(1, 9, 1, 1, 1), (2, 9, 2, 1, 2)],
    }
    write_tables(tmp_path, tables)
    log_path, feed_path = (
        str(tmp_path / f"{name}.parquet") for name in ("sightings", "sighting_feed")
    )
    commands.store(spark, log_path, str(tmp_path / "store"))
    assert collect_sorted_rows(
        commands.merge(spark, feed_path, str(tmp_path / "store"), 1)
    ) == [(0, 2, 1)]
    companions_df = commands.totals(
        spark, feed_path, str(tmp_path / "totals"), batch_no=1, threshold=0
    )
    assert collect_sorted_rows(companions_df) == [(1, 2, 1, 1, 1, 1)]
