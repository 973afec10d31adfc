"""Tests for streaming job output timing and exactly-once processing across restarts."""

from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cotravel import commands
from cotravel.plans import streams_sql
from cotravel.sources.feed import stream_feed
from cotravel.sources.tables import FEED_SCHEMA
from cotravel.streaming.ingest import LogIngest
from cotravel.streaming.monitors import BusiestRoads, DelayMonitor, DistinctSightings
from cotravel.streaming.pairs import LiveConvoys, PairAlerts
from cotravel.streaming.pruning import DailyPrune
from cotravel.streaming.sessions import FrequentCars, RoadSessions
from cotravel.streaming.watchlist import WatchlistAlerts
from tests.compare import assert_results_equal, collect_sorted_rows, run_sql
from tests.samples import (
    DAY,
    LARGEST,
    SMALLEST,
    make_arrow_table,
    deliveries,
    generate_town_sightings,
    write_tables,
)

# Maps each job to the last table it writes in a batch and its reference SQL.
JOBS = {
    DelayMonitor: ("hours", streams_sql.STREAM_DELAY_MONITOR),
    DistinctSightings: ("sightings", streams_sql.STREAM_DISTINCT_SIGHTINGS),
    BusiestRoads: ("ranking", streams_sql.STREAM_BUSIEST_ROADS),
    DailyPrune: ("survivors", streams_sql.STREAM_DAILY_PRUNE),
    RoadSessions: ("sessions", streams_sql.STREAM_ROAD_SESSIONS),
    FrequentCars: ("supports", streams_sql.STREAM_FREQUENT_CARS),
    PairAlerts: ("alerts", streams_sql.STREAM_COMPANION_PAIRS),
    LiveConvoys: ("convoys", streams_sql.STREAM_CONVOYS),
}
WATCHLIST_SCHEMA = "car_id1 BIGINT, car_id2 BIGINT"


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes a feed file (``delivery_id`` optional) and runs a job on it."""
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    id_counter = count()

    def write_and_process(job, rows):
        feed = [row if len(row) == 5 else (next(id_counter), *row) for row in rows]
        pq.write_table(
            make_arrow_table(feed, FEED_SCHEMA),
            landing_dir / f"{next(id_counter)}.parquet",
        )
        job.catch_up(stream_feed(spark, str(landing_dir)))

    return write_and_process


@pytest.mark.parametrize("job_type", JOBS)
def test_job_recovers_from_mid_batch_failure(
    spark, tmp_path, folder, deliver, stop_at, job_type
):
    table, reference_sql = JOBS[job_type]
    feed = deliveries(generate_town_sightings(seed=5, n_days=3), seed=5)
    split_index = len(feed) * 3 // 5

    stop_at(f"{table}/_finished/0")
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        deliver(job_type(spark, folder), feed[:split_index])
    job = job_type(spark, folder)
    deliver(job, feed[split_index:])
    job.finish()

    expected = run_sql(write_tables(tmp_path, {"sighting_feed": feed}), reference_sql)
    assert expected.num_rows > 0
    assert_results_equal(job.result(), expected)


def test_state_survives_failure_between_sink_write_and_checkpoint(
    spark, folder, deliver, monkeypatch
):
    job = DistinctSightings(spark, folder)
    original_write = job.sightings.write

    def write_then_fail(batch_no, batch_df, **metadata):
        original_write(batch_no, batch_df, **metadata)
        raise InterruptedError("stopped by the test")

    monkeypatch.setattr(job.sightings, "write", write_then_fail)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        deliver(job, [(1_010, 1, 1, 1_000), (1_005, 1, 1, 1_000)])
    deliver(
        DistinctSightings(spark, folder), [(1_010, 1, 1, 1_000), (1_010, 2, 1, 1_000)]
    )
    assert collect_sorted_rows(job.result()) == [
        (1, 1, 1_000, 1_005),
        (2, 1, 1_000, 1_010),
    ]


def test_invalid_timestamps_are_quarantined_without_dropping_valid_rows(
    spark, folder, deliver
):
    job = DistinctSightings(spark, folder)
    deliver(
        job,
        [(9_000, 1, 1, 9_000), (9_000, 2, 1, 2_000_000_000), (9_000, None, 1, 9_000)],
    )
    deliver(job, [(9_000, 3, 1, 5_400), (9_000, 4, 1, 5_399)])
    assert collect_sorted_rows(job.result().select("car_id")) == [(1,), (3,)]
    quarantined_rows = collect_sorted_rows(job.set_aside().select("car_id", "status"))
    assert quarantined_rows == [(None, "incomplete"), (2, "early"), (4, "late")]


def test_session_is_emitted_once_late_rows_cannot_extend_it(spark, folder, deliver):
    job = RoadSessions(spark, folder)
    deliver(
        job,
        [(100, 1, 1, 100), (218, 2, 1, 218), (3_700, 3, 1, 159), (3_877, 4, 2, 3_877)],
    )
    assert collect_sorted_rows(job.result()) == []
    deliver(job, [(3_877, 1, 1, 277), (3_937, 5, 2, 3_878)])
    assert collect_sorted_rows(job.result()) == [(1, 100, 277, 4, 3)]
    job.finish()
    job.finish()
    assert collect_sorted_rows(job.result()) == [
        (1, 100, 277, 4, 3),
        (2, 3_877, 3_878, 2, 2),
    ]
    with pytest.raises(StreamingQueryException, match="was finished"):
        deliver(job, [(5_000, 1, 1, 5_000)])


def test_day_is_pruned_after_allowed_lateness_expires(spark, folder, deliver):
    job = DailyPrune(spark, folder, n_roads=0, min_daily=2)
    deliver(job, [(100, 1, 1, 100), (DAY + 3_599, 2, 1, DAY)])
    assert collect_sorted_rows(job.result()) == []
    deliver(job, [(DAY + 3_599, 1, 1, DAY - 1), (DAY + 3_600, 2, 1, DAY)])
    assert collect_sorted_rows(job.result().select("ts")) == [(100,), (DAY - 1,)]


def test_job_continues_after_out_of_order_file(spark, folder, deliver):
    job = RoadSessions(spark, folder)
    deliver(job, [(100, 1, 1, 100), (110, 2, 1, 110), (9_000, 3, 1, 9_000)])
    deliver(job, [(120, 4, 1, 120), (8_990, 5, 1, 8_990)])
    deliver(RoadSessions(spark, folder), [(9_010, 6, 1, 9_010)])
    job.finish()
    assert collect_sorted_rows(job.result()) == [
        (1, 100, 110, 2, 2),
        (1, 8_990, 9_010, 3, 3),
    ]
    assert collect_sorted_rows(job.set_aside().select("car_id", "status")) == [
        (4, "out_of_order")
    ]


@pytest.mark.parametrize(
    "job_type", [DelayMonitor, DistinctSightings, BusiestRoads, RoadSessions]
)
def test_handles_negative_zero_and_extreme_timestamps(
    spark, tmp_path, folder, deliver, job_type
):
    timestamps = [
        SMALLEST + DAY,
        -DAY,
        -3_601,
        -1,
        0,
        1_693_526_400_000_000,
        LARGEST - 5,
    ]
    arrivals = sorted(
        (ts + lag, car, 7, ts) for ts in timestamps for car in (1, 2) for lag in (0, 5)
    )
    feed = [(delivery_id, *row) for delivery_id, row in enumerate(arrivals)]
    job = job_type(spark, folder)
    deliver(job, feed[:10])
    deliver(job, feed[10:])
    job.finish()
    expected = run_sql(
        write_tables(tmp_path, {"sighting_feed": feed}), JOBS[job_type][1]
    )
    assert expected.num_rows >= 5
    assert_results_equal(job.result(), expected)


def test_convoys_form_and_split_as_counts_increase(spark, folder, deliver):
    job = LiveConvoys(spark, folder, threshold=0)
    deliver(job, [(10, 1, 1, 10), (10, 2, 1, 10), (10, 2, 2, 10), (10, 3, 2, 10)])
    assert collect_sorted_rows(job.result()) == [(1, 1, [1, 2, 3])]
    deliver(job, [(20, 1, 1, 20)])
    assert collect_sorted_rows(job.result()) == [(1, 2, [2, 3]), (2, 1, [1, 2])]


def test_watchlist_alerts_immediately_and_once_per_pair_per_day(
    spark, frame, folder, deliver
):
    job = WatchlistAlerts(spark, folder)
    job.watch(frame([(2, 1), (1, 2), (3, 3), (3, None)], WATCHLIST_SCHEMA))
    deliver(
        job, [(110, 1, 8, 100), (110, 3, 8, 100), (200, 1, 5, 150), (300, 2, 8, 189)]
    )
    assert collect_sorted_rows(job.alerts.read()) == [(1, 2, 0, 300, 8)]

    same_received_ts = (300, 2, 5, 160)
    redelivered = (310, 1, 8, 100)
    outside_window = (320, 2, 8, 190)
    across_midnight = [
        (DAY, 1, 6, DAY - 1),
        (DAY + 9, 2, 6, DAY),
        (DAY + 20, 1, 6, DAY + 1),
    ]
    deliver(
        job,
        [
            same_received_ts,
            redelivered,
            outside_window,
            (3_702, 2, 8, 101),
            *across_midnight,
        ],
    )
    assert collect_sorted_rows(job.alerts.read()) == [
        (1, 2, 0, 300, 8),
        (1, 2, 1, DAY + 20, 6),
    ]
    assert collect_sorted_rows(job.result()) == [
        (1, 2, 0, 3, 300, 5),
        (1, 2, 1, 1, DAY + 20, 6),
    ]
    assert collect_sorted_rows(job.set_aside().select("ts", "status")) == [
        (101, "late")
    ]


@pytest.mark.parametrize("table", ["alerts", "days"])
def test_alert_is_emitted_exactly_once_across_restart(
    spark, frame, folder, deliver, stop_at, table
):
    WatchlistAlerts(spark, folder).watch(frame([(1, 2)], WATCHLIST_SCHEMA))
    stop_at(f"{table}/_finished/0")
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        deliver(WatchlistAlerts(spark, folder), [(100, 1, 8, 100), (120, 2, 8, 110)])
    job = WatchlistAlerts(spark, folder)
    deliver(job, [(199, 1, 8, 199)])
    assert collect_sorted_rows(job.alerts.read()) == [(1, 2, 0, 120, 8)]
    assert collect_sorted_rows(job.result()) == [(1, 2, 0, 2, 120, 8)]


def test_watchlist_job_requires_exactly_one_watchlist(spark, frame, folder, deliver):
    job = WatchlistAlerts(spark, folder)
    with pytest.raises(ValueError, match="no watch list"):
        deliver(job, [])
    job.watch(frame([(1, 2)], WATCHLIST_SCHEMA))
    with pytest.raises(FileExistsError):
        job.watch(frame([(3, 4)], WATCHLIST_SCHEMA))


def test_each_landing_file_is_loaded_once(spark, tmp_path, folder, text_file):
    landing_dir = str(tmp_path / "inbox")
    text_file([(1, 1, DAY), (1, 1, DAY), "car,road,time"], "inbox/b.csv")
    commands.stream(spark, "ingest", landing_dir, folder)
    text_file([(2, 1, 5)], "inbox/a.csv")
    commands.stream(spark, "ingest", landing_dir, folder)
    loaded_df = commands.stream(spark, "ingest", landing_dir, folder)
    assert collect_sorted_rows(loaded_df) == [
        (1, 1, DAY, 1),
        (1, 1, DAY, 1),
        (2, 1, 5, 0),
    ]
    assert collect_sorted_rows(LogIngest(spark, folder).quarantine()) == [
        ("b.csv", "car,road,time", "bad_car")
    ]
