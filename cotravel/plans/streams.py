"""Queries that replay the stored log or feed through the streaming jobs."""

from pyspark.sql import DataFrame, SparkSession

from cotravel.operators.pairs import companion_pairs
from cotravel.operators.traffic import profile_days
from cotravel.plans.inputs import load_pruned_log, load_feed
from cotravel.scratch import scratch_path
from cotravel.sources.tables import read_table
from cotravel.streaming.base import StreamJob
from cotravel.streaming.ingest import LogIngest
from cotravel.streaming.monitors import BusiestRoads, DelayMonitor, DistinctSightings
from cotravel.streaming.pairs import LiveConvoys, PairAlerts
from cotravel.streaming.pruning import DailyPrune
from cotravel.streaming.replay import replay_feed, replay_files
from cotravel.streaming.sessions import FrequentCars, RoadSessions
from cotravel.streaming.watchlist import WatchlistAlerts


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw files into daily partitions and profile each day."""
    job = LogIngest(spark, scratch_path(spark, "stream"))
    return profile_days(replay_files(read_table(spark, data_dir, "log_lines"), job))


def stream_delay_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, early, on-time and late feed records per hour."""
    return _replay_stored_feed(spark, data_dir, DelayMonitor)


def stream_distinct_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered sightings in the feed."""
    return _replay_stored_feed(spark, data_dir, DistinctSightings)


def stream_busiest_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's top six roads per day by sighting count."""
    return _replay_stored_feed(spark, data_dir, BusiestRoads)


def stream_daily_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed records that remain after daily pruning."""
    return _replay_stored_feed(spark, data_dir, DailyPrune)


def stream_companion_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's companion pairs with their alert timestamps."""
    return _replay_stored_feed(spark, data_dir, PairAlerts)


def stream_road_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's road sessions that have at least two sightings."""
    return _replay_stored_feed(spark, data_dir, RoadSessions)


def stream_frequent_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cars that appear in at least five of the feed's baskets."""
    return _replay_stored_feed(spark, data_dir, FrequentCars)


def stream_convoys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final state of the convoy table after replaying the feed."""
    return _replay_stored_feed(spark, data_dir, LiveConvoys)


def stream_watchlist_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily alerts for companion pairs from the pruned log that meet again in the feed."""
    job = WatchlistAlerts(spark, scratch_path(spark, "stream"))
    job.watch(companion_pairs(load_pruned_log(spark, data_dir)))
    return replay_feed(load_feed(spark, data_dir), job)


def _replay_stored_feed(
    spark: SparkSession, data_dir: str, job_type: type[StreamJob]
) -> DataFrame:
    return replay_feed(
        load_feed(spark, data_dir), job_type(spark, scratch_path(spark, "stream"))
    )
