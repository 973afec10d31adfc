"""Queries that read, validate, profile and prune the sightings log."""

from pyspark.sql import DataFrame, SparkSession

from cotravel.functions.parsing import LineLayout
from cotravel.operators import calibration, pruning, quality, routes, sightings, traffic
from cotravel.plans.inputs import load_full_log, load_pruned_log, restore_text_files
from cotravel.scratch import scratch_path
from cotravel.sources.logs import read_log
from cotravel.sources.tables import read_table

AUGUST_1_2023 = 1_690_848_000
SEPTEMBER_1_2023 = 1_693_526_400


def read_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read sightings from the raw log's text files."""
    return _read(spark, data_dir, "log_lines", LineLayout.PLAIN)


def read_sightings_trim_last_char(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read sightings from the daily file, trimming each timestamp's trailing pad character."""
    return _read(spark, data_dir, "day_lines", LineLayout.PADDED)


def read_sightings_strip_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read sightings from the raw log, stripping spaces inside numeric fields."""
    return _read(spark, data_dir, "log_lines", LineLayout.SPACED)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each token in the raw log."""
    return quality.count_tokens(read_table(spark, data_dir, "log_lines"))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the log with exact row, car, road and day counts."""
    return traffic.profile(load_full_log(spark, data_dir))


def distinct_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sightings and count the occurrences of each."""
    return sightings.deduplicate_with_counts(load_full_log(spark, data_dir))


def car_lookup(spark: SparkSession, data_dir: str, car_id: int = 1) -> DataFrame:
    """Return all sightings of one car from the typed log, using predicate pushdown."""
    return sightings.filter_by_car(load_full_log(spark, data_dir), car_id)


def shared_id_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs that change roads too quickly to belong to a single car."""
    return quality.find_shared_id_suspects(load_full_log(spark, data_dir))


def road_silences(
    spark: SparkSession,
    data_dir: str,
    start_ts: int = AUGUST_1_2023,
    end_ts: int = SEPTEMBER_1_2023,
) -> DataFrame:
    """Find inactive periods of at least four hours on each road."""
    return traffic.find_inactive_periods(
        load_full_log(spark, data_dir), start_ts, end_ts
    )


def road_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each road's distinct sightings chronologically and compute the gaps between them."""
    return traffic.build_road_timelines(load_full_log(spark, data_dir))


def road_travel_times(
    spark: SparkSession, data_dir: str, max_jump_share: float = quality.MAX_JUMP_SHARE
) -> DataFrame:
    """Compute travel times between consecutive roads, excluding invalid car IDs.

    IDs with implausibly fast road changes in more than ``max_jump_share`` of their sightings
    are treated as shared by several cars and dropped. Set it to 1 to keep them.
    """
    return routes.compute_travel_times(
        quality.drop_invalid_car_ids(load_full_log(spark, data_dir), max_jump_share)
    )


def road_daily_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank roads by traffic volume for each day."""
    return traffic.rank_roads(load_full_log(spark, data_dir))


def car_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sightings and distinct roads per car and day."""
    return traffic.summarize_car_days(load_full_log(spark, data_dir))


def road_encounter_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count encounters per road and day."""
    return traffic.compute_encounter_load(load_full_log(spark, data_dir))


def busiest_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's six busiest roads, which pruning removes."""
    return pruning.find_busiest_roads(
        sightings.with_day(load_full_log(spark, data_dir))
    )


def drop_busiest_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop each day's busiest roads from the typed log (the first pruning step)."""
    return pruning.drop_busiest_roads(
        sightings.with_day(load_full_log(spark, data_dir))
    )


def prune_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply both pruning steps to the typed log."""
    return load_pruned_log(spark, data_dir)


def pruning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and cars remaining per day after each pruning step."""
    return calibration.pruning_funnel(load_full_log(spark, data_dir))


def _read(
    spark: SparkSession, data_dir: str, table: str, layout: LineLayout
) -> DataFrame:
    source = restore_text_files(spark, data_dir, table)
    return read_log(spark, source, layout, scratch_path(spark, "quarantine"))
