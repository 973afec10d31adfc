"""Approximate queries that trade a documented error for lower cost."""

from pyspark.sql import DataFrame, SparkSession

from cotravel.jobs.prepare import store_car_sketches
from cotravel.operators import sketches
from cotravel.operators.pairs import estimate_companion_pairs
from cotravel.operators.tracks import find_similar_tracks
from cotravel.operators.traffic import estimate_gap_quantiles
from cotravel.plans.inputs import load_full_log
from cotravel.scratch import scratch_path


def approx_distinct_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct car counts per road, per day and overall from stored sketches."""
    car_sketches = store_car_sketches(
        load_full_log(spark, data_dir), scratch_path(spark, "sketches")
    )
    return sketches.estimate_distinct_cars_by_scope(car_sketches)


def approx_heavy_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: car IDs that account for more than 0.1% of the log."""
    return sketches.find_heavy_hitters(load_full_log(spark, data_dir))


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the gaps between consecutive sightings on each road."""
    return estimate_gap_quantiles(load_full_log(spark, data_dir))


def approx_companion_pairs(
    spark: SparkSession, data_dir: str, max_error: int = 8
) -> DataFrame:
    """Estimate companion pairs in the unpruned log, undercounting each by at most ``max_error``."""
    return estimate_companion_pairs(load_full_log(spark, data_dir), max_error)


def approx_similar_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of cars whose tracks overlap by at least 50%."""
    return find_similar_tracks(load_full_log(spark, data_dir))
