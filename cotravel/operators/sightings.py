"""Filter and deduplicate sightings. All sighting operators ignore rows with a null key column."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotravel.functions.clock import DAY_S, epoch_day
from cotravel.keys import SIGHTING_KEY
from cotravel.scratch import materialize_bucketed
from cotravel.workers import spread, get_parallelism


def is_complete() -> Column:
    """Return whether ``car_id``, ``road_id`` and ``ts`` are all non-null."""
    return F.isnotnull("car_id") & F.isnotnull("road_id") & F.isnotnull("ts")


def drop_incomplete(sightings: DataFrame) -> DataFrame:
    """Drop rows with a null ``car_id``, ``road_id`` or ``ts``."""
    return sightings.filter(is_complete())


def with_day(sightings: DataFrame, utc_offset_s: int = 0) -> DataFrame:
    """Drop incomplete rows and add ``day_no``."""
    return drop_incomplete(sightings).withColumn(
        "day_no", epoch_day("ts", utc_offset_s)
    )


def distinct(sightings: DataFrame) -> DataFrame:
    """Deduplicate sightings, keeping only the key columns."""
    return drop_incomplete(sightings).select(*SIGHTING_KEY).distinct()


def deduplicate_with_counts(sightings: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate a log into *reads*: one row per sighting, with its row count as ``n_copies``."""
    return (
        drop_incomplete(sightings)
        .groupBy(*SIGHTING_KEY, *extra_keys)
        .agg(F.count("*").alias("n_copies"))
    )


def stored_by_car(rows: DataFrame) -> DataFrame:
    """Materialize rows bucketed by car, so that aggregations and windows by car need no shuffle.

    The rows are expected to belong to real cars, not to placeholder or shared ids.
    """
    return materialize_bucketed(
        spread(rows, "car_id"), "car_id", get_parallelism(rows.sparkSession)
    )


def filter_by_car(sightings: DataFrame, car_id: int) -> DataFrame:
    """Return the sightings of one car, including duplicates."""
    return drop_incomplete(sightings).filter(F.col("car_id") == car_id)


def filter_by_day(sightings: DataFrame, day: date, utc_offset_s: int = 0) -> DataFrame:
    """Return the sightings of one calendar day, using a ``ts`` range for predicate pushdown."""
    start_ts = (day - date(1970, 1, 1)).days * DAY_S - utc_offset_s
    return drop_incomplete(sightings).filter(
        F.col("ts").between(start_ts, start_ts + DAY_S - 1)
    )
