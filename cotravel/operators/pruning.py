"""Per-day pruning of the log: drop the busiest roads first, then the rarely seen cars.

Each step takes *daily* sightings, which have a ``day_no`` column, and handles all days in one plan.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cotravel.defaults import TOP_N_ROADS, MIN_DAILY
from cotravel.operators.sightings import with_day
from cotravel.scratch import materialize

ROAD_DAY_KEYS = ["day_no", "road_id"]
CAR_DAY_KEYS = ["day_no", "car_id"]


def road_daily_counts(daily_sightings: DataFrame) -> DataFrame:
    """Count sightings per road and day as ``n_sightings``."""
    return daily_sightings.groupBy(*ROAD_DAY_KEYS).agg(
        F.count("*").alias("n_sightings")
    )


def top_roads(road_counts: DataFrame, n_roads: int = TOP_N_ROADS) -> DataFrame:
    """Return each day's top ``n_roads`` by ``n_sightings``, breaking ties by lowest road id.

    Spark keeps only each task's top rows per day before the ranking shuffle.
    """
    rank_window = Window.partitionBy("day_no").orderBy(F.desc("n_sightings"), "road_id")
    ranked = road_counts.withColumn("pos", F.row_number().over(rank_window))
    top_ranked = ranked.filter(F.col("pos") <= n_roads)
    return top_ranked.select(
        "day_no", F.col("pos").cast("long"), "road_id", "n_sightings"
    )


def find_busiest_roads(
    daily_sightings: DataFrame, n_roads: int = TOP_N_ROADS
) -> DataFrame:
    """Return each day's ``n_roads`` roads with the most sightings."""
    return top_roads(road_daily_counts(daily_sightings), n_roads)


def find_regular_cars(
    daily_sightings: DataFrame, min_daily: int = MIN_DAILY
) -> DataFrame:
    """Return the (day, car) keys with at least ``min_daily`` sightings."""
    return (
        daily_sightings.groupBy(*CAR_DAY_KEYS)
        .count()
        .filter(F.col("count") >= min_daily)
        .select(*CAR_DAY_KEYS)
    )


def drop_busiest_roads(
    daily_sightings: DataFrame, n_roads: int = TOP_N_ROADS
) -> DataFrame:
    """Remove each day's sightings at its ``n_roads`` busiest roads."""
    busiest_roads = materialize(find_busiest_roads(daily_sightings, n_roads))
    return daily_sightings.join(busiest_roads, ROAD_DAY_KEYS, "left_anti").select(
        *daily_sightings.columns
    )


def drop_rare_cars(daily_sightings: DataFrame, min_daily: int = MIN_DAILY) -> DataFrame:
    """Remove a car's sightings on the days when it has fewer than ``min_daily``."""
    regular_cars = materialize(find_regular_cars(daily_sightings, min_daily))
    return daily_sightings.join(regular_cars, CAR_DAY_KEYS, "left_semi").select(
        *daily_sightings.columns
    )


def prune(
    sightings: DataFrame,
    n_roads: int = TOP_N_ROADS,
    min_daily: int = MIN_DAILY,
    utc_offset_s: int = 0,
) -> DataFrame:
    """Add ``day_no``, apply both filters and materialize. Duplicates are counted and retained."""
    daily_sightings = with_day(sightings, utc_offset_s)
    return materialize(
        drop_rare_cars(drop_busiest_roads(daily_sightings, n_roads), min_daily)
    )
