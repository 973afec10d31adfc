"""Companion pair analytics: profiles, joint trips, weekly changes, hotspots and lift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cotravel.defaults import PAIR_THRESHOLD, WINDOW_S
from cotravel.functions.clock import DAY_S, epoch_day, hour_of_day, epoch_week
from cotravel.functions.shares import sum_where
from cotravel.keys import PAIR_KEY
from cotravel.operators.encounters import (
    encounter_time,
    orient_by_rarer_car,
    sorted_pair,
)
from cotravel.operators.pairs import find_companion_encounters, companion_pairs
from cotravel.operators.pruning import ROAD_DAY_KEYS
from cotravel.operators.sessions import label_sessions
from cotravel.operators.sightings import with_day
from cotravel.operators.traffic import count_encounters_by_second
from cotravel.scratch import materialize

TRIP_GAP_S = 1_800


def pair_profiles(encounters: DataFrame) -> DataFrame:
    """Summarize where, when and in what order each pair met. Positive lag: ``car_id1`` leads."""
    lag = F.col("ts2") - F.col("ts1")
    timed_encounters = materialize(
        encounters.withColumns({"ts": encounter_time(), "lag": lag})
    )
    totals = timed_encounters.groupBy(*PAIR_KEY).agg(
        F.sum("weight").alias("repeat_num"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        sum_where(F.col("lag") > 0, "weight").alias("n_ahead"),
        sum_where(F.col("lag") < 0, "weight").alias("n_behind"),
        F.percentile("lag", 0.5, F.col("weight")).alias("median_lag"),
    )
    road_counts = timed_encounters.groupBy(*PAIR_KEY).agg(
        F.count_distinct("road_id").alias("n_roads")
    )
    day_index = F.row_number().over(Window.partitionBy(*PAIR_KEY).orderBy("day_no"))
    day_stats = (
        timed_encounters.select(*PAIR_KEY, epoch_day("ts").alias("day_no"))
        .distinct()
        .withColumn("streak", F.col("day_no") - day_index)
        .groupBy(*PAIR_KEY, "streak")
        .count()
        .groupBy(*PAIR_KEY)
        .agg(F.sum("count").alias("n_days"), F.max("count").alias("longest_streak"))
    )
    count_cols = ["repeat_num", "n_roads", "n_days", "longest_streak"]
    lag_cols = ["n_ahead", "n_behind", "median_lag"]
    profiles = totals.join(road_counts, PAIR_KEY).join(day_stats, PAIR_KEY)
    return profiles.select(*PAIR_KEY, *count_cols, "first_ts", "last_ts", *lag_cols)


def label_trips(encounters: DataFrame, gap_s: int = TRIP_GAP_S) -> DataFrame:
    """Add each encounter's ``ts`` and its trip's ``start_ts``. A gap of ``gap_s`` ends a trip."""
    return label_sessions(
        materialize(encounters.withColumn("ts", encounter_time())), PAIR_KEY, gap_s
    )


def joint_trips(
    encounters: DataFrame, gap_s: int = TRIP_GAP_S, min_roads: int = 2
) -> DataFrame:
    """Return the trips on which a pair met at ``min_roads`` or more roads, with their endpoints."""
    visits = (
        label_trips(encounters, gap_s)
        .groupBy(*PAIR_KEY, "start_ts", "road_id")
        .agg(
            F.min("ts").alias("first"),
            F.max("ts").alias("last"),
            F.sum("weight").alias("n"),
        )
    )
    trips = visits.groupBy(*PAIR_KEY, "start_ts").agg(
        F.min(F.struct("first", "road_id"))["road_id"].alias("first_road"),
        F.max("last").alias("end_ts"),
        F.max(F.struct("last", "road_id"))["road_id"].alias("last_road"),
        F.sum("n").alias("n_encounters"),
        F.count("*").alias("n_roads"),
    )
    return trips.filter(F.col("n_roads") >= min_roads)


def compute_weekly_changes(
    encounters: DataFrame, threshold: int = PAIR_THRESHOLD
) -> DataFrame:
    """For each week, label the pairs active in it or the previous week as new, kept or ended."""
    weekly_counts = encounters.groupBy(
        *PAIR_KEY, epoch_week(encounter_time()).alias("week")
    ).agg(F.sum("weight").alias("n"))
    is_active = F.col("repeat_num") > threshold
    was_active = F.col("prev_repeat_num") > threshold
    return (
        weekly_counts.withColumn("age", F.explode(F.lit([0, 1])))
        .groupBy(*PAIR_KEY, (F.col("week") + F.col("age")).alias("week_no"))
        .agg(
            sum_where(F.col("age") == 0, "n").alias("repeat_num"),
            sum_where(F.col("age") == 1, "n").alias("prev_repeat_num"),
        )
        .filter(is_active | was_active)
        .withColumn(
            "status",
            F.when(~was_active, "new").when(is_active, "kept").otherwise("ended"),
        )
    )


def find_hotspots(
    sightings: DataFrame, threshold: int = PAIR_THRESHOLD, window_s: int = WINDOW_S
) -> DataFrame:
    """Count companion encounters per road and hour of day, with their ``share`` of the total."""
    companion_counts = (
        find_companion_encounters(sightings, threshold, window_s)
        .groupBy("road_id", hour_of_day(encounter_time()).alias("hour_of_day"))
        .agg(
            F.sum("weight").alias("n_encounters"),
            F.count_distinct(*PAIR_KEY).alias("n_pairs"),
        )
    )
    total_counts = (
        count_encounters_by_second(sightings, window_s)
        .groupBy("road_id", hour_of_day("ts").alias("hour_of_day"))
        .agg(F.sum("n_encounters").alias("n_all"))
    )
    hotspots = companion_counts.join(total_counts, ["road_id", "hour_of_day"])
    return hotspots.withColumn("share", F.col("n_encounters") / F.col("n_all")).drop(
        "n_all"
    )


def compute_pair_lift(
    sightings: DataFrame, threshold: int = PAIR_THRESHOLD, window_s: int = WINDOW_S
) -> DataFrame:
    """Divide each companion pair's count by that ``expected`` for random times on the same days."""
    pairs = materialize(companion_pairs(sightings, threshold, window_s))
    visit_counts = materialize(
        with_day(sightings).groupBy("car_id", *ROAD_DAY_KEYS).count()
    )
    count_products = (
        orient_by_rarer_car(pairs, visit_counts)
        .join(visit_counts, "car_id")
        .join(
            visit_counts.toDF("other_car_id", *ROAD_DAY_KEYS, "other_count"),
            ["other_car_id", *ROAD_DAY_KEYS],
        )
        .groupBy(*sorted_pair("car_id", "other_car_id"))
        .agg(F.sum(F.col("count") * F.col("other_count")).alias("product"))
    )
    expected = (
        F.coalesce("product", F.lit(0)).cast("double") * (2 * window_s - 1) / DAY_S
    )
    return (
        pairs.join(count_products, PAIR_KEY, "left")
        .select(*PAIR_KEY, "repeat_num", expected.alias("expected"))
        .withColumn("lift", F.try_divide("repeat_num", "expected"))
    )
