"""Sensitivity analysis for pruning, window size, threshold, and the pair versus basket methods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotravel.defaults import (
    TOP_N_ROADS,
    GAP_S,
    MIN_BASKETS,
    MIN_DAILY,
    PAIR_THRESHOLD,
    HIERARCHY_THRESHOLDS,
    WINDOW_S,
)
from cotravel.functions.clock import epoch_day
from cotravel.functions.shares import sum_where
from cotravel.keys import PAIR_KEY
from cotravel.operators.encounters import count_pairs, find_pair_encounters, sorted_pair
from cotravel.operators.groups import (
    filter_frequent_members,
    find_candidate_partners,
    count_shared_baskets,
)
from cotravel.operators.pairs import find_companion_encounters, companion_pairs
from cotravel.operators.pruning import (
    CAR_DAY_KEYS,
    ROAD_DAY_KEYS,
    find_busiest_roads,
    find_regular_cars,
)
from cotravel.operators.sessions import basket_members
from cotravel.operators.sightings import deduplicate_with_counts, with_day
from cotravel.scratch import materialize


def pruning_funnel(
    sightings: DataFrame, n_roads: int = TOP_N_ROADS, min_daily: int = MIN_DAILY
) -> DataFrame:
    """Return daily row and car counts before and after each pruning step, and ``dropped_roads``."""
    daily_sightings = with_day(sightings)
    dropped_roads = materialize(find_busiest_roads(daily_sightings, n_roads))
    counts_by_car = (
        daily_sightings.join(dropped_roads, ROAD_DAY_KEYS, "left")
        .groupBy(*CAR_DAY_KEYS)
        .agg(F.count("*").alias("n_rows"), F.count_if(F.isnull("pos")).alias("n_left"))
    )
    passes_road_filter = F.col("n_left") > 0
    passes_both_filters = passes_road_filter & (F.col("n_left") >= min_daily)
    funnel = counts_by_car.groupBy("day_no").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_cars"),
        F.sum("n_left").alias("n_rows_after_roads"),
        F.count_if(passes_road_filter).alias("n_cars_after_roads"),
        sum_where(passes_both_filters, "n_left").alias("n_rows_kept"),
        F.count_if(passes_both_filters).alias("n_cars_kept"),
    )
    ranked_road_ids = F.sort_array(F.collect_list(F.struct("pos", "road_id")))[
        "road_id"
    ]
    dropped_by_day = dropped_roads.groupBy("day_no").agg(
        ranked_road_ids.alias("dropped_roads")
    )
    return funnel.join(dropped_by_day, "day_no", "left")


def pruning_loss(
    sightings: DataFrame,
    threshold: int = PAIR_THRESHOLD,
    window_s: int = WINDOW_S,
    n_roads: int = TOP_N_ROADS,
    min_daily: int = MIN_DAILY,
) -> DataFrame:
    """Return the unpruned companion pairs, their counts after each pruning step, and ``fate``.

    Encounters are computed once, then both sightings of each are checked against the pruning steps.
    """
    daily_sightings = with_day(sightings)
    dropped_roads = materialize(
        find_busiest_roads(daily_sightings, n_roads).select(*ROAD_DAY_KEYS)
    )
    retained_cars = materialize(
        find_regular_cars(
            daily_sightings.join(dropped_roads, ROAD_DAY_KEYS, "left_anti"), min_daily
        )
    )

    encounters = find_companion_encounters(sightings, threshold, window_s)
    for side in "12":
        day_col, car_col = f"day{side}", f"car_id{side}"
        road_flags = dropped_roads.toDF(day_col, "road_id").withColumn(
            f"dropped{side}", F.lit(True)
        )
        car_flags = retained_cars.toDF(day_col, car_col).withColumn(
            f"kept{side}", F.lit(True)
        )
        encounters = (
            encounters.withColumn(day_col, epoch_day(f"ts{side}"))
            .join(road_flags, [day_col, "road_id"], "left")
            .join(car_flags, [day_col, car_col], "left")
        )
    passes_road_filter = F.isnull("dropped1") & F.isnull("dropped2")
    outcome = (
        F.when(F.col("n_after_roads") <= threshold, "lost_by_roads")
        .when(F.col("n_pruned") <= threshold, "lost_by_cars")
        .otherwise("kept")
    )
    pair_counts = encounters.groupBy(*PAIR_KEY).agg(
        F.sum("weight").alias("n_full"),
        sum_where(passes_road_filter, "weight").alias("n_after_roads"),
        sum_where(passes_road_filter & F.col("kept1") & F.col("kept2"), "weight").alias(
            "n_pruned"
        ),
    )
    return pair_counts.withColumn("fate", outcome)


def parameter_sweep(
    sightings: DataFrame,
    windows_s: Sequence[int],
    thresholds: Sequence[int] = HIERARCHY_THRESHOLDS,
) -> DataFrame:
    """Return the pair count, car count and maximum encounter count per window and threshold.

    All results are derived from a single search with the widest window and the lowest threshold.
    """
    time_diff_s = F.abs(F.col("ts1") - F.col("ts2"))
    param_cols = ["window_s", "threshold"]
    exploded_windows, exploded_thresholds = (
        F.explode(F.lit(list(values)).cast("array<bigint>"))
        for values in (windows_s, thresholds)
    )
    metrics = (
        find_companion_encounters(sightings, min(thresholds), max(windows_s))
        .withColumn("window_s", exploded_windows)
        .filter(time_diff_s < F.col("window_s"))
        .groupBy("window_s", *PAIR_KEY)
        .agg(F.sum("weight").alias("repeat_num"))
        .withColumn("threshold", exploded_thresholds)
        .filter(F.col("repeat_num") > F.col("threshold"))
        .withColumn("car_id", F.explode(F.array(*PAIR_KEY)))
        .groupBy(*param_cols)
        .agg(
            F.count_if(F.col("car_id") == F.col("car_id1")).alias("n_pairs"),
            F.count_distinct("car_id").alias("n_cars"),
            F.max("repeat_num").alias("max_repeat_num"),
        )
    )
    windows = sightings.sparkSession.range(1).select(exploded_windows.alias("window_s"))
    param_grid = windows.withColumn("threshold", exploded_thresholds)
    return param_grid.join(metrics, param_cols, "left").fillna(0, ["n_pairs", "n_cars"])


def method_agreement(
    sightings: DataFrame,
    threshold: int = PAIR_THRESHOLD,
    min_count: int = MIN_BASKETS,
    window_s: int = WINDOW_S,
    gap_s: int = GAP_S,
) -> DataFrame:
    """Return the pairs found by encounters or baskets, with both exact counts and ``found_by``."""
    members = materialize(basket_members(sightings, gap_s))
    encounter_pairs = companion_pairs(sightings, threshold, window_s).select(*PAIR_KEY)
    partners = find_candidate_partners(
        filter_frequent_members(members, min_count), min_count
    )
    basket_pairs = partners.select(*sorted_pair("anchor", "car_id"))
    pairs = materialize(encounter_pairs.unionByName(basket_pairs).distinct())
    encounters = find_pair_encounters(
        pairs, materialize(deduplicate_with_counts(sightings)), window_s
    )

    has_enough_encounters = F.col("repeat_num") > threshold
    has_enough_baskets = F.col("n_baskets") >= min_count
    found_by = (
        F.when(~has_enough_baskets, "pairs")
        .when(~has_enough_encounters, "baskets")
        .otherwise("both")
    )
    return (
        pairs.join(count_pairs(encounters), PAIR_KEY, "left")
        .join(count_shared_baskets(pairs, members), PAIR_KEY, "left")
        .fillna(0)
        .filter(has_enough_encounters | has_enough_baskets)
        .withColumn("found_by", found_by)
    )
