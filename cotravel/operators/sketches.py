"""Approximate aggregations using fixed-size sketches that can be merged across tasks and runs."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotravel.functions.clock import floor_div
from cotravel.operators.pruning import ROAD_DAY_KEYS
from cotravel.operators.sightings import drop_incomplete, with_day

# 2**13 HyperLogLog buckets give a standard error of about 1.2%.
HLL_LOG_BUCKETS = 13

# The error of a frequent-items sketch with m counters is at most 3.5 / m of the row count.
_COUNTERS_PER_INVERSE_SHARE = 10

# Fan-in of the tree aggregation. Three levels cover a scan of a million tasks.
SKETCHES_PER_MERGE = 100


def build_car_sketches(sightings: DataFrame) -> DataFrame:
    """Compute the exact ``n_rows`` and a HyperLogLog ``sketch`` of car ids per day and road."""
    return (
        with_day(sightings)
        .groupBy(*ROAD_DAY_KEYS)
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("car_id", HLL_LOG_BUCKETS).alias("sketch"),
        )
    )


def estimate_distinct_cars(sketches: DataFrame, *group_by: Column | str) -> DataFrame:
    """Merge ``build_car_sketches`` output into a row count and estimated ``n_cars`` per group."""
    return sketches.groupBy(*group_by).agg(
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_cars"),
    )


def estimate_distinct_cars_by_scope(sketches: DataFrame) -> DataFrame:
    """Estimate the number of distinct cars per road, per day and for the whole log."""
    scopes = F.create_map(
        F.lit("road"),
        "road_id",
        F.lit("day"),
        "day_no",
        F.lit("all"),
        F.lit(0).cast("long"),
    )
    scoped = sketches.select(
        F.explode(scopes).alias("scope", "scope_id"), "n_rows", "sketch"
    )
    return estimate_distinct_cars(scoped, "scope", "scope_id")


def find_heavy_hitters(sightings: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find cars with more than ``min_share`` of the rows, in one pass and without a shuffle by car.

    ``n_sightings`` never underestimates, and overestimates by less than ``min_share / 2`` of the
    rows. Per-task sketches are merged by tree aggregation, so no single task receives them all.
    """
    n_counters = F.lit(math.ceil(_COUNTERS_PER_INVERSE_SHARE / min_share))
    # Any car that passes the filter has a true share above min_share / 2, which bounds their count.
    max_cars = F.lit(math.ceil(2 / min_share))
    sketch = F.call_function("approx_top_k_accumulate", F.col("car_id"), n_counters)
    merged_sketch = F.call_function("approx_top_k_combine", F.col("sketch"), n_counters)
    merge_exprs = F.sum("n_rows").alias("n_rows"), merged_sketch.alias("sketch")
    top_k = F.call_function("approx_top_k_estimate", F.col("sketch"), max_cars)
    return (
        drop_incomplete(sightings)
        .withColumn("twig", floor_div(F.spark_partition_id(), SKETCHES_PER_MERGE))
        .groupBy("twig")
        .agg(F.count("*").alias("n_rows"), sketch.alias("sketch"))
        .groupBy(floor_div("twig", SKETCHES_PER_MERGE))
        .agg(*merge_exprs)
        .groupBy(F.lit("root"))
        .agg(*merge_exprs)
        .select("n_rows", F.inline(top_k).alias("car_id", "n_sightings"))
        .filter(F.col("n_sightings") > F.col("n_rows") * min_share)
        .drop("n_rows")
    )
