"""Frequent itemset mining: cars and groups of cars that occur in many baskets.

A *relative* support threshold leaves few frequent cars at any scale, which suits MLlib's
FP-Growth. A small *absolute* threshold leaves a fixed fraction of all cars, too many for
FP-Growth's global item dictionary. In that case, joins find each car's frequent partners and
project its baskets onto them, and each car's small projection is mined independently.
"""

import math
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotravel.defaults import MIN_BASKETS, MIN_SUPPORT, PREVIEW_CARS
from cotravel.functions.clock import epoch_day
from cotravel.keys import PAIR_KEY, SESSION_KEY
from cotravel.operators import group_search
from cotravel.operators.car_sets import (
    join_containing_baskets,
    drop_subsets,
    project_baskets,
)
from cotravel.operators.encounters import orient_by_rarer_car, sorted_pair
from cotravel.operators.frames import join_on_key_hash
from cotravel.operators.ordering import top_rows
from cotravel.operators.sessions import count_baskets
from cotravel.scratch import materialize, materialize_with_count
from cotravel.workers import map_batches, spread

# Baskets with more cars than this are too large for a full self-join.
LARGE_BASKET_SIZE = 32


def find_frequent_cars(members: DataFrame, min_count: int = MIN_BASKETS) -> DataFrame:
    """Return the cars whose ``support`` (basket count) is at least ``min_count``."""
    supports = members.groupBy("car_id").agg(F.count("*").alias("support"))
    return supports.filter(F.col("support") >= min_count)


def top_cars_by_support(supports: DataFrame, n: int = PREVIEW_CARS) -> DataFrame:
    """Return the top ``n`` cars by support, with the total input count as ``n_frequent``."""
    supports, n_frequent = materialize_with_count(supports)
    top_cars = top_rows(supports, n, F.desc("support"), "car_id")
    return top_cars.withColumn("n_frequent", F.lit(n_frequent).cast("long"))


def mine_groups_by_support(
    members: DataFrame,
    min_support: float = MIN_SUPPORT,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return every set of ``cars`` whose ``freq`` is at least ``ceil(min_support * baskets)``.

    Baskets are filtered to frequent cars before being collected into arrays. FP-Growth sends those
    cars to every task; their number is at most the mean basket size divided by ``min_support``.
    """
    if not 0 < min_support <= 1:
        raise ValueError(
            f"the minimum support must be above 0 and at most 1, not {min_support}"
        )
    members = materialize(members.select(*SESSION_KEY, "car_id"))
    min_count = math.ceil(min_support * count_baskets(members))
    frequent_cars = materialize(find_frequent_cars(members, min_count))
    baskets, n_baskets = materialize_with_count(
        members.join(frequent_cars, "car_id", "left_semi")
        .groupBy(*SESSION_KEY)
        .agg(F.collect_list("car_id").alias("items"))
        .select("items")
    )
    # FP-Growth computes ceil(support * baskets); subtracting 0.5 guards against float error.
    adjusted_support = (min_count - 0.5) / n_baskets if n_baskets else 1.0
    n_tasks = num_partitions or members.sparkSession.sparkContext.defaultParallelism
    model = FPGrowth(minSupport=adjusted_support, numPartitions=n_tasks).fit(baskets)
    return materialize(
        model.freqItemsets.select(F.sort_array("items").alias("cars"), "freq")
    )


def mine_groups_by_count(
    members: DataFrame, min_count: int = MIN_BASKETS, by: Sequence[str] = ()
) -> DataFrame:
    """Return every set of ``cars`` whose ``freq`` is at least ``min_count``, with its ``anchor``.

    ``by`` lists integer columns that partition the baskets; each partition is mined separately.
    """
    frequent_members = filter_frequent_members(members, min_count, by)
    singletons = frequent_members.select(
        *by, "car_id", F.array("car_id"), "support"
    ).distinct()
    multi_car_groups = _search(frequent_members, min_count, by, only_largest=False)
    return singletons.toDF(*multi_car_groups.columns).unionByName(multi_car_groups)


def mine_maximal_groups(members: DataFrame, min_count: int = MIN_BASKETS) -> DataFrame:
    """Return the maximal frequent sets of two or more cars, with their road count and time range.

    If a whole group is frequent, its subsets are not enumerated.
    """
    frequent_members = filter_frequent_members(members, min_count)
    maximal_per_anchor = materialize(
        _search(frequent_members, min_count, (), only_largest=True)
    )
    return (
        join_containing_baskets(drop_subsets(maximal_per_anchor), frequent_members)
        .groupBy("cars", "freq")
        .agg(
            F.count_distinct("road_id").alias("n_roads"),
            F.min("start_ts").alias("first_ts"),
            F.max("start_ts").alias("last_ts"),
        )
    )


def mine_recurring_groups(
    members: DataFrame, min_count: int = MIN_BASKETS, min_days: int = 2
) -> DataFrame:
    """Return the sets of two or more cars that are frequent on at least ``min_days`` days."""
    daily_groups = mine_groups_by_count(
        members.withColumn("day_no", epoch_day("start_ts")), min_count, ["day_no"]
    )
    return (
        daily_groups.filter(F.size("cars") >= 2)
        .groupBy("cars")
        .agg(
            F.sort_array(F.collect_list("day_no")).alias("day_nos"),
            F.sum("freq").alias("freq"),
        )
        .filter(F.size("day_nos") >= min_days)
    )


def count_shared_baskets(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Count each pair's shared baskets as ``n_baskets``, omitting pairs that share none."""
    members = members.select(*SESSION_KEY, "car_id")
    return (
        orient_by_rarer_car(pairs.select(*PAIR_KEY), members)
        .join(members, "car_id")
        .join(
            members.withColumnRenamed("car_id", "other_car_id"),
            [*SESSION_KEY, "other_car_id"],
        )
        .groupBy(*sorted_pair("car_id", "other_car_id"))
        .agg(F.count("*").alias("n_baskets"))
    )


def filter_frequent_members(
    members: DataFrame, min_count: int, by: Sequence[str] = ()
) -> DataFrame:
    """Filter members to frequent cars, adding ``support`` and ``n_large`` (large basket count)."""
    if min_count < 1:
        raise ValueError(f"the minimum count must be at least 1, not {min_count}")
    members = materialize(members.select(*by, *SESSION_KEY, "car_id"))
    large_baskets = (
        members.groupBy(*SESSION_KEY).count().filter(F.col("count") > LARGE_BASKET_SIZE)
    )
    flagged_members = members.join(
        materialize(large_baskets), SESSION_KEY, "left"
    ).select(*members.columns, F.isnotnull("count").alias("is_large"))
    car_stats = flagged_members.groupBy(*by, "car_id").agg(
        F.count("*").alias("support"), F.count_if("is_large").alias("n_large")
    )
    frequent_cars = car_stats.filter(F.col("support") >= min_count)
    return materialize(
        join_on_key_hash(flagged_members, frequent_cars, [*by, "car_id"])
    )


def find_candidate_partners(
    frequent_members: DataFrame, min_count: int, by: Sequence[str] = ()
) -> DataFrame:
    """Pair each ``anchor`` with more frequent cars that may share ``min_count`` baskets with it.

    In large baskets, only cars with at least ``min_count`` large baskets are paired. Any other car
    must also share a small basket with its partner, and its large baskets are assumed to be shared.
    """
    eligible_members = frequent_members.filter(
        ~F.col("is_large") | (F.col("n_large") >= min_count)
    ).select(*by, *SESSION_KEY, "car_id", "support", "n_large")
    anchors = eligible_members.toDF(
        *by, *SESSION_KEY, "anchor", "anchor_support", "anchor_n_large"
    )
    min_n_large = F.least("anchor_n_large", "n_large")
    n_assumed_shared = F.when(min_n_large < min_count, min_n_large).otherwise(0)
    return (
        join_on_key_hash(anchors, eligible_members, [*by, *SESSION_KEY])
        .filter(F.array("anchor_support", "anchor") < F.array("support", "car_id"))
        .groupBy(*by, "anchor", "car_id")
        .agg((F.count("*") + F.max(n_assumed_shared)).alias("at_most"))
        .filter(F.col("at_most") >= min_count)
        .drop("at_most")
    )


def _search(
    frequent_members: DataFrame, min_count: int, by: Sequence[str], only_largest: bool
) -> DataFrame:
    """Mine the frequent sets of two or more cars, each anchored at its least frequent car.

    Identical projected baskets are deduplicated with counts before being collected. More frequent
    cars have fewer higher-ranked partners, so ids with the most baskets have the smallest search.
    """
    partners = materialize(find_candidate_partners(frequent_members, min_count, by))
    baskets_by_anchor = (
        project_baskets(frequent_members, partners, by)
        .groupBy(*by, "anchor", "present")
        .count()
        .transform(spread, *by, "anchor")
        .groupBy(*by, "anchor")
        .agg(F.collect_list(F.struct("present", "count")).alias("baskets"))
    )
    key_schema = ", ".join(f"{name} BIGINT" for name in (*by, "anchor"))
    schema = f"{key_schema}, cars ARRAY<BIGINT>, freq BIGINT"
    return map_batches(
        baskets_by_anchor, group_search.search, schema, min_count, only_largest
    )
