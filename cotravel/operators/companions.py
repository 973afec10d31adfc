"""Per-car companion queries."""

from collections.abc import Collection
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cotravel.defaults import GAP_S, PAIR_THRESHOLD, WINDOW_S
from cotravel.functions.clock import epoch_day, floor_div
from cotravel.functions.shares import meets_min_ratio, sum_where
from cotravel.keys import PAIR_KEY, SIGHTING_KEY
from cotravel.operators.density import find_dense_slots, with_neighbor_density
from cotravel.operators.encounters import (
    DenseSlots,
    find_incremental_encounters,
    find_all_encounters,
    symmetrize_pairs,
    count_pairs,
    nearby,
)
from cotravel.operators.frames import join_on_key_hash
from cotravel.operators.ordering import with_rank
from cotravel.operators.pairs import find_companion_encounters
from cotravel.operators.sessions import build_session_slots
from cotravel.operators.sightings import (
    deduplicate_with_counts,
    drop_incomplete,
    distinct,
    filter_by_car,
)
from cotravel.scratch import materialize

_DIRECTED_PAIR_KEYS = ["car_id", "other_car_id"]

# Minimum matches a candidate needs among the probe reads; this many rarely occur by chance.
_PROBE_MATCHES = 3


def find_car_companions(
    sightings: DataFrame, car_id: int, window_s: int = WINDOW_S
) -> DataFrame:
    """Return every car that encountered ``car_id``, ranked by encounter count.

    ``first_ts`` and ``last_ts`` are the target car's first and last timestamps in those encounters.
    """
    target_reads = materialize(
        deduplicate_with_counts(filter_by_car(sightings, car_id))
    )
    companions = (
        nearby(drop_incomplete(sightings), target_reads, window_s)
        .groupBy("car_id")
        .agg(
            F.sum("other_n_copies").alias("repeat_num"),
            F.count_distinct("road_id").alias("n_roads"),
            F.min("other_ts").alias("first_ts"),
            F.max("other_ts").alias("last_ts"),
        )
    )
    return with_rank(companions, "repeat_num")


def find_car_encounters(
    sightings: DataFrame, car_ids: Collection[int], window_s: int = WINDOW_S
) -> DataFrame:
    """Return every encounter involving any of ``car_ids``, including coincidental ones."""
    reads = deduplicate_with_counts(sightings)
    is_target = F.col("car_id").isin(list(car_ids))
    return find_incremental_encounters(
        materialize(reads.filter(is_target)), reads.filter(~is_target), window_s
    )


def find_top_companions(
    sightings: DataFrame, n: int = 3, window_s: int = WINDOW_S
) -> DataFrame:
    """Return each car's top ``n`` companions by encounter count, and whether each is mutual.

    No threshold is applied and every encounter is counted, so pass a pruned log. Spark keeps only
    the top ``n`` rows per car in each task before the ranking shuffle.
    """
    reads = materialize(deduplicate_with_counts(sightings))
    pair_counts = count_pairs(
        find_all_encounters(reads, window_s, find_dense_slots(reads, window_s))
    )
    rank_window = Window.partitionBy("car_id").orderBy(
        F.desc("repeat_num"), "companion_id"
    )
    top_companions = materialize(
        symmetrize_pairs(pair_counts)
        .toDF("car_id", "companion_id", "repeat_num")
        .withColumn("pos", F.row_number().over(rank_window))
        .filter(F.col("pos") <= n)
    )
    reverse_ranks = top_companions.select("companion_id", "car_id", "pos").toDF(
        "car_id", "companion_id", "back"
    )
    return top_companions.join(
        reverse_ranks, ["car_id", "companion_id"], "left"
    ).select(
        "car_id",
        F.col("pos").cast("long"),
        "companion_id",
        "repeat_num",
        F.isnotnull("back").alias("is_mutual"),
    )


def find_pairs_by_pass(
    sightings: DataFrame,
    threshold: int = PAIR_THRESHOLD,
    window_s: int = WINDOW_S,
    gap_s: int = GAP_S,
) -> DataFrame:
    """Find companion pairs, counting each session of a car's reads on a road as one sighting."""
    slots = build_session_slots(
        drop_incomplete(sightings), ["car_id", "road_id"], gap_s
    )
    passes = slots.filter("opens").select(
        "car_id", "road_id", F.col("first_ts").alias("ts")
    )
    return (
        find_companion_encounters(materialize(passes), threshold, window_s)
        .groupBy(*PAIR_KEY)
        .agg(
            F.sum("weight").alias("n_meetings"),
            F.count_distinct("road_id").alias("n_roads"),
        )
    )


def find_constant_companions(
    sightings: DataFrame,
    min_sightings: int = 10,
    min_share: Fraction = Fraction(4, 5),
    window_s: int = WINDOW_S,
) -> DataFrame:
    """Find cars with at least ``min_share`` of their distinct sightings near the same companion.

    A companion can miss only a limited number of sightings, so it must match part of any slightly
    larger probe set. Probes are taken from the car's least dense slots. The remaining dense slots
    are checked only against the resulting candidates and are never joined with all cars. Reads in
    or next to dense slots are partitioned separately, so that this check scans no other reads.
    """
    dense_slots = find_dense_slots(drop_incomplete(sightings), window_s)
    reads_with_density = with_neighbor_density(
        distinct(sightings), dense_slots, window_s
    )
    reads = materialize(reads_with_density, partition_by=["is_near_crowd"])
    target_reads = _mark_probes(reads, min_sightings, min_share)
    match_counts = _count_matches_with_probes(
        target_reads, reads.drop("density"), dense_slots, min_share, window_s
    )
    n_sightings = F.col("n_sightings")
    n_matched = F.col("n_matched")
    return (
        match_counts.filter(meets_min_ratio(n_matched, n_sightings, min_share))
        .withColumnRenamed("other_car_id", "companion_id")
        .withColumn("share", n_matched / n_sightings)
    )


def _count_matches_with_probes(
    target_reads: DataFrame,
    all_reads: DataFrame,
    dense_slots: DenseSlots,
    min_share: Fraction,
    window_s: int,
) -> DataFrame:
    """Return exact match counts for candidates that can still reach ``min_share`` after probing."""
    probes = target_reads.filter("is_probe")
    probe_counts = _count_matched_sightings(
        nearby(probes, all_reads, window_s, crowds=dense_slots), "n_deferred"
    )
    upper_bound = F.col("n_matched") + F.col("n_deferred")
    candidates = materialize(
        probe_counts.filter(
            meets_min_ratio(upper_bound, F.col("n_sightings"), min_share)
        ).drop("n_deferred")
    )
    target_reads, near_dense_reads = (
        reads.filter("is_near_crowd") for reads in (target_reads, all_reads)
    )
    deferred = target_reads.filter(~F.col("is_probe")).join(
        candidates.select(*_DIRECTED_PAIR_KEYS), "car_id"
    )
    return (
        _count_matched_sightings(
            nearby(deferred, near_dense_reads, window_s, matching=["other_car_id"])
        )
        .unionByName(candidates)
        .groupBy(*_DIRECTED_PAIR_KEYS, "n_sightings")
        .agg(F.sum("n_matched").alias("n_matched"))
    )


def _count_matched_sightings(matches: DataFrame, *extra_group_cols: str) -> DataFrame:
    return matches.groupBy(*_DIRECTED_PAIR_KEYS, "n_sightings", *extra_group_cols).agg(
        F.count_distinct("road_id", "ts").alias("n_matched")
    )


def _mark_probes(
    reads: DataFrame, min_sightings: int, min_share: Fraction
) -> DataFrame:
    """Return reads of cars with at least ``min_sightings``, adding ``is_probe`` and per-car counts.

    All sparse reads are probes, plus as few dense reads as the car needs, least dense first. Dense
    reads are selected in batches by density class and day, which keeps window partitions small.
    """
    density_class = F.coalesce(F.ceil(F.log2("density")), F.lit(0))
    batch_day = F.when(F.isnull("density"), 0).otherwise(epoch_day("ts"))
    reads = reads.withColumns({"density_class": density_class, "lot_day": batch_day})
    batch_keys = ["car_id", "density_class", "lot_day"]
    car_window = Window.partitionBy("car_id")
    n_preceding = F.sum("count").over(
        car_window.orderBy("density_class", "lot_day")
    ) - F.col("count")
    batches = materialize(
        reads.groupBy(*batch_keys)
        .count()
        .withColumn("n_sightings", F.sum("count").over(car_window))
        .filter(F.col("n_sightings") >= min_sightings)
        .withColumn(
            "is_probe", n_preceding < _allowed_misses(min_share) + _PROBE_MATCHES
        )
        .withColumn(
            "n_deferred", sum_where(~F.col("is_probe"), "count").over(car_window)
        )
    )
    return join_on_key_hash(reads, batches, batch_keys).select(
        *SIGHTING_KEY, "is_near_crowd", "n_sightings", "is_probe", "n_deferred"
    )


def _allowed_misses(min_share: Fraction) -> Column:
    max_miss_ratio = 1 - min_share
    return floor_div(
        F.col("n_sightings") * max_miss_ratio.numerator, max_miss_ratio.denominator
    )
